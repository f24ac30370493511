"""Edge-case tests for the text operators, with both small word lists and lists too large to broadcast."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tidewell.functions.arrays import jaccard, term_counts, word_ngrams
from tidewell.functions.strings import character_ngrams, split_phrases, words
from tidewell.operators.text import cleaning
from tidewell.operators.text.encoding import WordPieceTokenizer
from tidewell.operators.text.tfidf import (
    NaiveBayes,
    fit_vocabulary,
    build_term_index,
    compute_tfidf_weights,
    with_term_counts,
)
from tidewell.runtime import create_local_dataframe

PAPER_SCHEMA = "paper_id bigint, title string, abstract string, keyphrases array<string>, prmu array<string>"


def texts(spark, *values):
    return create_local_dataframe(spark, enumerate(values), "id int, text string")


def terms(spark, *values):
    return create_local_dataframe(spark, zip(values), "term string")


def make_lemmas_df(spark, **lemmas):
    return create_local_dataframe(spark, lemmas.items(), "term string, lemma string")


def test_array_and_string_expressions(spark):
    tokens = words(F.lit(" b a\tb "))
    result = spark.range(1).select(
        term_counts(tokens),
        word_ngrams(tokens, 2, 4),
        character_ngrams(F.lit("🙂ab c"), 2, 3),
        split_phrases(F.lit("\ta ,,B")),
        jaccard(tokens, F.lit(["b", "c"])),
        jaccard(words(F.lit("")), words(F.lit(None))),
    )
    expected_ngrams = ["b a", "a b", "b a b"], ["🙂a", "ab", "🙂ab"]
    assert_rows(
        result, [([("a", 1), ("b", 2)], *expected_ngrams, ["a", "", "B"], 1 / 3, 0.0)]
    )


def test_emotions_map_to_integer_labels(spark):
    emotions = create_local_dataframe(
        spark,
        [("Joy", 1.0), ("JOY", 0.0), ("Neutral", 0.5)],
        "term string, score double",
    )
    labelled = cleaning.map_labels(
        texts(spark, " joy ", "Neutral", "zzz", None), "text", emotions
    ).drop("text")
    assert_rows(labelled, [(0, 1.0, 1), (1, 0.5, 0), (2, None, -1), (3, None, -1)])


def test_wordpiece_matches_greedily_and_encodes_unmatched_words_as_unknown(spark):
    vocabulary = create_local_dataframe(
        spark, [("a", 5), ("ab", 6), ("##b", 7), ("##bc", 8)], "term string, code int"
    )
    token_ids = WordPieceTokenizer(vocabulary, unknown=2).encode(
        words("text"), max_length=5, start=0, end=1
    )
    assert_rows(
        texts(spark, "abb abc a", "").select("id", token_ids),
        [(0, [0, 6, 7, 2, 1]), (1, [0, 1])],
    )


def test_naive_bayes_breaks_ties_by_smallest_label_and_predicts_null_without_labels(
    spark,
):
    rows = [(1, "b", "x"), (2, "a", ""), (3, None, "new")]
    docs = with_term_counts(
        create_local_dataframe(spark, rows, "id int, label string, clean_text string")
    )
    for train_df, expected in [
        (docs.dropna(), ("a", 0.5)),
        (docs.limit(0), (None, None)),
    ]:
        vocabulary = fit_vocabulary(train_df)
        index = build_term_index(vocabulary)
        model = NaiveBayes.fit(compute_tfidf_weights(train_df, "id", index), vocabulary)
        assert_rows(
            model.predict(compute_tfidf_weights(docs, "id", index), "id").select(
                "prediction", "probability"
            ),
            [expected] * 3,
        )
