"""Tests for word co-occurrence counts and the word vectors trained on them, using synthetic texts."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewell.operators.text import cooccurrence
from tidewell.operators.text.cooccurrence import PairCounts
from tidewell.operators.text.word_vectors import SkipGramSettings, train_word_vectors
from tidewell.runtime import create_local_dataframe

VOCABULARY = list("abcdefghijk")
TEXTS = [
    np.random.default_rng(n).choice([*VOCABULARY, "unknown"], n % 9).tolist()
    for n in range(60)
]


def table(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts), "id int, tokens array<string>"
    )


def reference_counts(texts, window):
    counts = np.zeros((len(VOCABULARY), len(VOCABULARY)))
    for text in texts:
        word_ids = [VOCABULARY.index(word) for word in text if word in VOCABULARY]
        for (word_pos, word), (context_pos, context) in permutations(
            enumerate(word_ids), 2
        ):
            counts[word, context] += max(window + 1 - abs(word_pos - context_pos), 0)
    return counts


def test_counts_all_pairs_without_crossing_text_boundaries(spark):
    pair_counts = PairCounts.of(table(spark, [None, *TEXTS]), pa.array(VOCABULARY), 3)
    assert (
        pair_counts.times(np.eye(len(VOCABULARY))).tolist()
        == reference_counts(TEXTS, 3).tolist()
    )


def test_chunking_large_batch_preserves_pair_counts(monkeypatch):
    monkeypatch.setattr(cooccurrence, "WORDS_AT_ONCE", 7)
    layout = cooccurrence._TileLayout(1, len(VOCABULARY))
    ((*_, cells, counts),) = cooccurrence._decode_tiles(
        layout.merge(layout.count(pa.array(TEXTS), pa.array(VOCABULARY), 4))
    )
    assert (
        np.bincount(cells, counts, layout.side**2).tolist()
        == reference_counts(TEXTS, 4).ravel().tolist()
    )


def test_high_dimensional_vectors_preserve_ppmi_cosine_similarity(spark):
    settings = SkipGramSettings(width=16, min_count=1, epochs=2)
    texts = [[word for word in text if word in VOCABULARY] for text in TEXTS]
    vectors_df = train_word_vectors(
        table(spark, texts), "id", F.col("tokens"), settings
    )
    vectors = np.array([row.vector for row in sorted(vectors_df.collect())])
    counts = reference_counts(texts, settings.window)
    ppmi = np.log(
        np.maximum(
            counts * counts.sum() / np.outer(counts.sum(axis=0), counts.sum(axis=0)), 1
        )
    )
    ppmi /= np.linalg.norm(ppmi, axis=1, keepdims=True)
    assert vectors @ vectors.T == pytest.approx(ppmi @ ppmi.T, abs=1e-3)


def test_words_without_cooccurrences_get_unit_vectors(spark):
    vectors_df = train_word_vectors(
        table(spark, [["a"], ["b"]] * 5),
        "id",
        F.col("tokens"),
        SkipGramSettings(width=4, epochs=2),
    )
    assert [
        np.linalg.norm(row.vector) for row in vectors_df.collect()
    ] == pytest.approx([1, 1])
