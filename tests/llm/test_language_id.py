import math
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, ZipfTextGenerator, collect_by_id, table
from tests.support import assert_columns, assert_rows, get_physical_plan
from tidewell.llm import jobs
from tidewell.llm.batches import lengths_to_offsets
from tidewell.llm.language_id import (
    SPELLING_BITS,
    LanguageIdentifier,
    SamplingConfig,
    encode_texts,
)
from tidewell.llm.suffix_automaton import Lanes, SuffixAutomaton

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic reference sentences, one per language.
REFERENCES = {
    "de": "Der alte Mann geht über die Straße und kauft frisches Brot für seine Familie.",
    "en": "The old man walks across the street and buys fresh bread for his family.",
    "hi": "बूढ़ा आदमी सड़क पार करता है और अपने परिवार के लिए रोटी खरीदता है।",
    "ru": "Старик переходит улицу и покупает свежий хлеб для своей семьи.",
    "zh": "老人穿过街道，为家人买新鲜的面包。",
}


def count_phrases(text, reference):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def normalised(text):
    letters = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    return " ".join(["", *letters.split(), ""])


def expected_prediction(text, references):
    if not any(character.isalpha() for character in text or ""):
        return "und", 0.0, None, None, None
    text, costs = normalised(text), []
    for lang, reference in zip(references, map(normalised, references.values())):
        n_phrases = count_phrases(text, reference)
        n_unseen = sum(character not in reference for character in text)
        costs.append(
            (
                n_phrases * math.log2(len(reference)) + n_unseen * SPELLING_BITS,
                lang,
                n_phrases,
            )
        )
    (bits, lang, n_phrases), (runner_up_bits, runner_up, _) = sorted(costs)[:2]
    return lang, 1 - bits / runner_up_bits, runner_up, n_phrases, bits / len(text)


def count_automaton_phrases(texts, reference):
    def to_symbols(text):
        return np.frombuffer(text.encode(), np.uint8).astype(np.int32)

    lanes = Lanes.of(
        to_symbols("".join(texts)),
        lengths_to_offsets([len(text.encode()) for text in texts]),
    )
    return SuffixAutomaton.of(to_symbols(reference), 256).count_phrases(lanes).tolist()


@settings(deadline=None, max_examples=150)
@given(
    st.text("abc", max_size=60),
    st.lists(st.tuples(st.text("abcd", max_size=30), st.integers(1, 150)), min_size=1),
)
def test_phrase_counts_match_naive_parser_on_periodic_texts(reference, repeats):
    texts = [pattern * n_repeats for pattern, n_repeats in repeats]
    assert count_automaton_phrases(texts, reference) == [
        count_phrases(text, reference) for text in texts
    ]


def test_counts_phrases_spanning_multiple_lanes():
    generator = ZipfTextGenerator()
    reference = generator.text(3_000)
    texts = [generator.text(n) for n in (0, 1, 90, 5_000)] + [
        reference,
        reference[700:4_000] + "x" + reference[:1_024],
    ]
    assert count_automaton_phrases(texts, reference) == [
        count_phrases(text.encode(), reference.encode()) for text in texts
    ]
    assert count_automaton_phrases(texts, reference)[-2:] == [1, 3]


def test_encode_texts_lowercases_and_collapses_separators():
    symbols, offsets = encode_texts(pa.array(["Ab, 12 É!", "", "?"]), {"a": 3, "é": 4})
    assert (symbols.tolist(), offsets.tolist()) == (
        [1, 3, 2, 1, 4, 1, 1, 1],
        [0, 6, 7, 8],
    )


def test_predictions_match_naive_parser_on_edge_cases(spark):
    labelled_rows = [(None, text, lang) for lang, text in REFERENCES.items()] * 3
    labelled_rows += [(1, None, "fr"), (2, "123 !", "es"), (3, "no label", None)]
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 7",
        "THE STREET",
        "für die Familie",
        "свежий хлеб",
        "新鲜的面包",
        "अपने लिए",
        "İ ǅ ٣",
    ]
    rows = [
        *enumerate(texts),
        (None, "his bread"),
        (5, "his bread"),
        (5, "his bread"),
        (99, "old man, " * 30_000),
    ]
    clashing_columns = ["score", "draw", "turn", "position", "has_letter", "lang_pred"]
    model = LanguageIdentifier.fit(
        table(spark, labelled_rows, LABELLED_SCHEMA, clashing_columns)
    )
    result = model.predict(table(spark, rows, clashing=[*clashing_columns, "lang"]))

    assert [language.name for language in model.languages] == sorted(REFERENCES)
    assert_rows(
        result,
        [(doc_id, *expected_prediction(text, REFERENCES)) for doc_id, text in rows],
    )
    assert [expected_prediction(text, REFERENCES)[0] for text in texts[-7:-1]] == [
        "und",
        "en",
        "de",
        "ru",
        "zh",
        "hi",
    ]


@pytest.mark.parametrize(
    "langs, expected",
    [
        ([], ("und", 0.0, None)),
        (["en"], ("en", 1.0, None)),
        (["nl", "af"], ("af", 0.0, "nl")),
    ],
)
def test_predict_handles_zero_one_and_tied_languages(spark, langs, expected):
    model = LanguageIdentifier.fit(
        table(spark, [(1, "een twee", lang) for lang in langs], LABELLED_SCHEMA)
    )
    assert_rows(
        model.predict(table(spark, [(1, "twee")])).select(
            "lang_pred", "score", "runner_up"
        ),
        [expected],
    )
    assert model.predict(table(spark, [])).count() == 0


def test_invalid_utf8_is_treated_as_separator(spark):
    # The invalid UTF-8 byte 0xFF is intentional.
    docs = spark.range(1).selectExpr(
        "id as doc_id", "string(X'6F6C64FF6D616E') as text", "'en' as lang"
    )
    assert_rows(
        LanguageIdentifier.fit(docs).predict(docs).select("lang_pred", "n_phrases"),
        [("en", 1)],
    )


def test_references_are_bounded_and_not_dominated_by_duplicates_or_long_texts(spark):
    generator = ZipfTextGenerator()
    rows = [(n, generator.text(80), "xx") for n in range(30)] + [
        (n, "zzz " * 60, "xx") for n in range(100, 3_000)
    ]
    rows += [
        (50, " ".join(f"q{'q' * (n % 37)}{n}" for n in range(9_000)), "xx"),
        (51, "y", "tiny"),
    ]
    model = LanguageIdentifier.fit(
        table(spark, rows, LABELLED_SCHEMA), SamplingConfig(total_chars=16_000)
    )
    assert all(2**language.phrase_bits <= 8_000 for language in model.languages)
    predictions = collect_by_id(model.predict(table(spark, [(0, generator.text(200))])))
    assert predictions[0].lang_pred == "xx" and predictions[0].bits_per_char < 2.5


def test_job_meets_held_out_accuracy_threshold(spark, given_dir, documents):
    result = jobs.languages(spark, given_dir)
    assert_columns(
        result.select(result.columns[:4]),
        "doc_id long, held_out boolean, lang_pred string, score double",
    )
    assert "hashpartitioning" not in get_physical_plan(result)
    rows = collect_by_id(result)
    assert rows.keys() == documents.keys() and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert (
        np.mean(
            [
                row.lang_pred == documents[key]["lang"]
                for key, row in rows.items()
                if row.held_out
            ]
        )
        >= 0.95
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, given_dir, tmp_path
):
    docs = spark.read.parquet(f"{given_dir}/documents.parquet").repartition(5)
    relabelled = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        jobs.languages(spark, str(tmp_path)), jobs.languages(spark, given_dir).collect()
    )


@pytest.mark.parametrize("references", [REFERENCES, {}], ids=["five languages", "none"])
def test_save_and_load_preserve_predictions(spark, tmp_path, references):
    fitted = LanguageIdentifier.fit(
        table(
            spark,
            [(0, text, lang) for lang, text in references.items()],
            LABELLED_SCHEMA,
        )
    )
    fitted.save(spark, str(tmp_path / "model"))
    docs = table(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *(text[5:30] for text in REFERENCES.values())]),
    )
    loaded = LanguageIdentifier.load(spark.newSession(), str(tmp_path / "model"))
    assert_rows(loaded.predict(docs), fitted.predict(docs).collect(), tolerance=0)
