import math

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    assert_no_python_udfs,
    collect_by_id,
    table,
)
from tests.support import assert_rows
from tidewell.llm import jobs
from tidewell.llm.corpus import load
from tidewell.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    find_common_words,
    jensen_shannon,
    compute_quality_metrics,
)

SCHEMA = "doc_id bigint, lang string, text string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_job_computes_exact_metrics_and_agrees_with_labels(
    spark, given_dir, texts, labels, native_steps
):
    result = jobs.quality_rules(spark, given_dir)
    assert result.dtypes[:8] == list(
        zip([*BASE_COLUMNS, "kept"], ["bigint"] * 6 + ["boolean"] * 2)
    )
    assert_rows(
        result.select(BASE_COLUMNS),
        [(doc_id, *plain.compute_base_metrics(text)) for doc_id, text in texts.items()],
    )
    assert_no_python_udfs(result)
    rows = collect_by_id(result)
    assert not any(row.kept and row.base_failed for row in rows.values())
    outcomes = [
        (label["quality"], rows[i].kept)
        for i, label in labels.items()
        if not rows[i].base_failed
    ]
    assert outcomes.count((1, False)) <= 0.02 * outcomes.count((1, True))
    assert outcomes.count((0, True)) <= 0.1 * outcomes.count((0, False))


@pytest.mark.parametrize(
    "rules", [QualityRules(), QualityRules(n_common_words=5, max_word_distance=0.15)]
)
def test_distances_and_filter_decisions_match_reference(
    spark, given_dir, documents, rules
):
    expected = []
    for lang in {row["lang"] for row in documents.values()}:
        texts = {
            doc_id: row["text"]
            for doc_id, row in documents.items()
            if row["lang"] == lang
        }
        expected += plain.evaluate_quality_rules(texts, rules)
    result = apply_quality_rules(
        load(spark, given_dir, "documents", spread=True), rules
    )
    assert_rows(
        result.select("doc_id", "kept", "character_distance", "word_distance"), expected
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    rows = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 2]),
        ([1, 1], [1, 0]),
        ([0, 0], [1, 1]),
        (None, [1, 1]),
    ]
    distances = table(spark, rows, "a array<int>, b array<int>").select(
        jensen_shannon("a", "b")
    )
    assert_rows(
        distances,
        [(0.0,), (1.0,), (math.sqrt(1.5 - 0.75 * math.log2(3)),), (None,), (None,)],
    )


def test_histograms_count_every_character_and_word_once(spark):
    (row,) = compute_quality_metrics(
        table(spark, [(1, "xx", "to be,\tor Éa to 中😀 42 #|")], SCHEMA)
    ).collect()
    assert row.characters == [7, 9, 2, 1, 1, 2, 1, 1]
    assert row.usage == [4, 2, 1, 1] + [0] * 13


def test_finds_common_words_of_any_length_and_script(spark):
    docs = table(
        spark,
        [(1, "xx", "который " * 4 + "그리고 " * 3 + "because because и 12345")],
        SCHEMA,
    )
    assert find_common_words(docs).first().common == [
        "который",
        "그리고",
        "because",
        "и",
    ]
    assert compute_quality_metrics(docs).first().usage == [1, 4, 3, 2, 1] + [0] * 12


def test_rules_reject_outliers_and_are_skipped_on_insufficient_data(spark):
    generator = ZipfTextGenerator()
    # These synthetic texts are intentionally low quality.
    low_quality_cases = {
        "shouting": ("xx", generator.text(200).upper()),
        "symbols": ("xx", "$$$ ".join(generator.words(200))),
        "keywords": (
            "xx",
            " ".join(word for word in generator.words(900) if len(word) > 4),
        ),
        "few keywords": (
            "xx",
            " ".join([word for word in generator.words(900) if len(word) > 4][:55]),
        ),
        "unknown language": ("yy", generator.text(200).upper()),
    }
    rows = [(i, "xx", generator.text(60 + 3 * i)) for i in range(100)]
    rows += [(-i, *row) for i, row in enumerate(low_quality_cases.values(), 1)]
    results = collect_by_id(apply_quality_rules(table(spark, rows, SCHEMA)))
    assert all(results[i].kept for i in range(100))
    assert [results[-i].kept for i in range(1, 6)] == [False, False, False, True, True]
    assert (
        results[-3].character_distance < 0.2
        and results[-4].word_distance is results[-5].character_distance is None
    )


def test_handles_edge_cases_and_empty_input(spark):
    generator = ZipfTextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "a b c A b c",
        "x\n\nx\n \n \nx \nx",
        "a\x85b\x1cc",
    ]
    texts.append(generator.text(150_000))
    rows = [
        *((i, [None, "xx"][i % 2], text) for i, text in enumerate(texts)),
        (None, None, "a"),
        (1, "xx", ""),
    ]
    result = apply_quality_rules(
        table(spark, rows, SCHEMA, ["words", "common", "kept", "count"])
    )
    assert_rows(
        result.select(BASE_COLUMNS),
        [(doc_id, *plain.compute_base_metrics(text)) for doc_id, _, text in rows],
    )
    assert result.filter(F.isnull("kept")).count() == 0
    assert_rows(apply_quality_rules(table(spark, [], SCHEMA)), [])
