from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, ZipfTextGenerator, collect_by_id, table
from tidewell.llm.corpus import SCHEMAS
from tidewell.operators import joins
from tidewell.runtime import materialize


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "max_listed", [joins.MAX_HINTED_ROWS, 0], ids=["listed", "sieved"]
)
def test_each_stage_removes_only_its_target_documents(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(joins, "MAX_HINTED_ROWS", max_listed)
    generator = ZipfTextGenerator()
    benchmark_text = generator.text(30)
    footer = "\nShare this page"
    # The low-quality and toxic texts are synthetic; "grumble" is a placeholder for a toxic word.
    texts = {i: generator.text(100) + footer * (i < 30) for i in range(300)}
    texts |= {300 + i: "*** ".join(generator.words(100)) for i in range(20)}
    texts |= {320 + i: f"{generator.text(100)} grumble" for i in range(20)}
    texts |= {400: footer, 401: texts[50], 402: generator.edit(texts[51], 1)}
    texts |= {403: f"{generator.text(60)} {generator.edit(benchmark_text, 2)}"}
    texts |= dict.fromkeys(
        range(410, 430), f"{generator.text(50)}\n{generator.text(50)}{footer}"
    )
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=500))
    rows = [
        (i, text, "xx", f"s{max(i % 18 - 6, 0)}", len(text or ""))
        for i, text in texts.items()
    ]
    labels = [
        (i, int(i not in range(300, 320)), int(i in range(320, 340)))
        for i in texts
        if i % 3
    ]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs, removed_ids = (
        table(spark, rows, SCHEMAS["documents"], ["kept", "n_lines"]),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes, name
        removed_ids.append(
            collect_by_id(input_docs).keys() - collect_by_id(docs).keys()
        )
    assert removed_ids == [
        set(range(300, 340)),
        {400, *range(411, 430)},
        {401, 402},
        {403},
    ]
    for doc_id, row in collect_by_id(docs).items():
        assert row.text == (
            texts[doc_id] and texts[doc_id].removesuffix(footer if doc_id > 0 else "")
        )
        assert (row.n_chars, row.kept, row.n_lines) == (
            len(row.text or ""),
            "kept",
            "n_lines",
        )

    source_counts = Counter(
        row.source
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    )
    assert len(source_counts) == 12 and source_counts[
        "s0"
    ] / source_counts.total() == pytest.approx(0.2, abs=0.05)


def test_stages_preserve_duplicate_rows_null_keys_and_clashing_columns(spark, tmp_path):
    generator = ZipfTextGenerator()
    rows = [
        (i, generator.text(60), [None, "xx"][i % 2], [None, "site"][i % 2], None)
        for i in range(20)
    ]
    rows += [*rows[:2], *((None, *row[1:]) for row in rows[2:4])]
    data_dir = write_tables(
        spark,
        tmp_path,
        labels=[(1, 1, 0)],
        benchmark=[(1, generator.text(30)), (None, None)],
    )
    docs = table(
        spark,
        rows,
        SCHEMAS["documents"],
        ["selected", "position", "rest", "component_id"],
    )
    expected = Counter(docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert Counter(docs.collect()) == expected, name

    mixture = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    mixed_rows = mixture.select(
        "doc_id", "text", "lang", "source", "n_chars", "position"
    ).collect()
    assert (
        Counter(row[:-1] for row in mixed_rows) == Counter(rows)
        and "selected" not in mixture.columns
    )
    assert len({row.position for row in mixed_rows}) == len(rows)


def test_end_to_end_run_returns_clean_documents_with_unique_positions(
    spark, given_dir, documents, labels
):
    rows = collect_by_id(corpus_pipeline.run(spark, given_dir))
    assert (
        len(documents) / 3 < len(rows) == len({row.position for row in rows.values()})
    )
    assert max(Counter(row.text for row in rows.values() if row.text).values()) == 1
    assert sum(
        labels[i]["quality"] == 0 or labels[i]["toxic"] == 1
        for i in rows.keys() & labels
    ) <= 0.02 * len(rows)


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
        ).count()
        == 0
    )
