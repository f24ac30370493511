import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.samples import assert_no_python_udfs, table
from tidewell.llm import jobs, mixing
from tidewell.llm.mixing import mix_sources, compute_tempered_weights

SCHEMA = "doc_id bigint, source string, text string"


def make_documents(spark, clashing=(), **sizes):
    sources = [
        None if name == "none" else name
        for name, size in sizes.items()
        for _ in range(size)
    ]
    return table(
        spark,
        [(doc_id, source, None) for doc_id, source in enumerate(sources)],
        SCHEMA,
        clashing,
    )


def earliest_deadline_first(weights, n_blocks):
    """Return the source for each slot under sequential EDF scheduling, stopping when the next source is exhausted."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    n_scheduled, schedule = Counter(), []
    while True:
        released = [
            name
            for name in sorted(shares)
            if math.floor(n_scheduled[name] / shares[name]) <= len(schedule)
        ]
        name = min(
            released, key=lambda name: math.ceil((n_scheduled[name] + 1) / shares[name])
        )
        if n_scheduled[name] == n_blocks[name]:
            return schedule
        n_scheduled[name] += 1
        schedule.append(name)


def assert_fair_schedule(rows):
    """Assert that selected blocks fill every slot on time and each source stays within one block of its share."""
    blocks = {row.slot: row for row in rows if row.selected}
    shares = {row.source: row.target_share for row in rows}
    n_scheduled = Counter()
    assert sorted(blocks) == list(range(len(blocks)))
    for slot, block in sorted(blocks.items()):
        assert (
            block.release <= slot < block.deadline
            and block.block == n_scheduled[block.source]
        )
        n_scheduled[block.source] += 1
        assert all(
            abs(n_scheduled[source] - share * (slot + 1)) < 1
            for source, share in shares.items()
        )


def test_job_schedules_every_document_fairly(spark, given_dir, documents, native_steps):
    result = jobs.source_mixture(spark, given_dir)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert (
        len({row.position for row in rows}) == len(rows)
        and sum(row.selected for row in rows) > len(rows) / 2
    )
    assert_fair_schedule(rows)
    assert_no_python_udfs(result)


@pytest.mark.parametrize(
    "weights",
    [dict(zip("abcde", parts)) for parts in [(90, 4, 3, 2, 1), (14, 22, 6, 6, 10)]],
)
def test_slots_match_sequential_edf_schedule(spark, weights):
    sizes = {"a": 1_500, "b": 400, "c": 200, "d": 151, "e": 200}
    rows = mix_sources(make_documents(spark, **sizes), weights, block_size=3).collect()
    schedule = dict(sorted((row.slot, row.source) for row in rows if row.selected))
    assert list(schedule.values()) == earliest_deadline_first(
        weights, {name: n // 3 for name, n in sizes.items()}
    )
    assert max(Counter(row.slot for row in rows).values()) == 3
    assert set(Counter(row.slot for row in rows if row.selected).values()) == {3}
    assert_fair_schedule(rows)


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents(spark, a=60, b=40)
    baseline, repartitioned, reseeded = (
        sorted(
            mix_sources(df, {"a": 1, "b": 1}, seed=seed)
            .select("doc_id", "position")
            .collect()
        )
        for df, seed in [(docs, 0), (docs.repartition(7), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_handles_unlisted_null_and_zero_weight_sources_duplicates_and_clashing_columns(
    spark,
):
    docs = make_documents(
        spark, ["row", "stream", "rank", "slot", "_row"], a=2, off=1, other=1, none=1
    )
    docs = docs.union(docs).replace(0, None, "doc_id")
    rows = mix_sources(docs, {"a": 1, "off": 0, None: 1}, block_size=2).collect()
    assert Counter((row.source, row.selected) for row in rows) == {
        ("a", True): 4,
        ("other", True): 2,
        (None, True): 2,
        ("off", False): 2,
    }
    assert sorted(row.position for row in rows if row.selected) == list(range(8))
    assert {(row.row, row.stream, row.rank, row["_row"]) for row in rows} == {
        ("row", "stream", "rank", "_row")
    }
    assert {(row.slot, row.target_share) for row in rows if row.source == "off"} == {
        (None, 0)
    }


def test_empty_weighted_source_ends_mixture_at_its_first_slot(spark):
    rows = mix_sources(
        make_documents(spark, a=10), {"a": 3, "b": 1}, block_size=1
    ).collect()
    assert sorted(row.slot for row in rows if row.selected) == [0, 1, 2]


def test_tempering_downweights_dominant_source_and_includes_small_sources(spark):
    weights = dict(
        compute_tempered_weights(
            make_documents(spark, hot=3_000, a=1_000, b=1_000, tiny=4, none=4)
        ).collect()
    )
    assert weights.keys() == {"hot", "a", "b", "tiny", None}
    assert 0 < weights[None] == weights["tiny"] < 0.002 * sum(weights.values())
    assert weights["hot"] / weights["a"] == pytest.approx(3**0.5, rel=0.01)


def test_long_tail_sources_stay_within_one_block_of_target_share(spark):
    sizes = {"hot": 3_000} | {f"site{i}": 4 + i % 5 for i in range(1_000)}
    docs = make_documents(spark, **sizes)
    rows = mix_sources(docs, compute_tempered_weights(docs), block_size=2).collect()
    total_weight = sum(size**0.5 for size in sizes.values())
    shares = {
        name: min(size**0.5 / total_weight, 1.5 * size / len(rows))
        for name, size in sizes.items()
    }
    expected = {name: share / sum(shares.values()) for name, share in shares.items()}
    assert {row.source: row.target_share for row in rows} == pytest.approx(
        expected, rel=0.03
    )
    assert len({row.position for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert {row.source for row in rows if row.selected} == sizes.keys()
    assert_fair_schedule(rows)


def test_independently_scheduled_slot_ranges_match_sequential_schedule(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 3)
    weights = dict(
        zip("abcdefghijklm", (401, 233, 97, 97, 41, 29, 13, 7, 5, 3, 2, 1, 1))
    )
    rows = (
        mix_sources(make_documents(spark, **weights), weights, block_size=1)
        .orderBy("slot")
        .collect()
    )
    assert [row.source for row in rows] == earliest_deadline_first(weights, weights)
    assert_fair_schedule(rows)


def test_accepts_empty_input_and_rejects_invalid_weights(spark):
    empty_docs = make_documents(spark)
    assert mix_sources(empty_docs, compute_tempered_weights(empty_docs)).collect() == []
    for weights in ({}, {"a": 0}, {"a": -1, "b": 2}, {"a": 0.5}, {"a": 10_000, "b": 1}):
        with pytest.raises(ValueError):
            mix_sources(empty_docs, weights)


@pytest.mark.parametrize("block_size", [1, 8])
def test_small_source_does_not_truncate_mixture(spark, block_size):
    docs = make_documents(spark, a=5_000, b=5_000, small=15)
    rows = mix_sources(
        docs,
        compute_tempered_weights(docs, block_size=block_size),
        block_size=block_size,
    ).collect()
    assert sum(row.selected for row in rows) >= 9_900
    assert_fair_schedule(rows)


def test_target_share_holds_with_many_single_document_sources(spark):
    docs = make_documents(spark, large=3_000, **{f"site{i}": 1 for i in range(3_000)})
    rows = (
        mix_sources(docs, compute_tempered_weights(docs)).filter("selected").collect()
    )
    large_source_rows = [row for row in rows if row.source == "large"]
    assert (
        len(rows) > 3_000
        and abs(len(large_source_rows) - large_source_rows[0].target_share * len(rows))
        < 1
    )


def test_large_weights_do_not_overflow_and_duplicate_ids_sort_deterministically(spark):
    weights = {"a": 7 * 10**17 + 1, "b": 2 * 10**17, "c": 10**17}
    sizes = {"a": 70, "b": 30, "c": 20}
    docs = table(
        spark,
        [(None, name, str(i)) for name, size in sizes.items() for i in range(size)],
        SCHEMA,
    )
    weights_df = table(spark, weights.items(), "source string, weight bigint")
    rows, repartitioned = (
        mix_sources(df, weights_df).orderBy("slot").collect()
        for df in (docs, docs.repartition(7))
    )
    assert [row.source for row in rows if row.selected] == earliest_deadline_first(
        weights, sizes
    ) and rows == repartitioned
