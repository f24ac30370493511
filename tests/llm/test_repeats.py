from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, ZipfTextGenerator, table
from tests.support import assert_rows
from tidewell.llm import jobs, repeat_groups, repeats
from tidewell.llm.batches import to_byte_buffer
from tidewell.llm.corpus import load
from tidewell.llm.repeat_groups import maximal_repeats
from tidewell.llm.repeats import remove_repeats
from tidewell.llm.suffix_array import SuffixArray
from tidewell.runtime import run_concurrently

FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\x00", b"aaaa", b"abab", b"abcdefgh", b"abcdefghij"]
)


def expected_rows(texts, length):
    return [
        (doc_id, *result)
        for doc_id, result in plain.remove_repeats(texts, length).items()
    ]


def test_repeat_removal_job_matches_reference(spark, given_dir, texts):
    result = jobs.repeat_removal(spark, given_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    )
    rows = expected_rows(texts, 100)
    assert_rows(
        result,
        [
            (i, n, n - len(kept), len(spans), sha256(kept).hexdigest())
            for i, n, spans, kept in rows
        ],
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS, max_size=10).map(b"".join), min_size=1, max_size=5))
def test_suffix_array_finds_maximal_repeats_with_all_occurrences(strings):
    data, offsets = to_byte_buffer(pa.array(strings))
    suffix_array = SuffixArray.of(data, offsets, 8)
    actual = {}
    for length, low, high, _ in suffix_array.maximal_repeats():
        starts = suffix_array.starts[low:high]
        doc_ids = np.searchsorted(offsets, starts, "right") - 1
        actual[data[starts[0] : starts[0] + length].tobytes()] = set(
            zip(doc_ids, starts - offsets[doc_ids])
        )
    assert actual == plain.maximal_repeats(strings, 8)


def test_repeat_groups_list_every_occurrence_across_documents(spark):
    generator = ZipfTextGenerator()
    passage = generator.text(30)
    extension = generator.text(10)
    texts = [
        f"1{passage}|{extension}2",
        f"3{passage}4",
        f"5{passage}|{extension}6 and 7{passage}8",
        generator.text(40),
    ]
    groups = defaultdict(set)
    for row in maximal_repeats(table(spark, enumerate(texts))).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    expected = plain.maximal_repeats([text.encode() for text in texts], 100)
    assert {length: positions for (_, length), positions in groups.items()} == {
        len(r): p for r, p in expected.items()
    }
    assert sorted(map(len, groups.values())) == [2, 4]


def group_occurrences(rows, texts):
    """Map each repeat's bytes to its occurrences, asserting that they share a single repeat ID."""
    groups, content_by_id = defaultdict(set), {}
    for row in rows:
        content = texts[row.doc_id].encode()[row.start :][: row.length]
        assert content_by_id.setdefault(row.repeat_id, content) == content
        groups[content].add((row.doc_id, row.start))
    assert len(content_by_id) == len(groups) and sum(map(len, groups.values())) == len(
        rows
    )
    return groups


def test_repeats_are_not_split_at_partition_or_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 4_000)
    monkeypatch.setattr(repeat_groups, "CHUNK_SUFFIXES", 7)
    monkeypatch.setattr(repeat_groups, "FAN_IN", 5)
    generator = ZipfTextGenerator()
    long_text = generator.text(130)
    passage = generator.text(15)
    texts = [
        long_text[200:300],
        f"1{long_text}2",
        f"3{long_text}4",
        generator.edit(long_text, 3),
        "ab" * 40,
        "é" * 30,
        "",
        *[passage] * 20,
    ]
    texts += [
        f"{generator.text(i % 4)} {generator.edit(passage, i % 2)} {generator.text(i % 3)}"
        for i in range(60)
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, long_text), (-1, None)]
    actual = maximal_repeats(
        table(spark, rows, clashing=["start", "rank", "content"]), 24
    ).collect()
    assert group_occurrences(actual, texts) == plain.maximal_repeats(
        [text.encode() for text in texts], 24
    )


def test_non_first_occurrences_match_removed_byte_counts(spark, given_dir, texts):
    masks = {
        doc_id: np.zeros(len((text or "").encode()), bool)
        for doc_id, text in texts.items()
    }
    all_df, first_df = run_concurrently(
        spark,
        lambda: maximal_repeats(load(spark, given_dir, "documents")),
        lambda: jobs.maximal_repeat_groups(spark, given_dir),
    )
    later_df = (
        all_df.join(first_df, ["repeat_id", "doc_id", "start"], "left_anti")
        .groupBy("doc_id", "start")
        .max("length")
    )
    for doc_id, start, length in later_df.collect():
        masks[doc_id][start : start + length] = True
    removed_counts = {
        doc_id: size - len(kept) for doc_id, size, _, kept in expected_rows(texts, 100)
    }
    assert {doc_id: mask.sum() for doc_id, mask in masks.items()} == removed_counts


@pytest.mark.parametrize(("length", "part_bytes"), [(100, 40_000), (9, 1 << 20)])
def test_remove_repeats_handles_skewed_periodic_and_edge_case_texts(
    spark, monkeypatch, length, part_bytes
):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    max_partition_sizes = []
    map_groups = repeats.map_groups

    def map_groups_spy(df, *args):
        sizes_df = (
            df.selectExpr("part", "length(text) as size").groupBy("part").sum("size")
        )
        max_partition_sizes.append(
            max((size for _, size in sizes_df.collect()), default=0)
        )
        return map_groups(df, *args)

    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    generator = ZipfTextGenerator()
    passage = generator.text(60)
    long_text = generator.text(9_000)
    digits = "".join(map(str, range(200)))
    rows = [
        *[passage] * 300,
        *(
            f"{generator.text(i % 30)} {generator.edit(passage, i % 3)} {generator.text(i % 7)}"
            for i in range(500)
        ),
        *[
            long_text,
            generator.edit(long_text, 20),
            "ab" * 300,
            "é" * 51,
            "中" * 200 + "x",
        ],
        *[digits[:100], digits[150:249]] * 2,
        *[digits[300:350], digits[350:400], digits[300:400]],
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.random.shuffle(rows)
    texts = dict(enumerate(rows, start=-400))
    docs_df = table(spark, texts.items(), clashing=["start", "home", "block", "cuts"])
    assert_rows(remove_repeats(docs_df, length), expected_rows(texts, length))
    assert max(max_partition_sizes) < 3 * part_bytes


def test_null_and_duplicate_ids(spark):
    text = "".join(map(str, range(80)))
    unchanged = (150, [], text.encode())
    removed = (150, [(0, 150)], b"")
    result = remove_repeats(
        table(spark, [(None, text), (3, text), (3, text), (4, text), (4, text)])
    )
    assert_rows(
        result,
        [
            (None, *unchanged),
            (3, *unchanged),
            (3, *unchanged),
            (4, *removed),
            (4, *removed),
        ],
    )


def test_tables_without_repeats(spark):
    assert_rows(remove_repeats(table(spark, [])), [])
    assert_rows(
        maximal_repeats(table(spark, [(1, ZipfTextGenerator().text(100)), (2, None)])),
        [],
    )
