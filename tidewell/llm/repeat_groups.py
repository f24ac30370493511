"""Find all maximal repeats in a corpus, and all their occurrences, using a distributed suffix array.

Every repeat lies within a *region*, a maximal span of text whose windows are all candidate duplicates. Regions are
deduplicated, and a suffix is indexed only if its first window also occurs with a different preceding byte. Spark sorts
the suffixes with range partitioning. The longest common prefix (LCP) interval tree is traversed in chunks with a stack.
Intervals left open at chunk boundaries, at most two per depth, are merged with neighbouring chunks in later passes, so
repeats are never split, regardless of length or frequency.

Full suffixes would take quadratic space, so they are never materialized. A *piece* spans from one indexed window to the
end of the next. Whether a window is indexed depends only on its bytes, so suffixes sort in the same order as their
piece sequences (Kempa and Kociumaka, 2019). Each piece gets its rank as a lexicographic *name*, and sequences of
``KEY_NAMES`` names are ranked recursively until a single key represents a whole suffix.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.arrays import collect_in_order, let
from tidewell.functions.arrow import to_lists
from tidewell.llm import packets
from tidewell.llm.batches import (
    lengths_to_offsets,
    to_byte_buffer,
    offsets_to_parent_indices,
    concat_ranges,
)
from tidewell.llm.corpus import select_id_and_text
from tidewell.llm.repeats import find_candidate_spans
from tidewell.llm.suffix_array import DIVERSE_LEFT_CONTEXT, shared_bytes, window_hashes
from tidewell.operators.joins import SaltedTable, append
from tidewell.operators.ordering import with_position
from tidewell.runtime import (
    SHUFFLE_CLEANUP_CONF,
    drop_materialized,
    materialize,
    materialize_with_metrics,
    create_child_session,
)

CHUNK_SUFFIXES = 20_000
FAN_IN = 64
KEY_NAMES, NAME_BYTES = 48, 5
# Each byte of a region produces a key, a value and a sorted copy of both.
BLOCK_COST = 8

INTERVAL_SCHEMA = "low long, high long, left long, before long, after long, length long"


class _SuffixInterval(NamedTuple):
    """Suffix ranks ``low`` to ``high``, with their preceding byte ``left`` and the LCPs ``before`` and ``after`` them.

    ``length`` is the repeat length for a completed maximal repeat, and 0 for an open interval.
    """

    low: int
    high: int
    left: int
    before: int
    after: int
    length: int = 0


def _find_repeat_regions(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``doc_id``, ``start``, ``text`` and ``content`` hash of every region."""
    spans = find_candidate_spans(docs, min_length).selectExpr(
        "doc_id", "start", "start + length(text) as end"
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", F.col("start") + min_length - 1 > prev_max_end
    )
    by_region = flagged_spans.withColumn(
        "region", F.count_if("opens").over(doc_window)
    ).groupBy("doc_id", "region")
    merged_spans = by_region.agg(
        F.expr("struct(min(start) as start, max(end) - min(start) as size) as place")
    )
    docs_with_spans = select_id_and_text(docs).join(
        merged_spans.groupBy("doc_id").agg(F.collect_list("place").alias("places")),
        "doc_id",
    )
    region_texts = let(
        F.col("text").cast("binary"),
        lambda text: F.transform(
            "places", lambda span: F.substring(text, span.start + 1, span.size)
        ),
    )
    regions = docs_with_spans.select(
        "doc_id",
        F.inline(F.arrays_zip(F.col("places.start"), region_texts)).alias(
            "start", "text"
        ),
    )
    return regions.filter(F.length("text") >= min_length).withColumn(
        "content", F.unhex(F.sha2("text", 256))
    )


def _aggregate_left_bytes(
    hashes: np.ndarray, left_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unique window hashes, their left byte (``DIVERSE_LEFT_CONTEXT`` if it varies) and the inverse indices."""
    unique_hashes, first_idx, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    left_contexts = left_bytes[first_idx]
    left_contexts[inverse[left_bytes != left_contexts[inverse]]] = DIVERSE_LEFT_CONTEXT
    return unique_hashes, left_contexts, inverse


def _split_into_pieces(unique_regions: DataFrame, min_length: int) -> DataFrame:
    """Extract a piece as ``key`` wherever a maximal repeat may start; hash collisions can only add extra pieces.

    Pieces from the same region have consecutive ``slot`` values.
    """

    def hash_windows(regions: pa.Table) -> tuple[np.ndarray, ...]:
        data, text_offsets = to_byte_buffer(regions["text"])
        left_bytes = np.r_[0, data.astype(np.int64)]
        window_counts = np.diff(text_offsets) - min_length + 1
        left_bytes[text_offsets] = DIVERSE_LEFT_CONTEXT
        starts = concat_ranges(text_offsets[:-1], window_counts)
        return *_aggregate_left_bytes(
            window_hashes(data, min_length)[starts], left_bytes[starts]
        ), lengths_to_offsets(window_counts)

    def is_left_diverse(hashes: np.ndarray, left_bytes: np.ndarray) -> np.ndarray:
        _, left_contexts, inverse = _aggregate_left_bytes(hashes, left_bytes)
        return (left_contexts == DIVERSE_LEFT_CONTEXT)[inverse]

    def select_piece_offsets(
        regions: pa.Table, lookup_replies: packets.ReplyLookup
    ) -> pa.Table:
        hashes, _, inverse, window_offsets = hash_windows(regions)
        selected_idx = np.flatnonzero(lookup_replies(hashes, bool)[inverse])
        region_idx = offsets_to_parent_indices(window_offsets)[selected_idx]
        piece_offsets = to_lists(
            selected_idx - window_offsets[region_idx],
            np.bincount(region_idx, minlength=len(regions)),
        )
        return regions.select(["content", "text", "has_copies"]).append_column(
            "offsets", piece_offsets
        )

    blocks = packets.HashBlocks(
        unique_regions, packets.count_blocks(unique_regions, BLOCK_COST)
    )
    schema = "content binary, text binary, has_copies boolean, offsets array<long>"
    regions_with_offsets = blocks.consult(
        lambda regions: hash_windows(regions)[:2],
        is_left_diverse,
        select_piece_offsets,
        schema,
    )
    end_expr = f"coalesce(get(offsets, place + 1) + {min_length}, length(text))"
    return regions_with_offsets.selectExpr(
        "*", "posexplode(offsets) as (place, offset)"
    ).selectExpr(
        "monotonically_increasing_id() as slot",
        f"substring(text, offset + 1, {end_expr} - offset) as key",
        "content",
        "offset",
        "place",
        "has_copies",
        f"if(offset = 0, {DIVERSE_LEFT_CONTEXT}, bigint(conv(hex(substring(text, offset, 1)), 16, 10))) as left",
    )


def _extend_keys(keys: SaltedTable, span: int) -> DataFrame:
    """Extend keys covering ``span`` pieces to cover ``span * KEY_NAMES`` pieces, preserving sort order."""
    key_ranks = with_position(
        keys.rows.select("key").distinct(), ["key"], position="name"
    )
    ranked_keys = keys.join(key_ranks.hint("merge"), ["key"])
    rank_hex = F.lpad(F.hex("name"), 2 * NAME_BYTES, "0")
    by_region_phase = ranked_keys.groupBy(
        F.expr("slot - place as origin"), F.expr(f"place % {span} as phase")
    )
    packed_ranks = by_region_phase.agg(
        F.unhex(F.array_join(collect_in_order(rank_hex, "place"), "")).alias("names")
    )
    return packed_ranks.selectExpr(
        "*", f"explode(sequence(0, length(names) div {NAME_BYTES} - 1)) as link"
    ).selectExpr(
        f"origin + phase + link * {span} as slot",
        f"phase + link * {span} as place",
        f"substring(names, link * {NAME_BYTES} + 1, {KEY_NAMES * NAME_BYTES}) as key",
    )


def _common_prefix_lengths(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array(
        list(map(shared_bytes, one.to_pylist(), other.to_pylist())), pa.int64()
    )


def _build_lcp_array(suffixes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute each suffix's LCP with its predecessor, in bytes, descending ``levels`` to the first differing piece."""
    predecessors = suffixes.selectExpr("rank + 1 as rank", "opening", "slot as other")
    pairs = suffixes.select("rank", "opening", "slot").join(
        predecessors.hint("merge"), ["rank", "opening"]
    )
    key_lcp = F.arrow_udf(_common_prefix_lengths, "bigint")("key", "other_key")

    def compare_keys(keys: DataFrame) -> DataFrame:
        other_keys = keys.selectExpr("slot as other", "key as other_key")
        return (
            pairs.join(other_keys.hint("merge"), "other")
            .join(keys.hint("merge"), "slot")
            .withColumn("common", key_lcp)
        )

    for level in range(len(levels) - 1, 0, -1):
        skip_expr = f"least(common, length(key) - 1, length(other_key) - 1) div {NAME_BYTES} * {KEY_NAMES ** (level - 1)}"
        pairs = compare_keys(levels[level]).selectExpr(
            "rank", f"slot + {skip_expr} as slot", f"other + {skip_expr} as other"
        )
    prefix_ends = compare_keys(levels[0]).selectExpr("rank", "offset + common as end")
    suffixes_with_ends = suffixes.join(prefix_ends.hint("merge"), "rank", "left")
    return suffixes_with_ends.selectExpr(
        "rank", "left", "coalesce(end - offset, 0) as shared"
    )


def _build_suffix_array(
    unique_regions: DataFrame, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the indexed suffixes with their ``rank``, and the LCP array."""
    metric_exprs = {
        "n": F.count("*"),
        "longest": F.coalesce(F.max("place") + 1, F.lit(0)),
    }
    pieces, (n_pieces, max_region_pieces) = materialize_with_metrics(
        _split_into_pieces(unique_regions, min_length), **metric_exprs
    )
    levels = [pieces]
    while (span := KEY_NAMES ** (len(levels) - 1)) < max_region_pieces:
        levels.append(
            materialize(_extend_keys(SaltedTable(levels[-1], n_pieces), span))
        )
    suffix_starts = pieces.withColumn(
        "opening", F.hash(F.substring("key", 1, min_length))
    ).drop("key")
    keyed_suffixes = suffix_starts.join(
        levels[-1].select("slot", "key").hint("merge"), "slot"
    )
    # A single extra copy of each suffix represents all duplicates of its region.
    unsorted_suffixes = keyed_suffixes.withColumn(
        "copy", F.expr("explode(sequence(0, int(has_copies)))")
    )
    suffixes = with_position(
        unsorted_suffixes, ["key", "content", "offset", "copy"], position="rank"
    )
    lcp_array = materialize(_build_lcp_array(suffixes, levels))
    drop_materialized(*levels)
    return suffixes, lcp_array


def _to_record_batches(
    intervals: Iterator[_SuffixInterval],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(np.array(batch).T), _SuffixInterval._fields)
        for batch in batched(intervals, 10_000)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _build_leaf_intervals(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_SuffixInterval]:
    """Yield a leaf interval for each suffix owned by this task, treating LCPs below ``min_length`` as 0."""
    pending, prev_rank = None, -1
    for rank, left_byte, lcp, is_owned in _rows(batches):
        lcp *= lcp >= min_length and rank == prev_rank + 1
        if pending:
            yield pending._replace(after=lcp)
        pending = is_owned and _SuffixInterval(rank, rank, left_byte, lcp, 0)
        prev_rank = rank
    if pending:
        yield pending


def _merge_intervals(intervals: Iterator[_SuffixInterval]) -> Iterator[_SuffixInterval]:
    """Merge adjacent intervals whose LCP is at least both outer LCPs; yield maximal repeats and open intervals."""
    stack = []
    for current in intervals:
        if stack and stack[-1].high + 1 != current.low:
            yield from stack
            stack = []
        while stack and (depth := current.before) >= max(
            stack[-1].before, current.after
        ):
            prev = stack.pop()
            current = _SuffixInterval(
                prev.low,
                current.high,
                current.left if current.left == prev.left else DIVERSE_LEFT_CONTEXT,
                prev.before,
                current.after,
            )
            if (
                depth > max(current.before, current.after)
                and current.left == DIVERSE_LEFT_CONTEXT
            ):
                yield current._replace(length=depth)
        stack.append(current)
    yield from stack


def _find_repeat_intervals(lcp_array: DataFrame, min_length: int) -> DataFrame:
    """Return the rank interval (``low`` to ``high``) and ``length`` of every maximal repeat."""

    def scan_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _merge_intervals(_build_leaf_intervals(min_length, batches))
        )

    def scan_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _merge_intervals(map(_SuffixInterval._make, _rows(batches)))
        )

    chunk_size = CHUNK_SUFFIXES
    n_suffixes = lcp_array.count()
    chunks = lcp_array.withColumn(
        "chunk",
        F.expr(
            f"explode(sequence((rank - 1) div {chunk_size}, (rank + 1) div {chunk_size}))"
        ),
    )
    sorted_chunks = chunks.repartition("chunk").sortWithinPartitions("chunk", "rank")
    with_ownership = sorted_chunks.selectExpr(
        "rank", "left", "shared", f"rank div {chunk_size} = chunk as is_own"
    )
    levels = [materialize(with_ownership.mapInArrow(scan_suffixes, INTERVAL_SCHEMA))]
    while chunk_size <= n_suffixes:
        chunk_size *= FAN_IN
        open_intervals = (
            levels[-1]
            .filter("length = 0")
            .repartition(F.expr(f"low div {chunk_size}"))
            .sortWithinPartitions("low")
        )
        levels.append(
            materialize(open_intervals.mapInArrow(scan_intervals, INTERVAL_SCHEMA))
        )
    return append(levels).filter("length > 0")


def maximal_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Return every occurrence (``doc_id``, ``start``) of every maximal repeat (``repeat_id``, ``length``), in bytes.

    A repeat is maximal if it cannot be extended left or right without losing an occurrence. All nested repeats are
    returned, so output size is quadratic for periodic text and large groups of near-duplicates. Null, empty and short
    texts and rows with a null ID produce no repeats. Duplicate rows count once, long texts are not truncated, and
    empty input returns no rows.
    """
    regions = SaltedTable.of(
        _find_repeat_regions(docs, min_length).dropDuplicates(
            ["doc_id", "start", "content"]
        )
    )
    unique_regions = regions.rows.groupBy("content", "text").agg(
        (F.count("*") > 1).alias("has_copies")
    )
    unique_regions = materialize(
        unique_regions, create_child_session(docs.sparkSession, SHUFFLE_CLEANUP_CONF)
    )
    suffixes, lcp_array = _build_suffix_array(unique_regions, min_length)
    intervals = materialize(
        _find_repeat_intervals(lcp_array, min_length), docs.sparkSession
    )
    drop_materialized(unique_regions, lcp_array)

    interval_chunks = intervals.selectExpr(
        "*", f"explode(sequence(low, high, {CHUNK_SUFFIXES})) first"
    )
    rank_expr = (
        f"explode(sequence(first, least(first + {CHUNK_SUFFIXES - 1}, high))) as rank"
    )
    exploded_ranks = interval_chunks.repartition("first", "length").selectExpr(
        "low", "length", rank_expr
    )
    # Spark estimates the exploded size from the interval count and would broadcast it without the join hint.
    region_matches = exploded_ranks.join(
        suffixes.filter("copy = 0")
        .select("rank", "content", "offset")
        .hint("shuffle_hash"),
        "rank",
    )
    occurrences = SaltedTable(regions.rows.drop("text"), regions.count).join(
        region_matches.hint("merge"), ["content"]
    )
    return occurrences.selectExpr(
        "low || '-' || length as repeat_id",
        "length",
        "doc_id",
        "start + offset as start",
    )
