"""Exact substring deduplication across a corpus, using suffix arrays of bounded size.

Every window of ``min_length`` bytes has an anchor (its minimizer): the smallest hash of the shorter substrings inside
it, so equal windows have equal anchors. Windows whose anchor occurs only once are filtered out. Every other anchor is
assigned a partition key (``home``), the id of one of the text sections that contain it, and all its windows are
shuffled to that partition. Adjacent windows of a duplicated passage share a partition and are merged into one span.
Each partition's suffix array therefore covers every occurrence of its windows and compares the actual bytes; hashes
are only used for partitioning.

A skewed partition is salted into sub-partitions. The first occurrences from each sub-partition then go through the
same steps again, with the whole window as the anchor, until no partition needs splitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrays import let
from tidewell.functions.arrow import list_lengths, to_lists
from tidewell.llm import packets
from tidewell.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    map_groups,
    concat_ranges,
    slice_text_batches,
)
from tidewell.llm.corpus import select_id_and_text
from tidewell.llm.suffix_array import HASH_BATCH_SIZE, SuffixArray, window_hashes
from tidewell.operators.joins import SaltedTable, append, broadcast_if_small
from tidewell.runtime import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    parallelism,
)

# Target sub-partition size. A suffix array covers up to twice this much text.
PART_BYTES = 2 << 20
SKEW_SLACK = 16 << 10

# Spreads the later sections of a document over the id range; partition key collisions are harmless.
SECTION_STRIDE = 0x2545F4914F6CDD1D
NO_PARTITION = -1

SPAN_SCHEMA = "doc_id long, start long, text binary"
MATCH_SCHEMA = "doc_id long, start long, length long, text binary"


class _AnchorRuns(NamedTuple):
    """Maximal runs of windows that share an anchor; ``recurs`` flags an anchor repeated in its run (periodic text)."""

    section: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    # Arrow never releases the memory views that an array is built from, so the slices must be bytes.
    text = data.tobytes()
    return pa.array(
        [
            text[start : start + n]
            for start, n in zip(starts.tolist(), lengths.tolist())
        ],
        pa.binary(),
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions the windows of repeated anchors in three steps: emit anchors, assign partitions, extract spans."""

    min_length: int
    anchor_length: int

    def pieces(self, sections: pa.Table) -> _AnchorRuns:
        runs, row_offset = [], 0
        for batch in slice_text_batches(sections.to_batches(), HASH_BATCH_SIZE):
            data, offsets = to_byte_buffer(batch["text"])
            hashes = window_hashes(data, self.anchor_length)
            anchors = _sliding_minimum(hashes, self.min_length - self.anchor_length + 1)
            window_ends = offsets[1:] - self.min_length + 1
            is_boundary = np.r_[True, anchors[1:] != anchors[:-1]]
            is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
            boundaries = np.flatnonzero(is_boundary)
            section = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            is_valid = boundaries[:-1] < window_ends[section]
            section = section[is_valid]
            starts = boundaries[:-1][is_valid]
            n_windows = np.diff(boundaries)[is_valid]
            # If a window starts with its anchor and the next window has the same anchor, the anchor occurs again.
            anchor_repeats = (hashes[: len(anchors)] == anchors) & ~np.roll(
                is_boundary, -1
            )
            recurs = np.logical_or.reduceat(anchor_repeats, boundaries)[:-1][is_valid]
            runs.append(
                (
                    section + row_offset,
                    starts - offsets[section],
                    n_windows,
                    anchors[starts],
                    recurs,
                )
            )
            row_offset += len(batch)
        return _AnchorRuns(*map(np.concatenate, zip(*runs)))

    def offer(self, sections: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Emit each anchor of a block with its smallest section id; the lowest bit flags a repeat within the block."""
        runs = self.pieces(sections)
        section_ids = (
            sections["doc_id"].to_numpy()
            + sections["start"].to_numpy() * SECTION_STRIDE
            & (1 << 62) - 1
        )
        anchors, inverse, counts = np.unique(
            runs.anchor, return_inverse=True, return_counts=True
        )
        counts[inverse[runs.recurs]] += 1
        min_section_ids = np.full(len(anchors), 1 << 62)
        np.minimum.at(min_section_ids, inverse, section_ids[runs.section])
        return anchors, min_section_ids << 1 | (counts > 1)

    def elect(self, anchors: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the partition key of each emitted anchor, or ``NO_PARTITION`` if the anchor occurs only once."""
        _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        partitions = np.full(len(counts), 1 << 62)
        np.minimum.at(partitions, inverse, values >> 1)
        return np.where(
            counts[inverse] + (values & 1) > 1, partitions[inverse], NO_PARTITION
        )

    def dispatch(self, sections: pa.Table, replies: packets.ReplyLookup) -> pa.Table:
        """Merge adjacent runs with the same partition key into spans, and extract their text."""
        runs = self.pieces(sections)
        anchors, inverse = np.unique(runs.anchor, return_inverse=True)
        partitions = replies(anchors)[inverse]
        run_idx = np.flatnonzero(
            (runs.first == 0) | (partitions != np.roll(partitions, 1))
        )
        lengths = np.add.reduceat(runs.n_windows, run_idx) + self.min_length - 1
        run_idx, lengths = (
            run_idx[partitions[run_idx] != NO_PARTITION],
            lengths[partitions[run_idx] != NO_PARTITION],
        )
        (data, offsets), section, starts = (
            to_byte_buffer(sections["text"]),
            runs.section[run_idx],
            runs.first[run_idx],
        )
        return pa.table(
            {
                "home": partitions[run_idx],
                "doc_id": sections["doc_id"].take(section),
                "start": sections["start"].to_numpy()[section] + starts,
                "text": _extract_byte_ranges(data, offsets[section] + starts, lengths),
            }
        )


def _partition_spans(
    sections: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the candidate duplicate spans of ``sections``, each with its partition key in ``home``."""
    # Fewer windows per anchor means more records per byte of text, so blocks must be smaller.
    n_blocks = packets.count_blocks(
        sections, max(1, 32 // (min_length - anchor_length + 2))
    )
    partitioner = _WindowPartitioner(min_length, anchor_length)
    blocks = packets.HashBlocks(sections, n_blocks)
    return blocks.consult(
        partitioner.offer,
        partitioner.elect,
        partitioner.dispatch,
        f"home long, {SPAN_SCHEMA}",
    )


class _PartitionSearch:
    """Suffix array search over complete sub-partitions, sorted so that buffer order matches corpus order."""

    def __init__(self, spans: pa.Table, min_length: int):
        distinct = spans.group_by(
            ["doc_id", "start", "text", "is_split"], use_threads=False
        ).aggregate([])
        self.stretches = distinct.sort_by(
            [("doc_id", "ascending"), ("start", "ascending"), ("text", "ascending")]
        )
        self.min_length = min_length
        self.data, self.bounds = to_byte_buffer(self.stretches["text"])
        self.suffixes = SuffixArray.of(self.data, self.bounds, min_length)

        duplicate_ends = np.zeros(len(self.data), np.int32)
        for length, _, _, starts in self.suffixes.maximal_repeats():
            starts.remove(min(starts))
            for start in starts:
                duplicate_ends[start] = start + length - min_length + 1
        self.is_seen = np.maximum.accumulate(duplicate_ends) > np.arange(
            len(duplicate_ends), dtype=np.int32
        )

    def _rows(
        self, starts: np.ndarray, lengths: np.ndarray, text: pa.Array | None = None
    ) -> pa.RecordBatch:
        span_idx = np.searchsorted(self.bounds, starts, "right") - 1
        return pa.record_batch(
            {
                "doc_id": self.stretches["doc_id"].to_numpy()[span_idx],
                "start": self.stretches["start"].to_numpy()[span_idx]
                + starts
                - self.bounds[span_idx],
                "length": lengths,
                "text": pa.nulls(len(starts), pa.binary()) if text is None else text,
            }
        )

    def _spans(self, window_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        boundaries = np.flatnonzero(np.diff(window_mask, prepend=False))
        return boundaries[::2], boundaries[1::2] - boundaries[::2] + self.min_length - 1

    def later_copies(self) -> pa.RecordBatch:
        """Return the spans covered by every occurrence of a repeat except the first."""
        return self._rows(*self._spans(self.is_seen))

    def undecided(self) -> pa.RecordBatch:
        """Return, with their text, the local first occurrences that may occur earlier in another sub-partition."""
        is_split = self.stretches["is_split"].to_numpy()
        in_split = np.zeros(len(self.data), bool)
        in_split[
            concat_ranges(
                self.bounds[:-1][is_split],
                np.diff(self.bounds)[is_split] - self.min_length + 1,
            )
        ] = True
        starts, lengths = self._spans(in_split & ~self.is_seen)
        return self._rows(
            starts, lengths, text=_extract_byte_ranges(self.data, starts, lengths)
        )


def _split_into_sections(docs: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping sections, small enough that a salted partition shrinks with every pass."""
    step = max(1, PART_BYTES // (2 * min_length))
    texts = select_id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
    eligible_texts = texts.filter(
        F.isnotnull("doc_id") & (F.length("text") >= min_length)
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.length("text") - min_length, F.lit(step)
    )

    def split_text(text: Column) -> Column:
        def build_section(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.substring(text, start + 1, step + min_length - 1).alias("text"),
            )

        return F.transform(starts, build_section)

    return eligible_texts.select("doc_id", F.inline(let("text", split_text)))


def _anchor_length(min_length: int) -> int:
    if min_length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    return max(8, min_length // 3 // 8 * 8)


def find_candidate_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``text``) that cover every repeated window, with few false positives."""
    return _partition_spans(
        _split_into_sections(docs, min_length), min_length, _anchor_length(min_length)
    ).drop("home")


def _find_duplicate_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Search all partitions and return the spans whose windows have an earlier occurrence."""

    def search_partitions(spans: pa.Table) -> list[pa.RecordBatch]:
        search = _PartitionSearch(spans, min_length)
        return [search.later_copies(), search.undecided()]

    anchor_length = _anchor_length(min_length)
    sections = _split_into_sections(docs, min_length)
    results = []
    while True:
        total_bytes = F.coalesce(F.sum(F.length("text")), F.lit(0))
        spans = _partition_spans(sections, min_length, anchor_length)
        spans, (n_spans, n_bytes) = materialize_with_metrics(
            spans, n=F.count("*"), size=total_bytes
        )
        salted_spans = SaltedTable(spans, n_spans)
        # The first pass also splits partitions that would fit in a task but exceed the average load per task.
        part_bytes = (
            PART_BYTES
            if results
            else min(PART_BYTES, n_bytes // parallelism(docs.sparkSession) + SKEW_SLACK)
        )
        split_counts = salted_spans.rows.groupBy("home").agg(
            F.floor(total_bytes / part_bytes).alias("n_parts")
        )
        skewed_keys, n_skewed = materialize_with_count(
            split_counts.filter("n_parts > 1")
        )
        subpartitions = salted_spans.join(
            broadcast_if_small(skewed_keys, n_skewed), ["home"], "left"
        ).selectExpr(
            "xxhash64(home, pmod(xxhash64(doc_id, start), n_parts)) as part",
            "isnotnull(n_parts) as is_split",
            "doc_id",
            "start",
            "text",
        )
        matches = materialize(
            map_groups(subpartitions, "part", search_partitions, MATCH_SCHEMA)
        )
        drop_materialized(salted_spans.rows, skewed_keys)
        results.append(matches.filter("text is null").drop("text"))
        if not n_skewed:
            return append(results)
        sections = matches.filter("text is not null").select("doc_id", "start", "text")
        anchor_length = min_length


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        data, offsets = to_byte_buffer(docs["text"])
        sizes, cuts = np.diff(offsets), docs["cuts"].flatten()
        doc = np.repeat(np.arange(len(docs)), list_lengths(docs["cuts"]))
        starts, ends = (
            np.minimum(cuts.field(name).to_numpy(), sizes[doc]) + offsets[doc]
            for name in ("start", "end")
        )
        ends = np.maximum.accumulate(ends)
        is_new_span = (starts > np.r_[-1, ends[:-1]]) | (np.diff(doc, prepend=-1) > 0)
        doc, starts, ends = (
            doc[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )

        segment_lengths = np.diff(np.r_[0, np.c_[starts, ends].ravel(), len(data)])
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        n_removed = np.bincount(doc, ends - starts, len(docs)).astype(np.int64)
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[doc], ends - offsets[doc]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": sizes,
                "removed": to_lists(
                    removed_spans, np.bincount(doc, minlength=len(docs))
                ),
                "kept": to_binary_array(
                    retained_bytes, lengths_to_offsets(sizes - n_removed)
                ),
            }
        )


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Substrings are matched
    against the original input, may overlap and never cross documents. Each row has ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans (``start``, ``end``) and the ``kept`` bytes, which may end or resume inside a UTF-8 character.

    Null text is treated as empty. A row with a null id keeps its text and never counts as an earlier occurrence. Rows
    that share an id are treated as one document: duplicate rows do not count as copies of each other, and the same
    spans are removed from all of them. Very long texts are searched in full, in overlapping sections. Empty input
    returns no rows.
    """
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    duplicate_spans = _find_duplicate_spans(docs, min_length)
    cuts = duplicate_spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("cuts")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    # The spans to remove grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    return (
        select_id_and_text(docs)
        .join(cuts.hint("shuffle_hash"), "doc_id", "left")
        .mapInArrow(_remove_spans, schema)
    )
