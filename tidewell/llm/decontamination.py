"""Detect benchmark passages in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at the 1s of a mask and ignores those at its 0s, so it tolerates substitutions at the 0s.
Document seeds are hash-joined with benchmark seeds, and each hit is verified by comparing the surrounding words.
The benchmark is broadcast in shards of bounded size, with one corpus scan per shard, so the corpus is never shuffled.
"""

import warnings
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.batches import (
    lengths_to_offsets,
    broadcast_lazy,
    lookup_indices,
    split_by_weight,
    concat_ranges,
    find_run_offsets,
    slice_text_batches,
)
from tidewell.llm.corpus import select_id_and_text, exclude_documents
from tidewell.llm.words import GOLDEN, LOW_BYTE_MASKS, Words, sliding_uint64_view
from tidewell.operators.joins import append
from tidewell.runtime import materialize

SHARD_BYTES = 8 << 20
HITS_PER_STEP = 50_000

# For any 4 substitutions in 16 words, at least one of these masks can be aligned to cover only unchanged words.
SEED_MASKS = ("110111", "1101000011", "100010000111")
# The same guarantee for 2 substitutions in 8 words and 3 in 12; used only for short items.
SHORT_SEED_MASKS = ("1111", "10111", "1100101")


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: an overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    Shorter items allow the same fraction of substitutions, rounded down. Items with fewer than ``min_words`` use
    substring search, which also matches inside text without spaces, provided they have at least ``min_characters``.
    Anything shorter is not evidence of contamination; it is skipped with a warning and listed by
    ``find_unsearchable_items``. The default masks guarantee no false negatives; other settings need their own masks
    to preserve that guarantee.
    """

    window: int = 16
    substitutions: int = 4
    min_words: int = 8
    masks: tuple[str, ...] = SEED_MASKS
    min_characters: int = 30
    short_masks: tuple[str, ...] = SHORT_SEED_MASKS


def _join_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words, each followed by one space, and the words' start offsets."""
    return words.data[
        concat_ranges(words.starts, words.lengths + 1)
    ], lengths_to_offsets(words.lengths + 1)


def _find_short_items(words: Words, config: OverlapConfig) -> dict[int, str]:
    """Return the normalised text of items with too few words for seeding, keyed by item index."""
    data, starts = _join_words(words)
    bounds = starts[words.bounds]
    short_items = np.flatnonzero(words.counts < config.min_words).tolist()
    return {
        item: data[bounds[item] : bounds[item + 1]].tobytes().decode()[:-1]
        for item in short_items
    }


def _find_unsearchable(texts: pa.Array, config: OverlapConfig) -> np.ndarray:
    short_items = _find_short_items(Words.normalised(texts), config)
    return np.array(
        [
            item
            for item, text in short_items.items()
            if len(text) < config.min_characters
        ],
        np.int64,
    )


class _WordHashBuffer:
    """Word hashes of several texts in one array, padded with ``window`` copies of a ``filler`` that matches no word."""

    def __init__(self, texts: pa.Array, window: int, filler: int):
        self.words = words = Words.normalised(texts)
        self.counts = words.counts
        self.starts = words.bounds[:-1] + window * np.arange(1, len(words.bounds))
        self.places = concat_ranges(self.starts, self.counts)
        self.hashes = np.full(
            len(self.places) + window * (len(self.starts) + 1), filler, np.uint64
        )
        self.hashes[self.places] = words.hashes()

    def seeds(self, mask: str) -> np.ndarray:
        seeds = np.full(len(self.hashes) - len(mask) + 1, int(mask, 2), np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds *= GOLDEN
            seeds += self.hashes[offset : offset + len(seeds)]
        return seeds

    def text_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1


class _PhraseIndex:
    """Byte-prefix index of items with too few words for seeding but enough characters for substring search."""

    def __init__(self, items: Words, config: OverlapConfig):
        self.head_bytes = max(config.min_characters, 1)
        self.by_head = defaultdict(list)
        for item, text in _find_short_items(items, config).items():
            if len(text) >= self.head_bytes:
                self.by_head[text.encode()[: self.head_bytes]].append(
                    (item, text.encode(), text.count(" ") + 1)
                )
        self.anchors = np.array(
            [int.from_bytes(prefix[:8], "little") for prefix in self.by_head], np.uint64
        )

    def matched(self, buffer: _WordHashBuffer) -> np.ndarray:
        """Return the words covered by exact phrase matches, encoded as ``item * len(buffer.hashes) + position``."""
        matches = [np.empty(0, np.int64)]
        if self.by_head:
            data, starts = _join_words(buffer.words)
            text = data.tobytes()
            anchors = (
                sliding_uint64_view(data) & LOW_BYTE_MASKS[min(self.head_bytes, 8)]
            )
            for offset in np.flatnonzero(
                lookup_indices(self.anchors, anchors) >= 0
            ).tolist():
                for item, phrase, n_words in self.by_head.get(
                    text[offset : offset + self.head_bytes], ()
                ):
                    if text.startswith(phrase, offset):
                        positions = buffer.places[
                            np.searchsorted(starts, offset, "right") - 1 :
                        ][:n_words]
                        if buffer.text_at(positions[0]) == buffer.text_at(
                            positions[-1]
                        ):
                            matches.append(item * len(buffer.hashes) + positions)
        return np.unique(np.concatenate(matches))


class _SeedIndex:
    """Sorted seed index for one benchmark shard, with a prefilter that rejects most non-matching seeds."""

    def __init__(self, items: pa.Table, config: OverlapConfig):
        self.overlap = config
        self.item_ids = items["item_id"].combine_chunks()
        self.tape = _WordHashBuffer(
            items["text"].combine_chunks(), config.window, filler=1
        )
        self.phrases = _PhraseIndex(self.tape.words, config)
        window_sizes = np.minimum(self.tape.counts, config.window)
        self.needed = (
            window_sizes - window_sizes * config.substitutions // config.window
        )
        is_long = self.needed >= config.window - config.substitutions
        groups = [
            (config.masks, is_long),
            (config.short_masks, ~is_long & (window_sizes >= config.min_words)),
        ]
        mask_positions = [
            (mask, self.tape.places[np.repeat(in_group, self.tape.counts)])
            for masks, in_group in groups
            for mask in masks
        ]
        self.masks = {mask for mask, pos in mask_positions if len(pos)}
        seeds = np.concatenate(
            [self.tape.seeds(mask)[pos] for mask, pos in mask_positions]
        )
        order = np.argsort(seeds)
        positions = np.concatenate([pos for _, pos in mask_positions], dtype=np.int32)
        self.seeds = seeds[order]
        self.places = positions[order]
        self.shift = 64 - min(len(seeds).bit_length() + 5, 25)
        self.is_possible = np.zeros(1 << 64 - self.shift, bool)
        self.is_possible[seeds >> self.shift] = True

    def _hits(self, buffer: _WordHashBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document and item positions of matching seeds, in batches of bounded size."""
        for mask in self.masks:
            seeds = buffer.seeds(mask)
            positions = np.flatnonzero(
                self.is_possible[(seeds >> self.shift).view(np.int64)]
            )
            first = np.searchsorted(self.seeds, seeds[positions])
            n_hits = np.searchsorted(self.seeds, seeds[positions], "right") - first
            for lo, hi in split_by_weight(n_hits, HITS_PER_STEP):
                yield np.repeat(positions[lo:hi], n_hits[lo:hi]), self.places[
                    concat_ranges(first[lo:hi], n_hits[lo:hi])
                ]

    def _verified(
        self,
        buffer: _WordHashBuffer,
        doc_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Verify seed hits and return the matching words in the surrounding windows that meet the threshold.

        Each word is encoded as ``item * len(buffer.hashes) + position``.
        """
        window = self.overlap.window
        item = self.tape.text_at(item_positions)
        doc_words, item_words = (
            sliding_window_view(side.hashes, 2 * window - 1)
            for side in (buffer, self.tape)
        )
        is_equal = (
            doc_words[doc_positions - window + 1]
            == item_words[item_positions - window + 1]
        )
        prefix_sums = np.pad(is_equal, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int16)
        meets_threshold = (
            prefix_sums[:, window:] - prefix_sums[:, :window] >= self.needed[item, None]
        )
        covered_left = np.logical_or.accumulate(meets_threshold, axis=1)
        covered_right = np.logical_or.accumulate(meets_threshold[:, :0:-1], axis=1)[
            :, ::-1
        ]
        hit, offset = np.nonzero(is_equal & np.hstack([covered_left, covered_right]))
        return item[hit] * len(buffer.hashes) + doc_positions[hit] + offset - window + 1

    def overlaps(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        buffer = _WordHashBuffer(docs["text"], self.overlap.window, filler=0)
        matches = self.phrases.matched(buffer)
        for doc_positions, item_positions in self._hits(buffer):
            matches = np.union1d(
                matches, self._verified(buffer, doc_positions, item_positions)
            )
        item, position = np.divmod(matches, len(buffer.hashes))
        doc = buffer.text_at(position)
        bounds = find_run_offsets(item, doc)
        first, last = bounds[:-1], bounds[1:] - 1
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc[first]),
                "item_id": self.item_ids.take(item[first]),
                "item_words": self.tape.counts[item[first]],
                "matched_words": np.diff(bounds),
                "first_word": position[first] - buffer.starts[doc[first]],
                "last_word": position[last] - buffer.starts[doc[last]],
            }
        )


def _find_shard_overlaps(
    texts: DataFrame, items: pa.Table, config: OverlapConfig
) -> DataFrame:
    get_index = broadcast_lazy(texts.sparkSession, lambda: _SeedIndex(items, config))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(len, map(get_index().overlaps, slice_text_batches(batches)))

    schema = "doc_id long, item_id long, item_words long, matched_words long, first_word long, last_word long"
    return materialize(texts.mapInArrow(search_batches, schema))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that each document overlaps.

    Each row has ``doc_id``, ``item_id``, the counts ``item_words`` and ``matched_words``, and the zero-based document
    positions of the first and last match, ``first_word`` and ``last_word``. Case and ASCII punctuation are ignored.
    Null and empty texts never match, very long texts are searched in full, and either table may be empty. Ids are only
    passed through, and repeated items are deduplicated.
    """
    items = (
        benchmark.filter("text is not null")
        .select(F.col("item_id").cast("bigint"), "text")
        .distinct()
    )
    n_shards = (
        items.agg(F.sum(F.octet_length("text") + 8 * config.window)).first()[0] or 0
    ) // SHARD_BYTES + 1
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    overlaps, n_skipped = [], 0
    for shard_id in range(n_shards):
        shard_items = items.filter(shard == shard_id).toArrow()
        n_skipped += len(
            _find_unsearchable(shard_items["text"].combine_chunks(), config)
        )
        overlaps.append(
            _find_shard_overlaps(select_id_and_text(docs), shard_items, config)
        )
    if n_skipped:
        warnings.warn(
            f"Benchmark items too short to be searched: {n_skipped}.",
            RuntimeWarning,
            stacklevel=2,
        )
    return append(overlaps)


def find_unsearchable_items(
    benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items that are too short to search for, treating null text as empty."""

    def select_unsearchable(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(_find_unsearchable(batch["text"], config))
            for batch in slice_text_batches(batches)
        )

    items = benchmark.selectExpr(
        "bigint(item_id) as item_id", "coalesce(text, '') as text"
    )
    return items.mapInArrow(select_unsearchable, items.schema)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, ``n_items`` and its largest overlap.

    The largest overlap is the ``item_id`` with the most ``matched_words``, with ties broken by the smallest id. Rows
    that share a ``doc_id``, including null, are evaluated together.
    """
    overlaps_by_doc = benchmark_overlaps(docs, benchmark, config).groupBy(
        F.col("doc_id").alias("found_id")
    )
    overlap_stats = overlaps_by_doc.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("matched_words"), "item_id")).alias(
            "item_id"
        ),
        F.max("matched_words").alias("matched_words"),
    )
    joined = select_id_and_text(docs).join(
        overlap_stats, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    )
    return joined.fillna(0, ["n_items", "matched_words"]).selectExpr(
        "doc_id", "n_items > 0 as contaminated", "n_items", "item_id", "matched_words"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_documents(docs, benchmark_overlaps(docs, benchmark, config))
