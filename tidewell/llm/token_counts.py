"""Exact token counts for every prefix of a text, using a SentencePiece BPE model.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). Each prefix therefore has exactly one valid last piece, the one compatible
with the last piece of the preceding text, and its count is that shorter prefix's count plus one. All counts are
precomputed in one pass, so truncation and budget checks become Spark SQL array lookups that need no tokenizer.
Slicing the full text's encoding would be incorrect: a prefix can be encoded differently, and may even need more
tokens than a longer one.
"""

import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import to_lists
from tidewell.llm.batches import lengths_to_offsets, broadcast_lazy, slice_text_batches
from tidewell.llm.corpus import select_id_and_text
from tidewell.llm.words import GOLDEN

SPACE_MARK = "▁"
# A private-use character absent from the vocabulary. Prevents a fragment from merging with the leading space marker.
BARRIER = "\U0010fffd"
CODE_POINT_BITS = 21

# Each worker caches transitions in a hash table of 2 ** MEMO_BITS slots and keeps up to MAX_FRONTIERS frontiers.
MEMO_BITS = 22
MAX_FRONTIERS = 400_000
EMPTY_SLOT = -1
# One vectorised step costs as much as this many scalar steps, so the last few segments are processed individually.
FEW_SEGMENTS = 16
STEP_CACHE_SIZE = 1 << 16


class _PartialPiece(NamedTuple):
    """A suffix of the current prefix that may extend to a piece, with the preceding piece and relative token count."""

    fragment: str
    before: str
    count: int


class _Recurrence:
    """Dynamic programming transition over frontiers. A frontier holds all the state needed to extend a prefix."""

    START = (_PartialPiece("", "", 0),)

    def __init__(self, model: bytes):
        self.encoder = encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = f" ﬁ  A\n{BARRIER} "
        is_unchanged = encoder.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
        if not is_unchanged or encoder.unk_id() in encoder.encode(probe):
            raise ValueError(
                "The model must leave text unnormalised and fall back on bytes."
            )
        special_checks = (
            encoder.is_byte,
            encoder.is_control,
            encoder.is_unknown,
            encoder.is_unused,
        )
        regular_ids = (
            i
            for i in range(encoder.get_piece_size())
            if not any(check(i) for check in special_checks)
        )
        self.pieces = {
            encoder.id_to_piece(piece_id): piece_id for piece_id in regular_ids
        }
        self.fragments = {
            piece[:n] for piece in self.pieces for n in range(1, len(piece))
        }
        self.n_barrier_codes = len(encoder.encode(BARRIER))

    def _may_follow(self, left: str, right: str) -> bool:
        def encode(fragment: str) -> list[int]:
            return self.encoder.encode(BARRIER + fragment)[self.n_barrier_codes :]

        def to_ids(piece: str) -> list[int]:
            return [self.pieces[piece]] if piece in self.pieces else encode(piece)

        return (right in self.pieces or len(right) == 1) and encode(
            left + right
        ) == to_ids(left) + to_ids(right)

    def advance(
        self, frontier: tuple[_PartialPiece, ...], character: str
    ) -> tuple[tuple[_PartialPiece, ...], int]:
        """Extend the prefix by one character and return the new frontier and the token count delta."""
        candidates = [
            (sys.intern(fragment + character), prev_piece, count)
            for fragment, prev_piece, count in frontier
        ]
        for last_piece, prev_piece, count in candidates:
            if self._may_follow(prev_piece, last_piece):
                delta = count + (
                    1 if last_piece in self.pieces else len(last_piece.encode())
                )
                partials = (
                    _PartialPiece(text, piece, n - delta)
                    for text, piece, n in candidates
                    if text in self.fragments
                )
                return (_PartialPiece("", last_piece, 0), *partials), delta
        raise ValueError("The model does not encode by byte pairs.")


class _PrefixCounter:
    """Vectorised evaluation of the recurrence over a batch of texts.

    Encoding restarts between any two characters that are never adjacent within a piece. Texts are split at these
    boundaries into segments that advance in lockstep, with transitions cached in a hash table.
    """

    def __init__(self, model: bytes):
        self.recurrence = _Recurrence(model)
        bigrams = np.array(
            [
                [ord(a), ord(b)]
                for piece in self.recurrence.pieces
                for a, b in pairwise(piece)
            ]
        )
        mergeable_chars = np.unique(bigrams)
        self.kinds = np.zeros(1 << CODE_POINT_BITS, np.int32)
        self.kinds[mergeable_chars] = np.arange(len(mergeable_chars)) + 1
        self.may_join = np.zeros((len(mergeable_chars) + 1,) * 2, bool)
        self.may_join[tuple(self.kinds[bigrams].T)] = True
        self.memo = np.empty(
            1 << MEMO_BITS,
            [("key", np.int64), ("frontier", np.int32), ("change", np.int32)],
        )
        self.single_step = lru_cache(STEP_CACHE_SIZE)(self.recurrence.advance)
        self._forget_frontiers()

    def _forget_steps(self) -> None:
        self.memo["key"], self.n_steps = EMPTY_SLOT, 0

    def _forget_frontiers(self) -> None:
        self.frontiers, self.numbers = [_Recurrence.START], {_Recurrence.START: 0}
        self._forget_steps()

    def _work_out(self, key: int) -> tuple[int, int, int]:
        frontier_id, code_point = divmod(key, 1 << CODE_POINT_BITS)
        frontier, delta = self.recurrence.advance(
            self.frontiers[frontier_id], chr(code_point)
        )
        if self.numbers.setdefault(frontier, len(self.frontiers)) == len(
            self.frontiers
        ):
            self.frontiers.append(frontier)
        self.n_steps += 1
        return key, self.numbers[frontier], delta

    def _steps(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions by (frontier, character) key using linear probing, computing any cache misses."""
        if self.n_steps > len(self.memo) // 2:
            self._forget_steps()
        slots = (keys.view(np.uint64) * GOLDEN >> 64 - MEMO_BITS).view(np.int64)
        cached_keys = self.memo["key"]
        pending = np.flatnonzero(cached_keys[slots] != keys)
        while len(pending):
            misses = pending[cached_keys[slots[pending]] == EMPTY_SLOT]
            for slot, key in dict(
                zip(slots[misses].tolist(), keys[misses].tolist())
            ).items():
                self.memo[slot] = self._work_out(key)
            pending = pending[cached_keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self.memo)
        return self.memo.take(slots)

    def _finish(self, number: int, remaining_text: str) -> Iterator[int]:
        """Yield token count deltas for the rest of a segment, starting from the frontier with ID ``number``."""
        frontier = self.frontiers[number]
        for character in remaining_text:
            frontier, delta = self.single_step(frontier, character)
            yield delta

    def prefix_counts(self, texts: list[str]) -> pa.ListArray:
        """Return each text's prefix token counts, indexed by prefix length in characters starting at 0."""
        joined_text = "".join(f" {text}" for text in texts).replace(" ", SPACE_MARK)
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.int32)
        lengths = np.array([*map(len, texts)]) + 1
        char_ids = self.kinds[code_points]
        offsets = lengths_to_offsets(lengths)
        deltas = np.empty(len(code_points), np.int32)
        is_boundary = np.r_[True, ~self.may_join[char_ids[:-1], char_ids[1:]], True]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for positions in np.array_split(
            boundaries[:-1], 8 * len(boundaries) // len(self.memo) + 1
        ):
            if len(self.frontiers) > MAX_FRONTIERS:
                self._forget_frontiers()
            frontier_ids = np.zeros_like(positions)
            while len(positions) > FEW_SEGMENTS:
                transitions = self._steps(
                    frontier_ids << CODE_POINT_BITS | code_points[positions]
                )
                deltas[positions], active = transitions["change"], np.flatnonzero(
                    ~is_boundary[positions + 1]
                )
                positions = positions[active] + 1
                frontier_ids = transitions["frontier"][active].astype(np.int64)
            for start, end, frontier_id in zip(
                positions,
                boundaries[np.searchsorted(boundaries, positions, "right")],
                frontier_ids,
            ):
                deltas[start:end] = np.fromiter(
                    self._finish(frontier_id, joined_text[start:end]), np.int32
                )
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(counts[offsets[:-1]] - deltas[offsets[:-1]], lengths)
        # The leading space marker does not count as a token for the empty prefix.
        counts[offsets[:-1]] = 0
        return to_lists(counts, lengths)


def with_prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens``, an array of token counts indexed by prefix length.

    Entry ``n`` matches SentencePiece's count for the first ``n`` characters, excluding BOS and EOS tokens. Null text
    is treated as empty and yields ``[0]``. Every row is processed regardless of its ID or text length, and empty input
    returns no rows. The model is read through Spark, so it can be on any supported file system.
    """
    spark = docs.sparkSession
    model = spark.read.format("binaryFile").load(model_path).first()["content"]
    get_counter = broadcast_lazy(spark, lambda: _PrefixCounter(bytes(model)))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.append_column(
                "prefix_tokens", get_counter().prefix_counts(batch["text"].to_pylist())
            )

    return select_id_and_text(docs).mapInArrow(
        count_tokens, "doc_id long, text string, prefix_tokens array<int>"
    )


def tokens_in_prefix(n_characters: Column | int | None = None) -> Column:
    """Return the token count of the first ``n_characters``, which defaults to and is capped at the text length."""
    last_index = F.size("prefix_tokens") - 1
    return F.col("prefix_tokens")[
        last_index if n_characters is None else F.least(F.lit(n_characters), last_index)
    ].cast("bigint")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    within_budget = F.transform(
        "prefix_tokens",
        lambda n_tokens: n_tokens <= F.greatest(F.lit(budget), F.lit(0)),
    )
    pos_from_end = F.when(tokens_in_prefix() <= budget, 1).otherwise(
        F.array_position(F.reverse(within_budget), True)
    )
    return (F.size("prefix_tokens") - pos_from_end).cast("bigint")


def truncate(df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate the text and counts from ``with_prefix_counts`` to the longest prefix within ``budget`` tokens."""
    length = longest_prefix_within(budget).cast("int")
    truncated_columns = {
        "text": F.left("text", length),
        "prefix_tokens": F.slice("prefix_tokens", 1, length + 1),
    }
    return df.withColumns(truncated_columns)
