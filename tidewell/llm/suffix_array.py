"""Enhanced suffix array for finding maximal repeats in the bounded-size text spans of a single task.

A suffix can only start a maximal repeat if it is left-diverse, meaning its first ``min_length`` bytes also occur after
a different byte, so only those suffixes are indexed. The selection depends on content alone, so identical passages are
split into identical phrases, and suffixes can be sorted phrase by phrase instead of byte by byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from tidewell.llm.batches import concat_ranges
from tidewell.llm.words import FIRST_MIX, GOLDEN, sliding_uint64_view

# Sentinel for the start of a span, or for differing preceding bytes; treated as distinct from every left context.
DIVERSE_LEFT_CONTEXT = 256
HASH_BATCH_SIZE = 1 << 15


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` bytes (at least 8) at every position; hashes that overrun the end are invalid."""
    hashes = sliding_uint64_view(np.r_[data, np.zeros(length, np.uint8)]) * GOLDEN
    covered = 8
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed *= FIRST_MIX
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    return hashes[: len(data)]


def _find_left_diverse_starts(
    data: np.ndarray, offsets: np.ndarray, lefts: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the starts of windows that occur after different bytes; hash collisions only add false positives."""
    tail_lengths = np.minimum(np.diff(offsets), min_length - 1)
    is_window_start = np.ones(len(data), bool)
    is_window_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False

    def iter_window_hashes() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch_start in range(0, len(data), HASH_BATCH_SIZE):
            starts = np.flatnonzero(
                is_window_start[batch_start : batch_start + HASH_BATCH_SIZE]
            )
            hashes = window_hashes(
                data[batch_start : batch_start + HASH_BATCH_SIZE + min_length],
                min_length,
            )
            yield batch_start + starts, hashes[starts] >> 9

    packed = np.empty(np.count_nonzero(is_window_start), np.uint64)
    n_packed = 0
    for starts, hashes in iter_window_hashes():
        packed[n_packed : n_packed + len(starts)] = hashes << 9 | lefts[starts]
        n_packed += len(starts)
    packed.sort()
    diff_bits = packed[1:] ^ packed[:-1]
    is_diverse = (diff_bits < 512) & (
        (diff_bits > 0) | (packed[1:].astype(np.uint16) & DIVERSE_LEFT_CONTEXT > 0)
    )
    diverse = pd.Index(np.unique(packed[1:][is_diverse] >> 9))
    return np.concatenate(
        [
            offsets[:0],
            *(
                starts[diverse.get_indexer(h) >= 0]
                for starts, h in iter_window_hashes()
            ),
        ]
    )


def shared_bytes(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    n = min(len(left), len(right))
    return (
        n
        - ((int.from_bytes(left[:n]) ^ int.from_bytes(right[:n])).bit_length() + 7) // 8
    )


class Repeat(NamedTuple):
    """A maximal repeat: the suffixes with ranks in ``[low, high)`` share a prefix of ``length`` bytes.

    ``heads`` holds the earliest start in each child interval. Every other start shares a longer prefix with its head.
    """

    length: int
    low: int
    high: int
    heads: list[int]


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes, each with its start offset, preceding byte and longest common prefix (LCP) with the next."""

    starts: np.ndarray
    lefts: np.ndarray
    common: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, min_length: int
    ) -> "SuffixArray":
        """Index the spans of ``data`` delimited by ``offsets``; LCP values below ``min_length`` are stored as 0."""
        lefts = np.r_[DIVERSE_LEFT_CONTEXT, data.astype(np.uint16)].astype(np.uint16)
        lefts[offsets] = DIVERSE_LEFT_CONTEXT
        starts = _find_left_diverse_starts(data, offsets, lefts, min_length)
        if not len(starts):
            return cls(starts, starts, starts)

        # A phrase extends min_length bytes past the next indexed start, or to the end of its span if there is none.
        span_ends = offsets[np.searchsorted(offsets, starts, "right")]
        next_starts = np.r_[starts[1:], len(data)]
        is_last = next_starts >= span_ends
        ends = np.where(is_last, span_ends, next_starts + min_length)
        text = data.tobytes()
        vocab = {}
        phrase_ids = np.fromiter(
            (vocab.setdefault(text[a:b], len(vocab)) for a, b in zip(starts, ends)),
            np.int64,
        )
        phrases = sorted(vocab)
        phrase_ranks = np.argsort([vocab[phrase] for phrase in phrases])[phrase_ids]

        # Prefix doubling. The last phrase of each span gets a unique rank, so comparisons never cross into the next.
        n, ranks = len(starts), []
        keys = phrase_ranks * (n + 1) + np.where(is_last, np.arange(n), n)
        while not ranks or ranks[-1].max() < n - 1:
            rank = np.unique(keys, return_inverse=True)[1]
            keys = rank * n + np.roll(rank, -(1 << len(ranks)))
            ranks.append(rank.astype(np.int32))
        order = np.argsort(ranks.pop())

        left, right = order[:-1].copy(), order[1:].copy()
        for level in reversed(range(len(ranks))):
            step = (ranks[level][left] == ranks[level][right]) << level
            left, right = left + step, right + step
        pairs, inverse = np.unique(
            phrase_ranks[left] * n + phrase_ranks[right], return_inverse=True
        )
        pair_lcp = np.array(
            [
                shared_bytes(phrases[pair // n], phrases[pair % n])
                for pair in pairs.tolist()
            ]
        )
        lcp = np.r_[starts[left] - starts[order[:-1]] + pair_lcp[inverse], 0]
        return cls(
            starts[order], lefts[starts[order]], np.where(lcp >= min_length, lcp, 0)
        )

    def maximal_repeats(self) -> Iterator[Repeat]:
        """Yield maximal repeats by traversing the LCP interval tree bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004).

        Every LCP interval is right-maximal. It is a maximal repeat if it is also left-diverse.
        """
        stack = [[0, 0, DIVERSE_LEFT_CONTEXT, []]]
        for rank, (head, left, lcp) in enumerate(
            zip(self.starts.data, self.lefts.data, self.common.data)
        ):
            low = rank
            while lcp < stack[-1][0]:
                length, low, interval_left, heads = stack.pop()
                heads.append(head)
                head = min(heads)
                left = left if left == interval_left else DIVERSE_LEFT_CONTEXT
                if left == DIVERSE_LEFT_CONTEXT:
                    yield Repeat(length, low, rank + 1, heads)
            parent = stack[-1]
            if lcp > parent[0]:
                stack.append([lcp, low, left, [head]])
            elif lcp:
                parent[2] = left if left == parent[2] else DIVERSE_LEFT_CONTEXT
                parent[3].append(head)
