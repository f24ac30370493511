"""Vectorised word tokenization and 64-bit hashing that avoids creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewell.llm.batches import lengths_to_offsets, to_byte_buffer, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIX, SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection from 64-bit integers to pseudorandom uint64 values."""
    mixed = values.view(np.uint64) + GOLDEN
    for shift, multiplier in ((30, FIRST_MIX), (27, SECOND_MIX)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padding the end of the array."""
    return np.ndarray(len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=1)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data``. Text ``i`` contains the words at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(
        cls, texts: pa.Array, separators: str = string.whitespace
    ) -> "Words":
        """Lowercase ASCII letters and split on ``separators`` (ASCII whitespace by default)."""
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        padded, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(empty, texts, empty, space)
        )
        data = np.frombuffer(padded.tobytes().translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != SPACE)) + 1
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Apply Unicode lowercasing and split on ASCII whitespace and punctuation."""
        return cls.between_spaces(
            pc.utf8_lower(texts), string.whitespace + string.punctuation
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def stems(self, n_bytes: int) -> np.ndarray:
        """Pack the first ``n_bytes`` (at most eight) of each word into a uint64."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.lengths, n_bytes)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over its full length."""
        sums = mix64(self.stems(8)) + self.lengths.view(np.uint64)
        long_indices = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_indices), n_extra_blocks)
        blocks = (
            sliding_uint64_view(self.data)[self.starts[word_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        )
        sums[long_indices] += np.add.reduceat(
            mix64(blocks + mix64(offsets)), lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return mix64(sums)


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``width`` words, and each text's offsets into those hashes.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    starts = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = word_hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles *= GOLDEN
        shingles += padded_hashes[offset : offset + len(shingles)]
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(shingles[concat_ranges(starts[:-1], n_shingles)]), lengths_to_offsets(
        n_shingles
    )


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values, and return them with the updated offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return sorted_values[unique_indices], np.searchsorted(unique_indices, offsets)
