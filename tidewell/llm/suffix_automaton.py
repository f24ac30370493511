"""Suffix automaton of a reference text, used to greedily parse many texts against it.

Texts are arrays of integer symbols starting at 1. A *phrase* is the longest substring at the current position that
occurs in the reference, or a single symbol that is not in the reference (Ziv and Merhav, 1993).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidewell.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

PADDING = 0
SYMBOLS_PER_LANE = 512
WARMUP_SYMBOLS = 64


def _build_transitions(reference: list[int]) -> list[dict[int, int]]:
    """Build the minimal automaton that accepts all substrings, one symbol at a time (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


def _compute_row_offsets(transitions: list[dict[int, int]]) -> np.ndarray:
    """Return a unique offset for each row that packs the sparse transition table by row displacement."""
    occupied, offsets, offset = set(), [], 0
    for symbols in transitions:
        while any(offset + symbol in occupied for symbol in symbols):
            offset += 1
        occupied.update(offset + symbol for symbol in symbols)
        offsets.append(offset)
        offset += 1
    return np.array(offsets)


@dataclass(frozen=True)
class Lanes:
    """Texts split into fixed-size chunks (lanes), so that parsing is vectorized even when text lengths vary.

    ``symbols`` has one column per chunk: the preceding ``WARMUP_SYMBOLS``, then the chunk, padded at the end of a text.
    """

    symbols: np.ndarray
    text: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "Lanes":
        """Split concatenated texts into lanes; each text ends in padding, which resets the parser state."""
        lengths = np.diff(offsets)
        lane_offsets = lengths_to_offsets(lengths // SYMBOLS_PER_LANE + 1)
        padded = np.full(
            WARMUP_SYMBOLS + lane_offsets[-1] * SYMBOLS_PER_LANE, PADDING, np.int32
        )
        padded[
            concat_ranges(
                WARMUP_SYMBOLS + lane_offsets[:-1] * SYMBOLS_PER_LANE, lengths
            )
        ] = symbols
        chunks = sliding_window_view(padded, WARMUP_SYMBOLS + SYMBOLS_PER_LANE)[
            ::SYMBOLS_PER_LANE
        ]
        return cls(
            np.ascontiguousarray(chunks.T),
            offsets_to_parent_indices(lane_offsets),
            lengths,
        )


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as a packed transition table, in which each state is a row offset.

    A state transitions on ``symbol`` to ``targets[state + symbol]`` if ``labels[state + symbol]`` equals the symbol.
    The root is 0 and has a transition for every symbol. Symbols not in the reference lead to a dead state.
    """

    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: np.ndarray, n_symbols: int) -> "SuffixAutomaton":
        """Build the automaton for a reference whose symbols are all less than ``n_symbols``."""
        table = _build_transitions(reference.tolist())
        table[0] = dict.fromkeys(range(n_symbols), len(table)) | table[0]
        offsets = _compute_row_offsets([*table, {}])
        symbols = np.array([symbol for row in table for symbol in row])
        slots = np.repeat(offsets[:-1], [len(row) for row in table]) + symbols
        labels, targets = np.full((2, offsets[-1] + n_symbols), -1, np.int32)
        labels[slots], targets[slots] = (
            symbols,
            offsets[[state for row in table for state in row.values()]],
        )
        return cls(labels, targets)

    @property
    def stuck(self) -> int:
        """The dead state: it has no transitions, so the next symbol starts a new phrase."""
        return int(self.targets[PADDING])

    def lacks(self, symbols: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the symbols that are not in the reference."""
        return self.targets.take(symbols) == self.stuck

    def _run_all(
        self, states: np.ndarray, lane_symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's final state and the number of its symbols that extended a phrase."""
        n_extensions = np.zeros(len(states), np.int32)
        for symbols in lane_symbols:
            extends_phrase = self.labels.take(states + symbols) == symbols
            states = self.targets.take(states * extends_phrase + symbols)
            n_extensions += extends_phrase
        return states, n_extensions

    def _run_one(self, state: int, symbols: list[int]) -> tuple[int, int]:
        labels = memoryview(self.labels)
        targets = memoryview(self.targets)
        n_extensions = 0
        for symbol in symbols:
            extends_phrase = labels[state + symbol] == symbol
            state = targets[state * extends_phrase + symbol]
            n_extensions += extends_phrase
        return state, n_extensions

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Return the exact number of phrases in each text.

        Each lane's initial state is predicted from its warm-up symbols, since greedy parses converge quickly from any
        start. The few lanes whose prediction differs from the previous lane's final state are reparsed sequentially.
        """
        initial, _ = self._run_all(
            np.full(len(lanes.text), self.stuck, np.int32),
            lanes.symbols[:WARMUP_SYMBOLS],
        )
        final, n_extensions = self._run_all(initial, lanes.symbols[WARMUP_SYMBOLS:])
        for lane in np.flatnonzero(initial[1:] != final[:-1]) + 1:
            while lane < len(initial) and initial[lane] != final[lane - 1]:
                initial[lane] = state = int(final[lane - 1])
                final[lane], n_extensions[lane] = self._run_one(
                    state, lanes.symbols[WARMUP_SYMBOLS:, lane].tolist()
                )
                lane += 1
        return lanes.text_lengths - np.bincount(lanes.text, n_extensions).astype(
            np.int64
        )
