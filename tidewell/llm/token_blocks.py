"""N-gram counting and scoring over blocks of tokenized text, one n-gram length per shuffle.

Texts are tokenized once. Each block is then dictionary-encoded as a vocabulary plus the compressed rank of every token,
and is bucketed the same way as its state, so only keys and replies are shuffled. The state holds each word's training
count and each token's ``reach``: the length of the longest frequent n-gram that ends there. An n-gram can only be
frequent if its context and its suffix are, so a block requests fewer keys as the n-gram length grows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import packets
from tidewell.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    offsets_to_parent_indices,
    lookup_indices,
    find_run_offsets,
    slice_text_batches,
)
from tidewell.llm.words import Words, mix64
from tidewell.operators.joins import append
from tidewell.runtime import (
    choose_bucket_count,
    drop_materialized,
    create_local_dataframe,
    materialize,
    materialize_bucketed,
)

# Words never end in whitespace, so these two of the 256 last-byte symbols are available as special tokens.
END, UNKNOWN = ord(" "), ord("\t")
TOKENS_PER_SHARD = 4_000_000
KNOWN_PER_SHARD = 500_000
# Steps run in sequential waves, with only one wave on disk at a time. Bigrams and weights need the most keys.
PAIR_WAVES, SCORING_WAVES = 3, 4
# Each task reads one bucket of blocks, even through a union, and writes one, which avoids sorting output by bucket.
BUCKET_PRESERVING_CONF = {
    "spark.sql.unionOutputPartitioning": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}

TEXTS_SCHEMA = (
    "block long, row int, doc_id long, learns boolean, n_tokens long, spelling binary"
)
STATE_SCHEMA = "block long, row int, state binary"
STATE_ROW_BYTES = 1 << 12
FOUND_SCHEMA = (
    "found array<struct<key: long, context: long, suffix: long, total: long>>"
)
SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, mean_context double"

COUNT_DTYPE = np.int32
TOTAL_DTYPE = np.dtype([("total", np.int64)])
WEIGHT_DTYPE = np.dtype([("is_retained", bool), ("weight", np.float64)])


def _tokenize(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, with ``END`` after each text, and text offsets. A hash's low byte is the word's last byte."""
    keys, counts = [], []
    for docs in slice_text_batches([texts]):
        words = Words.between_spaces(docs["text"])
        hashes = words.hashes() << 8 | words.data[words.starts + words.lengths - 1]
        keys.append(np.insert(hashes.view(np.int64), words.bounds[1:], END))
        counts.append(words.counts + 1)
    return np.concatenate(keys), lengths_to_offsets(np.concatenate(counts))


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    # Sorting hashes with their indices in the low bits is several times faster than argsort, and nearly always enough.
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    run_offsets = find_run_offsets(sorted_hashes)
    inverse = np.empty_like(order)
    inverse[order] = offsets_to_parent_indices(run_offsets)
    return sorted_hashes[run_offsets[:-1]], inverse


def _encode(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block by descending word frequency, and compress the token ranks by byte plane."""
    for block_id, docs in enumerate(
        slice_text_batches(batches, block_bytes), TaskContext.get().partitionId() << 32
    ):
        tokens, offsets = _tokenize(docs)
        vocab, word_ids = _factorize_hashes(tokens)
        order = np.argsort(-np.bincount(word_ids))
        planes = (
            np.argsort(order).astype(np.int32)[word_ids].view(np.uint8).reshape(-1, 4).T
        )
        data = np.r_[len(vocab), vocab[order]].tobytes() + pa.compress(
            planes.tobytes(), "zstd", asbytes=True
        )
        yield pa.record_batch(
            {
                "block": np.full(len(docs), block_id),
                "row": np.arange(len(docs), dtype=np.int32),
                "doc_id": docs["doc_id"],
                "learns": docs["learns"],
                "n_tokens": np.diff(offsets),
                # Split the encoded data across the block's rows to keep each row small.
                "spelling": to_binary_array(
                    np.frombuffer(data, np.uint8), offsets * len(data) // offsets[-1]
                ),
            }
        )


def _hash_extensions(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts).view(np.int64) + suffixes).view(np.int64)


class _Block:
    """A block decoded in a task. Words seen ``min_count`` times get their own symbol; rarer ones use the last byte."""

    def __init__(self, texts: pa.Table, state: pa.Table, min_count: int):
        self.texts = texts.sort_by("row")
        self.bounds, data = (
            lengths_to_offsets(self.texts["n_tokens"].to_numpy()),
            to_byte_buffer(self.texts["spelling"])[0],
        )
        n_words = int(data[:8].view(np.int64)[0])
        n_tokens = self.bounds[-1]
        self.words = data[8 : 8 + 8 * n_words].view(np.int64)
        planes = np.frombuffer(
            pa.decompress(data[8 + 8 * n_words :], 4 * n_tokens, "zstd"), np.uint8
        ).reshape(4, -1)
        self.ranks = np.stack(planes, axis=1).view(np.int32).ravel()
        self.totals = np.zeros(n_words, np.int64)
        self.reach = np.ones(n_tokens, np.uint8)
        if len(state):
            data = pa.decompress(
                to_byte_buffer(state.sort_by("row")["state"])[0],
                8 * n_words + n_tokens,
                "zstd",
            )
            self.totals = np.frombuffer(data, np.int64, n_words)
            self.reach = np.frombuffer(data, np.uint8)[-n_tokens:]
        fallback_symbols = np.where(self.totals > 0, self.words & 255, UNKNOWN)
        self.symbols = np.where(self.totals >= min_count, self.words, fallback_symbols)

    def learns(self) -> np.ndarray:
        return np.repeat(self.texts["learns"].to_numpy(), np.diff(self.bounds))

    def per_text(self, values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1], dtype=dtype)

    def levels(self, n_levels: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the end positions of frequent n-grams and an array with their keys at those ends."""
        keys = self.symbols[self.ranks]
        for length in range(1, n_levels + 1):
            ends = np.flatnonzero(self.reach >= length)
            if length > 1:
                keys[ends] = _hash_extensions(keys[ends - 1], keys[ends])
            yield ends, keys

    def extensions(
        self, length: int, wave: int, n_waves: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end positions, context keys and suffix keys of this wave's candidate n-grams of ``length + 1``."""
        *_, (_, keys) = self.levels(length)
        has_context = np.roll(self.reach, 1) >= length
        if length > 1:
            # The previous text's END token doubles as a start token, but contexts must not extend past it.
            has_context[self.bounds[:-1]] = False
        ends = np.flatnonzero(has_context & (self.reach >= length))
        ends = ends[(keys[ends - 1] + keys[ends] >> 8) % n_waves == wave]
        return ends, keys[ends - 1], keys[ends]

    def state(self, replies: np.ndarray, *keys: np.ndarray) -> pa.Table:
        """Serialize the state into small rows, along with the keys, contexts and suffixes that this block must emit."""
        data = np.frombuffer(
            pa.compress(self.totals.tobytes() + self.reach.tobytes(), "zstd"), np.uint8
        )
        ngrams = pa.StructArray.from_arrays(
            [*keys, replies], ["key", "context", "suffix", "total"]
        ).filter(replies > 0)
        n_rows = (len(data) + ngrams.nbytes) // STATE_ROW_BYTES + 1
        row_bounds = np.arange(n_rows + 1)
        return pa.table(
            {
                "block": pa.repeat(self.texts["block"][0], n_rows),
                "row": row_bounds[:-1].astype(np.int32),
                "state": to_binary_array(data, row_bounds * len(data) // n_rows),
                "found": pa.ListArray.from_arrays(
                    (row_bounds * len(ngrams) // n_rows).astype(np.int32), ngrams
                ),
            }
        )


def tally(at_least: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts by key and return the total for each request, or 0 if it is below ``at_least``.

    One block gets the positive total and the others get it negated, so each frequent key is emitted only once.
    """
    unique_keys, inverse = _factorize_hashes(keys)
    totals, emitter_idx = np.zeros((2, len(unique_keys)), np.int64)
    np.add.at(totals, inverse, counts.astype(np.int64))
    emitter_idx[inverse] = np.arange(len(keys))
    replies = np.where(totals >= at_least, -totals, 0)[inverse]
    replies[emitter_idx] *= -1
    return replies


def _lookup_keys(
    dtype: np.dtype, keys: np.ndarray, _: np.ndarray, known: pa.Table
) -> np.ndarray:
    records = np.zeros(len(known) + 1, dtype)
    for name in dtype.names:
        records[name][:-1] = known[name].to_numpy()
    return records.take(lookup_indices(known["key"].to_numpy(), keys))


def _request_word_counts(block: _Block) -> tuple[np.ndarray, np.ndarray]:
    return block.words, np.bincount(block.ranks, block.learns())


def _apply_word_counts(block: _Block, replies: packets.ReplyLookup) -> pa.Table:
    totals = replies(block.words)
    zeros = np.zeros_like(block.words)
    block.totals = np.abs(totals)
    return block.state(totals, block.words, zeros, zeros)


def _request_extension_counts(
    step: tuple[int, int, int], block: _Block
) -> tuple[np.ndarray, np.ndarray]:
    ends, contexts, suffixes = block.extensions(*step)
    keys, inverse = _factorize_hashes(_hash_extensions(contexts, suffixes))
    return keys, np.bincount(inverse, block.learns()[ends])


def _apply_extension_counts(
    step: tuple[int, int, int], block: _Block, replies: packets.ReplyLookup
) -> pa.Table:
    ends, contexts, suffixes = block.extensions(*step)
    keys, inverse = _factorize_hashes(_hash_extensions(contexts, suffixes))
    totals, occurrence_idx, block.reach = (
        replies(keys),
        np.empty_like(keys),
        block.reach.copy(),
    )
    occurrence_idx[inverse] = np.arange(len(inverse))
    block.reach[ends] += (totals != 0)[inverse]
    return block.state(totals, keys, contexts[occurrence_idx], suffixes[occurrence_idx])


def _find_listed_sequences(
    block: _Block, n_levels: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the keys of a block's frequent n-grams and, for each length, their end positions and key indices."""
    keys_by_level, occurrences = [], []
    for ends, keys in block.levels(n_levels):
        unique_keys, inverse = _factorize_hashes(keys[ends])
        occurrences.append((ends, inverse + sum(map(len, keys_by_level))))
        keys_by_level.append(unique_keys)
    return np.concatenate(keys_by_level), occurrences


def _request_weights(n_levels: int, block: _Block) -> tuple[np.ndarray, np.ndarray]:
    keys, _ = _find_listed_sequences(block, n_levels)
    return keys, np.zeros(len(keys))


def _score_documents(
    n_levels: int, base: Callable, block: _Block, replies: packets.ReplyLookup
) -> pa.Table:
    keys, occurrences = _find_listed_sequences(block, n_levels)
    records = replies(keys, WEIGHT_DTYPE)
    base_scores = base(block.totals)[block.ranks]
    depths = np.zeros_like(block.reach)
    scores = base_scores.copy()
    weights = records["weight"].copy()
    is_retained = records["is_retained"].copy()
    for length, (ends, key_idx) in enumerate(occurrences, 1):
        scores[ends] += weights[key_idx]
        depths[ends[is_retained[key_idx]]] = length
    return pa.table(
        {
            "doc_id": block.texts["doc_id"],
            "n_tokens": block.texts["n_tokens"],
            "n_known": block.per_text((block.totals > 0)[block.ranks], np.int64),
            "base_score": block.per_text(base_scores, float),
            "score": block.per_text(scores, float),
            "mean_context": block.per_text(depths, np.int64) / np.diff(block.bounds),
        }
    )


@dataclass(frozen=True)
class TokenBlocks:
    """The materialized ``texts`` of all blocks, and their ``states`` and n-gram counts per wave of the latest step.

    N-grams of up to ``length`` symbols have been counted; those with at least ``min_count`` occurrences are frequent.
    """

    texts: DataFrame
    states: list[DataFrame]
    last_block: int
    n_buckets: int
    n_shards: int
    min_count: int
    length: int = 0

    @classmethod
    def of(
        cls, docs: DataFrame, is_training: Column, min_count: int, session: SparkSession
    ) -> "TokenBlocks":
        """Tokenize the documents into bucketed blocks; all later steps run in ``session``."""
        columns = [
            F.col("doc_id").cast("bigint"),
            F.coalesce(is_training, F.lit(False)),
            F.coalesce("text", F.lit("")),
        ]
        inputs = docs.select(columns).toDF("doc_id", "learns", "text")
        encoded = inputs.mapInArrow(partial(_encode, packets.BLOCK_BYTES), TEXTS_SCHEMA)
        n_buckets = choose_bucket_count(docs.sparkSession)
        texts = materialize_bucketed(encoded, "block", session, n_buckets)
        last_block, n_tokens = (
            value or 0 for value in texts.agg(F.max("block"), F.sum("n_tokens")).first()
        )
        n_shards = max(
            n_tokens // TOKENS_PER_SHARD + 1, session.sparkContext.defaultParallelism
        )
        return cls(
            texts,
            [create_local_dataframe(session, [], STATE_SCHEMA)],
            last_block,
            n_buckets,
            n_shards,
            min_count,
        )

    @property
    def found(self) -> DataFrame:
        """The distinct words or n-grams that met the count threshold in the latest step."""
        return append(state.select(F.inline("found")) for state in self.states)

    def _shards_for(self, known: DataFrame | None) -> int:
        return (
            self.n_shards
            if known is None
            else max(self.n_shards, known.count() // KNOWN_PER_SHARD)
        )

    def _consult(
        self,
        request: Callable,
        reply: Callable,
        apply: Callable,
        schema: str,
        known: DataFrame | None,
        n_shards: int,
    ) -> DataFrame:
        """Shuffle each block's keys to the shards, which may read ``known``, and apply their replies to the block."""
        min_count = self.min_count

        def build_requests(texts: pa.Table, state: pa.Table) -> pa.Table:
            keys, counts = request(_Block(texts, state, min_count))
            return packets.pack(
                keys, counts.astype(COUNT_DTYPE), n_shards, texts["block"][0]
            )

        def apply_replies(texts: pa.Table, combined: pa.Table) -> pa.Table:
            state, replies = (
                combined.filter(combined[name].is_valid())
                for name in ("state", "values")
            )
            return apply(
                _Block(texts, state, min_count), packets.read_replies(replies, n_shards)
            )

        blocks = self.texts.groupBy("block")
        state = self.states[-1].drop("found")
        requests = blocks.cogroup(state.groupBy("block")).applyInArrow(
            build_requests, f"block long, {packets.PACKET_SCHEMA}"
        )
        replies = packets.answer_packets(
            requests, n_shards, reply, known, COUNT_DTYPE
        ).repartition(self.n_buckets, "block")
        # The union preserves the state's bucketing, but only if its columns are no longer qualified by the table name.
        combined = append([state.toDF(*state.columns), replies], fill=True)
        return blocks.cogroup(combined.groupBy("block")).applyInArrow(
            apply_replies, schema
        )

    def descend(self, known: DataFrame | None = None) -> "TokenBlocks":
        """Advance to the next n-gram length and drop the current states; the first step counts single words.

        Keys are counted over the training texts or, if ``known`` is given, their ``total`` is looked up in that table.
        """
        steps = [(_request_word_counts, _apply_word_counts)]
        reply = partial(tally, self.min_count if self.length else 1)
        if self.length:
            n_waves = max(PAIR_WAVES + 1 - self.length, 1)
            waves = [(self.length, wave, n_waves) for wave in range(n_waves)]
            steps = [
                (
                    partial(_request_extension_counts, wave),
                    partial(_apply_extension_counts, wave),
                )
                for wave in waves
            ]
        if known is not None:
            reply = partial(_lookup_keys, TOTAL_DTYPE)
            known = known.selectExpr("key", "-total as total")
        states = self.states[-1:]
        n_shards = self._shards_for(known)
        for request, apply in steps:
            state = replace(self, states=states)._consult(
                request,
                reply,
                apply,
                f"{STATE_SCHEMA}, {FOUND_SCHEMA}",
                known,
                n_shards,
            )
            states = [
                *states,
                materialize_bucketed(state, "block", n_buckets=self.n_buckets),
            ]
        drop_materialized(*self.states)
        return replace(self, states=states[1:], length=self.length + 1)

    def without_finds(self) -> "TokenBlocks":
        """Drop the latest step's ``found`` n-grams to free their storage."""
        state = materialize_bucketed(
            self.states[-1].drop("found"), "block", n_buckets=self.n_buckets
        )
        drop_materialized(*self.states)
        return replace(self, states=[state])

    def scores(
        self,
        base: Callable[[np.ndarray], np.ndarray],
        weights: DataFrame,
        session: SparkSession,
    ) -> DataFrame:
        """Return document scores (``SCORES_SCHEMA``) in ``session``, and drop the materialized blocks.

        A text's score is the sum of ``base`` over its words' totals, plus the ``weight`` of each frequent n-gram in it.
        """
        steps = (
            partial(_request_weights, self.length),
            partial(_lookup_keys, WEIGHT_DTYPE),
            partial(_score_documents, self.length, base),
        )
        wave_bounds = {
            (self.last_block + 1) * wave // SCORING_WAVES
            for wave in range(SCORING_WAVES + 1)
        }
        results = []
        n_shards = self._shards_for(weights)
        with packets.kept_in_shards(weights, n_shards):
            for start, end in pairwise(sorted(wave_bounds)):
                in_wave = F.col("block").between(start, end - 1)
                wave = replace(
                    self,
                    texts=self.texts.filter(in_wave),
                    states=[self.states[-1].filter(in_wave)],
                )
                results.append(
                    materialize(
                        wave._consult(*steps, SCORES_SCHEMA, weights, n_shards), session
                    )
                )
        drop_materialized(self.texts, *self.states)
        return append(results)
