"""Word co-occurrence counts, stored as a tiled matrix distributed across the executors.

The corpus is scanned once. The cost of later operations depends only on the vocabulary size, not the corpus size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewell.functions.arrow import list_lengths
from tidewell.runtime import materialize, parallelism

WORDS_PER_TILE = 512
# Split even a small vocabulary into this many row blocks, so that its counts are spread across many tasks.
MIN_ROW_BLOCKS = 8
WORDS_AT_ONCE = 500_000
TILE_SCHEMA = "strip bigint, across bigint, cells binary, counts binary"

# Computes matrix entries from co-occurrence counts and their row and column word indices.
WeightFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _encode_tile(
    strip: int, across: int, cells: np.ndarray, counts: np.ndarray
) -> dict:
    """Serialize a tile as a ``TILE_SCHEMA`` row. The sorted cell indices are delta-encoded to compress well."""
    deltas = np.ediff1d(cells, to_begin=cells[:1]).astype(np.uint32)
    return {
        "strip": strip,
        "across": across,
        "cells": deltas.tobytes(),
        "counts": counts.astype(np.float32).tobytes(),
    }


def _decode_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns):
            row_block, col_block, deltas, counts = (value.as_py() for value in row)
            cells = np.frombuffer(deltas, np.uint32).cumsum(dtype=np.intp)
            yield row_block, col_block, cells, np.frombuffer(counts, np.float32)


@dataclass(frozen=True)
class _TileLayout:
    """Tile layout that assigns words to blocks round-robin, so frequent words are not concentrated in one tile."""

    n_strips: int
    side: int

    def count(
        self, texts: pa.Array, vocabulary: pa.Array, window_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Count co-occurrences in a batch of texts, recording each pair in only one of its two symmetric cells."""
        word_ids = (
            pc.index_in(pc.list_flatten(texts), vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        doc_ids = np.repeat(np.arange(len(texts)), list_lengths(texts))[word_ids >= 0]
        local_ids, block_ids = np.divmod(word_ids[word_ids >= 0], self.n_strips)
        cells_per_tile = self.side**2
        weight_bits = window_size.bit_length()
        row_offsets = block_ids * self.n_strips * cells_per_tile + local_ids * self.side
        col_offsets = block_ids * cells_per_tile + local_ids
        for start in range(0, len(doc_ids), WORDS_AT_ONCE):
            packed_pairs = []
            for distance in range(1, window_size + 1):
                left = np.arange(
                    start, min(start + WORDS_AT_ONCE, len(doc_ids) - distance)
                )
                left = left[doc_ids[left] == doc_ids[left + distance]]
                keys = np.minimum(
                    row_offsets[left] + col_offsets[left + distance],
                    row_offsets[left + distance] + col_offsets[left],
                )
                packed_pairs.append(keys << weight_bits | window_size + 1 - distance)
            packed_pairs = np.sort(np.concatenate(packed_pairs))
            if len(packed_pairs):
                yield self._packed(
                    packed_pairs >> weight_bits, packed_pairs & (1 << weight_bits) - 1
                )

    def _packed(self, keys: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
        key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        tile_ids, cells = np.divmod(keys[key_starts], self.side**2)
        tile_starts = np.flatnonzero(np.diff(tile_ids, prepend=-1))
        per_tile_arrays = (
            np.split(values, tile_starts[1:])
            for values in (cells, np.add.reduceat(weights, key_starts))
        )
        rows = [
            _encode_tile(*divmod(tile_id, self.n_strips), *arrays)
            for tile_id, *arrays in zip(
                tile_ids[tile_starts].tolist(), *per_tile_arrays
            )
        ]
        return pa.RecordBatch.from_pylist(rows)

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum each tile's partial counts, which must be consecutive, and add the transpose for symmetry."""
        for (row_block, col_block), partial_tiles in groupby(
            _decode_tiles(batches), itemgetter(0, 1)
        ):
            total = np.zeros((self.side, self.side))
            for _, _, cells, counts in partial_tiles:
                total.ravel()[cells] += counts
            symmetric_tiles = {
                (row_block, col_block): total,
                (col_block, row_block): total.T + (row_block == col_block) * total,
            }
            for coords, tile in symmetric_tiles.items():
                cells = np.flatnonzero(tile)
                yield pa.RecordBatch.from_pylist(
                    [_encode_tile(*coords, cells, tile.take(cells))]
                )

    def multiply(
        self,
        batches: Iterator[pa.RecordBatch],
        matrix: np.ndarray,
        weight_fn: WeightFunction,
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partial matrix product for each group of consecutive tiles in the same row block."""
        for row_block, tiles in groupby(_decode_tiles(batches), itemgetter(0)):
            total = np.zeros((self.side, matrix.shape[1]))
            for _, col_block, cells, counts in tiles:
                rows = cells // self.side
                word_ids = (
                    rows * self.n_strips + row_block,
                    (cells - rows * self.side) * self.n_strips + col_block,
                )
                dense_tile = np.zeros((self.side, self.side), np.float32)
                matrix_block = matrix[col_block :: self.n_strips]
                dense_tile.put(cells, weight_fn(counts, *word_ids))
                total += dense_tile[:, : len(matrix_block)] @ matrix_block
            yield pa.record_batch({"strip": [row_block], "product": [total.tobytes()]})


def _sum_partial_products(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_py()) for part in parts["product"])
    return pa.table(
        {"strip": parts["strip"][:1], "product": [total.astype(np.float32).tobytes()]}
    )


@dataclass(frozen=True)
class PairCounts:
    """A symmetric co-occurrence matrix with one row and column per vocabulary word, stored as sparse ``tiles``."""

    tiles: DataFrame
    tiling: _TileLayout

    @classmethod
    def of(
        cls, texts: DataFrame, vocabulary: pa.Array, window_size: int
    ) -> "PairCounts":
        """Count co-occurrences within each ``tokens`` array, skipping out-of-vocabulary words.

        Adjacent words have weight ``window_size``, and the weight decreases by one for each intervening word.
        """
        spark = texts.sparkSession
        n_blocks = max(MIN_ROW_BLOCKS, math.ceil(len(vocabulary) / WORDS_PER_TILE))
        tiling = _TileLayout(n_blocks, math.ceil(len(vocabulary) / n_blocks))
        broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from tiling.count(
                    batch["tokens"], broadcast_vocabulary.value, window_size
                )

        n_partitions = max(parallelism(spark), n_blocks)
        tile_keys = ["strip", "across"]
        partial_tiles = (
            texts.select("tokens")
            .mapInArrow(count_pairs, TILE_SCHEMA)
            .repartition(n_partitions, *tile_keys)
        )
        merged = partial_tiles.sortWithinPartitions(tile_keys).mapInArrow(
            tiling.merge, TILE_SCHEMA
        )
        tiles = materialize(
            merged.repartition(n_blocks, "strip").sortWithinPartitions(tile_keys)
        )
        broadcast_vocabulary.unpersist()
        return cls(tiles, tiling)

    def times(
        self,
        matrix: np.ndarray,
        weight_fn: WeightFunction = lambda counts, rows, columns: counts,
    ) -> np.ndarray:
        """Multiply the weighted counts by ``matrix`` in a single pass.

        ``matrix`` has one row per vocabulary word and must be small enough to broadcast.
        """
        tiling = self.tiling
        broadcast_matrix = self.tiles.sparkSession.sparkContext.broadcast(
            matrix.astype(np.float32)
        )
        schema = "strip bigint, product binary"
        product = np.zeros(matrix.shape, np.float32)
        partial_products = self.tiles.mapInArrow(
            lambda batches: tiling.multiply(batches, broadcast_matrix.value, weight_fn),
            schema,
        )
        block_products = (
            partial_products.repartition(MIN_ROW_BLOCKS, "strip")
            .groupBy("strip")
            .applyInArrow(_sum_partial_products, schema)
        )
        for row_block, values in block_products.collect():
            rows = product[row_block :: tiling.n_strips]
            rows[:] = np.frombuffer(values, np.float32).reshape(tiling.side, -1)[
                : len(rows)
            ]
        broadcast_matrix.destroy()
        return product
