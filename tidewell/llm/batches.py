"""Helpers for processing size-bounded Arrow batches and their flat NumPy views on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Small enough that the arrays derived from a text slice fit in the CPU cache.
SLICE_BYTES = 1 << 19
GROUP_CHUNK_BYTES = 1 << 20


def broadcast_lazy[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``build`` and its closure; return a getter that runs it once per Python worker and caches the result."""
    # Broadcast variables pickle classes by reference, which fails if executors don't have this package installed.
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_value() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["built"]

    return get_value


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total weight, excluding the last element, is at most ``limit``."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def lookup_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column, which must not contain nulls."""
    values = column.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack consecutive array slices into binary values, which the JVM copies as opaque bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    if "text" in batch.column_names:
        return pc.binary_length(batch["text"]).to_numpy() + batch.drop_columns(
            "text"
        ).nbytes // len(batch)
    return np.full(len(batch), batch.nbytes // len(batch))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into small tables without splitting a group across tables."""
    buffered, last_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = find_run_offsets(keys)
        for start, end in split_by_weight(
            np.add.reduceat(_estimate_row_bytes(batch), offsets[:-1]), GROUP_CHUNK_BYTES
        ):
            if buffered and keys[offsets[start]] == last_key:
                buffered.append(batch.slice(0, offsets[1]))
                start += 1
            if start < end:
                if buffered:
                    yield pa.Table.from_batches(buffered)
                buffered = [batch.slice(offsets[start], offsets[end] - offsets[start])]
                last_key = keys[offsets[end] - 1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def map_groups(
    df: DataFrame,
    key: str,
    work: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to Arrow tables of complete groups, grouped and sorted by a non-null integer ``key``.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must bound the size of each group.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, key):
            yield from work(table)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
