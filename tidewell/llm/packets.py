"""Shuffle large numbers of small records, such as the words of a corpus, as packed arrays.

One Spark row per record would cost several times the size of the record itself. Instead, texts are partitioned into
blocks of bounded size. Each block pre-aggregates its records to one per key and sends one packet to each key shard.
This limits skew: even a hot key that makes up a third of the corpus contributes at most one record per block. A shard
can reply to a packet with one value per key. Replies omit the keys because the block can recompute them.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidewell.llm.batches import to_binary_array, to_byte_buffer, find_run_offsets
from tidewell.runtime import parallelism

BLOCK_BYTES = 8 << 20
ROW_BYTES = 32
# Maximum tasks per session shuffle partition. Beyond this limit, a task processes multiple blocks sequentially.
TASKS_PER_PARTITION = 4

# Packet columns that follow the ``block`` id.
PACKET_SCHEMA = "shard int, keys binary, values binary"

# Keys are first taken modulo this prime so that regularly spaced keys spread across any number of shards.
SHARD_PRIME = 2_147_483_647

# Maps the keys a block sent to their reply values. Accepts an optional dtype, which defaults to int64.
ReplyLookup = Callable[..., np.ndarray]


def count_blocks(texts: DataFrame, cost: int = 1) -> int:
    """Return the number of blocks needed for ``text``, with its byte size scaled by ``cost``; at least one per core."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    return max(
        cost * total_bytes // BLOCK_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def _sort_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    shards = (keys.view(np.int64) % SHARD_PRIME % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    return order, shards[order]


def pack(
    keys: np.ndarray, values: np.ndarray, n_shards: int, block: pa.Scalar
) -> pa.Table:
    """Split 64-bit keys and their values into one packet per shard."""
    order, shards = _sort_by_shard(keys, n_shards)
    offsets = find_run_offsets(shards)
    return pa.table(
        {
            "block": pa.repeat(block, len(offsets) - 1),
            "shard": shards[offsets[:-1]].astype(np.int32),
            "keys": to_binary_array(keys[order], offsets),
            "values": to_binary_array(values[order], offsets),
        }
    )


def _unpack(column: pa.ChunkedArray, dtype: DTypeLike = np.int64) -> np.ndarray:
    return to_byte_buffer(column)[0].view(dtype)


def _repartition_evenly(df: DataFrame, number: str, n_groups: int) -> DataFrame:
    # Partition by id: with so few groups, hash partitioning would give some tasks several groups and others none.
    n_tasks = min(n_groups, TASKS_PER_PARTITION * parallelism(df.sparkSession))
    return df.repartitionById(n_tasks, number)


def _group_evenly(df: DataFrame, number: str, n_groups: int) -> GroupedData:
    return _repartition_evenly(df, number, n_groups).groupBy(number)


def _repartition_by_shard(known: DataFrame, n_shards: int) -> DataFrame:
    shard = (F.pmod("key", F.lit(SHARD_PRIME)) % n_shards).cast("int")
    return _repartition_evenly(known.withColumn("shard", shard), "shard", n_shards)


@contextmanager
def kept_in_shards(known: DataFrame, n_shards: int) -> Iterator[None]:
    """Shard ``known`` and persist it to executor disk, so enclosed ``answer_packets`` calls reuse a single shuffle."""
    sharded = _repartition_by_shard(known, n_shards).persist(StorageLevel.DISK_ONLY)
    try:
        # Spark only uses the partitioning of a persisted DataFrame once it is materialized.
        sharded.count()
        yield
    finally:
        sharded.unpersist()


def answer_packets(
    requests: DataFrame,
    n_shards: int,
    reply_fn: Callable[..., np.ndarray],
    known: DataFrame | None = None,
    value_type: DTypeLike = np.int64,
) -> DataFrame:
    """Return one reply row of ``block``, ``shard`` and ``values`` for each request packet.

    ``reply_fn`` receives all keys and values sent to a shard and, if ``known`` is given, the rows of that lookup table
    whose ``key`` belongs to the shard. It must return one value per key sent.
    """

    def build_replies(packets: pa.Table, *lookup_tables: pa.Table) -> pa.Table:
        # Packets arrive in arbitrary order, so sort them to keep replies deterministic across task retries.
        packets = packets.sort_by("block")
        values = reply_fn(
            _unpack(packets["keys"]),
            _unpack(packets["values"], value_type),
            *lookup_tables,
        )
        offsets = to_byte_buffer(packets["keys"])[1] // 8
        return packets.select(["block", "shard"]).append_column(
            "values", to_binary_array(values, offsets)
        )

    grouped_requests = _group_evenly(requests, "shard", n_shards)
    schema = requests.drop("keys").schema
    if known is None:
        return grouped_requests.applyInArrow(
            lambda packets: build_replies(packets), schema
        )
    cogrouped = grouped_requests.cogroup(
        _repartition_by_shard(known, n_shards).groupBy("shard")
    )
    return cogrouped.applyInArrow(
        lambda packets, lookup_table: build_replies(packets, lookup_table), schema
    )


def read_replies(replies: pa.Table, n_shards: int) -> ReplyLookup:
    """Return a function that aligns a block's reply values with the keys it sent."""

    def lookup_replies(keys: np.ndarray, dtype: DTypeLike = np.int64) -> np.ndarray:
        values = np.empty(len(keys), dtype)
        values[_sort_by_shard(keys, n_shards)[0]] = _unpack(
            replies.sort_by("shard")["values"], dtype
        )
        return values

    return lookup_replies


@dataclass(frozen=True)
class HashBlocks:
    """Rows to be hash-partitioned into ``count`` blocks, which exchange packets with the same number of shards."""

    rows: DataFrame
    count: int

    def consult(
        self,
        request_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        reply_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        finalize_fn: Callable[[pa.Table, ReplyLookup], pa.Table],
        schema: str,
        known: DataFrame | None = None,
    ) -> DataFrame:
        """Combine values by key across all blocks and send the results back to each block, shuffling the texts once.

        ``request_fn`` returns a block's distinct keys and one value per key. ``reply_fn`` computes a shard's replies.
        ``finalize_fn`` receives a block and its reply lookup, and returns the output rows.
        """
        n_shards = self.count

        def build_requests(block: pa.Table) -> pa.Table:
            return pack(*request_fn(block), n_shards, block["block"][0])

        def process_replies(block: pa.Table, replies: pa.Table) -> pa.Table:
            return finalize_fn(block, read_replies(replies, n_shards))

        with_block_ids = self.rows.withColumn(
            "block", F.pmod(F.xxhash64(*self.rows.columns), F.lit(n_shards)).cast("int")
        )
        blocks = _group_evenly(with_block_ids, "block", n_shards)
        reply_packets = answer_packets(
            blocks.applyInArrow(build_requests, f"block int, {PACKET_SCHEMA}"),
            n_shards,
            reply_fn,
            known,
        )
        return blocks.cogroup(
            _group_evenly(reply_packets, "block", n_shards)
        ).applyInArrow(process_replies, schema)
