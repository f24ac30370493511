"""Ranking, top-k and cumulative operations that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.joins import SaltedTable, broadcast_if_small
from tidewell.runtime import materialize, materialize_with_count

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
ROW_BITS = 33
# Maximum number of rows per key that a task sorts together.
CHUNK_ROWS = 1_000_000


def with_position(
    df: DataFrame,
    order: Order,
    keys: Sequence[str] = (),
    position: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group in a total ``order``; ``size`` names an optional group count column.

    Rows are range partitioned by both keys and order, so groups of any size are distributed evenly. Each
    partition numbers its rows locally, and only per-partition counts are collected to compute the offsets.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    indexed_df = materialize(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", ROW_BITS).cast("int")
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0) + 1)),
            initial=0,
        )
    )

    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    numbered_df = indexed_df.withColumn(
        "_row", offset + F.col("_slot").bitwiseAND((1 << ROW_BITS) - 1)
    )
    if keys:
        group_stats_df = numbered_df.groupBy(*keys).agg(
            F.min("_row").alias("_first"), F.count("*").alias("_size")
        )
        # Materialize the group stats so Spark knows their size and, if small, broadcasts them before another shuffle.
        numbered_df = SaltedTable(numbered_df, offsets[-1]).join(
            materialize(group_stats_df), keys, match_nulls=True
        )
    else:
        numbered_df = numbered_df.withColumns(
            {"_first": F.lit(0), "_size": F.lit(offsets[-1]).cast("bigint")}
        )
    size_cols = [F.col("_size").alias(size)] if size else []
    return numbered_df.select(
        *df.columns, F.expr("_row - _first + 1").alias(position), *size_cols
    )


def top_k(df: DataFrame, order: Order, k: int = 10) -> DataFrame:
    """Return the first ``k`` rows in ``order`` with their ``position``; the window runs after the limit."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``position``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_per_group(df, keys, order, 1).drop("position")


def with_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period: Column,
    chunk_col: str,
) -> DataFrame:
    """Add a chunk ID, ``chunk_col``, that increases with ``order`` and covers at most ``CHUNK_ROWS`` rows per key.

    Key and order columns must be non-null, and ``period`` must be non-decreasing in ``order``. Each period forms one
    chunk unless it exceeds ``CHUNK_ROWS``. Only rows in oversized periods are ranked and then split by rank.
    """
    periods_df = df.withColumn("_period", period)
    group_cols = [*keys, "_period"]
    oversized_df = (
        periods_df.groupBy(group_cols)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > CHUNK_ROWS)
        .select(group_cols)
    )
    ranked_df = periods_df.withColumn("_rank", F.lit(1))
    if not oversized_df.isEmpty():
        oversized_df = broadcast_if_small(*materialize_with_count(oversized_df))
        oversized_rows_df = with_position(
            periods_df.join(oversized_df, group_cols, "left_semi"),
            order,
            group_cols,
            "_rank",
        )
        ranked_df = ranked_df.join(oversized_df, group_cols, "left_anti").unionByName(
            oversized_rows_df
        )
    return ranked_df.select(
        *df.columns,
        F.expr(f"struct(_period, (_rank - 1) div {CHUNK_ROWS} as _piece)").alias(
            chunk_col
        ),
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Forward-fill each expression in ``values`` with its last non-null value, up to and including the current row.

    ``with_chunks`` splits each key's rows into independently sorted chunks. Each chunk is aggregated to one summary
    row, and its window is seeded from the summaries of preceding chunks.
    """
    chunked_df = with_chunks(df, keys, order, period, "_chunk").withColumns(
        {"_seed": F.lit(False), **values}
    )
    sort_key = F.struct(*order)
    summaries_df = chunked_df.groupBy(*keys, "_chunk").agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in values
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = summaries_df.select(
        *keys,
        "_chunk",
        F.lit(True).alias("_seed"),
        *(F.last(name, True).over(preceding_window).alias(name) for name in values),
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns({name: F.last(name, True).over(running_window) for name in values})
        .filter("not _seed")
        .drop("_chunk", "_seed")
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum per group for each of ``sum_exprs``; requires a total ``order`` and non-null ``keys``.

    Each range partition is summed independently, then offset by the subtotals of preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = partitioned_df.groupBy(*keys, "_range").agg(
        *(
            F.coalesce(F.sum(F.sum(expr)).over(preceding_window), F.lit(0)).alias(name)
            for name, expr in sum_exprs.items()
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(expr).over(running_window)
        for name, expr in sum_exprs.items()
    }
    return (
        partitioned_df.join(offsets_df, [*keys, "_range"])
        .withColumns(running_sums)
        .drop("_range")
    )
