"""Incremental updates to the daily and weekly load tables, with no limit on late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.times import week_end_date
from tidewell.sources.upserts import PartitionedTable, partition_by_quarter
from tidewell.streaming.inbox import process_available

DAILY_SCHEMA = "zone_id bigint, day date, n_readings bigint, total_mw double, last_delivered_on date"
WEEKLY_SCHEMA = "zone_id bigint, week_end date, n_days int, mean_mw double"


def merge_readings_batch(
    table: PartitionedTable, batch_id: int, readings_df: DataFrame
) -> None:
    """Merge a batch of parsed readings into the daily totals. Replaying a batch has no further effect."""
    totals_df = readings_df.groupBy(*table.keys).agg(
        F.count("load_mw").alias("n_readings"),
        F.sum("load_mw").alias("total_mw"),
        F.expr("max(if(day is null, null, delivered_on)) as last_delivered_on"),
    )
    table.accumulate(
        batch_id,
        totals_df.filter("last_delivered_on is not null"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("total_mw").alias("total_mw"),
        F.max("last_delivered_on").alias("last_delivered_on"),
    )


def update_daily_totals(readings_df: DataFrame, out_dir: str) -> PartitionedTable:
    """Merge a stream of parsed readings into daily sums and counts, which are additive and so support late data."""
    path = f"{out_dir}/daily_totals"
    keys = ["zone_id", "day"]
    table = PartitionedTable(
        readings_df.sparkSession, path, DAILY_SCHEMA, keys, partition_by_quarter("day")
    )
    process_available(
        readings_df,
        f"{out_dir}/checkpoints/daily_totals",
        lambda batch_df, batch_id: merge_readings_batch(table, batch_id, batch_df),
    )
    return table


def update_weekly_means(readings_df: DataFrame, out_dir: str) -> PartitionedTable:
    """Upsert the weekly means affected by parsed readings that have arrived since the last call.

    Each week's state holds one running mean per weekday, so a single aggregation yields the mean of daily
    means. There is no watermark, because late readings must always be included.
    """
    path = f"{out_dir}/weekly_means"
    keys = ["zone_id", "week_end"]
    table = PartitionedTable(
        readings_df.sparkSession,
        path,
        WEEKLY_SCHEMA,
        keys,
        partition_by_quarter("week_end"),
    )
    day_means_sql = ", ".join(
        f"avg(if(weekday(day) = {weekday}, load_mw, null))" for weekday in range(7)
    )
    weekly_df = (
        readings_df.groupBy("zone_id", week_end_date("day").alias("week_end"))
        .agg(F.expr(f"array_compact(array({day_means_sql})) as day_means"))
        .withColumn("n_days", F.size("day_means"))
        .filter("n_days > 0")
        .withColumn(
            "mean_mw",
            F.expr("aggregate(day_means, 0D, (total, mean) -> total + mean) / n_days"),
        )
    )
    process_available(
        weekly_df,
        f"{out_dir}/checkpoints/weekly_means",
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df),
        "update",
    )
    return table
