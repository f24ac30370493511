"""File stream helpers: read an inbox directory, process the available files, and backfill from stored tables."""

from collections.abc import Callable
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tidewell.operators.joins import broadcast_if_small
from tidewell.runtime import materialize, materialize_with_metrics, new_scratch_path
from tidewell.sources.batches import BatchTable
from tidewell.sources.tables import SCHEMAS, load

REPLAY_BATCHES = 3

BatchSplitter = Callable[[DataFrame], list[DataFrame]]


def read_inbox(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from ``<inbox_dir>/<table>`` using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(f"{inbox_dir}/{table}")
    )


def process_available(
    stream_df: DataFrame,
    checkpoint_dir: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> list[StreamingQueryProgress]:
    """Resume from the checkpoint, write all available data to an idempotent ``sink``, and return the query progress."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(sink).trigger(availableNow=True).start()
    query.awaitTermination()
    return query.recentProgress


def make_range_splitter(
    arrival_key: Column, n_batches: int = REPLAY_BATCHES
) -> BatchSplitter:
    """Return a function that splits a table into consecutive equal-width ranges of a non-null integer key."""

    def split_by_range(df: DataFrame) -> list[DataFrame]:
        low, high = (
            bound or 0
            for bound in df.agg(F.min(arrival_key), F.max(arrival_key)).first()
        )
        boundaries = [
            low + (high - low + 1) * index // n_batches
            for index in range(n_batches + 1)
        ]
        return [
            df.filter(arrival_key.between(start, end - 1))
            for start, end in pairwise(boundaries)
        ]

    return split_by_range


def _get_pending_batches(
    source_df: DataFrame, inbox_table: BatchTable, splitter: BatchSplitter
) -> list[DataFrame]:
    """Split the source rows that are not yet in the inbox into batches, preserving duplicate counts."""
    if not inbox_table.batches():
        return splitter(source_df)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_cols = [*source_df.columns, *map(F.isnull, source_df.columns)]
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), *hash_cols) for seed in range(2))
    ).alias("_digest")
    signed_counts_df = source_df.select(digest, F.lit(1).alias("_copies")).union(
        inbox_table.read().select(digest, F.lit(-1))
    )
    net_counts_df = (
        signed_counts_df.groupBy("_digest")
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies != 0")
    )
    diff_df, (n_changed, min_net_count) = materialize_with_metrics(
        net_counts_df, n=F.count("*"), fewest=F.min("_copies")
    )
    if not n_changed:
        return []
    if min_net_count < 0:
        raise ValueError(
            f"Rows in {inbox_table.path} have changed or left the input. Backfill into a new output folder."
        )
    new_df = (
        source_df.select("*", digest)
        .join(broadcast_if_small(diff_df, n_changed), "_digest")
        .dropDuplicates(["_digest"])
    )
    pending_df = new_df.withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    return splitter(materialize(pending_df.select(source_df.columns)))


def backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    streaming_job: Callable[[SparkSession, str, str], DataFrame],
    **splitters: BatchSplitter,
) -> DataFrame:
    """Replay stored tables unchanged through ``streaming_job``, in batches defined by ``splitters``.

    The job is restarted after every batch. A rerun ingests only the rows missing from the inbox, whether a run was
    interrupted or the tables have grown. It fails if previously ingested rows are no longer in the source.
    """
    out_dir = out_dir or new_scratch_path(spark)
    inbox_dir = f"{out_dir}/inbox"
    inbox_tables = {
        table: BatchTable(spark, f"{inbox_dir}/{table}", SCHEMAS[table])
        for table in splitters
    }
    pending_batches = [
        _get_pending_batches(
            load(spark, data_dir, table), inbox_tables[table], splitter
        )
        for table, splitter in splitters.items()
    ]
    for batch_dfs in list(zip_longest(*pending_batches)) or [()]:
        for inbox_table, batch_df in zip(inbox_tables.values(), batch_dfs):
            if batch_df is not None:
                inbox_table.write(max(inbox_table.batches(), default=-1) + 1, batch_df)
        result_df = streaming_job(spark, inbox_dir, out_dir)
    return result_df
