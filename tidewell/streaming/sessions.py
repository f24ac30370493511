"""Sessionize events with Spark's native session windows, using a watermark to close sessions and evict their state.

An event is valid if it arrives at most ``ALLOWED_LATENESS`` after its event time and at most ``CLOCK_SKEW`` before it.
Without the second limit, one skewed clock could advance the watermark and cause Spark to drop events for all users.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.dialogue.log import CONVERSATION_KEY
from tidewell.operators.dialogue.sessions import IDLE_GAP
from tidewell.runtime import create_local_dataframe
from tidewell.sources.batches import BatchTable
from tidewell.streaming.dialogue import SESSION_SCHEMA
from tidewell.streaming.inbox import process_available
from tidewell.streaming.screening import (
    OUT_OF_ORDER_FILE_TOLERANCE,
    from_micros,
    to_interval_string,
    screen,
    to_micros,
)
from tidewell.streaming.settling import ALLOWED_LATENESS

CLOCK_SKEW = timedelta(hours=1)
END_OF_INPUT = "TIMESTAMP_NTZ '9000-01-01 00:00:00'"
STATE_SIZE_SCHEMA = "batch bigint, n_event_ids bigint, n_open_sessions bigint"


def _with_end_of_input_marker(
    events: DataFrame, output_dir: str, final: bool
) -> DataFrame:
    """Union a marker stream that is empty until the input is ``final``, then advances the watermark past all events."""
    spark = events.sparkSession
    marker_dir = f"{output_dir}/end_marks"
    marker_df = spark.range(1, numPartitions=1).selectExpr(
        f"{END_OF_INPUT} as ts", f"{END_OF_INPUT} as received_at"
    )
    marker_df.limit(int(final)).write.mode("ignore").parquet(
        f"{marker_dir}/{'end' if final else 'start'}"
    )
    marker_stream = (
        spark.readStream.schema(marker_df.schema)
        .option("recursiveFileLookup", True)
        .parquet(marker_dir)
    )
    return events.unionByName(marker_stream, allowMissingColumns=True)


def build_session_windows(valid_events: DataFrame) -> DataFrame:
    """Deduplicate an event stream by event ID and time, then aggregate it into a stream of closed sessions."""
    timestamped_df = valid_events.select(
        CONVERSATION_KEY,
        "event_id",
        "event_type",
        F.timestamp_micros(to_micros("ts")).alias("time"),
    )
    watermarked_df = timestamped_df.withWatermark(
        "time",
        to_interval_string(ALLOWED_LATENESS + CLOCK_SKEW + OUT_OF_ORDER_FILE_TOLERANCE),
    )
    deduplicated_df = watermarked_df.dropDuplicates(["event_id", "time"]).withColumn(
        "micros", F.unix_micros("time")
    )
    return deduplicated_df.groupBy(
        CONVERSATION_KEY, F.session_window("time", to_interval_string(IDLE_GAP))
    ).agg(
        from_micros(F.min("micros")).alias("started_at"),
        from_micros(F.max("micros")).alias("ended_at"),
        F.count("*").alias("n_events"),
        F.expr("count_if(event_type = 'user') as n_messages"),
    )


def close_sessions(
    events: DataFrame, output_dir: str, final: bool = False
) -> BatchTable:
    """Append the sessions closed by the available events, and log the state size to ``<output_dir>/state_sizes``."""
    is_valid = F.col("received_at").between(
        F.col("ts") - CLOCK_SKEW, F.col("ts") + ALLOWED_LATENESS
    )
    sessions = build_session_windows(
        screen(
            _with_end_of_input_marker(events, output_dir, final), is_valid, output_dir
        )
    )
    sessions_table = BatchTable(
        events.sparkSession, f"{output_dir}/closed", SESSION_SCHEMA
    )
    progress_updates = process_available(
        sessions,
        f"{output_dir}/checkpoints/sessions",
        lambda batch_df, batch_id: sessions_table.write(batch_id, batch_df),
    )
    state_sizes = [
        (
            progress.batchId,
            *(state.numRowsTotal for state in reversed(progress.stateOperators)),
        )
        for progress in progress_updates
    ]
    create_local_dataframe(
        events.sparkSession, state_sizes, STATE_SIZE_SCHEMA
    ).dropna().write.parquet(f"{output_dir}/state_sizes", "append")
    return sessions_table
