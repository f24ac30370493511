"""Helpers for watermarked streams: timestamp conversion and input validation to prevent silent data loss."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.sources.batches import BatchTable
from tidewell.sources.tables import SCHEMAS
from tidewell.streaming.inbox import process_available
from tidewell.streaming.settling import REPROCESS_HINT

# How far a file's earliest received_at may lag behind the latest received_at of previously processed files.
OUT_OF_ORDER_FILE_TOLERANCE = timedelta(hours=1)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds, regardless of the session time zone."""
    return F.expr(
        f"bigint(cast(`{timestamp_col}` - {EPOCH} as decimal(18, 6)) * 1000000)"
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of ``to_micros``."""
    return F.expr(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{duration.total_seconds():.0f} seconds"


def screen(events_df: DataFrame, is_on_time: Column, out_dir: str) -> DataFrame:
    """Quarantine late events in ``<out_dir>/too_late`` and return the stream of events matching ``is_on_time``.

    A watermark would silently drop events from a file that is out of order by ``OUT_OF_ORDER_FILE_TOLERANCE`` or
    more, so such a file fails the run here, before any output is modified.
    """
    late_events_table = BatchTable(
        events_df.sparkSession, f"{out_dir}/too_late", SCHEMAS["dialogue_events"]
    )
    high_water_table = BatchTable(
        events_df.sparkSession, f"{out_dir}/clock", "latest timestamp_ntz"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds_df = batch_df.filter(is_on_time).selectExpr(
            "min(received_at) as first", "max(received_at) as last"
        )
        combined_df = bounds_df.unionByName(
            high_water_table.read_batches(
                high_water_table.batches(before=batch_id)[-1:]
            ),
            allowMissingColumns=True,
        )
        out_of_order_expr = F.min("first") + OUT_OF_ORDER_FILE_TOLERANCE <= F.max(
            "latest"
        )
        is_out_of_order, high_water_mark = combined_df.agg(
            out_of_order_expr, F.expr("string(greatest(max(last), max(latest)))")
        ).first()
        if is_out_of_order:
            raise ValueError(
                f"A file has come out of received_at order, or after the final input. {REPROCESS_HINT}"
            )
        late_events_table.write(batch_id, batch_df.filter(~is_on_time))
        high_water_table.write(
            batch_id,
            events_df.sparkSession.sql(
                "select cast(? as timestamp_ntz) as latest", [high_water_mark]
            ),
        )

    process_available(events_df, f"{out_dir}/checkpoints/screen", process_batch)
    return events_df.filter(is_on_time)
