"""Process a stream in event-time order, allowing events to arrive up to a day late.

Events are buffered in a table until the watermark passes them, and are then processed in a batch step.
Keyed streaming state would instead put a conversation's pending events in one row and one task,
which a hot key such as a shared account would overflow.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.runtime import run_concurrently
from tidewell.sources.batches import BatchTable
from tidewell.sources.tables import SCHEMAS
from tidewell.streaming.inbox import process_available

ALLOWED_LATENESS = timedelta(hours=24)
START_OF_TIME = "0001-01-02 00:00:00"
END_OF_TIME = "9999-12-31 00:00:00"
REPROCESS_HINT = "Nothing was changed. Follow the same inbox into a new output folder to count all events."


def _compute_watermark(buffered_df: DataFrame) -> Column:
    """Return the event time before which all events have arrived, assuming they arrive in ``received_at`` order."""
    max_received_at = buffered_df.selectExpr("string(max(received_at))").collect()[0][0]
    return (
        F.lit(max_received_at or START_OF_TIME).cast("timestamp_ntz") - ALLOWED_LATENESS
    )


class WatermarkedStream(ABC):
    """Base class for event-time-ordered streams. Micro-batch ``n`` is step ``2n``; the final flush is the next odd step.

    Each step reads only the output of earlier steps and overwrites its own, so it is safe to retry after a restart.
    Stored results are never retracted, so input that would change them fails the run instead of being dropped.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        self.too_late = BatchTable(
            spark, f"{output_dir}/too_late", SCHEMAS["dialogue_events"]
        )
        self._held = BatchTable(spark, f"{output_dir}/held", SCHEMAS["dialogue_events"])

    @abstractmethod
    def apply(self, step: int, events: DataFrame, watermark: Column) -> None:
        """Process deduplicated events; events in later steps will have a ``ts`` of at least ``watermark``."""

    def update(self, events: DataFrame, final: bool = False) -> None:
        """Process the available events; if the input is ``final``, also flush all pending events."""
        process_available(events, f"{self.folder}/checkpoint", self._take_in)
        steps = self._held.batches()
        if final and steps and steps[-1] % 2 == 0:
            pending_df, _ = self._waiting(steps[-1] + 1)
            self.apply(
                steps[-1] + 1, pending_df, F.lit(END_OF_TIME).cast("timestamp_ntz")
            )
            self._held.write(steps[-1] + 1, pending_df.limit(0))

    def _waiting(self, step: int) -> tuple[DataFrame, Column]:
        buffered_df = self._held.read_batches(self._held.batches(before=step)[-1:])
        watermark = _compute_watermark(buffered_df)
        return buffered_df.filter(F.col("ts") >= watermark), watermark

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        pending_df, previous_watermark = self._waiting(step)
        is_late = F.col("received_at") > F.col("ts") + ALLOWED_LATENESS
        if any(earlier_step % 2 for earlier_step in self._held.batches(before=step)):
            raise ValueError(
                f"More events have arrived after the final input of {self.folder}. {REPROCESS_HINT}"
            )
        if not batch_df.filter(~is_late & (F.col("ts") < previous_watermark)).isEmpty():
            raise ValueError(
                f"A file has come out of received_at order, after its time was settled. {REPROCESS_HINT}"
            )
        # A duplicate has the same arrival time as its original, so the original is still pending.
        deduplicated_df = pending_df.unionByName(batch_df.filter(~is_late)).distinct()
        buffered_df, _ = run_concurrently(
            self.spark,
            lambda: self._held.write(step, deduplicated_df),
            lambda: self.too_late.write(step, batch_df.filter(is_late)),
        )
        watermark = _compute_watermark(buffered_df)
        self.apply(step, buffered_df.filter(F.col("ts") < watermark), watermark)
