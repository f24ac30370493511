"""Incremental updates to slots, sessions and completed requests from the assistant's event stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.dialogue.forms import (
    Forms,
    build_compacted_log,
    completed_requests,
    replay_forms,
)
from tidewell.operators.dialogue.log import CONVERSATION_KEY, EVENT_COLUMNS
from tidewell.operators.dialogue.sessions import IDLE_GAP, event_spans, merge_spans
from tidewell.operators.dialogue.slots import apply_resets, get_latest_writes
from tidewell.runtime import drop_materialized, materialize
from tidewell.sources.batches import BatchTable
from tidewell.sources.upserts import PartitionedTable, partition_by_id_range
from tidewell.streaming.inbox import process_available
from tidewell.streaming.settling import WatermarkedStream

SLOT_SCHEMA = "conversation_id bigint, slot string, value string, event_id bigint, ts timestamp_ntz"
SESSION_SCHEMA = "conversation_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_events bigint, n_messages bigint"
REQUEST_SCHEMA = (
    "opened_event_id bigint, conversation_id bigint, form string, completed_event_id bigint, "
    "completed_at timestamp_ntz, slot_values array<string>"
)
FORM_STATE_SCHEMA = (
    "conversation_id bigint, "
    "events array<struct<ts:timestamp_ntz, event_id:bigint, event_type:string, name:string, text:string>>"
)


def open_conversation_table(
    spark: SparkSession, path: str, schema: str, *extra_keys: str
) -> PartitionedTable:
    """Return a table partitioned by conversation ID range, so all rows of a conversation share a partition."""
    return PartitionedTable(
        spark,
        path,
        schema,
        [CONVERSATION_KEY, *extra_keys],
        partition_by_id_range(CONVERSATION_KEY),
    )


def update_slots(events_df: DataFrame, out_dir: str) -> PartitionedTable:
    """Upsert the slots set by new events and delete the slots they clear.

    The streaming state is the latest write per slot. It is a max aggregate, so order and duplicates don't affect it.
    """
    writes_table = open_conversation_table(
        events_df.sparkSession, f"{out_dir}/last_writes", SLOT_SCHEMA, "slot"
    )
    slots_table = open_conversation_table(
        events_df.sparkSession, f"{out_dir}/slots", SLOT_SCHEMA, "slot"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        writes_table.upsert(batch_id, updates_df)
        slots_table.upsert(
            batch_id,
            apply_resets(writes_table.read(updates_df.select(CONVERSATION_KEY))),
            delete_where=F.isnull("value"),
        )
        drop_materialized(updates_df)

    process_available(
        get_latest_writes(events_df),
        f"{out_dir}/checkpoints/slots",
        upsert_batch,
        "update",
    )
    return slots_table


class SessionStream(WatermarkedStream):
    """Writes each session exactly once, as soon as no further event can extend it."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.sessions = BatchTable(spark, f"{out_dir}/closed", SESSION_SCHEMA)
        self._open = BatchTable(
            spark, f"{out_dir}/open", f"{SESSION_SCHEMA}, is_closed boolean"
        )

    def apply(self, batch_id: int, events_df: DataFrame, watermark: Column) -> None:
        """Merge events into the open sessions, and close those that ended over ``IDLE_GAP`` before the watermark."""
        open_df = self._open.read_batches(
            self._open.batches(before=batch_id)[-1:]
        ).filter("not is_closed")
        merged_df = merge_spans(
            event_spans(events_df).unionByName(open_df.drop("is_closed"))
        )
        stored_df = self._open.write(
            batch_id,
            merged_df.withColumn("is_closed", F.col("ended_at") + IDLE_GAP < watermark),
        )
        self.sessions.write(batch_id, stored_df.filter("is_closed"))


class RequestStream(WatermarkedStream):
    """Writes each completed form exactly once, with its validated slot values."""

    def __init__(self, spark: SparkSession, out_dir: str, forms: Forms):
        super().__init__(spark, out_dir)
        self.requests = BatchTable(spark, f"{out_dir}/completed", REQUEST_SCHEMA)
        self._states = open_conversation_table(
            spark, f"{out_dir}/conversations", FORM_STATE_SCHEMA
        )
        self._forms = forms

    def apply(self, batch_id: int, events_df: DataFrame, watermark: Column) -> None:
        """Replay new events on top of each conversation's compacted log. The log is updated last."""
        if self._states.redo(batch_id):
            return
        state_df = self._states.read(events_df.select(CONVERSATION_KEY))
        log_df = events_df.select(*EVENT_COLUMNS).unionByName(
            state_df.select(CONVERSATION_KEY, F.inline("events"))
        )
        segments_df = materialize(replay_forms(log_df, self._forms))
        self.requests.write(batch_id, completed_requests(segments_df))
        self._states.upsert(batch_id, build_compacted_log(segments_df))
        drop_materialized(segments_df)
