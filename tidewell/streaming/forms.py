"""Per-conversation form progress, tracked in keyed streaming state.

A conversation's state holds only the events that can still affect its progress: the latest write to each required
slot, the latest reset and the latest opened form. A ``rooms`` write is validated against the preceding ``people``
write, so superseded ``people`` writes are retained while a late ``rooms`` write could still follow them, then evicted
by a timeout. Retained events apply immediately, so progress is exact after every batch and no final flush is needed.

Each task applies the same compaction before the shuffle, so a hot key (a shared account) sends few events per task.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewell.operators.dialogue.forms import Forms, form_progress
from tidewell.operators.dialogue.log import CONVERSATION_KEY, IS_RESET, is_event
from tidewell.operators.dialogue.slots import COUNT_SLOTS
from tidewell.runtime import drop_materialized, materialize
from tidewell.sources.upserts import PartitionedTable
from tidewell.streaming.dialogue import open_conversation_table
from tidewell.streaming.inbox import process_available
from tidewell.streaming.screening import (
    OUT_OF_ORDER_FILE_TOLERANCE,
    from_micros,
    to_interval_string,
    screen,
    to_micros,
)
from tidewell.streaming.settling import ALLOWED_LATENESS

PROGRESS_SCHEMA = "conversation_id bigint, form string, n_filled int, next_slot string, complete boolean, is_latest boolean"
EVENT_SCHEMA = "micros bigint, event_id bigint, role string, event_type string, name string, text string"
ALLOWED_LATENESS_MICROS = ALLOWED_LATENESS // timedelta(microseconds=1)
PEOPLE, ROOMS = "slot people", "slot rooms"


class Event(NamedTuple):
    """An event held in state. A later event supersedes an earlier one with the same ``role``."""

    micros: int
    event_id: int
    role: str
    event_type: str
    name: str
    text: str | None


STATE_EVENT_COLUMNS = pd.Index([CONVERSATION_KEY, *Event._fields])


def compact_events(
    events: Iterable[Event], watermark: int | None = None
) -> tuple[list[Event], int | None]:
    """Return the events that can still affect form progress, assuming none older than ``watermark`` will arrive.

    Also return the time the watermark must pass for all temporarily retained events to expire, or None if none exist.
    """
    sorted_events = sorted({event.event_id: event for event in events}.values())
    latest_by_role = {event.role: event for event in sorted_events}
    expires_at = None
    retained = set(latest_by_role.values())
    rooms_event = latest_by_role.get(ROOMS)
    for people_event, successor in pairwise(
        event for event in sorted_events if event.role == PEOPLE
    ):
        if rooms_event and people_event < rooms_event:
            if rooms_event < successor:
                retained.add(people_event)
        elif watermark is None or successor.micros >= watermark:
            retained.add(people_event)
            expires_at = successor.micros
    return sorted(retained), expires_at


def _iter_events(pdf: pd.DataFrame) -> Iterator[Event]:
    return map(Event, *(pdf[name].tolist() for name in Event._fields))


def _compact_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        by_conversation, max_received = defaultdict(list), pdf["received"].max()
        for conversation_id, event in zip(
            pdf[CONVERSATION_KEY].tolist(), _iter_events(pdf)
        ):
            by_conversation[conversation_id].append(event)
        compacted_rows = [
            (key, *event)
            for key, events in by_conversation.items()
            for event in compact_events(events)[0]
        ]
        yield pd.DataFrame(compacted_rows, columns=STATE_EVENT_COLUMNS).assign(
            received=max_received
        )


def _project_state_input(watermarked_df: DataFrame) -> DataFrame:
    """Project to three primitive columns, since Spark converts every column to pandas separately for each group."""
    event_json = F.to_json(F.struct(*Event._fields), {"ignoreNullFields": "false"})
    # Timestamps are the most expensive to convert. Epoch microseconds work for the watermark if the metadata is kept.
    received_micros = F.unix_micros("received").alias(
        "received", metadata=watermarked_df.schema["received"].metadata
    )
    return watermarked_df.select(
        CONVERSATION_KEY, event_json.alias("event"), received_micros
    )


def _update_conversation_state(
    key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a conversation's new events into its state and emit the compacted events. Emit nothing on timeout."""
    watermark = 1_000 * state.getCurrentWatermarkMs() - ALLOWED_LATENESS_MICROS
    events = [Event(*row) for row in state.get[0]] if state.exists else []
    for pdf in [] if state.hasTimedOut else arrived:
        events, _ = compact_events(
            [*events, *(Event(**json.loads(event)) for event in pdf["event"].tolist())]
        )
    events, expires_at = compact_events(events, watermark)
    state.update(([tuple(event) for event in events],))
    if expires_at is not None:
        state.setTimeoutTimestamp((expires_at + ALLOWED_LATENESS_MICROS) // 1_000 + 1)
    if not state.hasTimedOut:
        # Build the DataFrame from a single object array to skip per-column dtype inference.
        values = np.array([(*key, *event) for event in events], object)
        yield pd.DataFrame(values, columns=STATE_EVENT_COLUMNS, dtype=object)


def stream_conversation_updates(events_df: DataFrame, forms: Forms) -> DataFrame:
    """Return a stream of the compacted events of each conversation that received new events."""
    is_slot_write = is_event("slot", *set(COUNT_SLOTS).union(*forms.values()))
    role = F.when(
        is_slot_write | F.expr(IS_RESET), F.concat_ws(" ", "event_type", "name")
    )
    tagged_df = events_df.select(
        CONVERSATION_KEY,
        to_micros("ts").alias("micros"),
        "event_id",
        role.when(is_event("action", *forms), "form").otherwise("other").alias("role"),
        "event_type",
        "name",
        F.when(is_slot_write, F.col("text")).alias("text"),
        to_micros("received_at").alias("received"),
    )
    schema = f"{CONVERSATION_KEY} bigint, {EVENT_SCHEMA}"
    state_schema = f"events array<struct<{EVENT_SCHEMA}>>"
    compacted_df = tagged_df.mapInPandas(_compact_batches, f"{schema}, received bigint")
    timestamped_df = compacted_df.withColumn("received", F.timestamp_micros("received"))
    conversations = _project_state_input(
        timestamped_df.withWatermark(
            "received", to_interval_string(OUT_OF_ORDER_FILE_TOLERANCE)
        )
    ).groupBy(CONVERSATION_KEY)
    updates_df = conversations.applyInPandasWithState(
        _update_conversation_state,
        schema,
        state_schema,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return updates_df.withColumn("ts", from_micros(F.col("micros"))).drop(
        "micros", "role"
    )


def update_progress(
    events_df: DataFrame, forms: Forms, out_dir: str
) -> PartitionedTable:
    """Upsert form progress for conversations with new events. Events more than a day late are quarantined."""
    table = open_conversation_table(
        events_df.sparkSession, f"{out_dir}/progress", PROGRESS_SCHEMA, "form"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        if not updates_df.isEmpty():
            table.upsert(batch_id, form_progress(updates_df, forms))
        drop_materialized(updates_df)

    on_time_df = screen(
        events_df, F.col("received_at") <= F.col("ts") + ALLOWED_LATENESS, out_dir
    )
    process_available(
        stream_conversation_updates(on_time_df, forms),
        f"{out_dir}/checkpoints/progress",
        upsert_batch,
        "update",
    )
    return table
