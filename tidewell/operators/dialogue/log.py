"""Event ordering and forward filling within conversations.

Conversations can be heavily skewed (a shared account may hold a large share of all events), so none is sorted whole.
Each is split into hourly chunks, with bursts split further, and only one summary row per chunk is combined.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.times import time_bucket
from tidewell.operators.ordering import forward_fill

CONVERSATION_KEY = "conversation_id"
EVENT_ORDER = ["ts", "event_id"]
EVENT_COLUMNS = [CONVERSATION_KEY, *EVENT_ORDER, "event_type", "name", "text"]
CHUNK_DURATION = timedelta(hours=1)

IS_RESET = "(event_type = 'action' and name = 'reset_slots')"


def is_event(event_type: str, *names: str) -> Column:
    """Return a predicate matching events with the given type and any of the given names."""
    return (F.col("event_type") == event_type) & F.col("name").isin(*names)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop duplicate events, assuming rows with the same event ID are identical."""
    return events.select(*EVENT_COLUMNS).distinct()


def forward_fill_since_reset(
    events: DataFrame, fill_specs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Forward-fill a column for each (condition, value) pair from the latest event matching the condition.

    The current event is included, and a reset sets all values back to null.
    """
    # Wrap values in a struct so that nulls are forward-filled too.
    updates = {
        name: F.when(
            condition | F.expr(IS_RESET),
            F.struct(F.when(condition, value).alias("value")),
        )
        for name, (condition, value) in fill_specs.items()
    }
    filled = forward_fill(
        events,
        [CONVERSATION_KEY],
        EVENT_ORDER,
        time_bucket("ts", CHUNK_DURATION),
        updates,
    )
    return filled.withColumns({name: F.col(f"{name}.value") for name in fill_specs})
