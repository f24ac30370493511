"""Validate slots (the values the assistant stores per conversation) and rebuild their current state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.dialogue.log import (
    CONVERSATION_KEY,
    IS_RESET,
    is_event,
    forward_fill_since_reset,
)

PLACE_SLOTS = ("place", "origin", "destination")
DATE_SLOTS = ("depart_date", "return_date")
COUNT_SLOTS = ("people", "rooms")

DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
POSITIVE_INTEGER_PATTERN = r"\A *\+?0*([1-9]\d*) *\z"


def _numeric_sort_key(digits: Column) -> Column:
    """Build a numeric sort key for digit strings of any length that have no leading zeros."""
    return F.struct(F.length(digits).alias("length"), digits.alias("digits"))


def _validate_formats(events: DataFrame, strict: bool) -> DataFrame:
    """Validate the format of each slot value independently of other slots."""
    text = F.col("text")
    is_count = is_event("slot", *COUNT_SLOTS)
    is_date = text.rlike(DATE_PATTERN) & (
        text.try_cast("date").isNotNull() if strict else F.lit(True)
    )
    reason = (
        F.when(is_event("slot", *PLACE_SLOTS) & (text == ""), "empty")
        .when(is_event("slot", *DATE_SLOTS) & text.isNotNull() & ~is_date, "bad_date")
        .when(is_count & ~text.rlike(INTEGER_PATTERN), "not_integer")
        .when(is_count & ~text.rlike(POSITIVE_INTEGER_PATTERN), "not_positive")
    )
    normalised_value = F.when(
        is_count, F.regexp_extract(text, POSITIVE_INTEGER_PATTERN, 1)
    ).when(F.col("event_type") == "slot", text)
    return events.withColumn("reason", reason).withColumn(
        "value", F.when(F.isnull("reason"), normalised_value)
    )


def _validate_cross_slot_limits(events: DataFrame, strict: bool) -> DataFrame:
    """Validate slot values against the valid value of a related slot as of the same event."""
    value = F.col("value")
    limit_slots = ["people", "depart_date"] if strict else ["people"]
    exceeds_people = F.isnotnull("people") & (
        _numeric_sort_key(value) > _numeric_sort_key(F.col("people"))
    )
    conflict = F.when(is_event("slot", "rooms") & exceeds_people, "too_many_rooms")
    if strict:
        conflict = conflict.when(
            is_event("slot", "return_date") & (value < F.col("depart_date")),
            "before_departure",
        )
    return (
        forward_fill_since_reset(
            events, {slot: (is_event("slot", slot), value) for slot in limit_slots}
        )
        .withColumns(
            {
                "reason": F.coalesce("reason", conflict),
                "value": F.when(conflict.isNull(), value),
            }
        )
        .drop(*limit_slots)
    )


def validate(events: DataFrame, strict: bool = False) -> DataFrame:
    """Add the normalised ``value`` or the rejection ``reason`` to each slot event; other events pass through.

    Dates are only checked for format unless ``strict`` is set, which also requires valid calendar dates and a return
    no earlier than the departure. Only resets and slots with cross-slot constraints are shuffled and deduplicated.
    """
    format_checked = _validate_formats(events, strict)
    is_cross_slot_event = is_event(
        "slot", *COUNT_SLOTS, *(DATE_SLOTS if strict else ())
    ) | F.expr(IS_RESET)
    return _validate_cross_slot_limits(
        format_checked.filter(is_cross_slot_event).distinct(), strict
    ).unionByName(format_checked.filter(~is_cross_slot_event))


def get_latest_writes(events: DataFrame) -> DataFrame:
    """Return the latest event per conversation and ``slot`` from a batch or stream; resets have a null slot."""
    writes = events.filter(f"event_type = 'slot' or {IS_RESET}")
    writes_by_slot = writes.groupBy(
        CONVERSATION_KEY, F.expr("if(event_type = 'slot', name, null) as slot")
    )
    latest = writes_by_slot.agg(F.expr("max(struct(ts, event_id, text)) as last"))
    return latest.selectExpr(
        CONVERSATION_KEY, "slot", "last.text as value", "last.event_id", "last.ts"
    )


def apply_resets(writes: DataFrame) -> DataFrame:
    """Return the slot rows from ``get_latest_writes``, with a null ``value`` where a later reset has cleared it."""
    latest_reset = F.expr("max(if(slot is null, struct(ts, event_id), null))").over(
        Window.partitionBy(CONVERSATION_KEY)
    )
    is_current = latest_reset.isNull() | (F.struct("ts", "event_id") > latest_reset)
    return writes.withColumn("value", F.when(is_current, F.col("value"))).filter(
        "slot is not null"
    )
