"""Sessionization: split a conversation's events at inactivity gaps longer than ``IDLE_GAP``.

Events in the same time bucket of that length always share a session, so they are pre-aggregated into one span
per bucket. Window partition sizes are then bounded by a conversation's duration rather than its event count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.times import time_bucket
from tidewell.operators.dialogue.log import CONVERSATION_KEY, IS_RESET

IDLE_GAP = timedelta(minutes=60)


def _period() -> Column:
    return time_bucket("ts", IDLE_GAP).alias("period")


def _event_span_aggregates() -> list[Column]:
    aggregates = [
        "min(ts) started_at",
        "max(ts) ended_at",
        "count(*) n_events",
        "count_if(event_type = 'user') n_messages",
    ]
    return [F.expr(aggregate) for aggregate in aggregates]


def _with_session_number(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(CONVERSATION_KEY).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "is_later", F.col("started_at") > previous_end + IDLE_GAP
    )
    return flagged.withColumn(
        "session_number", (F.count_if("is_later").over(window) + 1).cast("int")
    )


def _merged_span_aggregates(condition: Column | bool = True) -> list[Column]:
    aggregates = {
        "started_at": F.min,
        "ended_at": F.max,
        "n_events": F.sum,
        "n_messages": F.sum,
    }
    return [
        aggregate(F.when(F.lit(condition), F.col(name))).alias(name)
        for name, aggregate in aggregates.items()
    ]


def event_spans(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into spans that each lie within one session."""
    return (
        events.groupBy(CONVERSATION_KEY, _period())
        .agg(*_event_span_aggregates())
        .drop("period")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into sessions. Spans may overlap and may include previously computed sessions."""
    return (
        _with_session_number(spans)
        .groupBy(CONVERSATION_KEY, "session_number")
        .agg(*_merged_span_aggregates())
        .drop("session_number")
    )


def sessionize(events: DataFrame) -> DataFrame:
    """Group deduplicated events into numbered sessions, listing the ``carried_slots`` set at the start of each."""
    group_columns = F.expr("if(event_type = 'slot', name, null) as slot"), F.expr(
        f"{IS_RESET} as is_reset"
    )
    last_event = F.expr("max(struct(ts, event_id, text is not null as is_set)) as last")
    spans = _with_session_number(
        events.groupBy(CONVERSATION_KEY, _period(), *group_columns).agg(
            *_event_span_aggregates(), last_event
        )
    )

    # A slot value carries forward up to and including the session that overwrites or resets it.
    descending_window = Window.partitionBy(CONVERSATION_KEY).orderBy(F.desc("last"))
    last_carried_session = F.least(
        F.lead("session_number").over(
            Window.partitionBy(CONVERSATION_KEY, "slot").orderBy("last")
        ),
        F.expr("min(if(is_reset, session_number, null))").over(descending_window),
        F.max("session_number").over(descending_window),
    )
    session_range = "sequence(session_number, if(slot is not null and last.is_set, until, session_number))"
    carried_slots = F.expr(
        "sort_array(collect_list(if(sessions_later > 0, slot, null))) as carried_slots"
    )
    return (
        spans.withColumn("until", last_carried_session)
        .selectExpr(
            "* except (session_number)",
            f"posexplode({session_range}) as (sessions_later, reached)",
        )
        .groupBy(CONVERSATION_KEY, F.col("reached").alias("session_number"))
        .agg(*_merged_span_aggregates(F.col("sessions_later") == 0), carried_slots)
    )
