"""Audit the assistant's logged actions against the rules and stories it was trained on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.arrays import collect_in_order, last_n
from tidewell.functions.times import time_bucket
from tidewell.operators.dialogue.log import (
    CHUNK_DURATION,
    CONVERSATION_KEY,
    EVENT_ORDER,
)
from tidewell.operators.ordering import top_per_group, with_chunks
from tidewell.operators.text.lexicon import Lexicon

MAX_HISTORY = 5


def _step() -> Column:
    return F.array("event_type", "name")


def _build_action_lookup(training: DataFrame) -> Lexicon:
    """Map each training context to its top-priority action, preferring rules, then longer contexts, then name order."""
    context_window = (
        Window.partitionBy("kind", "title")
        .orderBy("step")
        .rowsBetween(-MAX_HISTORY, -1)
    )
    steps = training.filter("kind in ('story', 'rule')").withColumn(
        "context", F.collect_list(_step()).over(context_window)
    )
    best_action = F.expr(
        "min(struct(kind = 'story' as is_story, -size(context) as shortness, name)) as value"
    )
    actions = steps.filter("event_type = 'action' and size(context) > 0")
    return Lexicon(actions.groupBy(F.to_json("context").alias("term")).agg(best_action))


def _with_history(events: DataFrame) -> DataFrame:
    """Add each event's preceding steps as ``history``, seeding each chunk with the last steps of earlier chunks."""
    chunked = with_chunks(
        events,
        [CONVERSATION_KEY],
        EVENT_ORDER,
        time_bucket("ts", CHUNK_DURATION),
        "chunk",
    )
    steps = chunked.withColumn("steps", F.array(_step()))
    last_steps = top_per_group(
        steps,
        [CONVERSATION_KEY, "chunk"],
        [F.desc(name) for name in EVENT_ORDER],
        MAX_HISTORY,
    )
    chunk_tails = last_steps.groupBy(CONVERSATION_KEY, "chunk").agg(
        collect_in_order(_step(), -F.col("position")).alias("steps")
    )

    def collect_history(window) -> Column:
        return last_n(
            F.flatten(
                F.collect_list("steps").over(window.rowsBetween(-MAX_HISTORY, -1))
            ),
            MAX_HISTORY,
        )

    seeds = chunk_tails.withColumn(
        "steps", collect_history(Window.partitionBy(CONVERSATION_KEY).orderBy("chunk"))
    )
    history = collect_history(
        Window.partitionBy(CONVERSATION_KEY, "chunk").orderBy(*EVENT_ORDER)
    )
    seeded = steps.unionByName(seeds, allowMissingColumns=True).withColumn(
        "history", history
    )
    return seeded.filter("event_id is not null").drop("chunk", "steps")


def audit_actions(events: DataFrame, training: DataFrame) -> DataFrame:
    """Return each logged action with its ``expected`` action and a ``status`` of match, mismatch or unknown."""
    turns = (
        events.filter("event_type != 'slot'")
        .select(CONVERSATION_KEY, *EVENT_ORDER, "event_type", "name")
        .distinct()
    )
    actions = _with_history(turns).filter("event_type = 'action'")
    contexts = F.expr(
        f"transform(history, (step, i) -> to_json(slice(history, i + 1, {MAX_HISTORY})))"
    )
    matched = _build_action_lookup(training).lookup(
        actions, "event_id", contexts, "matches"
    )
    audited = matched.selectExpr(
        "event_id",
        CONVERSATION_KEY,
        "name as action",
        "array_min(matches).name as expected",
    )
    status = "case when expected is null then 'unknown' when expected = action then 'match' else 'mismatch' end"
    return audited.withColumn("status", F.expr(status))
