"""Progress and completion tracking for forms, which request a list of slots in order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.dialogue.log import (
    CONVERSATION_KEY,
    IS_RESET,
    is_event,
    forward_fill_since_reset,
)
from tidewell.operators.dialogue.slots import COUNT_SLOTS, validate
from tidewell.runtime import collect_bounded, materialize

MAX_FORM_STEPS = 1_000

Forms = Mapping[str, Sequence[str]]


def read_forms(training: DataFrame) -> Forms:
    """Return the required slots of every form in the assistant's training files."""
    steps = training.filter("kind = 'form'").select("title", "step", "name")
    forms = {}
    for title, _, slot in sorted(collect_bounded(steps, MAX_FORM_STEPS, "form steps")):
        forms.setdefault(title, []).append(slot)
    return forms


def _slot_columns(forms: Forms) -> dict[str, str]:
    """Map each slot required by a form or by validation to a column name."""
    return {
        slot: f"slot_{i}"
        for i, slot in enumerate(sorted(set(COUNT_SLOTS).union(*forms.values())))
    }


def _build_form_map(forms: Forms, sql_template: str) -> Column:
    """Build a map from form name to a string array, applying ``sql_template`` to each of the form's slot columns."""
    columns = _slot_columns(forms)
    arrays = (
        f"array({', '.join(sql_template.format(columns[slot]) for slot in slots)})"
        for slots in forms.values()
    )
    names = F.lit(list(forms)).cast("array<string>")
    values = F.expr(f"array({', '.join(arrays)})")
    return F.map_from_arrays(names, values.cast("array<array<string>>"))


def form_progress(events: DataFrame, forms: Forms) -> DataFrame:
    """Return the number of validly filled slots and the next slot to request, per conversation and form."""
    event = F.expr("struct(struct(ts, event_id) as place, name, value)")
    conditions = {
        column: is_event("slot", slot) for slot, column in _slot_columns(forms).items()
    }
    conditions |= {"reset": F.expr(IS_RESET), "opened": is_event("action", *forms)}
    latest_event_aggs = [
        F.max(F.when(condition, event)).alias(name)
        for name, condition in conditions.items()
    ]
    conversations = validate(events).groupBy(CONVERSATION_KEY).agg(*latest_event_aggs)

    values_by_form = _build_form_map(
        forms, "if(reset.place > {0}.place, null, {0}.value)"
    )
    form_states = conversations.select(
        CONVERSATION_KEY, "opened", F.explode(values_by_form).alias("form", "values")
    )
    slots_by_form = F.create_map(
        *(F.lit(item) for form, slots in forms.items() for item in (form, list(slots)))
    )
    slots = slots_by_form.cast("map<string, array<string>>")[F.col("form")]
    return form_states.withColumn(
        "missing", F.filter(slots, lambda _, i: F.get("values", i).isNull())
    ).selectExpr(
        CONVERSATION_KEY,
        "form",
        "size(values) - size(missing) as n_filled",
        "get(missing, 0) as next_slot",
        "size(missing) = 0 as complete",
        "form <=> opened.name as is_latest",
    )


def replay_forms(events: DataFrame, forms: Forms) -> DataFrame:
    """Group each conversation's events into sessions by form activation (or no active form) and aggregate each one.

    ``completion`` is the first event after which all of the form's slots are filled. ``last`` is the final event,
    along with the valid slot entries at that point.
    """
    columns = _slot_columns(forms)
    is_form_start = is_event("action", *forms)
    form_events = events.filter(
        is_event("slot", *columns) | is_form_start | F.expr(IS_RESET)
    )
    entry = F.expr("struct(ts, event_id, event_type, name, value as text)")
    fill_specs = {
        column: (is_event("slot", slot), entry) for slot, column in columns.items()
    }
    states = forward_fill_since_reset(
        materialize(validate(form_events)),
        {**fill_specs, "opened": (is_form_start, entry)},
    )
    active_entries = (
        f"filter(array({', '.join(columns.values())}), entry -> entry.text is not null)"
    )
    is_complete = "forall(slot_values, value -> value is not null)"
    return (
        states.withColumn(
            "slot_values",
            F.try_element_at(_build_form_map(forms, "{0}.text"), "opened.name"),
        )
        .groupBy(CONVERSATION_KEY, "opened")
        .agg(
            F.expr(
                f"min(if({is_complete}, struct(ts, event_id, slot_values), null)) as completion"
            ),
            F.expr(f"max(struct(ts, event_id, {active_entries} as entries)) as last"),
        )
    )


def completed_requests(form_sessions: DataFrame) -> DataFrame:
    """Return the completed forms from the output of ``replay_forms``."""
    return form_sessions.filter("completion is not null").selectExpr(
        "opened.event_id as opened_event_id",
        CONVERSATION_KEY,
        "opened.name as form",
        "completion.event_id as completed_event_id",
        "completion.ts as completed_at",
        "completion.slot_values",
    )


def build_compacted_log(form_sessions: DataFrame) -> DataFrame:
    """Return the ``events`` needed to restore each conversation's final state: filled slots and any open form."""
    events = "array_compact(array_append(last.entries, if(completion is null, opened, null)))"
    return form_sessions.groupBy(CONVERSATION_KEY).agg(
        F.expr(f"max_by({events}, (last.ts, last.event_id)) as events")
    )
