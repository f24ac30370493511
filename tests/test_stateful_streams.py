"""Tests for stateful streaming queries that use Spark's state store and a watermark."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.built_tables import START
from tests.support import assert_rows, runs, write_inputs
from tidewell.plans import assistant
from tidewell.streaming.forms import (
    PEOPLE,
    ROOMS,
    Event,
    stream_conversation_updates,
    compact_events,
)
from tidewell.streaming.inbox import process_available, read_inbox

HOUR = timedelta(hours=1)


class EventFileSource:
    """Writes synthetic events as (id, conversation, event hour, arrival hour, type, name, text), one file per call."""

    def __init__(self, folder):
        self.folder, self.n_files = folder, 0
        form_rows = [
            ("form", "stay", step, "slot", slot)
            for step, slot in enumerate(["people", "rooms"])
        ]
        self.path = write_inputs(folder, bot_training=form_rows)

    def deliver(self, *events):
        self.n_files += 1
        rows = [
            (*event[:2], START + event[2] * HOUR, START + event[3] * HOUR, *event[4:])
            for event in events
        ]
        write_inputs(
            self.folder / f"dialogue_events/{self.n_files}", dialogue_events=rows
        )
        return self.path


def delete_last_commit(checkpoint):
    last_batch_id = max(
        int(commit.name) for commit in checkpoint.glob("commits/[0-9]*")
    )
    for file in checkpoint.glob(f"commits/*{last_batch_id}*"):
        file.unlink()


def test_late_event_merges_open_sessions_after_restart(spark, tmp_path):
    source = EventFileSource(tmp_path / "inbox")
    out_dir = tmp_path / "out"
    user_message = ("user", "hello")

    def run_stream(*events):
        return assistant.follow_session_windows(
            spark, source.deliver(*events), str(out_dir)
        )

    assert_rows(
        run_stream((1, 1, 0, 0, *user_message), (2, 1, 2, 2, *user_message)), []
    )
    delete_last_commit(out_dir / "session_windows/checkpoints/sessions")
    closed_sessions = run_stream(
        (2, 1, 2, 2, *user_message),
        (3, 1, 1, 25, *user_message),
        (4, 2, 900, 25, *user_message),
        (5, 2, 40, 40, *user_message),
    )
    assert_rows(closed_sessions, [(1, START, START + 2 * HOUR, 3, 3)])
    with pytest.raises(StreamingQueryException, match="out of received_at order"):
        run_stream((6, 1, 3, 3, *user_message))


def test_late_slot_events_update_progress_and_timeout_evicts_pending_events(
    spark, tmp_path
):
    source = EventFileSource(tmp_path / "inbox")
    checkpoint = tmp_path / "forms/checkpoints/progress"

    def run_and_get_next_slot(*events):
        progress = assistant.follow_forms(spark, source.deliver(*events), str(tmp_path))
        return progress.where("conversation_id = 1").first().next_slot

    def get_state_size():
        states = (
            spark.read.format("statestore")
            .load(str(checkpoint))
            .where("key.conversation_id = 1")
        )
        return len(states.first().value.groupState.events)

    superseded_events = [
        (100 + n, 1, 1, 1, "slot", ["people", "rooms"][n % 2], "9")
        for n in range(3_000)
    ]
    people_events = [
        (hour, 1, hour, hour, "slot", "people", text)
        for hour, text in [(2, "1"), (6, "5"), (7, "6")]
    ]
    assert (
        run_and_get_next_slot(*superseded_events, *people_events) is None
        and get_state_size() == 5
    )
    delete_last_commit(checkpoint)
    assert run_and_get_next_slot((10, 1, 4, 8, "slot", "rooms", "2")) == "rooms"
    assert (
        run_and_get_next_slot(
            (11, 1, 3, 27, "slot", "people", "2"),
            (12, 1, 5, 30, "action", "reset_slots"),
        )
        is None
    )
    assert get_state_size() == 4
    assert (
        run_and_get_next_slot((13, 2, 99, 99, "user", "hello")) is None
        and get_state_size() == 3
    )


def test_stateful_operator_receives_three_primitive_columns(spark, tmp_path):
    events = read_inbox(
        spark,
        EventFileSource(tmp_path).deliver((1, 1, 0, 0, "user", "hello")),
        "dialogue_events",
    )
    plan_node = (
        stream_conversation_updates(events, {"stay": ["people"]})
        ._jdf.queryExecution()
        .analyzed()
    )
    while plan_node.nodeName() != "FlatMapGroupsInPandasWithState":
        plan_node = plan_node.child()
    types = [
        field.dataType().simpleString() for field in plan_node.child().schema().fields()
    ]
    assert types == ["bigint", "string", "bigint"]


def test_state_preserves_edge_case_values_deduplicates_and_respects_watermark(
    spark, tmp_path
):
    # Synthetic slot values, including characters that need escaping.
    texts = [None, "", "null", ' "a"\\n\n\x00\u2028', "Zürich 🏨"]
    source = EventFileSource(tmp_path / "inbox")
    slots = [f"slot {n}" for n in range(len(texts))]
    max_id = 2**63 - 1

    def collect_updates(*events):
        stream = stream_conversation_updates(
            read_inbox(spark, source.deliver(*events), "dialogue_events"),
            {"odd": slots},
        )
        stream = stream.select("event_id", "conversation_id", "name", "text")
        rows = []
        process_available(
            stream,
            str(tmp_path / "checkpoint"),
            lambda batch, _: rows.extend(batch.collect()),
            "update",
        )
        return sorted(map(tuple, rows))

    slot_events = [
        (max_id - n, -max_id, 5, 5, "slot", slots[n], text)
        for n, text in enumerate(texts)
    ]
    expected = sorted((*event[:2], *event[5:]) for event in slot_events)
    assert collect_updates(*slot_events, *slot_events) == expected
    on_time_event = (1, -max_id, 4, 4.001, "user", "hello")
    late_event = (2, 7, 4, 4, "user", "hello")
    assert collect_updates(on_time_event) == [(1, -max_id, "hello", None), *expected]
    assert collect_updates(late_event) == []


def get_final_state(events):
    """Return the latest event per role, and the people event used to validate the latest rooms event."""
    latest_by_role, people_event = {}, None
    for event in sorted(events):
        latest_by_role[event.role] = event
        people_event = (
            latest_by_role.get(PEOPLE) if event.role == ROOMS else people_event
        )
    return latest_by_role, people_event


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.tuples(
                st.integers(0, 6), st.sampled_from([PEOPLE, PEOPLE, ROOMS, "other"])
            ),
            max_size=5,
        )
    )
)
def test_compaction_preserves_final_state(batches):
    state, all_events = [], []
    for watermark, batch in enumerate(batches):
        indexed_batch = enumerate(batch, len(all_events))
        new_events = [
            Event(watermark + offset, -index, role, "", "", None)
            for index, (offset, role) in indexed_batch
        ]
        all_events += new_events
        state, _ = compact_events(
            [*state, *compact_events(new_events)[0]], watermark + 1
        )
        assert get_final_state(state) == get_final_state(all_events)
    compacted, next_timeout = compact_events(state, len(batches) + 7)
    assert len(compacted) <= 4 and next_timeout is None
