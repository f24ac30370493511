from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.built_tables import START
from tests.plain_travel import Replay
from tests.support import assert_rows, read_rows, runs, write_inputs
from tidewell.operators import ordering
from tidewell.operators.dialogue.slots import validate
from tidewell.plans import assistant
from tidewell.sources.tables import load

BATCH_JOBS = [
    assistant.utterance_entities,
    assistant.place_resolution,
    assistant.hotel_name_resolution,
    assistant.booking_checks,
    assistant.requested_flight_legs,
    assistant.next_action_audit,
    assistant.slot_validation,
    assistant.slot_state,
    assistant.form_progress,
    assistant.completed_requests,
    assistant.dialogue_sessions,
]
STREAM_JOBS = [
    assistant.slot_state_stream,
    assistant.dialogue_sessions_stream,
    assistant.completed_requests_stream,
]


@pytest.mark.parametrize(
    "query",
    [
        assistant.booking_checks,
        assistant.next_action_audit,
        assistant.completed_requests,
    ],
)
def test_chunking_skewed_hours_preserves_results(spark, built_dir, monkeypatch, query):
    monkeypatch.setattr(ordering, "CHUNK_ROWS", 3)
    assert_rows(query(spark, built_dir), getattr(Replay(built_dir), query.__name__)())


@pytest.mark.parametrize(
    "follow, folder, expected",
    [
        (assistant.follow_sessions, "sessions", Replay.dialogue_sessions_stream),
        (assistant.follow_requests, "requests", Replay.completed_requests_stream),
    ],
)
def test_streams_handle_lost_commits_and_cross_batch_duplicates(
    spark, built_dir, tmp_path, follow, folder, expected
):
    events = read_rows(f"{built_dir}/dialogue_events.parquet")
    duplicate_indices = (
        i for i in range(900, len(events)) if events[i - 1] == events[i]
    )
    split_index = next(
        i for i in duplicate_indices if events[i]["ts"] == events[i]["received_at"]
    )
    write_inputs(
        tmp_path / "inbox", bot_training=read_rows(f"{built_dir}/bot_training.parquet")
    )
    write_inputs(
        tmp_path / "inbox/dialogue_events/first", dialogue_events=events[:split_index]
    )
    follow(spark, f"{tmp_path}/inbox", str(tmp_path))
    for commit in (tmp_path / folder / "checkpoint/commits").iterdir():
        commit.unlink()
    write_inputs(
        tmp_path / "inbox/dialogue_events/second", dialogue_events=events[split_index:]
    )

    assert_rows(
        follow(spark, f"{tmp_path}/inbox", str(tmp_path), final=True),
        expected(Replay(built_dir)),
    )
    late_event_ids = {
        event["event_id"]
        for event in events
        if event["received_at"] - event["ts"] > timedelta(hours=24)
    }
    assert {
        event["event_id"] for event in read_rows(tmp_path / folder / "too_late")
    } == late_event_ids


@pytest.mark.parametrize(
    "final, days, complaint",
    [(False, 1, "out of received_at order"), (True, 9, "final input")],
)
def test_stream_fails_if_input_would_change_stored_sessions(
    spark, tmp_path, final, days, complaint
):
    def write_event(event_id, days):
        timestamp = START + timedelta(days=days)
        event = event_id, 1, timestamp, timestamp, "user", "hello"
        write_inputs(tmp_path / f"dialogue_events/{event_id}", dialogue_events=[event])

    write_event(1, days=9)
    stored_count = assistant.follow_sessions(
        spark, str(tmp_path), f"{tmp_path}/out", final
    ).count()
    write_event(2, days)
    with pytest.raises(StreamingQueryException, match=complaint):
        assistant.follow_sessions(spark, str(tmp_path), f"{tmp_path}/out")
    assert read_rows(tmp_path / "out/sessions/too_late") == []
    assert len(read_rows(tmp_path / "out/sessions/closed")) == stored_count
    reprocessed_df = assistant.follow_sessions(
        spark, str(tmp_path), f"{tmp_path}/new", final=True
    )
    assert sum(session.n_events for session in reprocessed_df.collect()) == 2


def test_strict_validation_rejects_invalid_and_out_of_order_dates(spark, tmp_path):
    slot_values = [("depart_date", "2025-13-45"), ("depart_date", "2025-05-02")]
    slot_values += [("return_date", "2025-05-01"), ("return_date", None)]
    input_dir = write_inputs(
        tmp_path,
        dialogue_events=[
            (i, 1, START, START, "slot", *x) for i, x in enumerate(slot_values)
        ],
    )
    validated_df = validate(
        load(spark, input_dir, "dialogue_events"), strict=True
    ).select("event_id", "reason")
    assert_rows(
        validated_df, [(0, "bad_date"), (1, None), (2, "before_departure"), (3, None)]
    )
