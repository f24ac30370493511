"""Jobs on the travel assistant's event log: messages, slots, forms, sessions and an action audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.times import elapsed_seconds
from tidewell.operators.dialogue import forms, messages, requests, slots
from tidewell.operators.dialogue.audit import audit_actions
from tidewell.operators.dialogue.log import (
    CONVERSATION_KEY,
    IS_RESET,
    deduplicate_events,
)
from tidewell.operators.dialogue.sessions import sessionize
from tidewell.operators.joins import SaltedTable, broadcast_if_small, semi_join
from tidewell.operators.offers import flight_legs
from tidewell.operators.splits import HOLDOUT_80_20, random_split
from tidewell.runtime import materialize, new_scratch_path
from tidewell.sources.files import write_reports, write_table
from tidewell.sources.responses import decode, decode_requests
from tidewell.sources.tables import load
from tidewell.streaming.dialogue import RequestStream, SessionStream, update_slots
from tidewell.streaming.forms import update_progress
from tidewell.streaming.inbox import (
    BatchSplitter,
    backfill,
    make_range_splitter,
    read_inbox,
)
from tidewell.streaming.sessions import close_sessions

EVENTS_TABLE = "dialogue_events"


def _load_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load(spark, data_dir, EVENTS_TABLE)
        .filter("event_type = 'user'")
        .select("event_id", "name", "text")
        .distinct()
    )


def _load_api_responses(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return decode(load(spark, data_dir, "api_responses", spread=True), kind)


def _batch_by_received_time() -> BatchSplitter:
    return make_range_splitter(elapsed_seconds("received_at"))


def utterance_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text and entities from every annotated message and button payload."""
    message_cols = messages.plain_text().alias(
        "plain_text"
    ), messages.payload_intent().alias("payload_intent")
    parsed_df = _load_user_messages(spark, data_dir).select(
        "event_id", *message_cols, messages.extract_entities().alias("found")
    )
    return parsed_df.selectExpr(
        "* except (found)", "found.name as entity_names", "found.value as entity_values"
    )


def intent_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an intent classifier on the example messages and 80% of the log, and classify all free-text messages."""
    training_cols = F.col("name").alias("label"), messages.plain_text().alias(
        "plain_text"
    )
    free_text_df = (
        _load_user_messages(spark, data_dir)
        .filter(~messages.is_payload())
        .select("event_id", *training_cols)
    )
    split_df = random_split(free_text_df, "event_id", HOLDOUT_80_20)
    examples = (
        load(spark, data_dir, "bot_training")
        .filter("kind = 'example'")
        .select(*training_cols)
        .dropna()
    )
    labelled_df = split_df.filter(
        (F.col("split") == "train") & (F.col("label") != messages.FALLBACK_INTENT)
    )
    train_df = examples.unionByName(labelled_df.select(*examples.columns))
    return messages.classify_intents(
        train_df, split_df.select("event_id", "split", *examples.columns)
    ).drop("plain_text")


def place_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user-entered place names to destination and airport IDs, using the stored place search responses."""
    return requests.resolve_places(
        load(spark, data_dir, EVENTS_TABLE),
        _load_api_responses(spark, data_dir, "places"),
    )


def hotel_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request for details, rooms or sights to one of the listed hotels."""
    return requests.resolve_hotels(
        load(spark, data_dir, EVENTS_TABLE),
        _load_api_responses(spark, data_dir, "hotels"),
    )


def booking_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every booking and stopover request against the offers shown to the user."""
    return requests.validate_bookings(
        load(spark, data_dir, EVENTS_TABLE),
        _load_api_responses(spark, data_dir, "flights"),
    )


def requested_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every accepted stopover request, return the flight legs of the offer shown to the user."""
    events = load(spark, data_dir, EVENTS_TABLE)
    stopover_requests = SaltedTable.of(
        requests.resolve_stopover_offers(
            events, _load_api_responses(spark, data_dir, "flights")
        )
    )
    request_ids = broadcast_if_small(
        stopover_requests.rows.select("request_id"), stopover_requests.count
    )
    flights = decode_requests(
        semi_join(load(spark, data_dir, "api_responses"), request_ids, ["request_id"]),
        "flights",
    )
    legs = stopover_requests.join(flight_legs(flights), ["request_id", "offer_index"])
    return legs.selectExpr(
        "event_id", CONVERSATION_KEY, f"* except (event_id, {CONVERSATION_KEY})"
    )


def next_action_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every logged action against the rules and stories, and write the mismatch count per conversation."""
    audit_df = materialize(
        audit_actions(
            load(spark, data_dir, EVENTS_TABLE), load(spark, data_dir, "bot_training")
        )
    )
    mismatches = audit_df.groupBy(CONVERSATION_KEY).agg(
        F.expr("count_if(status = 'mismatch') as n_mismatches")
    )
    write_reports(out_dir or new_scratch_path(spark), mismatches=mismatches)
    return audit_df


def slot_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every value entered into a form, and write the rejected entries with their text and reason."""
    events = deduplicate_events(
        load(spark, data_dir, EVENTS_TABLE).filter(f"event_type = 'slot' or {IS_RESET}")
    )
    entries = slots.validate(events).filter("event_type = 'slot'")
    validated_df = materialize(
        entries.selectExpr(
            "event_id", CONVERSATION_KEY, "name as slot", "text", "value", "reason"
        )
    )
    write_reports(
        out_dir or new_scratch_path(spark),
        rejected_entries=validated_df.filter("reason is not null").drop("value"),
    )
    return validated_df.drop("text")


def slot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current slot values for each conversation."""
    return slots.apply_resets(
        slots.get_latest_writes(load(spark, data_dir, EVENTS_TABLE))
    ).filter("value is not null")


def form_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress and the next slot to request for each conversation and form."""
    return forms.form_progress(
        load(spark, data_dir, EVENTS_TABLE),
        forms.read_forms(load(spark, data_dir, "bot_training")),
    )


def completed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completed form in the full log, including late events, to reconcile with the streaming output."""
    required_slots = forms.read_forms(load(spark, data_dir, "bot_training"))
    return forms.completed_requests(
        forms.replay_forms(
            deduplicate_events(load(spark, data_dir, EVENTS_TABLE)), required_slots
        )
    )


def dialogue_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize conversations with a 60-minute inactivity gap, and list the slots carried over into each session."""
    return sessionize(deduplicate_events(load(spark, data_dir, EVENTS_TABLE)))


def follow_slots(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Incrementally update the stored slots from the files in ``<inbox>/dialogue_events``."""
    return update_slots(read_inbox(spark, inbox, EVENTS_TABLE), out_dir).read()


def follow_sessions(
    spark: SparkSession, inbox: str, out_dir: str, final: bool = False
) -> DataFrame:
    """Write the sessions closed by the files in ``<inbox>/dialogue_events``; ``final`` flushes all open sessions."""
    stream = SessionStream(spark, f"{out_dir}/sessions")
    stream.update(read_inbox(spark, inbox, EVENTS_TABLE), final)
    return stream.sessions.read()


def follow_requests(
    spark: SparkSession, inbox: str, out_dir: str, final: bool = False
) -> DataFrame:
    """Write the requests completed in ``<inbox>/dialogue_events``, using the forms in the inbox's bot_training."""
    stream = RequestStream(
        spark,
        f"{out_dir}/requests",
        forms.read_forms(load(spark, inbox, "bot_training")),
    )
    stream.update(read_inbox(spark, inbox, EVENTS_TABLE), final)
    return stream.requests.read()


def follow_session_windows(
    spark: SparkSession, inbox: str, out_dir: str, final: bool = False
) -> DataFrame:
    """Write the sessions closed by the watermark on ``<inbox>/dialogue_events``; ``final`` flushes all open ones."""
    return close_sessions(
        read_inbox(spark, inbox, EVENTS_TABLE), f"{out_dir}/session_windows", final
    ).read()


def follow_forms(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Incrementally update the stored progress of the inbox's forms from ``<inbox>/dialogue_events``."""
    required_slots = forms.read_forms(load(spark, inbox, "bot_training"))
    return update_progress(
        read_inbox(spark, inbox, EVENTS_TABLE), required_slots, f"{out_dir}/forms"
    ).read()


def slot_state_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the streaming slot state by replaying the stored log in arrival order."""
    return backfill(
        spark,
        data_dir,
        out_dir,
        follow_slots,
        dialogue_events=_batch_by_received_time(),
    )


def dialogue_sessions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the full stored log through the session stream; events over a day late are excluded."""
    out_dir = out_dir or new_scratch_path(spark)
    backfill(
        spark,
        data_dir,
        out_dir,
        follow_sessions,
        dialogue_events=_batch_by_received_time(),
    )
    return follow_sessions(spark, f"{out_dir}/inbox", out_dir, final=True)


def completed_requests_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the full stored log through the request stream; events over a day late are excluded."""
    out_dir = out_dir or new_scratch_path(spark)
    write_table(
        load(spark, data_dir, "bot_training"), f"{out_dir}/inbox/bot_training.parquet"
    )
    backfill(
        spark,
        data_dir,
        out_dir,
        follow_requests,
        dialogue_events=_batch_by_received_time(),
    )
    return follow_requests(spark, f"{out_dir}/inbox", out_dir, final=True)


def dialogue_sessions_watermarked(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored log through session windows; events over a day late or an hour early are excluded."""
    out_dir = out_dir or new_scratch_path(spark)
    backfill(
        spark,
        data_dir,
        out_dir,
        follow_session_windows,
        dialogue_events=_batch_by_received_time(),
    )
    return follow_session_windows(spark, f"{out_dir}/inbox", out_dir, final=True)


def form_progress_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the streaming form progress by replaying the log; events over a day late are excluded."""
    out_dir = out_dir or new_scratch_path(spark)
    write_table(
        load(spark, data_dir, "bot_training"), f"{out_dir}/inbox/bot_training.parquet"
    )
    return backfill(
        spark,
        data_dir,
        out_dir,
        follow_forms,
        dialogue_events=_batch_by_received_time(),
    )


JOBS = [
    utterance_entities,
    intent_classification,
    place_resolution,
    hotel_name_resolution,
    booking_checks,
    requested_flight_legs,
    next_action_audit,
    slot_validation,
    slot_state,
    form_progress,
    completed_requests,
    dialogue_sessions,
    follow_slots,
    follow_sessions,
    follow_requests,
    follow_session_windows,
    follow_forms,
    slot_state_stream,
    dialogue_sessions_stream,
    completed_requests_stream,
    dialogue_sessions_watermarked,
    form_progress_stream,
]
