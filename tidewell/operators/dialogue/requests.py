"""Resolving what users ask for against what the travel service had answered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.strings import normalise_name
from tidewell.operators.dialogue.log import (
    IS_RESET,
    deduplicate_events,
    is_event,
    forward_fill_since_reset,
)
from tidewell.operators.dialogue.messages import entity_values
from tidewell.operators.dialogue.slots import PLACE_SLOTS
from tidewell.operators.offers import shown_hotels
from tidewell.runtime import materialize

HOTEL_QUESTION_INTENTS = ("hotel_info", "show_rooms", "show_sights")
BOOKING_INTENTS = ("book_room", "book_flight", "show_stops")


def resolve_places(events: DataFrame, places: DataFrame) -> DataFrame:
    """Give every entered place the id that the latest search for that name offered first."""

    def latest(field: str) -> Column:
        return F.expr(
            f"max_by(best.{field}, if(best.{field} is null, null, request_id)) as {field}"
        )

    searches = places.select(
        "request_id",
        normalise_name("asked").alias("place"),
        F.get("data", 0).alias("best"),
    )
    # Once stored, the table has a known size, and a join with it can be split where one place is very popular.
    known = materialize(
        searches.filter("place != ''")
        .groupBy("place")
        .agg(latest("dest_id"), latest("id"))
    )
    entries = events.filter(is_event("slot", *PLACE_SLOTS) & F.isnotnull("text"))
    entered = entries.select(
        "event_id", F.col("name").alias("slot"), normalise_name("text").alias("place")
    ).distinct()
    status = "case when place = '' then 'empty' when place_id is null then 'not_found' else 'resolved' end as status"
    resolved = entered.join(known, "place", "left").withColumn(
        "place_id", F.expr("if(slot = 'place', dest_id, id)")
    )
    return resolved.selectExpr("event_id", "slot", "place_id", status)


def _with_search_context(
    events: DataFrame,
    intents: tuple[str, ...],
    slot: str,
    search: str,
    responses: DataFrame,
    shown: Column,
) -> DataFrame:
    """Give the messages with these intents the ``remembered`` slot and what the last answered search had ``shown``."""
    answer = F.max_by(F.struct("request_id", shown.alias("items")), "request_id")
    answers = responses.groupBy("event_id").agg(answer.alias("answer"))
    is_question = is_event("user", *intents)
    is_entry = is_event("slot", slot)
    is_search = is_event("action", search)
    relevant = deduplicate_events(
        events.filter(is_question | is_entry | is_search | F.expr(IS_RESET))
    )
    context = {
        "remembered": (is_entry, F.col("text")),
        "answered": (is_search & F.isnotnull("answer"), F.col("answer")),
    }
    questions = forward_fill_since_reset(
        materialize(relevant.join(answers, "event_id", "left")), context
    ).filter(is_question)
    return questions.withColumn(
        "shown", F.expr("if(answered is null, null, coalesce(answered.items, array()))")
    )


def resolve_hotels(events: DataFrame, searches: DataFrame) -> DataFrame:
    """Find the listed hotel that each question means, by name in any case or else by id."""
    listed = F.transform(
        shown_hotels(),
        lambda hotel: F.struct(
            hotel.hotel_id.alias("id"), F.lower(hotel.short_name).alias("name")
        ),
    )
    by_name = "filter(shown, x -> x.id is not null and x.name = lower(wanted))"
    status = """case
        when coalesce(array_size(shown), 0) = 0 then 'no_search'
        when wanted is null then 'no_name'
        when hotel_id is null then 'not_found'
        else 'resolved' end as status"""
    return (
        _with_search_context(
            events,
            HOTEL_QUESTION_INTENTS,
            "hotel_name",
            "search_hotels",
            searches,
            listed,
        )
        .withColumn(
            "wanted",
            F.coalesce(
                F.try_element_at(entity_values("hotel_name"), F.lit(-1)), "remembered"
            ),
        )
        .withColumn(
            "hotel_id",
            F.expr(
                f"get(concat({by_name}, filter(shown, x -> string(x.id) = wanted)), 0).id"
            ),
        )
        .selectExpr("event_id", "wanted", "hotel_id", status)
    )


def _evaluate_bookings(events: DataFrame, searches: DataFrame) -> DataFrame:
    has_stops = F.expr(
        "transform(data.flightOffers, offer -> exists(offer.segments, x -> size(x.legs) > 1) is true)"
    )
    named = F.get(
        entity_values(F.expr("if(name = 'book_room', 'room_id', 'offer_index')")), 0
    )
    status = """case
        when name = 'book_room' then if(wanted is null, 'not_found', 'accepted')
        when shown is null then 'no_search'
        when has_stops is null then 'not_found'
        when name = 'show_stops' and not has_stops then 'no_stops'
        else 'accepted' end"""
    return (
        _with_search_context(
            events,
            BOOKING_INTENTS,
            "flight_index",
            "search_flights",
            searches,
            has_stops,
        )
        .withColumn(
            "wanted",
            F.coalesce(named, F.expr("if(name = 'book_flight', remembered, null)")),
        )
        .withColumn(
            "has_stops",
            F.expr("get(filter(shown, (offer, i) -> string(i) = wanted), 0)"),
        )
        .withColumn("status", F.expr(status))
    )


def validate_bookings(events: DataFrame, searches: DataFrame) -> DataFrame:
    """Accept a flight or stop-over request only for an offer that was shown, and a room request if it has an id."""
    return _evaluate_bookings(events, searches).selectExpr(
        "event_id", "name as intent", "wanted", "status"
    )


def resolve_stopover_offers(events: DataFrame, searches: DataFrame) -> DataFrame:
    """Give every accepted stop-over request the ``request_id`` and ``offer_index`` of the offer that it means."""
    accepted = _evaluate_bookings(events, searches).filter(
        "name = 'show_stops' and status = 'accepted'"
    )
    offer = "answered.request_id", "try_cast(wanted as int) as offer_index"
    return accepted.selectExpr("event_id", "conversation_id", *offer)
