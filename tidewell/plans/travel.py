"""Jobs that parse and flatten raw travel API responses and select the cheapest itineraries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.times import elapsed_seconds
from tidewell.operators import offers
from tidewell.operators.graph.network import directed_degrees
from tidewell.runtime import materialize, new_scratch_path
from tidewell.sources.files import store, write_reports
from tidewell.sources.responses import BODY_SCHEMAS, decode, decode_requests
from tidewell.sources.tables import load
from tidewell.streaming.inbox import backfill, make_range_splitter, read_inbox
from tidewell.streaming.travel import upsert_itineraries

RESPONSES_TABLE = "api_responses"
REQUEST_COLUMNS = ["request_id", "conversation_id", "event_id", "asked", "fetched_at"]


def _load_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return decode_requests(load(spark, data_dir, RESPONSES_TABLE), kind)


def responses_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed table per response kind, quarantine invalid responses, and return each response's status."""
    decoded = materialize(
        offers.decode_responses(load(spark, data_dir, RESPONSES_TABLE).distinct())
    )
    write_reports(
        out_dir or new_scratch_path(spark),
        quarantine=decoded.filter("status != 'ok'").select(
            *REQUEST_COLUMNS, "kind", "status", "body"
        ),
        other_kinds=decoded.filter("status = 'ok' and body is not null").select(
            *REQUEST_COLUMNS, "kind", "body"
        ),
        **{
            kind: decoded.filter(F.isnotnull(kind)).select(
                *REQUEST_COLUMNS, f"{kind}.*"
            )
            for kind in BODY_SCHEMAS
        },
    )
    return decoded.select("request_id", "kind", "status", "n_items")


def hotel_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten hotels per search, with short name, description, review and price."""
    return offers.hotel_listings(_load_requests(spark, data_dir, "hotels"))


def hotel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each hotel detail response into one row of address, review, facility and policy fields."""
    return offers.hotel_details(_load_requests(spark, data_dir, "details"))


def room_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match price blocks to room descriptions, keeping the first offer per room in each response."""
    return offers.room_offers(_load_requests(spark, data_dir, "rooms"))


def nearby_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten landmarks per response, preferring popular landmarks and falling back to the closest."""
    return offers.nearby_landmarks(_load_requests(spark, data_dir, "landmarks"))


def flight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outbound and return segments of all flight offers, with duration, stops, carrier and price."""
    return offers.flight_segments(_load_requests(spark, data_dir, "flights"))


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leg for flight segments with at least one stop."""
    return offers.flight_legs(_load_requests(spark, data_dir, "flights"))


def airport_directed_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's in-degree and out-degree in the graph of offered flight legs."""
    legs = offers.flight_legs(
        decode(load(spark, data_dir, RESPONSES_TABLE, spread=True), "flights"),
        min_legs=1,
    )
    return directed_degrees(
        legs.selectExpr("from_airport src", "to_airport dst")
    ).withColumnRenamed("id", "airport")


def cheapest_itinerary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cheapest flight and hotel for each planned trip, and report trips missing either."""
    out_dir = out_dir or new_scratch_path(spark)
    responses = load(spark, data_dir, RESPONSES_TABLE, spread=True)
    events = load(spark, data_dir, "dialogue_events")
    trips = materialize(
        offers.cheapest_trip_options(
            events, decode(responses, "flights"), decode(responses, "hotels")
        )
    )
    missing_flags = [
        "flight_price is null as lacks_flight",
        "hotel_price is null as lacks_hotel",
    ]
    write_reports(
        out_dir,
        incomplete_trips=trips.filter(offers.IS_INCOMPLETE_TRIP).selectExpr(
            "event_id", *missing_flags
        ),
    )
    return store(
        trips.filter(f"not ({offers.IS_INCOMPLETE_TRIP})"),
        f"{out_dir}/cheapest_itineraries",
    )


def follow_trips(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Upsert itineraries from new files in ``<inbox>/dialogue_events`` and ``<inbox>/api_responses``."""
    events, responses = (
        read_inbox(spark, inbox, table)
        for table in ("dialogue_events", "api_responses")
    )
    return upsert_itineraries(events, responses, out_dir).read()


def cheapest_itinerary_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the streaming itineraries table by replaying stored events and responses in arrival order."""
    event_splitter, response_splitter = (
        make_range_splitter(elapsed_seconds(ts_col))
        for ts_col in ("received_at", "fetched_at")
    )
    return backfill(
        spark,
        data_dir,
        out_dir,
        follow_trips,
        dialogue_events=event_splitter,
        api_responses=response_splitter,
    )


JOBS = [
    responses_ingest,
    hotel_listings,
    hotel_details,
    room_offers,
    nearby_landmarks,
    flight_segments,
    flight_legs,
    airport_directed_degrees,
    cheapest_itinerary,
    follow_trips,
    cheapest_itinerary_stream,
]
