"""Flatten decoded responses into hotel, room, landmark and flight tables.

Arrays are sliced, matched and aggregated within each row, so flattening a response requires no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrays import distinct_by_first_field, evaluate_once
from tidewell.operators.joins import append
from tidewell.sources.responses import FALLBACK_BODY_SCHEMA, BODY_SCHEMAS, decode_body

MAX_SHOWN_ITEMS = 10

# Matches lines in a hotel's accessibility label that only repeat its price or reviews.
REDUNDANT_LINE_PATTERN = "eur|recensioni|prezzo"

IS_INCOMPLETE_TRIP = "flight_price is null or hotel_price is null"

ITEM_LIST_PATHS = {
    "places": ["data"],
    "hotels": ["data.hotels"],
    "rooms": ["data.block"],
    "landmarks": ["data.popular_landmarks", "data.closest_landmarks"],
    "flights": ["data.flightOffers"],
}
DETAIL_FIELDS = [
    "hotel_name",
    "address",
    "city",
    "country_trans",
    "zip",
    "accommodation_type_name",
    "distance_to_cc",
    "arrival_date",
    "departure_date",
    "review_nr",
    "url",
]


def _alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} as {name}" for name, expression in expressions.items()]


def _stay_time_exprs(source: str) -> dict[str, str]:
    return {
        f"{event}_{bound}": f"{source}.{event}.{bound}Time"
        for event in ("checkin", "checkout")
        for bound in ("from", "until")
    }


def _route_exprs(source: str) -> dict[str, str]:
    airports = {"from": f"{source}.departureAirport", "to": f"{source}.arrivalAirport"}
    fields = {"airport": "name", "city": "cityName", "province": "province"}
    return {
        "direction": "if(segment_index = 0, 'outbound', 'return')",
        **{
            f"{prefix}_{name}": f"{airport}.{field}"
            for prefix, airport in airports.items()
            for name, field in fields.items()
        },
        "departure_time": f"{source}.departureTime",
        "arrival_time": f"{source}.arrivalTime",
        "hours": f"floor({source}.totalTime / 3600)",
        "minutes": f"pmod({source}.totalTime, 3600) div 60",
    }


def _exact_price_expr(offer_col: str) -> str:
    total = f"{offer_col}.priceBreakdown.total"
    return f"try_cast({total}.units + coalesce({total}.nanos, 0) * 0.000000001 as decimal(20, 9))"


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Decode responses in a single pass, adding ``status``, ``n_items`` and one column per response kind.

    The raw ``body`` is retained only when the status is not ``ok`` or the kind is unknown.
    """
    schemas = {**BODY_SCHEMAS, "other": FALLBACK_BODY_SCHEMA}
    kind = F.when(F.col("kind").isin(*BODY_SCHEMAS), F.col("kind")).otherwise("other")
    decoded = F.struct(
        *(
            F.when(kind == name, decode_body("body", schemas[name])).alias(name)
            for name in schemas
        )
    )
    item_count_cases = " ".join(
        f"when '{name}' then "
        + " + ".join(
            f"coalesce(array_size(x.{name}.document.{path}), 0)" for path in paths
        )
        for name, paths in ITEM_LIST_PATHS.items()
    )
    return (
        responses_df.withColumn("x", evaluate_once(decoded))
        .withColumn("status", F.coalesce(*(f"x.{name}.status" for name in schemas)))
        .withColumn(
            "n_items",
            F.expr(f"if(status = 'ok', case kind {item_count_cases} else 1 end, null)"),
        )
        .withColumn(
            "body", F.when((F.col("status") != "ok") | (kind == "other"), F.col("body"))
        )
        .withColumns({name: F.col(f"x.{name}.document") for name in BODY_SCHEMAS})
        .drop("x")
    )


def shown_hotels() -> Column:
    """Return the hotels displayed to the user from a decoded search, adding a ``short_name`` to each."""
    return F.transform(
        F.slice("data.hotels", 1, MAX_SHOWN_ITEMS),
        lambda hotel: hotel.withField(
            "short_name", F.trim(F.substring_index(hotel.property["name"], "-", 1))
        ),
    )


def hotel_listings(searches_df: DataFrame) -> DataFrame:
    """Return one row per displayed hotel in each search."""
    lines = r"split(hotel.accessibilityLabel, '\n')"
    columns = {
        "hotel_id": "hotel.hotel_id",
        "name": "hotel.short_name",
        "description": f"array_join(filter({lines}, (x, i) -> i >= 2 and x not rlike '(?i){REDUNDANT_LINE_PATTERN}'), ' ')",
        **_stay_time_exprs("hotel.property"),
        "review_word": "hotel.property.reviewScoreWord",
        "review_score": "hotel.property.reviewScore",
        "review_count": "hotel.property.reviewCount",
        "price": "hotel.property.priceBreakdown.grossPrice.value",
        "currency": "hotel.property.priceBreakdown.grossPrice.currency",
        "old_price": "hotel.property.priceBreakdown.strikethroughPrice.value",
        "photo_url": "get(hotel.property.photoUrls, 0)",
    }
    hotels_df = searches_df.select(
        "request_id", F.posexplode(shown_hotels()).alias("position", "hotel")
    )
    return hotels_df.selectExpr("request_id", "position", *_alias_exprs(columns))


def hotel_details(details_df: DataFrame) -> DataFrame:
    """Flatten each hotel detail response into one row; price blocks may be top-level or nested under ``data``."""
    facility = "concat(coalesce(x.name, ''), ' (', coalesce(x.icon, ''), ')')"
    columns = {
        **{name: f"data.{name}" for name in DETAIL_FIELDS},
        "price_text": "data.product_price_breakdown.gross_amount_hotel_currency.amount_rounded",
        **_stay_time_exprs("rawData"),
        "review_score": "rawData.reviewScore",
        "review_word": "rawData.reviewScoreWord",
        "photo_urls": "rawData.photoUrls",
        "languages": "concat_ws(', ', data.spoken_languages)",
        "facilities": f"concat_ws(', ', transform(data.facilities_block.facilities, x -> {facility}))",
        "room_description": "get(map_values(data.rooms), 0).description",
        "policy": "get(get(coalesce(block, data.block), 0).block_text.policies, 0).content",
    }
    return details_df.selectExpr("request_id", *_alias_exprs(columns))


def room_offers(room_lists_df: DataFrame) -> DataFrame:
    """Return the first price block per room in each response, skipping rooms missing from ``data.rooms``."""
    blocks = F.expr(
        "transform(data.block, (x, i) -> struct(x.room_id as room_id, i as position, x as block, "
        "array_position(map_keys(data.rooms), string(x.room_id)) as room_number))"
    )
    matched_blocks = F.filter(
        distinct_by_first_field(blocks, "room_id"), lambda offer: offer.room_number > 0
    )
    offers = F.transform(
        matched_blocks,
        lambda x: x.withField("room", F.map_values("data.rooms")[x.room_number - 1]),
    )
    columns = {
        "name": "block.name_without_policy",
        "price_text": "block.product_price_breakdown.all_inclusive_amount_hotel_currency.amount_unrounded",
        "policies": "coalesce(array_compact(block.block_text.policies.content), array())",
        "description": "room.description",
        "highlights": "coalesce(array_compact(room.highlights.translated_name), array())",
        "photo_url": "get(room.photos, 0).url_original",
    }
    offers_df = room_lists_df.select("request_id", F.inline(offers))
    return offers_df.selectExpr(
        "request_id", "room_id", "position", *_alias_exprs(columns)
    )


def nearby_landmarks(landmarks_df: DataFrame) -> DataFrame:
    """Return the displayed landmarks for each response, falling back to the closest if none are popular."""
    with_source_df = landmarks_df.withColumn(
        "source", F.expr("if(size(data.popular_landmarks) > 0, 'popular', 'closest')")
    )
    shown_expr = f"slice(if(source = 'popular', data.popular_landmarks, data.closest_landmarks), 1, {MAX_SHOWN_ITEMS})"
    columns = {
        "tag": "sight.tag",
        "distance_km": "double(round(sight.distance, 2))",
        "rating": "sight.average_out_of_10",
        "total_votes": "sight.total_votes",
    }
    exploded_df = with_source_df.selectExpr(
        "request_id", "source", f"posexplode({shown_expr}) as (position, sight)"
    )
    return exploded_df.selectExpr(
        "request_id", "position", "source", *_alias_exprs(columns)
    )


def _explode_segments(flights_df: DataFrame) -> DataFrame:
    offers_df = flights_df.selectExpr(
        "request_id", "posexplode(data.flightOffers) as (offer_index, offer)"
    )
    price_exprs = {
        "price": _exact_price_expr("offer"),
        "currency": "offer.priceBreakdown.total.currencyCode",
    }
    segments_expr = "posexplode(offer.segments) as (segment_index, segment)"
    return offers_df.selectExpr(
        "request_id", "offer_index", *_alias_exprs(price_exprs), segments_expr
    )


def flight_segments(flights_df: DataFrame) -> DataFrame:
    """Return the outbound and return segments of every offer, with the offer's exact total price."""
    columns = {
        **_route_exprs("segment"),
        "stops": "nullif(array_size(segment.legs), 0) - 1",
        "carrier": "if(size(segment.legs) = 1, get(get(segment.legs, 0).carriersData, 0).name, null)",
    }
    keys = ["request_id", "offer_index", "segment_index"]
    return _explode_segments(flights_df).selectExpr(
        *keys, *_alias_exprs(columns), "price", "currency"
    )


def flight_legs(flights_df: DataFrame, min_legs: int = 2) -> DataFrame:
    """Return one row per leg for segments with at least ``min_legs`` legs."""
    keys = ["request_id", "offer_index", "segment_index"]
    segments_df = _explode_segments(flights_df).filter(
        F.size("segment.legs") >= min_legs
    )
    legs_df = segments_df.selectExpr(
        *keys, "posexplode(segment.legs) as (leg_index, leg)"
    )
    return legs_df.selectExpr(
        *keys,
        "leg_index",
        *_alias_exprs(
            {**_route_exprs("leg"), "carrier": "get(leg.carriersData, 0).name"}
        ),
    )


def cheapest_trip_options(
    events_df: DataFrame, flights_df: DataFrame, hotels_df: DataFrame
) -> DataFrame:
    """Return the cheapest flight and hotel from each planned trip's latest valid responses, or null if unavailable.

    Each response is first reduced to its cheapest entry. The three inputs are then unioned and combined in a single
    max aggregation, which is unaffected by duplicates or arrival order and supports both batch and streaming.
    """

    def select_cheapest(
        responses_df: DataFrame,
        array_col: str,
        fields: Mapping[str, str],
        output_col: str,
    ) -> DataFrame:
        candidates_expr = f"transform({array_col}, (x, i) -> struct({', '.join(_alias_exprs(fields))}))"
        cheapest_expr = (
            f"array_min(filter({candidates_expr}, x -> x.price is not null))"
        )
        return responses_df.selectExpr(
            "event_id", f"struct(request_id, {cheapest_expr} as best) as {output_col}"
        )

    hotel_fields = {
        "price": "x.property.priceBreakdown.grossPrice.value",
        "index": "i",
        "id": "x.hotel_id",
        "name": "x.property.name",
    }
    input_dfs = [
        events_df.filter("event_type = 'action' and name = 'plan_trip'").select(
            "event_id", "conversation_id"
        ),
        select_cheapest(
            flights_df,
            "data.flightOffers",
            {"price": _exact_price_expr("x"), "index": "i"},
            "flight",
        ),
        select_cheapest(hotels_df, "data.hotels", hotel_fields, "hotel"),
    ]
    latest_exprs = [
        F.max(name).alias(name) for name in ("conversation_id", "flight", "hotel")
    ]
    columns = {
        "offer_index": "flight.best.index",
        "flight_price": "flight.best.price",
        **{
            f"hotel_{name}": f"hotel.best.{name}"
            for name in ("index", "id", "name", "price")
        },
    }
    trips_df = (
        append(input_dfs, fill=True)
        .groupBy("event_id")
        .agg(*latest_exprs)
        .filter("conversation_id is not null")
    )
    return trips_df.selectExpr("event_id", "conversation_id", *_alias_exprs(columns))
