"""Schemas and JSON decoding for travel API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.arrays import let, evaluate_once
from tidewell.functions.documents import parse_json_object

_TIME_RANGE_SCHEMA = "struct<fromTime: string, untilTime: string>"
_POLICIES_FIELD = "block_text: struct<policies: array<struct<content: string>>>"
_LANDMARKS_SCHEMA = "array<struct<tag: string, distance: decimal(38, 24), average_out_of_10: double, total_votes: bigint>>"
_AIRPORT_SCHEMA = "struct<name: string, cityName: string, province: string>"
_FLIGHT_LEG_FIELDS = f"""
    departureAirport: {_AIRPORT_SCHEMA}, arrivalAirport: {_AIRPORT_SCHEMA},
    departureTime: string, arrivalTime: string, totalTime: bigint"""

BODY_SCHEMAS = {
    "places": "struct<data: array<struct<dest_id: string, id: string>>>",
    "hotels": f"""struct<data: struct<hotels: array<struct<
        hotel_id: bigint,
        accessibilityLabel: string,
        property: struct<
            name: string, photoUrls: array<string>, checkin: {_TIME_RANGE_SCHEMA}, checkout: {_TIME_RANGE_SCHEMA},
            reviewScoreWord: string, reviewScore: double, reviewCount: bigint,
            priceBreakdown: struct<
                grossPrice: struct<value: double, currency: string>, strikethroughPrice: struct<value: double>
            >
        >
    >>>>""",
    "details": f"""struct<
        data: struct<
            hotel_name: string, address: string, city: string, country_trans: string, zip: string,
            accommodation_type_name: string, distance_to_cc: double, arrival_date: string, departure_date: string,
            review_nr: bigint, url: string, spoken_languages: array<string>,
            product_price_breakdown: struct<gross_amount_hotel_currency: struct<amount_rounded: string>>,
            facilities_block: struct<facilities: array<struct<name: string, icon: string>>>,
            rooms: map<string, struct<description: string>>,
            block: array<struct<{_POLICIES_FIELD}>>
        >,
        rawData: struct<
            checkin: {_TIME_RANGE_SCHEMA}, checkout: {_TIME_RANGE_SCHEMA},
            reviewScore: double, reviewScoreWord: string, photoUrls: array<string>
        >,
        block: array<struct<{_POLICIES_FIELD}>>
    >""",
    "rooms": f"""struct<data: struct<
        block: array<struct<
            room_id: bigint, name_without_policy: string, {_POLICIES_FIELD},
            product_price_breakdown: struct<all_inclusive_amount_hotel_currency: struct<amount_unrounded: string>>
        >>,
        rooms: map<string, struct<
            description: string,
            highlights: array<struct<translated_name: string>>,
            photos: array<struct<url_original: string>>
        >>
    >>""",
    "landmarks": f"struct<data: struct<popular_landmarks: {_LANDMARKS_SCHEMA}, closest_landmarks: {_LANDMARKS_SCHEMA}>>",
    "flights": f"""struct<data: struct<flightOffers: array<struct<
        priceBreakdown: struct<total: struct<currencyCode: string, units: bigint, nanos: bigint>>,
        segments: array<struct<{_FLIGHT_LEG_FIELDS}, legs: array<struct<{_FLIGHT_LEG_FIELDS}, carriersData: array<struct<name: string>>>>>>
    >>>>""",
}

FALLBACK_BODY_SCHEMA = "struct<data: string>"


def decode_body(body: Column | str, schema: str) -> Column:
    """Parse a response body into a struct of ``status`` (ok, no_data or malformed) and a typed ``document``.

    A valid body is parsed once. Bodies that fail are reparsed to distinguish malformed JSON from a type
    mismatch, which only sets the affected field to null.
    """

    def build_result(parsed: Column, document: Column) -> Column:
        status = (
            F.when(parsed.isNull(), "malformed")
            .when(parsed.data.isNull(), "no_data")
            .otherwise("ok")
        )
        return F.struct(
            status.alias("status"),
            F.when(parsed.data.isNotNull(), document).alias("document"),
        )

    fallback = let(
        parse_json_object(body, FALLBACK_BODY_SCHEMA),
        lambda x: build_result(x, F.from_json(body, schema)),
    )
    return let(
        parse_json_object(body, schema),
        lambda x: F.when(x.isNotNull(), build_result(x, x)).otherwise(fallback),
    )


def decode(responses_df: DataFrame, kind: str) -> DataFrame:
    """Return the valid responses of one kind with ``body`` expanded into typed columns. Duplicates are kept."""
    other_cols = [name for name in responses_df.columns if name != "body"]
    document = evaluate_once(decode_body("body", BODY_SCHEMAS[kind])["document"]).alias(
        "document"
    )
    decoded_df = responses_df.filter(F.col("kind") == kind).select(
        *other_cols, document
    )
    return decoded_df.filter("document is not null").select(*other_cols, "document.*")


def read_response_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read and decode responses of one kind, stored one per file. Invalid responses keep their raw body."""
    raw_df = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path", "value as body"
    )
    decoded_df = raw_df.select(
        "*", F.inline(F.array(decode_body("body", BODY_SCHEMAS[kind])))
    )
    return decoded_df.selectExpr(
        "file_path", "status", "if(status = 'ok', null, body) as body", "document.*"
    )


def decode_requests(responses_df: DataFrame, kind: str) -> DataFrame:
    """Decode the valid responses of one kind, deduplicated on ``request_id`` and ``body``."""
    return decode(
        responses_df.filter(F.col("kind") == kind)
        .select("request_id", "kind", "body")
        .distinct(),
        kind,
    )
