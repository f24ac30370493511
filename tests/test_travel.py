import json
from datetime import datetime
from decimal import Decimal

from tests.built_tables import MALFORMED_BODIES
from tests.support import assert_rows, get_physical_plan, read_rows, runs, write_inputs
from tidewell.plans import travel

NOW = datetime(2025, 3, 1)
FLAT_JOBS = [
    travel.responses_ingest,
    travel.hotel_listings,
    travel.hotel_details,
    travel.room_offers,
    travel.nearby_landmarks,
    travel.flight_segments,
    travel.flight_legs,
    travel.airport_directed_degrees,
]


def make_flight_response(*fares):
    """Build a synthetic flight API response as JSON."""
    offers = [
        {"priceBreakdown": {"total": {"units": units, "nanos": nanos}}}
        for units, nanos in fares
    ]
    return json.dumps({"data": {"flightOffers": offers}})


def make_hotel_response(*rates):
    """Build a synthetic hotel API response as JSON."""
    hotels = [
        {"hotel_id": 7, "property": {"priceBreakdown": {"grossPrice": {"value": rate}}}}
        for rate in rates
    ]
    return json.dumps({"data": {"hotels": hotels}})


def test_ingest_is_idempotent(spark, built_dir, tmp_path):
    travel.responses_ingest(spark, built_dir, str(tmp_path))
    statuses = travel.responses_ingest(spark, built_dir, str(tmp_path)).collect()
    stored_ids = [
        row["request_id"] for table in tmp_path.iterdir() for row in read_rows(table)
    ]
    assert sorted(stored_ids) == sorted(row.request_id for row in statuses)
    assert {row["body"] for row in read_rows(tmp_path / "quarantine")} == {
        *MALFORMED_BODIES,
        "{}",
        '{"data": null}',
    }


def test_kind_filter_is_pushed_down_and_json_is_parsed_once(spark, built_dir):
    plan = get_physical_plan(travel.flight_legs(spark, built_dir))
    assert "EqualTo(kind,flights)" in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_trip_requires_all_responses_and_uses_the_latest(spark, tmp_path):
    def run_batch(batch_id, events=(), responses=()):
        write_inputs(
            tmp_path / f"inbox/dialogue_events/{batch_id}", dialogue_events=events
        )
        write_inputs(
            tmp_path / f"inbox/api_responses/{batch_id}", api_responses=responses
        )
        return travel.follow_trips(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")

    assert_rows(
        run_batch(
            0,
            responses=[
                (
                    5,
                    1,
                    9,
                    "flights",
                    None,
                    NOW,
                    make_flight_response((None, 1), (10, 50_000_000)),
                )
            ],
        ),
        [],
    )
    late_responses = [
        (4, 1, 9, "flights", None, NOW, make_flight_response((1, 0))),
        (6, 1, 9, "hotels", None, NOW, make_hotel_response(None, 80, 80)),
    ]
    trips = run_batch(1, [(9, 1, NOW, NOW, "action", "plan_trip")], late_responses)
    assert_rows(trips, [(9, 1, 1, Decimal("10.05"), 1, 7, None, 80.0)])
    assert_rows(
        run_batch(
            2, responses=[(8, 1, 9, "hotels", None, NOW, make_hotel_response(None))]
        ),
        [],
    )
