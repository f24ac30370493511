"""Incrementally update the cheapest itineraries as trips and their responses arrive on separate streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.offers import IS_INCOMPLETE_TRIP, cheapest_trip_options
from tidewell.sources.responses import decode
from tidewell.sources.upserts import PartitionedTable, partition_by_id_range
from tidewell.streaming.inbox import process_available

ITINERARY_SCHEMA = (
    "event_id bigint, conversation_id bigint, offer_index int, flight_price decimal(20, 9), "
    "hotel_index int, hotel_id bigint, hotel_name string, hotel_price double"
)
EVENTS_PER_PARTITION = 1 << 26


def upsert_itineraries(
    events: DataFrame, responses: DataFrame, output_dir: str
) -> PartitionedTable:
    """Upsert trips changed by either stream, deleting any trip whose newer response has no priced entry."""
    partition_expr = partition_by_id_range("event_id", EVENTS_PER_PARTITION)
    table = PartitionedTable(
        events.sparkSession,
        f"{output_dir}/itineraries",
        ITINERARY_SCHEMA,
        ["event_id"],
        partition_expr,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch_df, delete_where=F.expr(IS_INCOMPLETE_TRIP))

    trips = cheapest_trip_options(
        events, decode(responses, "flights"), decode(responses, "hotels")
    )
    process_available(
        trips, f"{output_dir}/checkpoints/itineraries", upsert_batch, "update"
    )
    return table
