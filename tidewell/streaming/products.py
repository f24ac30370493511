"""Streaming classification of product texts."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidewell.sources.batches import BatchTable
from tidewell.streaming.inbox import process_available

PREDICTION_SCHEMA = "product_id bigint, prediction string, probability double"


class Categoriser(NamedTuple):
    """A prediction function for raw products, with a ``version`` that identifies the fitted model."""

    version: str
    predict: Callable[[DataFrame], DataFrame]
    schema: str = PREDICTION_SCHEMA


def append_predictions(
    products_df: DataFrame, model: Categoriser, out_dir: str
) -> BatchTable:
    """Append predictions, exactly once, for the unlabelled products this model version has not yet scored."""
    relative_path = f"predictions/version={model.version}"
    table = BatchTable(
        products_df.sparkSession, f"{out_dir}/{relative_path}", model.schema
    )
    checkpoint_dir = f"{out_dir}/checkpoints/{relative_path}"
    process_available(
        products_df.filter("label is null"),
        checkpoint_dir,
        lambda batch_df, batch_id: table.write(batch_id, model.predict(batch_df)),
    )
    return table
