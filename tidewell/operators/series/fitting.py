"""Fit a small NumPy model to each resampled series, in parallel across series."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.functions.arrays import collect_in_order
from tidewell.operators.series.resampling import Series
from tidewell.runtime import parallelism


def fit_per_series(
    series: Series,
    fit_fn: Callable[..., dict],
    schema: str,
    settings: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series with its keys and the ``schema`` fields returned by ``fit_fn(values, **settings)``.

    ``settings`` names columns that are constant within a series. Fields omitted by ``fit_fn`` are null.
    """
    keys, settings = list(series.keys), list(settings)
    output_schema = StructType(
        [series.rows.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def fit_row(row: dict) -> dict:
        with np.errstate(all="ignore"):
            return row | fit_fn(
                np.array(row["values"]), **{name: row[name] for name in settings}
            )

    def fit_batches(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [fit_row(row) for row in batch.to_pylist()], arrow_schema
            )

    arrays_df = series.rows.groupBy(*keys, *settings).agg(
        collect_in_order("value", series.time).alias("values")
    )
    return arrays_df.repartition(parallelism(arrays_df.sparkSession)).mapInArrow(
        fit_batches, output_schema
    )
