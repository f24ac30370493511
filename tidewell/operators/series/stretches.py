"""Unit-root tests and autocorrelations for series that are too long for a single task.

Each series is split into fixed-size chunks (the ``stretch`` column), each prefixed with enough overlapping values to
cover the maximum lag. A chunk is reduced to partial aggregates whose size depends only on the number of lags. For the
regressions this is the Gram matrix, stored as its triangular QR factor (Demmel et al., 2012) to avoid the precision
loss caused by squaring.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.functions.arrays import collect_in_order
from tidewell.operators.ordering import with_position
from tidewell.operators.series.resampling import Series
from tidewell.operators.series.stationarity import (
    ADF_RESULT_SCHEMA,
    dickey_fuller,
    schwert_max_lag,
    build_regression_matrix,
)
from tidewell.runtime import materialize, materialize_with_metrics, parallelism

STRETCH_VALUES = 20_000
FAN_IN = 16

GRAM_ROOT_SCHEMA = (
    "n_values bigint, stretch bigint, head array<double>, root array<double>"
)


def _map_rows(
    df: DataFrame, keys: Sequence[str], func: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and return the key columns plus the result fields in ``schema``.

    Non-key columns are passed as keyword arguments, with lists converted to NumPy arrays.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def to_python(scalar: pa.Scalar) -> object:
        return (
            scalar.values.to_numpy()
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            result = func(
                **{
                    name: to_python(row[name][0])
                    for name in row.column_names
                    if name not in keys
                }
            )
            columns = pa.RecordBatch.from_pylist([result], arrow_schema).columns
            yield pa.record_batch(
                [*row.select(keys).columns, *columns], [*keys, *arrow_schema.names]
            )

    return df.mapInArrow(
        map_batches, StructType([df.schema[key] for key in keys] + result_schema.fields)
    )


def _compute_lag_products(
    max_lag: int, values: np.ndarray, n_lead: int, drift: float
) -> dict:
    diffs = np.r_[np.zeros(max_lag), np.diff(values) - drift]
    start = max_lag + max(n_lead - 1, 0)
    return {
        "products": [
            diffs[start:] @ diffs[start - lag : len(diffs) - lag]
            for lag in range(max_lag + 1)
        ]
    }


def _compute_gram_root(
    values: np.ndarray, n_lead: int, mean: float, n_values: int, stretch: int
) -> dict:
    n_lags = schwert_max_lag(n_values)
    centred = values - mean
    root = np.linalg.qr(
        build_regression_matrix(centred, n_lags, max(n_lead - 1, n_lags)), mode="r"
    )
    # An overlap of at most n_lags values means the chunk begins at the start of the series.
    head = centred[n_lead : n_lags + 1]
    return {
        "n_values": n_values,
        "stretch": stretch,
        "head": head,
        "root": root.ravel(),
    }


def _merge_gram_roots(
    n_values: int, stretch: int, head: np.ndarray, root: np.ndarray
) -> dict:
    merged = np.linalg.qr(root.reshape(-1, schwert_max_lag(n_values) + 3), mode="r")
    return {
        "n_values": n_values,
        "stretch": stretch,
        "head": head,
        "root": merged.ravel(),
    }


def _run_adf_from_gram_root(n_values: int, head: np.ndarray, root: np.ndarray) -> dict:
    return {"n_values": n_values} | dickey_fuller(
        root.reshape(-1, schwert_max_lag(n_values) + 3), head, n_values
    )


@dataclass(frozen=True)
class Stretches:
    """Time series split into overlapping chunks.

    ``rows`` has one row per chunk. ``summary`` has one row per series, with ``n_values`` and whether it varies.
    """

    rows: DataFrame
    summary: DataFrame
    keys: list[str]
    max_lag: int
    last_stretch: int

    @classmethod
    def of(cls, series: Series, max_lag: int = 20) -> "Stretches":
        """Chunk each series without sorting or loading it in a single task. Timestamps must be unique per series."""
        keys = list(series.keys)
        chunk_size = STRETCH_VALUES
        numbered = with_position(series.rows, [series.time], keys, size="n_values")
        overlap_sql = f"greatest(ceil(12 * pow(n_values / 100, 0.25)), {max_lag}) + 2"
        chunk_ids_sql = f"sequence((position - 1) div {chunk_size}, (least(position + {overlap_sql}, n_values) - 1) div {chunk_size})"
        by_chunk = numbered.withColumn(
            "stretch", F.expr(f"explode({chunk_ids_sql})")
        ).groupBy(*keys, "n_values", "stretch")
        overlap_size = F.expr(
            f"int(stretch * {chunk_size} + 1 - min(position)) as n_lead"
        )
        chunks = by_chunk.agg(
            collect_in_order("value", "position").alias("values"), overlap_size
        )
        rows, (last_chunk_id,) = materialize_with_metrics(
            chunks, last=F.coalesce(F.max("stretch"), F.lit(0))
        )

        diffs_sql = "transform(slice(values, 2, size(values)), (value, place) -> value - values[place]) as changes"
        chunk_sum_sql = "aggregate(slice(values, n_lead + 1, size(values)), 0D, (total, value) -> total + value)"
        net_change_sql = (
            "max_by(element_at(values, -1), stretch) - min_by(values[0], stretch)"
        )
        aggregations = [
            f"sum({chunk_sum_sql}) / n_values as mean",
            f"try_divide({net_change_sql}, n_values - 1) as drift",
            "min(array_min(values)) < max(array_max(values)) as values_vary",
            "coalesce(min(array_min(changes)) < max(array_max(changes)), false) as changes_vary",
        ]
        summary = (
            rows.selectExpr("*", diffs_sql)
            .groupBy(*keys, "n_values")
            .agg(*map(F.expr, aggregations))
        )
        return cls(
            rows.drop("n_values"), materialize(summary), keys, max_lag, last_chunk_id
        )

    def _where(self, condition: str, *columns: str) -> DataFrame:
        chunks = self.rows.join(self.summary.where(condition), self.keys)
        return chunks.select(*self.keys, "values", "n_lead", *columns).repartition(
            parallelism(chunks.sparkSession)
        )

    def change_autocorrelation(self, min_diffs: int = 2) -> DataFrame:
        """Return the autocorrelation ``acf`` of the first differences at each ``lag``, and their count ``n``.

        Series with constant differences or fewer than ``min_diffs`` differences are skipped.
        """
        chunks = self._where(f"changes_vary and n_values > {min_diffs}", "drift")
        partial_sums = _map_rows(
            chunks,
            self.keys,
            partial(_compute_lag_products, self.max_lag),
            "products array<double>",
        )
        lag_products = partial_sums.selectExpr(
            *self.keys,
            "products[0] as square",
            "posexplode(products) as (lag, product)",
        )
        acf = (
            lag_products.where("lag > 0")
            .groupBy(*self.keys, "lag")
            .agg(F.expr("try_divide(sum(product), sum(square)) acf"))
        )
        return acf.join(
            self.summary.selectExpr(*self.keys, "n_values - 1 as n"), self.keys
        )

    def adf_test(self, min_values: int = 4) -> DataFrame:
        """Run the augmented Dickey-Fuller test on non-constant series with at least ``max(min_values, 4)`` values."""
        chunks = self._where(
            f"values_vary and n_values >= {max(min_values, 4)}",
            "mean",
            "n_values",
            "stretch",
        )
        gram_roots = _map_rows(chunks, self.keys, _compute_gram_root, GRAM_ROOT_SCHEMA)
        last_chunk_id = self.last_stretch
        while last_chunk_id:
            grouped = gram_roots.groupBy(
                *self.keys, "n_values", F.expr(f"stretch div {FAN_IN} as merged")
            )
            stacked = grouped.agg(
                *(
                    F.flatten(collect_in_order(c, "stretch")).alias(c)
                    for c in ("head", "root")
                )
            )
            gram_roots = _map_rows(
                stacked.withColumnRenamed("merged", "stretch"),
                self.keys,
                _merge_gram_roots,
                GRAM_ROOT_SCHEMA,
            )
            last_chunk_id //= FAN_IN
        return _map_rows(
            gram_roots.drop("stretch"),
            self.keys,
            _run_adf_from_gram_root,
            f"n_values bigint, {ADF_RESULT_SCHEMA}",
        )
