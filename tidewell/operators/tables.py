"""Cleaning, reshaping and scaling of tabular data."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.runtime import collect_bounded

MAX_LABELS = 1_000


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns in the order of ``column_mapping``, which maps new names to existing ones."""
    return df.selectExpr(
        *(f"`{old}` as `{new}`" for new, old in column_mapping.items())
    )


def filter_rows(
    df: DataFrame,
    between: Mapping[str, tuple[Any, Any]] | None = None,
    include: Mapping[str, Collection] | None = None,
    exclude: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Filter rows by inclusive ranges and value lists; ``exclude`` keeps rows where the value is null."""
    for name, (low, high) in (between or {}).items():
        df = df.filter(F.col(name).between(low, high))
    for name, values in (include or {}).items():
        df = df.filter(F.col(name).isin(*values))
    for name, values in (exclude or {}).items():
        df = df.filter(~F.col(name).isin(*values) | F.isnull(name))
    return df


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null or NaN."""
    return df.dropna(subset=list(columns))


def fill_missing(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace null and NaN in all floating-point columns, leaving integer keys and strings unchanged."""
    return df.fillna(
        value, [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    )


def unpivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    first_period: int,
    period: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per period, keeping nulls. Periods are numbered from ``first_period`` in ``columns`` order."""
    unpivoted = df.select(
        *keys, F.posexplode(F.array(*columns)).alias(period, value_col)
    )
    return unpivoted.withColumn(period, F.col(period) + first_period)


def binarize(
    df: DataFrame, column: str, threshold: float, label_col: str = "label"
) -> DataFrame:
    """Add a label that is 1 above ``threshold``, 0 at or below it, and null for null or NaN."""
    return df.withColumn(
        label_col, F.when(~F.isnan(column), F.col(column) > threshold).cast("int")
    )


def minmax_scale(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Min-max scale columns so their range in ``fit_on`` (default ``df``) maps to [0, 1]; constant columns map to 0."""
    nan_to_null_exprs = [f"nanvl(`{name}`, null)" for name in columns]
    bounds = (
        (df if fit_on is None else fit_on)
        .selectExpr(*(f"array(min({x}), max({x}))" for x in nan_to_null_exprs))
        .first()
    )
    return df.withColumns(
        {
            name: (
                F.when(F.isnotnull(name), 0.0)
                if low == high
                else (F.col(name) - low) / (high - low)
            )
            for name, (low, high) in zip(columns, bounds)
        }
    )


def get_distinct_labels(df: DataFrame, column: str = "label") -> list:
    """Return the sorted distinct non-null values of a label column."""
    rows = collect_bounded(
        df.select(column).dropna().distinct(), MAX_LABELS, f"values of {column}"
    )
    return sorted(row[0] for row in rows)


def encode_labels(
    df: DataFrame, labels: list[str], column: str = "label", one_hot: bool = False
) -> DataFrame:
    """Add ``label_index``, the zero-based index into ``labels`` (null if unknown), and optionally a ``one_hot`` array."""
    position = F.array_position(F.lit(labels).cast("array<string>"), F.col(column))
    encoded = df.withColumn(
        "label_index", (F.nullif(position, F.lit(0)) - 1).cast("int")
    )
    if one_hot:
        one_hot_array = F.expr(
            f"transform(array_repeat(0, {len(labels)}), (zero, place) -> int(place = label_index))"
        )
        encoded = encoded.withColumn("one_hot", one_hot_array)
    return encoded


def decode_labels(df: DataFrame, labels: list[str], column: str) -> DataFrame:
    """Replace the label indices in ``column`` with the corresponding values from ``labels``."""
    return df.withColumn(
        column, F.get(F.lit(labels).cast("array<string>"), F.col(column).cast("int"))
    )
