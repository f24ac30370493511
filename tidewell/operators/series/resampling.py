"""Resampling of raw readings into daily and weekly time series."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewell.functions.times import week_end_date


@dataclass(frozen=True)
class Series:
    """Multiple time series in long format: ``rows`` has the ``keys``, the ``time`` column and a non-null ``value``."""

    rows: DataFrame
    keys: Sequence[str]
    time: str

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
    ) -> "Series":
        """Build series from the non-null values of a column, treating the remaining rows as consecutive."""
        return cls(
            df.select(*keys, time_col, F.col(value_col).alias("value")).dropna(
                subset="value"
            ),
            keys,
            time_col,
        )

    @property
    def in_order(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window covering all rows of a series."""
        return self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def numbered(self) -> DataFrame:
        """Return the rows with their zero-based ``position`` and the series length ``n``."""
        position = F.row_number().over(self.in_order) - 1
        length = F.count("*").over(self.whole).cast("int")
        return self.rows.withColumns({"position": position, "n": length})

    def eligible(self, min_length: int, varying: bool = False) -> "Series":
        """Keep series with at least ``min_length`` values. If ``varying`` is set, also drop constant series."""
        is_eligible = F.count("*").over(self.whole) >= min_length
        if varying:
            is_eligible &= F.min("value").over(self.whole) < F.max("value").over(
                self.whole
            )
        return replace(
            self,
            rows=self.rows.withColumn("_keep", is_eligible)
            .filter("_keep")
            .drop("_keep"),
        )

    def difference(self, lag: int = 1, where: Column | bool = True) -> "Series":
        """Difference the series matching ``where`` at the given ``lag``, leaving the others unchanged."""
        lagged = F.when(
            F.lit(where), F.lag("value", lag).over(self.in_order)
        ).otherwise(0.0)
        return replace(
            self,
            rows=self.rows.withColumn("value", F.col("value") - lagged).dropna(
                subset="value"
            ),
        )

    def split(self, train_fraction: Fraction) -> DataFrame:
        """Return the numbered rows with ``n_train``, the number of leading values per series used for training."""
        n_train = F.expr(
            f"int(n * {train_fraction.numerator} div {train_fraction.denominator})"
        )
        return self.numbered().withColumn("n_train", n_train)


def stable_mean(column: Column | str) -> Column:
    """Compute a mean that is exact for identical values, so rounding error never makes a constant series vary."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
        F.avg(column)
    )


def daily_totals(
    readings: DataFrame, keys: Sequence[str], value_col: str, mean_col: str
) -> DataFrame:
    """Average ``value_col`` per key and ``day`` into ``mean_col``; undated readings are grouped under a null day."""
    count_columns = {"n_rows": "*", "n_dated": "day", "n_readings": value_col}
    return readings.groupBy(*keys, "day").agg(
        *(F.count(column).alias(name) for name, column in count_columns.items()),
        stable_mean(value_col).alias(mean_col),
    )


def get_valid_daily_means(daily_aggregates: DataFrame) -> DataFrame:
    """Return the daily means, excluding the null-day group."""
    # Filtering on the day column would be pushed below the aggregation and parse every timestamp twice.
    return daily_aggregates.filter("n_dated > 0").drop("n_rows", "n_dated")


def compute_weekly_means(
    daily: DataFrame, keys: Sequence[str], mean_col: str
) -> DataFrame:
    """Average the daily means (not the raw readings) over Monday-to-Sunday weeks."""
    by_week = daily.repartition(*keys).groupBy(
        *keys, week_end_date("day").alias("week_end")
    )
    return by_week.agg(
        F.count(mean_col).cast("int").alias("n_days"),
        stable_mean(mean_col).alias(mean_col),
    )


def add_missing_weeks(
    weekly: DataFrame, keys: Sequence[str], mean_col: str
) -> DataFrame:
    """Add a row with a null mean for each missing week between the first and last week of a series."""
    next_week_end = F.lead("week_end").over(
        Window.partitionBy(*keys).orderBy("week_end")
    )
    date_ranges = weekly.withColumn(
        "until", F.coalesce(F.date_sub(next_week_end, 7), "week_end")
    )
    weeks = date_ranges.withColumn(
        "offset", F.expr("explode(sequence(0, datediff(until, week_end), 7))")
    )
    return weeks.selectExpr(
        *keys,
        "date_add(week_end, offset) as week_end",
        "if(offset = 0, n_days, 0) as n_days",
        f"if(offset = 0, `{mean_col}`, null) as `{mean_col}`",
    )
