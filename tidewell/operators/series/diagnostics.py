"""Autocorrelation, seasonal decomposition and residual diagnostics using window functions and aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.series.resampling import Series

Z_95 = 1.96

# Durbin-Levinson recursion over acfs, the autocorrelations starting at lag 1. It extends the Yule-Walker
# coefficients phi by one order per element, and the last coefficient is the partial autocorrelation.
PARTIAL_AUTOCORRELATION_SQL = """
aggregate(
    acfs,
    cast(array() as array<double>),
    (phi, r) -> transform(
        array(try_divide(
            r - aggregate(transform(phi, (c, j) -> c * acfs[size(phi) - j - 1]), 0D, (s, x) -> s + x),
            1 - aggregate(transform(phi, (c, j) -> c * acfs[j]), 0D, (s, x) -> s + x)
        )),
        k -> array_append(zip_with(phi, reverse(phi), (c, mirrored) -> c - k * mirrored), k)
    )[0],
    phi -> element_at(phi, -1)
)
"""


def compute_autocorrelation(series: Series, max_lag: int) -> DataFrame:
    """Return each series' length ``n`` and ``acf`` at lags 1 to ``max_lag``, centred on the full-series mean."""
    centred_df = series.rows.withColumn(
        "x", F.col("value") - F.avg("value").over(series.whole)
    )
    lagged_values = F.reverse(
        F.collect_list("x").over(series.in_order.rowsBetween(-max_lag, -1))
    )
    lagged_df = centred_df.withColumn("earlier", lagged_values).withColumn(
        "lag", F.expr(f"explode(sequence(1, {max_lag}))")
    )
    return lagged_df.groupBy(*series.keys, "lag").agg(
        F.expr("try_divide(sum(x * get(earlier, lag - 1)), sum(x * x)) as acf"),
        F.count("*").alias("n"),
    )


def compute_correlogram(series: Series, max_lag: int = 20) -> DataFrame:
    """Return the ACF and PACF with 95% confidence bands, using Bartlett's formula for the ACF."""
    return add_pacf_and_confidence_bands(
        compute_autocorrelation(series, max_lag), series.keys
    )


def add_pacf_and_confidence_bands(acf_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the PACF and 95% confidence bands from the ``lag``, ``acf`` and ``n`` columns."""
    lag_window = Window.partitionBy(*keys).orderBy("lag")
    preceding_window, running_window = (
        lag_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    lags_df = acf_df.withColumns(
        {
            "acfs": F.collect_list("acf").over(running_window),
            "squares": F.expr("sum(acf * acf)").over(preceding_window),
        }
    )
    return lags_df.selectExpr(
        *keys,
        "lag",
        "acf",
        f"{Z_95}D * sqrt((1 + 2 * coalesce(squares, 0)) / n) as acf_band",
        f"{PARTIAL_AUTOCORRELATION_SQL} as pacf",
        f"{Z_95}D / sqrt(n) as pacf_band",
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < 1e-6, 0.0).otherwise(value)


def decompose(series: Series, period: int) -> DataFrame:
    """Decompose each series into additive trend, seasonal and residual components.

    The trend is a centred moving average. Series shorter than two periods are dropped.
    """
    half_width = period // 2
    other_width = (period - 1) // 2
    # For an even period the two window frames are offset by one row, which gives the endpoints half weight.
    left_avg, right_avg = (
        F.avg("value").over(series.in_order.rowsBetween(-a, b))
        for a, b in [(half_width, other_width), (other_width, half_width)]
    )
    has_trend = F.expr(f"position >= {half_width} and position < n - {half_width}")
    components_df = (
        series.numbered()
        .filter(F.col("n") >= 2 * period)
        .withColumns(
            {
                "trend": F.when(has_trend, (left_avg + right_avg) / 2),
                "phase": F.col("position") % period,
            }
        )
        .withColumn(
            "phase_mean",
            F.expr("avg(value - trend)").over(
                Window.partitionBy(*series.keys, "phase")
            ),
        )
        .withColumn(
            "centre",
            F.expr(f"avg(if(position < {period}, phase_mean, null))").over(
                series.whole
            ),
        )
    )
    # Floating-point term order matters: it keeps the residuals of a two-period series exactly equal, as in theory.
    return components_df.select(
        *series.keys,
        series.time,
        F.col("value").alias("observed"),
        "trend",
        _zero_if_negligible(F.expr("phase_mean - centre")).alias("seasonal"),
        _zero_if_negligible(F.expr("value - trend - phase_mean + centre")).alias(
            "residual"
        ),
    )


def compute_residual_diagnostics(residuals: Series, max_lag: int = 10) -> DataFrame:
    """Test each non-constant series for normality (Jarque-Bera) and autocorrelation (Ljung-Box)."""
    keys = list(residuals.keys)
    stats_df = residuals.rows.groupBy(keys).agg(
        F.expr("int(count(*)) as n"),
        F.expr("stddev_pop(value) as deviation"),
        F.expr("skewness(value) as skewness"),
        F.expr("kurtosis(value) as excess"),
        F.expr("percentile(value, array(0.25, 0.5, 0.75)) as quartiles"),
    )
    ljung_box = F.expr("sum(n * (n + 2) * try_divide(acf * acf, n - lag)) as ljung_box")
    return stats_df.join(
        compute_autocorrelation(residuals, max_lag).groupBy(keys).agg(ljung_box), keys
    ).selectExpr(
        *keys,
        "n",
        "deviation",
        "skewness",
        "excess + 3 as kurtosis",
        "n / 6 * (skewness * skewness + excess * excess / 4) as jarque_bera",
        "ljung_box",
        "quartiles[0] as q25",
        "quartiles[1] as q50",
        "quartiles[2] as q75",
    )


def build_residual_plot_tables(
    residuals: Series, max_lag: int = 10, bin_width: float = 0.5
) -> dict[str, DataFrame]:
    """Return the data for a diagnostics plot: standardised residuals, their histogram and correlogram."""
    centred = F.col("value") - F.avg("value").over(residuals.whole)
    z_score = F.try_divide(centred, F.stddev_pop("value").over(residuals.whole))
    standardised_df = residuals.rows.select(
        *residuals.keys, residuals.time, z_score.alias("standardised")
    )
    bin_start = (F.floor(F.col("standardised") / bin_width) * bin_width).alias(
        "bin_start"
    )
    return {
        "standardised_residuals": standardised_df,
        "residual_histogram": standardised_df.groupBy(*residuals.keys, bin_start).agg(
            F.count("*").alias("n_rows")
        ),
        "residual_correlogram": compute_correlogram(residuals, max_lag),
    }
