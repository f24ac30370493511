"""Stationarity tests (ADF and KPSS) and differencing order selection."""

import math
from dataclasses import replace
from statistics import NormalDist

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.series.diagnostics import decompose
from tidewell.operators.series.fitting import fit_per_series
from tidewell.operators.series.resampling import Series

# MacKinnon's (1994, 2010) response surfaces for the Dickey-Fuller test with a constant, lowest power first.
SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
LOWEST_STATISTIC = -18.83
SURFACE_SWITCH = -1.61
HIGHEST_STATISTIC = 2.74
CRITICAL_VALUE_COEFFICIENTS = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

# 5% critical value of the KPSS level test; threshold on the seasonal strength of Wang, Smith and Hyndman (2006).
KPSS_CRITICAL_VALUE = 0.463
SEASONAL_STRENGTH_THRESHOLD = 0.64

ADF_RESULT_SCHEMA = (
    "used_lag int, n_obs bigint, statistic double, p_value double, "
    "critical_1 double, critical_5 double, critical_10 double, stationary boolean"
)


def schwert_max_lag(n_values: int) -> int:
    """Return the maximum lag order for the ADF test, using the rule of Schwert (1989)."""
    return min(math.ceil(12 * (n_values / 100) ** 0.25), n_values // 2 - 2)


def build_regression_matrix(values: np.ndarray, n_lags: int, n_skip: int) -> np.ndarray:
    """Build the ADF regression matrix, with one row per first difference, omitting the first ``n_skip``.

    The columns are the intercept, ``n_lags`` lagged differences, the lagged level and the target difference.
    """
    diffs = np.diff(values)
    indices = np.arange(n_skip, len(diffs))
    return np.c_[
        np.ones(len(indices)),
        diffs[indices[:, None] - 1 - np.arange(n_lags)],
        values[indices],
        diffs[indices],
    ]


def _fit_adf_regression(matrix: np.ndarray, n_obs: int) -> tuple[float, float] | None:
    """Return the AIC and the t-statistic of the lagged level, or None for a singular or exact fit."""
    n_regressors = matrix.shape[1] - 1
    if n_obs <= n_regressors:
        return None
    # With the tested regressor second to last and the target last, R gives both the estimate and the residual error.
    r = np.linalg.qr(matrix, mode="r")
    if not np.all(np.abs(np.diag(r)) > 1e-10 * np.linalg.norm(matrix, axis=0)):
        return None
    rss = r[-1, -1] ** 2
    t_statistic = (
        np.sign(r[-2, -2]) * r[-2, -1] / math.sqrt(rss / (n_obs - n_regressors))
    )
    return n_obs * math.log(rss / n_obs) + 2 * n_regressors, float(t_statistic)


def _p_value(statistic: float) -> float:
    if not LOWEST_STATISTIC <= statistic <= HIGHEST_STATISTIC:
        return float(statistic > 0)
    return NormalDist().cdf(
        polyval(
            statistic,
            (
                SMALL_P_COEFFICIENTS
                if statistic <= SURFACE_SWITCH
                else LARGE_P_COEFFICIENTS
            ),
        )
    )


def dickey_fuller(gram_root: np.ndarray, head: np.ndarray, n_values: int) -> dict:
    """Select the lag order by AIC and return the ``ADF_RESULT_SCHEMA`` fields, or an empty dict if no fit is valid.

    ``gram_root`` is any matrix with the same Gram matrix as the regression matrix at the maximum lag. ``head`` holds
    the series values up to that regression's first row, which supply the extra rows available at a shorter lag.
    """
    max_lag = schwert_max_lag(n_values)

    def select_columns(lag: int) -> np.ndarray:
        return gram_root[:, [*range(lag + 1), -2, -1]]

    fits_by_lag = {
        lag: fit
        for lag in range(max_lag + 1)
        if (fit := _fit_adf_regression(select_columns(lag), n_values - 1 - max_lag))
    }
    if not fits_by_lag:
        return {}
    lag = min(fits_by_lag, key=lambda candidate: fits_by_lag[candidate][0])
    n_obs = n_values - 1 - lag
    refit = _fit_adf_regression(
        np.vstack([build_regression_matrix(head, lag, lag), select_columns(lag)]), n_obs
    )
    if refit is None:
        return {}
    critical_values = {
        name: polyval(1 / n_obs, coeffs)
        for name, coeffs in CRITICAL_VALUE_COEFFICIENTS.items()
    }
    result = {
        "used_lag": lag,
        "n_obs": n_obs,
        "statistic": refit[1],
        "p_value": _p_value(refit[1]),
    }
    return result | critical_values | {"stationary": result["p_value"] < 0.05}


def _run_adf_on_short_series(values: np.ndarray) -> dict:
    centred = values - values.mean()
    max_lag = max(schwert_max_lag(len(values)), 0)
    result = dickey_fuller(
        build_regression_matrix(centred, max_lag, max_lag),
        centred[: max_lag + 1],
        len(values),
    )
    return {"n_weeks": len(values)} | result


def adf_test(series: Series) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant on every resampled series, selecting the lag by AIC.

    Each series must fit in a single task; use ``stretches.Stretches`` for series of arbitrary length.
    """
    results = fit_per_series(
        series, _run_adf_on_short_series, f"n_weeks int, {ADF_RESULT_SCHEMA}"
    )
    return results.withColumn("n_obs", F.col("n_obs").cast("int"))


def compute_kpss_statistic(series: Series, n_lags: int = 4) -> DataFrame:
    """Return the KPSS ``statistic`` of every series; high values are evidence against level stationarity."""
    centred = series.rows.withColumn(
        "x", F.col("value") - F.avg("value").over(series.whole)
    )
    bartlett_terms = [
        2 * (1 - lag / (n_lags + 1)) * F.lag("x", lag, 0.0).over(series.in_order)
        for lag in range(1, n_lags + 1)
    ]
    running_sum = F.sum("x").over(
        series.in_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    terms = centred.withColumns(
        {"running": running_sum, "smoothed": sum(bartlett_terms, F.col("x"))}
    )
    statistic = F.expr(
        "try_divide(sum(running * running), count(*) * sum(x * smoothed)) as statistic"
    )
    return terms.groupBy(*series.keys).agg(statistic)


def select_differencing_orders(series: Series, period: int) -> DataFrame:
    """Select ``seasonal_d`` (0 or 1) by seasonal strength, then the smallest ``d`` that passes KPSS, capped at 2."""
    keys = list(series.keys)
    strength_sql = "1 - try_divide(var_pop(residual), var_pop(residual + seasonal))"
    seasonal_orders = (
        decompose(series, period)
        .groupBy(keys)
        .agg(
            F.expr(f"int({strength_sql} > {SEASONAL_STRENGTH_THRESHOLD}) as seasonal_d")
        )
    )
    with_seasonal_d = replace(
        series,
        rows=series.rows.join(seasonal_orders, keys, "left").fillna(0, ["seasonal_d"]),
    )

    value, lag_1, lag_2 = F.col("value"), *(
        F.lag("value", lag).over(series.in_order) for lag in (1, 2)
    )
    candidates = (
        with_seasonal_d.difference(period, where=F.col("seasonal_d") == 1)
        .rows.withColumn(
            "differences", F.array(value, value - lag_1, value - 2 * lag_1 + lag_2)
        )
        .select(
            *keys,
            series.time,
            "seasonal_d",
            F.posexplode("differences").alias("d", "value"),
        )
    )
    kpss_results = compute_kpss_statistic(
        Series.of(candidates, [*keys, "seasonal_d", "d"], series.time, "value")
    )
    return kpss_results.groupBy(*keys, "seasonal_d").agg(
        F.expr(f"min(if(statistic > {KPSS_CRITICAL_VALUE}, 2, d)) as d")
    )
