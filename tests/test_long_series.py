"""Tests for unit roots and autocorrelations of raw reading series that are split across tasks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, runs
from tidewell.operators.series import stretches
from tidewell.operators.series.resampling import Series
from tidewell.operators.series.stationarity import adf_test
from tidewell.operators.series.stretches import Stretches
from tidewell.plans import load
from tidewell.runtime import create_local_dataframe


def fit_adf_regression(values, lags, skip):
    diffs = np.diff(values)
    lagged_diffs = [diffs[skip - lag : len(diffs) - lag] for lag in range(1, lags + 1)]
    design = np.column_stack(
        [values[skip:-1] - values[0], np.ones(len(diffs) - skip), *lagged_diffs]
    )
    (n, k), gram_inverse = design.shape, np.linalg.inv(design.T @ design)
    coefficients = gram_inverse @ (design.T @ diffs[skip:])
    rss = np.sum((diffs[skip:] - design @ coefficients) ** 2)
    return n * math.log(rss / n) + 2 * k, coefficients[0] / math.sqrt(
        rss / (n - k) * gram_inverse[0, 0]
    )


def run_adf_test(values):
    """Return the series length, the lag selected by AIC, the number of observations and the ADF statistic."""
    n = len(values)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    best_lag = min(
        range(max_lag + 1),
        key=lambda lags: fit_adf_regression(values, lags, max_lag)[0],
    )
    return (
        n,
        best_lag,
        n - 1 - best_lag,
        fit_adf_regression(values, best_lag, best_lag)[1],
    )


def compute_acf_pacf(values):
    """Return the autocorrelations and partial autocorrelations of the first differences for lags 1 to 20."""
    x = np.diff(values)
    if len(x) <= 40 or not np.ptp(x):
        return None, None
    x -= x.mean()
    acf = np.array([x[lag:] @ x[: len(x) - lag] for lag in range(21)]) / (x @ x)
    toeplitz = acf[np.abs(np.subtract.outer(range(20), range(20)))]
    return acf[1:].tolist(), [
        np.linalg.solve(toeplitz[:lag, :lag], acf[1 : lag + 1])[-1]
        for lag in range(1, 21)
    ]


def test_small_chunks_and_deep_tree_aggregation_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(stretches, "STRETCH_VALUES", 16)
    monkeypatch.setattr(stretches, "FAN_IN", 5)
    noise = np.random.default_rng(0).normal(size=1_000)
    stochastic = {
        "walk": 1e6 + noise.cumsum(),
        "echo": np.convolve(noise, [1, 0.9, 0.5]),
        "short": noise[:33],
    }
    inputs = stochastic | {
        "line": np.arange(90.0),
        "flat": np.ones(50),
        "tiny": noise[:3],
        "single": noise[:1],
    }
    rows = [
        (name, 3 * step, value)
        for name, values in inputs.items()
        for step, value in enumerate(values.tolist())
    ]
    series = Series.of(
        create_local_dataframe(spark, rows, "name string, step int, y double"),
        ["name"],
        "step",
        "y",
    )
    chunks = Stretches.of(series)

    assert chunks.rows.agg(F.max(F.size("values"))).first()[0] <= 16 + 24
    adf_df = chunks.adf_test(30)
    expected = [
        (name, *run_adf_test(values)) for name, values in stochastic.items()
    ] + [("line", 90, None, None, None)]
    assert_rows(adf_df.select(adf_df.columns[:5]), expected, 1e-8)
    assert_rows(adf_df, adf_test(series.eligible(30, varying=True)).collect())
    acfs = {
        name: compute_acf_pacf(values)[0]
        for name, values in stochastic.items()
        if name != "short"
    }
    expected = [
        (name, lag, r, len(inputs[name]) - 1)
        for name, acf in acfs.items()
        for lag, r in enumerate(acf, 1)
    ]
    assert_rows(chunks.change_autocorrelation(41), expected)
