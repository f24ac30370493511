import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    read_rows,
    runs,
    write_inputs,
)
from tidewell.functions.times import parse_day, parse_time
from tidewell.operators.series import forecasting
from tidewell.operators.series.arima import Order, fit_arima
from tidewell.operators.series.resampling import Series
from tidewell.operators.series.stationarity import adf_test, select_differencing_orders
from tidewell.plans import load, load_sql
from tidewell.runtime import create_local_dataframe

CASES = [
    (load.load_daily_means, load_sql.DAILY_MEANS),
    (load.load_weekly_means, load_sql.WEEKLY_MEANS),
    (load.load_daily_upsert, load_sql.DELIVERED_DAILY_MEANS),
    (load.load_weekly_stream, load_sql.OBSERVED_WEEKS),
    (load.load_seasonal_decomposition, load_sql.SEASONAL_DECOMPOSITION),
    (load.load_residual_diagnostics, load_sql.RESIDUAL_DIAGNOSTICS),
    (load.load_baseline_backtest, load_sql.BASELINE_BACKTEST),
]

# MacKinnon's response surfaces for a regression with a constant: critical values at 1%, 5% and 10% in powers of 1/n
# (2010), and the normal quantile of small and of large p-values in powers of the statistic (1994).
CRITICAL_VALUE_COEFFICIENTS = [
    (-3.43035, -6.5393, -16.786, -79.433),
    (-2.86154, -2.8903, -4.234, -40.040),
    (-2.56677, -1.5384, -2.809),
]
P_VALUE_COEFFICIENTS = [
    (2.1659, 1.4412, 0.038269),
    (1.7339, 0.93202, -0.12745, -0.010368),
]

# Synthetic readings, including deliberately invalid records.
READINGS = [
    (1, "2024-01-06 01:00:00", 10.0, date(2024, 1, 7)),
    (1, "2024-1-6 2:0:0", 30.0, date(2025, 3, 1)),
    (1, "2024-01-07 23:59:59", 50.0, date(2024, 1, 8)),
    (1, "2024-01-15 00:00:00", 7.0, date(2024, 1, 16)),
    (1, "2024-01-22 00:00:00", float("nan"), date(2024, 1, 23)),
    (1, "2024-02-30 00:00:00", 99.0, date(2024, 3, 1)),
    (2, None, 99.0, date(2026, 1, 1)),
]


@pytest.fixture(scope="module")
def zones(duck):
    rows = duck.execute(
        f"SELECT zone_id, list(mean_mw ORDER BY week_end) FROM ({load_sql.OBSERVED_WEEKS}) GROUP BY 1"
    )
    return {zone: np.array(values) for zone, values in rows.fetchall()}


def make_series(spark, **values):
    rows = [
        (name, step, float(value))
        for name, series in values.items()
        for step, value in enumerate(series)
    ]
    return Series.of(
        create_local_dataframe(spark, rows, "name string, step int, y double"),
        ["name"],
        "step",
        "y",
    )


def test_parses_only_valid_timestamps_in_expected_format(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-3-1 1:2:3": datetime(2024, 3, 1, 1, 2, 3),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ]
    invalid += [
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
        "24-01-01 00:00:00",
        "",
        None,
    ]
    df = create_local_dataframe(
        spark, [(text,) for text in [*valid, *invalid]], "text string"
    )
    assert_rows(
        df.select("text", parse_time(F.col("text")), parse_day(F.col("text"))),
        [(text, ts, ts.date()) for text, ts in valid.items()]
        + [(text, None, None) for text in invalid],
    )


def test_weekly_means_average_daily_means_and_preserve_gaps(spark, tmp_path):
    connect_duckdb(write_inputs(tmp_path / "parquet", load_readings=READINGS)).execute(
        f"COPY load_readings TO '{tmp_path}/load_readings.csv' (HEADER)"
    )
    weeks = [(1, date(2024, 1, 7) + timedelta(weeks=n)) for n in range(4)]
    means = [(2, 35.0), (0, None), (1, 7.0), (0, None)]
    assert_rows(
        load.load_weekly_means(spark, str(tmp_path), f"{tmp_path}/out"),
        map(tuple.__add__, weeks, means),
    )
    assert read_rows(tmp_path / "out/reading_quality") == [
        {"n_rows": 7, "n_invalid_times": 2}
    ]


def test_upsert_recovers_from_partially_written_batch(spark, tmp_path):
    inputs = write_inputs(tmp_path, load_readings=READINGS[:-1])
    out = tmp_path / "out"
    load.load_daily_upsert(spark, inputs, str(out))
    for path in [
        *out.glob("daily_totals/part=*/*"),
        *(out / "checkpoints/daily_totals/commits").glob("*1*"),
    ]:
        path.unlink()
    resumed_df = load.load_daily_upsert(spark, inputs, str(out))
    assert_matches_sql(
        resumed_df, connect_duckdb(inputs), load_sql.DELIVERED_DAILY_MEANS
    )
    assert sorted(row["n_readings"] for row in read_rows(out / "daily_totals")) == [
        0,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("update, sql", CASES[2:4], ids=["upsert", "stream"])
def test_incremental_run_ingests_new_readings_and_fails_on_deleted_readings(
    spark, tmp_path, update, sql
):
    inputs = write_inputs(tmp_path, load_readings=READINGS[:1])
    out = f"{tmp_path}/out"
    update(spark, inputs, out)
    new_zone_reading = 3, "2023-01-01 00:00:00", 1.0, date(2023, 1, 2)
    write_inputs(tmp_path, load_readings=[READINGS[0], *READINGS[:4], new_zone_reading])
    assert_matches_sql(update(spark, inputs, out), connect_duckdb(inputs), sql)
    write_inputs(tmp_path, load_readings=READINGS)
    with pytest.raises(ValueError, match="changed or left the input"):
        update(spark, inputs, out)


def test_weekly_stream_replays_uncommitted_batch_idempotently(spark, tmp_path):
    write_inputs(tmp_path / "inbox/load_readings/first", load_readings=READINGS[:1])
    load.follow_readings(spark, f"{tmp_path}/inbox", str(tmp_path))
    for commit in (tmp_path / "checkpoints/weekly_means/commits").iterdir():
        commit.unlink()
    write_inputs(tmp_path / "inbox/load_readings/second", load_readings=READINGS[1:])
    weekly_df = load.follow_readings(spark, f"{tmp_path}/inbox", str(tmp_path))
    assert_rows(
        weekly_df, [(1, date(2024, 1, 7), 2, 35.0), (1, date(2024, 1, 21), 1, 7.0)]
    )


def dickey_fuller(values, lags, skip):
    diffs = np.diff(values)
    design = np.array(
        [[values[t], 1, *diffs[t - lags : t]] for t in range(skip, len(diffs))]
    )
    design_pinv = np.linalg.pinv(design)
    coefficients = design_pinv @ diffs[skip:]
    rss = np.sum((diffs[skip:] - design @ coefficients) ** 2)
    n, k = design.shape
    return n * math.log(rss / n) + 2 * k, coefficients[0] / math.sqrt(
        rss / (n - k) * design_pinv[0] @ design_pinv[0]
    )


def test_stationarity_and_differencing_orders_of_known_processes(spark):
    noise = np.random.default_rng(3).normal(size=240)
    season = 20 * np.sin(np.arange(240) * 2 * np.pi / 12)
    series = make_series(
        spark,
        noise=noise,
        walk=noise.cumsum() + np.arange(240),
        season=season + noise,
        line=range(240),
    )
    is_stationary = {row.name: row.stationary for row in adf_test(series).collect()}
    assert (is_stationary["noise"], is_stationary["walk"], is_stationary["line"]) == (
        True,
        False,
        None,
    )
    assert_rows(
        select_differencing_orders(series, 12),
        [("noise", 0, 0), ("walk", 0, 1), ("season", 1, 0), ("line", 0, 1)],
    )


def test_order_search_reports_non_convergence_at_step_limit(spark):
    series = make_series(spark, noise=np.random.default_rng(5).normal(size=80))
    for max_steps, expected in [(1, {False}), (500, {True})]:
        trials = (
            forecasting.search_orders(series, 4, max_order=1, max_steps=max_steps)
            .first()
            .trials
        )
        assert {trial.converged for trial in trials if any(trial[:4])} == expected


def test_arima_recovers_parameters_of_simulated_process():
    shocks = np.random.default_rng(1).normal(size=3000)
    values = np.zeros(3000)
    for t in range(5, 3000):
        values[t] = (
            0.6 * values[t - 1]
            + 0.5 * (values[t - 4] - 0.6 * values[t - 5])
            + shocks[t]
            + 0.3 * shocks[t - 1]
        )
    model = fit_arima(values + 100, Order(1, 0, 1, 1, 0, 0, period=4), skip=5)
    assert model.coefficients == pytest.approx([0.6, 0.5, 0.3, 100], abs=0.05, rel=0.01)
    assert model.variance == pytest.approx(1, abs=0.1)

    ar, seasonal_ar, ma, mean = model.coefficients
    x = values + 100 - mean
    one_step_forecast = (
        mean + ar * x[-1] + seasonal_ar * (x[-4] - ar * x[-5]) + ma * model.errors[-1]
    )
    assert model.forecast(3)[0][0] == pytest.approx(one_step_forecast)


def test_random_walk_forecast_is_constant_with_increasing_standard_error():
    walk = np.random.default_rng(2).normal(size=100).cumsum()
    model = fit_arima(walk, Order(0, 1, 0, 0, 0, 0, period=4))
    forecasts, std_errors = model.forecast(4)
    assert forecasts == pytest.approx([walk[-1]] * 4)
    assert std_errors == pytest.approx(
        np.sqrt(np.mean(np.diff(walk) ** 2) * np.arange(1, 5))
    )


def test_fit_models_isolates_failures_of_short_constant_and_infinite_series(spark):
    noise = np.random.default_rng(4).normal(size=50)
    series = make_series(
        spark, fine=noise, short=noise[:5], flat=[0.1] * 50, infinite=[np.inf, *noise]
    )
    models = forecasting.fit_models(
        series, Order(1, 0, 0, 0, 0, 0, period=4), min_length=20
    )
    expected = [
        ("fine", "fitted"),
        ("short", "short"),
        ("flat", "failed"),
        ("infinite", "failed"),
    ]
    assert_rows(models.select("name", "status"), expected)


def test_forecast_metrics_match_hand_computed_values(spark):
    rows = [
        ("a", 10.0, 12.0),
        ("a", 20.0, 16.0),
        ("zero", 0.0, 1.0),
        ("zero", 0.0, -1.0),
        ("failed", 1.0, None),
    ]
    metrics = forecasting.compute_forecast_metrics(
        create_local_dataframe(spark, rows, "k string, actual double, forecast double"),
        ["k"],
    )
    assert_rows(
        metrics,
        [
            ("a", 2, 3.0, 20.0, 10**0.5, 20**0.5, 0.6),
            ("zero", 2, 1.0, None, 1.0, 2**0.5, None),
        ],
    )
