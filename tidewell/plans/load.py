"""Electric load per grid zone: resampling, diagnostics and seasonal forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.arrays import collect_in_order
from tidewell.functions.times import parse_day, parse_time
from tidewell.operators.joins import union_with_source
from tidewell.operators.series import diagnostics, forecasting
from tidewell.operators.series.arima import MAX_STEPS, Order
from tidewell.operators.series.resampling import (
    Series,
    daily_totals,
    get_valid_daily_means,
    stable_mean,
    compute_weekly_means,
    add_missing_weeks,
)
from tidewell.operators.series.stationarity import adf_test
from tidewell.operators.series.stretches import Stretches
from tidewell.runtime import (
    collect_bounded,
    materialize,
    new_scratch_path,
    get_session_for_row_count,
    run_concurrently,
)
from tidewell.sources.files import store, write_reports
from tidewell.sources.tables import load, read_stored_stage
from tidewell.streaming.inbox import backfill, make_range_splitter, read_inbox
from tidewell.streaming.load import update_daily_totals, update_weekly_means

ZONE_KEYS = ["zone_id"]
WEEKS_PER_YEAR = 52
MIN_WEEKS_FOR_MODELS = 200
MAX_DELIVERY_YEARS = 10_000

LEVEL_MODEL = Order(
    p=2, d=0, q=1, seasonal_p=2, seasonal_d=0, seasonal_q=0, period=WEEKS_PER_YEAR
)
INTEGRATED_MODEL = Order(
    p=2, d=1, q=1, seasonal_p=1, seasonal_d=1, seasonal_q=1, period=WEEKS_PER_YEAR
)


def parse_readings(readings: DataFrame) -> DataFrame:
    """Add a ``day`` column (null for invalid timestamps) and replace NaN loads with null."""
    return readings.withColumns(
        {"day": parse_day(F.col("read_at")), "load_mw": F.expr("nanvl(load_mw, null)")}
    )


def _load_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    if stored := read_stored_stage(spark, data_dir, "weekly"):
        return stored
    readings = parse_readings(load(spark, data_dir, "load_readings"))
    return compute_weekly_means(
        get_valid_daily_means(daily_totals(readings, ZONE_KEYS, "load_mw", "mean_mw")),
        ZONE_KEYS,
        "mean_mw",
    )


def _build_zone_series(weeks: DataFrame, value: str = "mean_mw") -> Series:
    return Series.of(weeks, ZONE_KEYS, "week_end", value)


def _store_weekly_series(spark: SparkSession, data_dir: str, out_dir: str) -> Series:
    """Read or write the weekly table so that modelling steps don't each recompute it from the raw readings."""
    if stored := read_stored_stage(spark, data_dir, "weekly"):
        return _build_zone_series(stored)
    weekly = add_missing_weeks(
        _load_weekly_means(spark, data_dir), ZONE_KEYS, "mean_mw"
    )
    return _build_zone_series(store(weekly, f"{out_dir}/weekly", "csv"))


def load_daily_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mean load per zone and day as CSV and report the number of readings with invalid timestamps."""
    out_dir = out_dir or new_scratch_path(spark)
    readings = parse_readings(load(spark, data_dir, "load_readings"))
    daily = materialize(daily_totals(readings, ZONE_KEYS, "load_mw", "mean_mw"))
    count_exprs = [
        "coalesce(sum(n_rows), 0) as n_rows",
        "coalesce(sum(n_rows - n_dated), 0) as n_invalid_times",
    ]
    write_reports(out_dir, reading_quality=daily.selectExpr(*count_exprs))
    return store(get_valid_daily_means(daily), f"{out_dir}/daily", "csv")


def load_weekly_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resample raw readings to daily and then weekly means, including empty weeks, and write both tables."""
    out_dir = out_dir or new_scratch_path(spark)
    weekly = compute_weekly_means(
        load_daily_means(spark, data_dir, out_dir), ZONE_KEYS, "mean_mw"
    )
    return store(
        add_missing_weeks(weekly, ZONE_KEYS, "mean_mw"), f"{out_dir}/weekly", "csv"
    )


def follow_deliveries(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Upsert the files in ``<inbox>/load_readings`` into the stored daily means, rewriting only affected quarters."""
    table = update_daily_totals(
        parse_readings(read_inbox(spark, inbox, "load_readings")), out_dir
    )
    mean_expr = "try_divide(total_mw, n_readings) as mean_mw"
    return table.read().selectExpr(
        "zone_id", "day", "n_readings", mean_expr, "last_delivered_on"
    )


def _split_by_delivery_year(readings: DataFrame) -> list[DataFrame]:
    years = collect_bounded(
        readings.select(F.year("delivered_on")).distinct(),
        MAX_DELIVERY_YEARS,
        "delivery years",
    )
    year_filters = [
        F.col("delivered_on").between(date(year, 1, 1), date(year, 12, 31))
        for (year,) in sorted(years)
    ]
    return [readings.filter(year_filter) for year_filter in year_filters] or [readings]


def load_daily_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed stored readings into the daily table, one delivery year at a time."""
    return backfill(
        spark,
        data_dir,
        out_dir,
        follow_deliveries,
        load_readings=_split_by_delivery_year,
    )


def follow_readings(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Incrementally update the stored weekly means from the files in ``<inbox>/load_readings``."""
    readings_stream = read_inbox(spark, inbox, "load_readings")
    return update_weekly_means(parse_readings(readings_stream), out_dir).read()


def load_weekly_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the streamed weekly means by replaying the stored readings in delivery order."""
    return backfill(
        spark,
        data_dir,
        out_dir,
        follow_readings,
        load_readings=make_range_splitter(F.unix_date("delivered_on")),
    )


def load_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ADF unit root test on each zone's weekly load, requiring a non-constant series of at least 30 values."""
    return adf_test(
        _build_zone_series(_load_weekly_means(spark, data_dir)).eligible(
            30, varying=True
        )
    )


def load_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlogram of each zone's differenced weekly load up to lag 20 to guide model order selection."""
    differenced = _build_zone_series(_load_weekly_means(spark, data_dir)).difference()
    return diagnostics.compute_correlogram(
        differenced.eligible(41, varying=True), max_lag=20
    )


def load_reading_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an ADF test on each zone's raw readings and compute correlograms of the differenced raw and daily series.

    Readings that share a timestamp are averaged, and values on either side of a gap are treated as consecutive.
    A zone needs a non-constant series of at least 30 readings, and a correlogram needs a non-constant series of at
    least 41 differences. Both correlograms are written with their 95% confidence bands.
    """
    # Timestamps are nearly unique, so the aggregation holds about as many keys as a task has rows.
    sized_session = get_session_for_row_count(
        spark, load(spark, data_dir, "load_readings").count()
    )
    readings = parse_readings(load(sized_session, data_dir, "load_readings"))
    by_time = readings.withColumn("time", parse_time(F.col("read_at"))).groupBy(
        *ZONE_KEYS, "time"
    )
    # Invalid timestamps get a null mean, so they can be filtered out without being parsed again.
    means = by_time.agg(
        F.when(F.isnotnull("time"), stable_mean("load_mw")).alias("mean_mw")
    )
    daily_series = Series.of(
        get_valid_daily_means(daily_totals(readings, ZONE_KEYS, "load_mw", "mean_mw")),
        ZONE_KEYS,
        "day",
        "mean_mw",
    )
    segments, daily_correlogram = run_concurrently(
        spark,
        lambda: Stretches.of(
            Series.of(materialize(means), ZONE_KEYS, "time", "mean_mw"), max_lag=20
        ),
        lambda: materialize(
            diagnostics.compute_correlogram(
                daily_series.difference().eligible(41, varying=True), max_lag=20
            )
        ),
    )
    reading_correlogram = diagnostics.add_pacf_and_confidence_bands(
        segments.change_autocorrelation(41), ZONE_KEYS
    )
    combined = union_with_source(
        {"reading": reading_correlogram, "daily": daily_correlogram}, "series"
    )
    correlograms = store(combined, f"{out_dir or new_scratch_path(spark)}/correlograms")
    result = segments.adf_test(30)
    for series_name, measures in {"reading": ["acf"], "daily": ["acf", "pacf"]}.items():
        agg_exprs = [
            collect_in_order(measure, "lag").alias(f"{series_name}_{measure}")
            for measure in measures
        ]
        result = result.join(
            correlograms.filter(F.col("series") == series_name)
            .groupBy(ZONE_KEYS)
            .agg(*agg_exprs),
            ZONE_KEYS,
            "left",
        )
    return materialize(result, spark)


def load_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each zone's weekly load into trend, yearly seasonality and residual."""
    return diagnostics.decompose(
        _build_zone_series(_load_weekly_means(spark, data_dir)), WEEKS_PER_YEAR
    )


def load_residual_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the decomposition residuals for autocorrelation and normality and write their plot data."""
    eligible_residuals = _build_zone_series(
        load_seasonal_decomposition(spark, data_dir), "residual"
    ).eligible(2, varying=True)
    residuals = _build_zone_series(materialize(eligible_residuals.rows), "value")
    write_reports(
        out_dir or new_scratch_path(spark),
        **diagnostics.build_residual_plot_tables(residuals),
    )
    return diagnostics.compute_residual_diagnostics(residuals)


def load_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a seasonal naive forecast on the last 20% of each zone's series as a baseline for fitted models."""
    forecasts = forecasting.seasonal_naive_forecast(
        _build_zone_series(_load_weekly_means(spark, data_dir)), WEEKS_PER_YEAR
    )
    return forecasting.compute_forecast_metrics(forecasts, [*ZONE_KEYS, "n_train"])


def _backtest(
    spark: SparkSession, data_dir: str, out_dir: str, order: Order, stable: bool
) -> DataFrame:
    series = _store_weekly_series(spark, data_dir, out_dir)
    models = materialize(
        forecasting.fit_models(series, order, MIN_WEEKS_FOR_MODELS, stable)
    )
    forecasts = store(
        forecasting.get_holdout_forecasts(series, models), f"{out_dir}/forecasts"
    )
    write_reports(
        out_dir,
        coefficients=models.select(*ZONE_KEYS, F.inline("coefficients"), "converged"),
        fitted_values=forecasting.get_fitted_values(series, models),
        test_metrics=forecasting.compute_forecast_metrics(forecasts, ZONE_KEYS),
        skipped_zones=models.filter("status != 'fitted'").select(
            *ZONE_KEYS, "status", "n_values"
        ),
    )
    return forecasts


def load_arima_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each zone's 20% holdout with a stationary seasonal ARIMA model and write fits and metrics."""
    return _backtest(
        spark, data_dir, out_dir or new_scratch_path(spark), LEVEL_MODEL, stable=True
    )


def load_integrated_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each zone's 20% holdout with a differenced, unconstrained ARIMA model and write fits and metrics."""
    return _backtest(
        spark,
        data_dir,
        out_dir or new_scratch_path(spark),
        INTEGRATED_MODEL,
        stable=False,
    )


def load_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline and both ARIMA models on the 20% holdout and flag the lowest-MAE model per zone."""
    series = _store_weekly_series(spark, data_dir, new_scratch_path(spark))

    def backtest(order: Order, stable: bool) -> DataFrame:
        models = materialize(
            forecasting.fit_models(series, order, MIN_WEEKS_FOR_MODELS, stable)
        )
        return forecasting.get_holdout_forecasts(series, models)

    forecasts = {
        "baseline": forecasting.seasonal_naive_forecast(series, WEEKS_PER_YEAR),
        "level": backtest(LEVEL_MODEL, stable=True),
        "integrated": backtest(INTEGRATED_MODEL, stable=False),
    }
    scores = union_with_source(
        {
            name: forecasting.compute_forecast_metrics(df, ZONE_KEYS)
            for name, df in forecasts.items()
        },
        "model",
    )
    return scores.withColumn(
        "is_best",
        F.row_number().over(Window.partitionBy(ZONE_KEYS).orderBy("mae", "model")) == 1,
    )


def load_order_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the seasonal ARIMA orders evaluated for each zone and write the best with its residual diagnostics.

    Fits that reach ``max_steps`` without converging are written to ``unconverged_fits``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    series = _build_zone_series(_load_weekly_means(spark, data_dir)).eligible(
        MIN_WEEKS_FOR_MODELS, varying=True
    )
    series = _build_zone_series(materialize(series.rows), "value")
    search_results = materialize(
        forecasting.search_orders(series, WEEKS_PER_YEAR, max_steps=max_steps)
    )
    trials = search_results.select(
        *ZONE_KEYS, "d", "seasonal_d", F.inline("trials")
    ).select(
        *ZONE_KEYS,
        *forecasting.SEARCHED_ORDERS,
        "d",
        "seasonal_d",
        "aic",
        "chosen",
        "converged",
    )
    residuals = _build_zone_series(
        materialize(forecasting.get_fitted_values(series, search_results)), "residual"
    )
    write_reports(
        out_dir,
        chosen_orders=trials.filter("chosen").drop("chosen"),
        unconverged_fits=trials.filter("not converged").drop("converged"),
        residual_summary=diagnostics.compute_residual_diagnostics(residuals),
        **diagnostics.build_residual_plot_tables(residuals),
    )
    return trials.drop("converged")


JOBS = [
    load_daily_means,
    load_weekly_means,
    follow_deliveries,
    load_daily_upsert,
    follow_readings,
    load_weekly_stream,
    load_stationarity_test,
    load_autocorrelation,
    load_reading_diagnostics,
    load_seasonal_decomposition,
    load_residual_diagnostics,
    load_baseline_backtest,
    load_arima_forecast,
    load_integrated_forecast,
    load_forecast_comparison,
    load_order_selection,
]
