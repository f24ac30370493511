"""Order selection for seasonal models, and backtesting on a holdout set at the end of each series."""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.series.arima import MAX_STEPS, Order, fit_arima
from tidewell.operators.series.diagnostics import Z_95
from tidewell.operators.series.fitting import fit_per_series
from tidewell.operators.series.resampling import Series
from tidewell.operators.series.stationarity import select_differencing_orders

TRAIN_FRACTION = Fraction(4, 5)
SEARCHED_ORDERS = ("p", "q", "seasonal_p", "seasonal_q")

MODEL_SCHEMA = (
    "status string, n_values int, n_train int, converged boolean, variance double, "
    "coefficients array<struct<term:string, value:double>>, "
    "errors array<double>, forecasts array<double>, deviations array<double>"
)
SEARCH_SCHEMA = (
    "d int, seasonal_d int, n_train int, errors array<double>, "
    "trials array<struct<p:int, q:int, seasonal_p:int, seasonal_q:int, aic:double, chosen:boolean, converged:boolean>>"
)


def compute_forecast_metrics(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score ``forecast`` against ``actual``; MAPE is null if any actual is 0, and R squared if actuals are constant."""
    errors_df = forecasts_df.withColumn("error", F.expr("actual - forecast")).dropna(
        subset="error"
    )
    metric_exprs = [
        "int(count(*)) as n_test",
        "avg(abs(error)) as mae",
        "if(count_if(actual = 0) = 0, 100 * avg(abs(try_divide(error, actual))), null) as mape",
        "sqrt(avg(error * error)) as rmse",
        "sqrt(try_divide(sum(error * error), count(*) - 1)) as rse",
        "if(min(actual) < max(actual), 1 - try_divide(avg(error * error), var_pop(actual)), null) as r2",
    ]
    return errors_df.groupBy(*keys).agg(*map(F.expr, metric_exprs))


def seasonal_naive_forecast(series: Series, period: int) -> DataFrame:
    """Forecast each holdout value using the last training value at the same position in the seasonal cycle."""
    phase_window = Window.partitionBy(*series.keys, F.col("position") % period).orderBy(
        "position"
    )
    last_train_value = F.last(F.expr("if(position < n_train, value, null)"), True).over(
        phase_window
    )
    forecasts_df = (
        series.split(TRAIN_FRACTION)
        .filter(F.col("n_train") >= period)
        .withColumn("forecast", last_train_value)
    )
    return forecasts_df.filter("position >= n_train").withColumnRenamed(
        "value", "actual"
    )


def _fit_and_forecast(
    values: np.ndarray, order: Order, min_length: int, stable: bool, max_steps: int
) -> dict:
    n_train = int(len(values) * TRAIN_FRACTION)
    sizes = {"n_values": len(values), "n_train": n_train}
    if len(values) < min_length:
        return sizes | {"status": "short"}
    # Zero is a good presample estimate for a differenced series, but undifferenced seasonal data needs a burn-in.
    burn_in = order.p + order.period * order.seasonal_p if order.has_mean else 0
    model = fit_arima(values[:n_train], order, burn_in, stable, max_steps)
    forecast = model.forecast(len(values) - n_train) if model else None
    if forecast is None or not np.isfinite(forecast).all():
        return sizes | {"status": "failed"}
    return sizes | {
        "status": "fitted",
        "converged": model.converged,
        "variance": model.variance,
        "coefficients": list(zip(order.terms, model.coefficients)),
        "errors": model.errors,
        "forecasts": forecast[0],
        "deviations": forecast[1],
    }


def fit_models(
    series: Series,
    order: Order,
    min_length: int,
    stable: bool = True,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit an ARIMA model of the given ``order`` to each series' training split; ``status`` is fitted, short or failed.

    ``converged`` is false if the fit reaches ``max_steps`` without converging.
    """
    fit_fn = partial(
        _fit_and_forecast,
        order=order,
        min_length=min_length,
        stable=stable,
        max_steps=max_steps,
    )
    return fit_per_series(series, fit_fn, MODEL_SCHEMA)


def get_holdout_forecasts(series: Series, models_df: DataFrame) -> DataFrame:
    """Join forecasts and 95% prediction intervals to the holdout values; both are null for failed fits."""
    steps_df = models_df.filter("status != 'short'").withColumn(
        "step", F.expr("explode(sequence(1, n_values - n_train))")
    )
    forecasts_df = steps_df.selectExpr(
        *series.keys,
        "n_train + step - 1 as position",
        "step",
        "forecasts[step - 1] as forecast",
        f"{Z_95}D * deviations[step - 1] as margin",
    )
    return forecasts_df.join(series.numbered(), [*series.keys, "position"]).selectExpr(
        *series.keys,
        series.time,
        "step",
        "value as actual",
        "forecast",
        "forecast - margin as lower_95",
        "forecast + margin as upper_95",
    )


def get_fitted_values(series: Series, models_df: DataFrame) -> DataFrame:
    """Return the one-step-ahead ``fitted`` value and ``residual`` for each training row that has a residual."""
    residuals_df = models_df.selectExpr(
        *series.keys,
        "n_train - size(errors) as first",
        "posexplode(errors) as (i, residual)",
    )
    joined_df = residuals_df.withColumn("position", F.expr("first + i")).join(
        series.numbered(), [*series.keys, "position"]
    )
    return joined_df.selectExpr(
        *series.keys,
        series.time,
        "value as actual",
        "value - residual as fitted",
        "residual",
    )


def _stepwise_search(
    values: np.ndarray,
    d: int,
    seasonal_d: int,
    period: int,
    max_order: int,
    max_steps: int,
) -> dict:
    """Greedily search neighbouring orders, starting from (1, 1, 1, 1), until the AIC stops improving."""
    models, current, best = {}, None, (1, 1, 1, 1)
    while best != current:
        current = best
        neighbours = [
            (*current[:i], current[i] + delta, *current[i + 1 :])
            for i in range(4)
            for delta in (-1, 1)
        ]
        for orders in [current, (0, 0, 0, 0), *neighbours]:
            if orders not in models and 0 <= min(orders) and max(orders) <= max_order:
                p, q, seasonal_p, seasonal_q = orders
                order = Order(p, d, q, seasonal_p, seasonal_d, seasonal_q, period)
                models[orders] = fit_arima(values, order, max_steps=max_steps)
        aic_scores = {
            orders: model.aic
            for orders, model in models.items()
            if model and model.aic is not None
        }
        best = min(
            aic_scores, key=lambda orders: (aic_scores[orders], orders), default=current
        )
    trials = [
        (
            *orders,
            aic_scores.get(orders),
            orders == best and best in aic_scores,
            model and model.converged,
        )
        for orders, model in models.items()
    ]
    return {
        "n_train": len(values),
        "trials": trials,
        "errors": models[best].errors if best in aic_scores else None,
    }


def search_orders(
    series: Series, period: int, max_order: int = 7, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Select each series' orders by stepwise AIC search (Hyndman and Khandakar, 2008), returning all ``trials``.

    Differencing orders are fixed first, so all models for a series are compared on the same observations. A trial
    stopped by ``max_steps`` is not ``converged``, and its AIC is only an upper bound.
    """
    series_with_orders = replace(
        series,
        rows=series.rows.join(
            select_differencing_orders(series, period), list(series.keys)
        ),
    )
    search_fn = partial(
        _stepwise_search, period=period, max_order=max_order, max_steps=max_steps
    )
    return fit_per_series(
        series_with_orders, search_fn, SEARCH_SCHEMA, settings=["d", "seasonal_d"]
    )
