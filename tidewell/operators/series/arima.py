"""Seasonal ARIMA for one short series, fitted by conditional least squares (Box and Jenkins, 1970).

Lag polynomials are arrays of coefficients, so every filter is a convolution.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

MAX_STEPS = 200


class Order(NamedTuple):
    """The orders (p, d, q) and seasonal orders of a model."""

    p: int
    d: int
    q: int
    seasonal_p: int
    seasonal_d: int
    seasonal_q: int
    period: int

    @property
    def factors(self) -> list[tuple[str, int, range]]:
        """The name, sign and lags of the two autoregressive and the two moving-average factors."""
        s = self.period
        return [
            ("ar", -1, range(1, self.p + 1)),
            ("seasonal_ar", -1, range(s, s * self.seasonal_p + 1, s)),
            ("ma", 1, range(1, self.q + 1)),
            ("seasonal_ma", 1, range(s, s * self.seasonal_q + 1, s)),
        ]

    @property
    def differencing(self) -> np.ndarray:
        """The combined non-seasonal and seasonal differencing polynomial."""
        seasonal = np.r_[1.0, np.zeros(self.period - 1), -1.0]
        return reduce(
            np.convolve,
            [[1.0, -1.0]] * self.d + [seasonal] * self.seasonal_d,
            np.ones(1),
        )

    @property
    def has_mean(self) -> bool:
        """Whether the model has a constant term, which is included only when there is no differencing."""
        return self.d + self.seasonal_d == 0

    @property
    def terms(self) -> list[str]:
        """The names of the coefficients."""
        return [f"{name}_{lag}" for name, _, lags in self.factors for lag in lags] + [
            "mean"
        ] * self.has_mean

    def polynomials(self, coefficients: np.ndarray) -> list[np.ndarray]:
        """Return the four factors as polynomials in the lag operator."""
        coefficient_iter = iter(coefficients)
        polynomials = []
        for _, sign, lags in self.factors:
            polynomial = np.zeros(max(lags, default=0) + 1)
            polynomial[[0, *lags]] = [
                1.0,
                *(sign * next(coefficient_iter) for _ in lags),
            ]
            polynomials.append(polynomial)
        return polynomials


def _apply_lag_polynomial(polynomial: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.convolve(polynomial, values)[: len(values)]


def _lag(values: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros(lag), values])[: len(values)]


def _reciprocal(polynomial: np.ndarray, length: int) -> np.ndarray:
    """Expand 1 / polynomial as a power series by Newton's method, doubling the number of terms each iteration."""
    series = np.ones(1)
    while len(series) < length:
        padded = np.concatenate([series, np.zeros(len(series))])
        series = 2 * padded - _apply_lag_polynomial(
            series, _apply_lag_polynomial(polynomial[: len(padded)], padded)
        )
    return series[:length]


def _residuals(
    order: Order, coefficients: np.ndarray, values: np.ndarray, skip: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-step-ahead residuals after the first ``skip`` values, and their Jacobian (one row per coefficient)."""
    ar, seasonal_ar, ma, seasonal_ma = order.polynomials(coefficients)
    centred = values - (coefficients[-1] if order.has_mean else 0.0)
    inverse_ma = _reciprocal(np.convolve(ma, seasonal_ma), len(values) - skip)
    errors = _apply_lag_polynomial(
        inverse_ma, _apply_lag_polynomial(np.convolve(ar, seasonal_ar), centred)[skip:]
    )

    derivative_inputs = [
        (seasonal_ar, centred, skip),
        (ar, centred, skip),
        (seasonal_ma, errors, 0),
        (ma, errors, 0),
    ]
    regressors = []
    for (_, _, lags), (other_factor, source, start) in zip(
        order.factors, derivative_inputs
    ):
        filtered = _apply_lag_polynomial(other_factor, source)
        regressors += [_lag(filtered, lag)[start:] for lag in lags]
    if order.has_mean:
        regressors.append(
            _apply_lag_polynomial(np.convolve(ar, seasonal_ar), np.ones(len(values)))[
                skip:
            ]
        )
    return errors, -np.array(
        [_apply_lag_polynomial(inverse_ma, column) for column in regressors]
    ).reshape(-1, len(errors))


def _is_stable(order: Order, coefficients: np.ndarray) -> bool:
    """Return whether the model is stationary and invertible."""
    factors = zip(order.polynomials(coefficients), order.factors)
    return all(
        np.all(np.abs(np.roots(polynomial[:: lags.step])) < 1)
        for polynomial, (_, _, lags) in factors
    )


@dataclass(frozen=True)
class FittedArima:
    """A fitted ARIMA model; ``errors`` holds the one-step-ahead residuals, aligned to the end of the series."""

    order: Order
    values: np.ndarray
    coefficients: np.ndarray
    errors: np.ndarray
    converged: bool

    @property
    def variance(self) -> float:
        """The variance of the innovations."""
        return float(np.mean(self.errors**2))

    @property
    def aic(self) -> float | None:
        """The Akaike information criterion assuming Gaussian innovations, or None for an exact fit."""
        if self.variance == 0:
            return None
        return len(self.errors) * (math.log(2 * math.pi * self.variance) + 1) + 2 * (
            len(self.coefficients) + 1
        )

    def forecast(self, horizon: int) -> tuple[np.ndarray, np.ndarray]:
        """Return point forecasts and standard errors for the next ``horizon`` steps."""
        ar, seasonal_ar, ma, seasonal_ma = self.order.polynomials(self.coefficients)
        full_ar = reduce(np.convolve, [ar, seasonal_ar, self.order.differencing])
        full_ma = np.convolve(ma, seasonal_ma)
        mean = self.coefficients[-1] if self.order.has_mean else 0.0
        padding = np.zeros(horizon)
        ma_terms = _apply_lag_polynomial(full_ma, np.r_[self.errors, padding])[
            -horizon:
        ]
        ar_terms = _apply_lag_polynomial(full_ar, np.r_[self.values - mean, padding])[
            -horizon:
        ]
        inverse_ar = _reciprocal(full_ar, horizon)
        std_errors = np.sqrt(
            self.variance * np.cumsum(_apply_lag_polynomial(full_ma, inverse_ar) ** 2)
        )
        return mean + _apply_lag_polynomial(inverse_ar, ma_terms - ar_terms), std_errors


def fit_arima(
    values: np.ndarray,
    order: Order,
    skip: int = 0,
    stable: bool = True,
    max_steps: int = MAX_STEPS,
) -> FittedArima | None:
    """Fit a model using Levenberg-Marquardt; return None if the series is too short, constant or non-finite.

    The first ``skip`` differenced values are used only as lagged inputs; presample values are assumed to equal the mean.
    ``stable`` enforces stationarity and invertibility.
    """
    differenced = _apply_lag_polynomial(order.differencing, values)[
        len(order.differencing) - 1 :
    ]
    max_lag = max(
        order.p + order.period * order.seasonal_p,
        order.q + order.period * order.seasonal_q,
    )
    n_terms, scale = len(order.terms), np.std(values)
    if (
        len(differenced) <= max(skip, max_lag) + n_terms + 1
        or not 0 < scale < np.inf
        or np.ptp(values) == 0
    ):
        return None
    mean = differenced.mean() if order.has_mean else 0.0
    scaled = (differenced - mean) / scale

    coefficients = np.zeros(n_terms)
    damping = 1e-2
    converged = not n_terms
    errors, jacobian = _residuals(order, coefficients, scaled, skip)
    for _ in range(max_steps if n_terms else 0):
        approx_hessian = jacobian @ jacobian.T
        ridge = damping * (np.trace(approx_hessian) / n_terms + 1e-12) * np.eye(n_terms)
        candidate = coefficients - np.linalg.solve(
            approx_hessian + ridge, jacobian @ errors
        )
        candidate_fit = (
            _residuals(order, candidate, scaled, skip)
            if not stable or _is_stable(order, candidate)
            else None
        )
        sse_reduction = (
            errors @ errors - candidate_fit[0] @ candidate_fit[0]
            if candidate_fit
            else -1.0
        )
        if sse_reduction >= 0:
            coefficients, (errors, jacobian), damping = (
                candidate,
                candidate_fit,
                max(damping / 5, 1e-9),
            )
        else:
            damping *= 5
        if converged := bool(
            0 <= sse_reduction <= 1e-6 * (errors @ errors) or damping > 1e6
        ):
            break
    if order.has_mean:
        coefficients[-1] = mean + scale * coefficients[-1]
    return FittedArima(order, values, coefficients, errors * scale, converged)
