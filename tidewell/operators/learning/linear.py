"""Logistic regression and kernel support vector machines on low-dimensional, dense features.

Newton's method needs about ten passes where L-BFGS needs a hundred, and each pass sums the gradients and
Hessians of all folds and penalties together. A grid search thus costs as many passes as a single fit.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from tidewell.operators.convergence import warn_not_converged
from tidewell.operators.learning.examples import Examples, Model, transformed

MAX_PASSES = 100
# If coordinate descent hits the sweep limit, the next Newton step continues from there; only the pass limit warns.
COORDINATE_SWEEPS, SWEEP_TOLERANCE = 300, 1e-12
FOURIER_FEATURES = 200

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Penalty(NamedTuple):
    """Elastic net penalty: adds ``l1 * sum|w| + l2 * sum(w^2) / 2`` to the summed loss, excluding the intercept."""

    l1: float = 0.0
    l2: float = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack * slack, -2 * slack, 2.0 * (slack > 0)


@dataclass(frozen=True)
class LinearModel:
    """A linear model on ``expand(features)``, with the intercept last in ``weights``; call it to get probabilities."""

    weights: np.ndarray
    expand: Model = np.asarray

    @property
    def layers(self) -> list[np.ndarray]:
        """The weights as a single-layer network, with the intercept in the last row."""
        return [self.weights[:, None]]

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the linear score as a column vector."""
        return self.expand(features) @ self.weights[:-1, None] + self.weights[-1]

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(features))


def _derivatives(
    loss: Loss, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """For each row of ``weights``, return the summed loss, its gradient and its flattened Hessian."""
    x = np.column_stack([features, np.ones(len(labels))])
    signs = 2.0 * labels - 1

    def hessian(curvatures: np.ndarray) -> np.ndarray:
        # For an SVM, most rows lie outside the margin and contribute nothing to the Hessian.
        active = slice(None) if curvatures.all() else np.flatnonzero(curvatures)
        rows = x[active]
        return rows.T * curvatures[active] @ rows

    return np.array(
        [
            np.r_[losses.sum(), (gradients * signs) @ x, hessian(curvatures).ravel()]
            for losses, gradients, curvatures in zip(*loss(weights @ x.T * signs))
        ]
    )


def _newton_step(
    weights: np.ndarray, derivatives: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise each fit's penalised quadratic approximation; return the new weights and the predicted decrease.

    The subproblem is solved directly, or by coordinate descent when there is an L1 penalty (Friedman et al., 2010).
    """
    n_params = weights.shape[-1]
    gradient = derivatives[..., 1 : n_params + 1] + l2 * weights
    hessian = derivatives[..., n_params + 1 :].reshape(
        *weights.shape, n_params
    ) + np.eye(n_params) * (l2[..., None] + 1e-9)
    l1_solution = weights.copy()
    for _ in range(COORDINATE_SWEEPS if l1.any() else 0):
        previous = l1_solution.copy()
        for j in range(n_params):
            curvature = hessian[..., j, j]
            unthresholded = (
                l1_solution[..., j]
                - (
                    gradient[..., j]
                    + (hessian[..., j] * (l1_solution - weights)).sum(-1)
                )
                / curvature
            )
            l1_solution[..., j] = np.sign(unthresholded) * np.maximum(
                np.abs(unthresholded) - l1[..., j] / curvature, 0
            )
        if np.abs(l1_solution - previous).max() <= SWEEP_TOLERANCE:
            break
    direct_solution = weights - np.linalg.solve(hessian, gradient[..., None])[..., 0]
    proposed = np.where(l1.any(axis=-1, keepdims=True), l1_solution, direct_solution)
    return proposed, (
        gradient * (weights - proposed) + l1 * (np.abs(weights) - np.abs(proposed))
    ).sum(axis=-1)


def _fit(
    examples: Examples,
    penalties: Sequence[Penalty],
    loss: Loss,
    feature_maps: Mapping[int, Model],
    tolerance: float,
    max_passes: int,
) -> dict[int, list[LinearModel]]:
    """Fit one model per run and penalty, halving any step that increases its objective."""
    if not examples.runs:
        return {}
    n_params = (
        feature_maps[examples.runs[0]](np.zeros((1, examples.width))).shape[1] + 1
    )
    l1, l2 = (
        np.outer(strengths, np.r_[np.ones(n_params - 1), 0])
        for strengths in zip(*penalties)
    )
    run_index = {run: index for index, run in enumerate(examples.runs)}
    accepted = weights = np.zeros((len(run_index), len(penalties), n_params))
    best_objective = np.full(weights.shape[:2], np.inf)

    def compute_derivatives(
        run: int, features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        return _derivatives(
            loss, weights[run_index[run]], feature_maps[run](features), labels
        )

    for _ in range(max_passes):
        derivatives = examples.sum_per_run(
            (len(penalties), 1 + n_params + n_params * n_params), compute_derivatives
        )
        objective = derivatives[..., 0] + (
            l1 * np.abs(weights) + l2 * weights**2 / 2
        ).sum(axis=-1)
        improved = (objective <= best_objective * (1 + 1e-12))[..., None]
        accepted, best_objective = np.where(improved, weights, accepted), np.minimum(
            objective, best_objective
        )
        proposed, predicted_decrease = _newton_step(weights, derivatives, l1, l2)
        weights = np.where(improved, proposed, (weights + accepted) / 2)
        if improved.all() and np.all(
            predicted_decrease <= tolerance * (1 + best_objective)
        ):
            accepted = weights
            break
    else:
        warn_not_converged("Newton's method", max_passes=max_passes)
    return {
        run: [LinearModel(row, feature_maps[run]) for row in accepted[index]]
        for run, index in run_index.items()
    }


def fit_logistic_grid(
    examples: Examples,
    penalties: Sequence[Penalty],
    tolerance: float = 1e-6,
    max_passes: int = MAX_PASSES,
) -> dict[int, list[LinearModel]]:
    """Fit a logistic regression for every run and penalty."""
    return _fit(
        examples,
        penalties,
        _logistic_loss,
        dict.fromkeys(examples.runs, np.asarray),
        tolerance,
        max_passes,
    )


def fit_logistic(
    examples: Examples, c: float = 1.0, max_passes: int = MAX_PASSES
) -> dict[int, LinearModel]:
    """Fit an L2 logistic regression with inverse regularisation strength ``c`` for every run."""
    fitted = fit_logistic_grid(examples, [Penalty(l2=1 / c)], max_passes=max_passes)
    return {run: model for run, (model,) in fitted.items()}


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate an RBF kernel (Rahimi and Recht, 2007)."""

    frequencies: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        angles = features @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


def fit_kernel_svm(
    examples: Examples, c: float = 1.0, seed: int = 0, max_passes: int = MAX_PASSES
) -> dict[int, LinearModel]:
    """Fit an RBF-kernel SVM for every run and calibrate its margin into a probability (Platt, 1999).

    The kernel bandwidth is derived from the variance of all training feature values.
    """
    if not examples.runs:
        return {}
    directions = np.random.default_rng(seed).normal(
        size=(examples.width, FOURIER_FEATURES // 2)
    )
    feature_maps = {}
    for run, means, variances in zip(examples.runs, *examples.feature_moments()):
        gamma = 1 / (examples.width * (variances.mean() + means.var()) or 1.0)
        feature_maps[run] = FourierFeatures(np.sqrt(2 * gamma) * directions)
    svms = _fit(
        examples,
        [Penalty(l2=1 / c)],
        _squared_hinge_loss,
        feature_maps,
        1e-2,
        max_passes,
    )
    margin_fns = {run: svm.margin for run, (svm,) in svms.items()}
    column_selectors = {
        run: partial(np.take, indices=[index], axis=1)
        for index, run in enumerate(margin_fns)
    }
    with transformed(examples, list(margin_fns.values())) as scored:
        calibrated = _fit(
            scored, [Penalty()], _logistic_loss, column_selectors, 1e-2, max_passes
        )
    return {
        run: replace(model, expand=margin_fns[run])
        for run, (model,) in calibrated.items()
    }
