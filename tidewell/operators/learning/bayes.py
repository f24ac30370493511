"""Gaussian naive Bayes. A single aggregation computes moments that can be pooled to fit any number of models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from tidewell.operators.learning.examples import Examples
from tidewell.operators.learning.linear import sigmoid

VARIANCE_SMOOTHING = 1e-9


def moment_columns(n_features: int) -> list[Column]:
    """Return the aggregates ``n``, ``means`` and ``variances`` of ``features``; exact for constant features."""
    feature_exprs = [f"features[{index}]" for index in range(n_features)]
    return [
        F.count("*").alias("n"),
        F.expr(
            f"array({', '.join(f'if(min({x}) = max({x}), min({x}), avg({x}))' for x in feature_exprs)}) as means"
        ),
        F.expr(
            f"array({', '.join(f'var_pop({x})' for x in feature_exprs)}) as variances"
        ),
    ]


def _pool_moments(cells: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
    counts = [row.n for row in cells]
    means = np.array([row.means for row in cells])
    pooled_mean = means[0] + np.average(means - means[0], axis=0, weights=counts)
    return pooled_mean, np.average(
        [row.variances for row in cells] + (means - pooled_mean) ** 2,
        axis=0,
        weights=counts,
    )


@dataclass(frozen=True)
class GaussianModel:
    """The prior probability of label 1, and the per-class feature means and variances.

    ``means`` and ``variances`` are None if a class has no training rows or all features are constant.
    """

    prior: float
    means: np.ndarray | None = None
    variances: np.ndarray | None = None

    @classmethod
    def pool(cls, cells: Sequence[Row]) -> "GaussianModel":
        """Fit a model from the pre-aggregated rows in ``cells``, each with a ``label`` and the ``moment_columns``."""
        by_label = [[row for row in cells if row.label == label] for label in (0, 1)]
        prior = sum(row.n for row in by_label[1]) / max(sum(row.n for row in cells), 1)
        max_variance = _pool_moments(cells)[1].max() if all(by_label) else 0
        if max_variance == 0:
            return cls(prior)
        means, variances = zip(*map(_pool_moments, by_label))
        return cls(
            prior,
            np.array(means),
            np.array(variances) + VARIANCE_SMOOTHING * max_variance,
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        if self.means is None:
            return np.full(len(features), self.prior)
        neg_log_likelihood = (
            (features[:, None] - self.means) ** 2 / self.variances
            + np.log(self.variances)
        ).sum(axis=2) / 2
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + neg_log_likelihood[:, 0]
            - neg_log_likelihood[:, 1]
        )


def fit_gaussian_nb(examples: Examples) -> dict[int, GaussianModel]:
    """Fit one model per run from moments aggregated by fold and label."""
    moments = sorted(
        examples.rows.groupBy("fold", "label")
        .agg(*moment_columns(examples.width))
        .collect()
    )
    return {
        run: GaussianModel.pool([row for row in moments if row.fold != run])
        for run in examples.runs
    }
