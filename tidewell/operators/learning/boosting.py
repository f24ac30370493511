"""AdaBoost with decision stumps (Freund and Schapire, 1997), trained on weighted histograms.

Sample weights are recomputed from the stumps fitted so far, so no data is rewritten between passes.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from tidewell.operators.learning.examples import Examples
from tidewell.operators.learning.linear import sigmoid

N_THRESHOLDS = 127


class Stump(NamedTuple):
    """Predicts ``left_label`` where a feature is at most ``threshold``, else ``right_label``."""

    feature: int
    threshold: float
    left_label: int
    right_label: int
    error: float
    alpha: float


@dataclass
class BoostedStumps:
    """An ordered ensemble of stumps, with its training accuracy after each boosting round."""

    stumps: list[Stump] = field(default_factory=list)
    accuracies: list[float] = field(default_factory=list)

    def vote(self, features: np.ndarray) -> np.ndarray:
        """Return the decision score: the weighted vote for label 1 minus the weighted vote for label 0."""
        scores = np.zeros(len(features))
        for stump in self.stumps:
            predictions = np.where(
                features[:, stump.feature] <= stump.threshold,
                stump.left_label,
                stump.right_label,
            )
            scores += stump.alpha * (2 * predictions - 1)
        return scores

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.vote(features))


def _candidate_thresholds(examples: Examples) -> dict[int, np.ndarray]:
    """Return approximate quantiles of every feature over each run's training rows."""
    probabilities = f"array({', '.join(str(i / (N_THRESHOLDS + 1)) for i in range(1, N_THRESHOLDS + 1))})"
    quantiles = ", ".join(
        f"percentile_approx(features[{j}], {probabilities})"
        for j in range(examples.width)
    )
    train_df = examples.rows.withColumn(
        "run", F.explode(F.lit(list(examples.runs)))
    ).filter("run != fold")
    return {
        run: np.array(values)
        for run, values in train_df.groupBy("run")
        .agg(F.expr(f"array({quantiles})"))
        .collect()
    }


def _best_stump(histogram: np.ndarray, thresholds: np.ndarray) -> Stump:
    """Select the stump with the lowest weighted error from a histogram indexed by feature, bin and label."""
    left = np.cumsum(histogram, axis=1)[:, :-1]
    right = np.cumsum(histogram[:, ::-1], axis=1)[:, -2::-1]
    errors = (left.min(axis=2) + right.min(axis=2)) / histogram[0].sum()
    best_split = np.unravel_index(errors.argmin(), errors.shape)
    error = float(errors[best_split])
    alpha = float(np.log((1 - error) / error)) if error else 1.0
    majority_labels = int(left[best_split].argmax()), int(right[best_split].argmax())
    return Stump(
        int(best_split[0]),
        float(thresholds[best_split]),
        *majority_labels,
        error,
        alpha,
    )


def fit_adaboost(examples: Examples, n_stumps: int = 50) -> dict[int, BoostedStumps]:
    """Fit up to ``n_stumps`` stumps per run, stopping early if a stump is perfect or no better than chance."""
    thresholds = _candidate_thresholds(examples)
    models = {run: BoostedStumps() for run in examples.runs}
    active_runs = set(thresholds)
    histogram_size = 2 * (N_THRESHOLDS + 1)

    def compute_batch_stats(
        run: int, features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray | float:
        if run not in active_runs:
            return 0.0
        scores = models[run].vote(features)
        weights = np.exp(scores * (0.5 - labels))
        bins = (
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(thresholds[run], features.T)
        )
        return np.r_[
            np.sum((scores > 0) == labels),
            *(np.bincount(2 * b + labels, weights, histogram_size) for b in bins),
        ]

    while active_runs:
        for run, stats in zip(
            examples.runs,
            examples.sum_per_run(
                (1 + examples.width * histogram_size,), compute_batch_stats
            ),
        ):
            if run not in active_runs:
                continue
            model, stump = models[run], _best_stump(
                stats[1:].reshape(examples.width, -1, 2), thresholds[run]
            )
            if model.stumps:
                model.accuracies.append(float(stats[0] / examples.training_size(run)))
            if (
                len(model.stumps) == n_stumps
                or stump.error > 0.5 - 1e-12
                or any(s.error == 0 for s in model.stumps)
            ):
                active_runs.remove(run)
            else:
                model.stumps.append(stump)
    return models
