"""Tests for kernel SVM probability calibration, using synthetic data."""

import numpy as np
import pytest

from tests.test_forests import make_training_df
from tidewell.operators.learning import linear
from tidewell.operators.learning.examples import Examples, assign_cv_runs, prepared


def test_calibration_uses_cached_margins_and_matches_recomputed_fit(spark, monkeypatch):
    x = np.random.default_rng(0).normal(size=(600, 3))
    feature_counts = []

    def spy_sum_per_run(data, shape, term, original=Examples.sum_per_run):
        # One loss, two gradient and four Hessian entries identify a fit with one weight and an intercept.
        if shape == (1, 7):
            feature_counts.append(data.width)
        return original(data, shape, term)

    monkeypatch.setattr(Examples, "sum_per_run", spy_sum_per_run)
    with prepared(
        assign_cv_runs(make_training_df(spark, x, np.linalg.norm(x, axis=1) < 1.5))
    ) as data:
        models = linear.fit_kernel_svm(data)
        assert set(feature_counts) == {len(data.runs)}
        margin_fns = {run: model.expand for run, model in models.items()}
        refitted_models = linear._fit(
            data,
            [linear.Penalty()],
            linear._logistic_loss,
            margin_fns,
            1e-2,
            linear.MAX_PASSES,
        )
    for run, (model,) in refitted_models.items():
        assert models[run](x) == pytest.approx(model(x), abs=1e-9)
