"""Tests for decision trees that are too large for the driver, using synthetic data."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml import Estimator

from tests.support import assert_rows
from tests.test_forests import make_training_df
from tidewell.operators.learning.examples import assign_cv_runs, held_out, prepared
from tidewell.operators.learning.trees import (
    Pruning,
    forest_probabilities,
    tree_probabilities,
)


def test_distributed_tree_grows_pure_leaves_on_all_rows(spark):
    x = np.random.default_rng(0).integers(6, size=(900, 3)).astype(float)
    labels = (x[:, 0] + 2 * x[:, 1] > 3 * x[:, 2]).astype(int)
    with prepared(held_out(make_training_df(spark, x, labels))) as data:
        scored_df = tree_probabilities(data, Pruning(max_nodes=5))
    assert_rows(
        scored_df,
        [
            (row_id, -1, label, float(label))
            for row_id, label in enumerate(labels.tolist())
        ],
    )


@pytest.mark.parametrize(
    "classify", [tree_probabilities, partial(forest_probabilities, n_trees=2)]
)
def test_trees_for_large_tables_are_not_built_on_driver(spark, monkeypatch, classify):
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("A model was assembled on the driver.")
    )
    columns = (
        "id",
        "int(id % 3 = 0) label",
        "array(double(id % 3)) features",
        "int(id % 2) fold",
    )
    with prepared(assign_cv_runs(spark.range(260_000).selectExpr(*columns))) as data:
        scored_df = classify(data, pruning=Pruning(max_nodes=1_000_000))
    assert tuple(
        scored_df.selectExpr("count(*)", "count_if(probability = label)").first()
    ) == (260_000, 260_000)
