"""Tests for random forests that are too large for the driver, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows
from tidewell.operators.learning import forests
from tidewell.operators.learning.examples import assign_cv_runs, held_out, prepared
from tidewell.operators.learning.trees import Pruning, forest_probabilities
from tidewell.runtime import create_local_dataframe


def make_training_df(spark, x, y):
    rows = [
        (i, int(label), features, i % 2)
        for i, (features, label) in enumerate(zip(x.tolist(), y))
    ]
    return create_local_dataframe(
        spark, rows, "id bigint, label int, features array<double>, fold int"
    )


def test_distributed_forest_approximates_driver_side_forest(spark, monkeypatch):
    monkeypatch.setattr(forests, "BRANCH_ROWS", 1_200)
    x = np.random.default_rng(0).normal(size=(3_000, 3))
    df = make_training_df(spark, x, np.linalg.norm(x, axis=1) < 1.5)
    with prepared(held_out(df, df.id < 2_400)) as data:
        distributed_scores = sorted(
            forest_probabilities(data, 30, Pruning(max_nodes=500)).collect()
        )
        driver_scores = sorted(forest_probabilities(data, 30).collect())
    assert [row[:3] for row in distributed_scores] == [row[:3] for row in driver_scores]
    assert (
        np.mean(
            [
                abs(a.probability - b.probability)
                for a, b in zip(distributed_scores, driver_scores)
            ]
        )
        < 0.05
    )
    is_correct = [(row.probability > 0.5) == row.label for row in distributed_scores]
    assert np.mean(is_correct[:2_400]) > 0.99 and np.mean(is_correct[2_400:]) > 0.92


def test_distributed_forest_does_not_train_on_validation_fold(spark):
    feature = np.arange(600) % 3 == 0
    fold = np.arange(600) % 2
    with prepared(
        assign_cv_runs(make_training_df(spark, 1.0 * feature[:, None], feature ^ fold))
    ) as data:
        scored_df = forest_probabilities(data, 5, Pruning(max_nodes=1))
    assert_rows(
        scored_df,
        [
            (i, i % 2, label, 1.0 - label)
            for i, label in enumerate((feature ^ fold).tolist())
        ],
    )


def test_distributed_forest_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(forests, "BRANCH_ROWS", 500)
    x = np.random.default_rng(1).normal(size=(800, 4))
    df = assign_cv_runs(make_training_df(spark, x, x.sum(axis=1) > 0))
    results = []
    for n_partitions in (2, 3):
        with prepared(df, n_partitions) as data:
            results.append(
                sorted(forests.branched_forest_probabilities(data, 4, 30, 1).collect())
            )
    assert results[0] == results[1] and len(results[0]) == 800


@pytest.mark.parametrize(
    ("max_depth", "min_leaf_rows", "n_leaves"), [(0, 1, 1), (2, 1, 4), (30, 400, 2)]
)
def test_distributed_tree_respects_pruning_limits(
    spark, max_depth, min_leaf_rows, n_leaves
):
    x, noise = np.random.default_rng(2).normal(size=(2, 1_000, 1))
    with prepared(held_out(make_training_df(spark, x, (x > noise).ravel()))) as data:
        scored_df = forests.branched_forest_probabilities(
            data, 1, max_depth, min_leaf_rows
        )
    assert len({row.probability for row in scored_df.collect()}) == n_leaves


def test_votes_are_packed_by_page_and_summed_exactly():
    slots = np.random.default_rng(3).permutation(
        np.r_[:40_000, (1 << 33) + np.arange(5)]
    )
    packed_votes = pa.concat_tables(
        forests._pack_votes_by_page(batch, batch + forests.VOTE_SCALE)
        for batch in (slots, slots[:0], slots)
    )
    pages = [
        packed_votes.filter(packed_votes["page"].to_numpy() == page)
        for page in np.unique(packed_votes["page"])
    ]
    totals = pa.concat_tables(map(forests._sum_votes, pages))
    assert len(packed_votes) == 2 * 4 and totals["slot"].to_pylist() == sorted(slots)
    assert totals["total"].to_pylist() == sorted(2 * (slots + forests.VOTE_SCALE))
