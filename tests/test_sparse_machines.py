"""Tests for the training passes of linear support vector machines."""

import numpy as np

from tidewell.operators.learning import sparse_svm


def test_training_pass_receives_packed_blocks_instead_of_individual_rows(
    spark, monkeypatch
):
    rows_received = spark.sparkContext.accumulator(0)
    sum_losses = sparse_svm._sum_losses

    def spy_sum_losses(planes, signs, batches):
        batches = list(batches)
        rows_received.add(sum(map(len, batches)))
        return sum_losses(planes, signs, batches)

    monkeypatch.setattr(sparse_svm, "_sum_losses", spy_sum_losses)
    labels = spark.range(0, 2_000, 1, 2).selectExpr("int(id % 2) as label")
    df = labels.selectExpr("label", "array(label) as indices", "array(1D) as values")
    (hyperplane,) = sparse_svm.fit_linear_svms(
        df, 2, 2, np.array([[1, -1]]), 0.0005, 1e-4, 50
    )
    assert (
        np.allclose(hyperplane, [0.5, -0.5, 0], atol=0.02)
        and rows_received.value < 2_000
    )
