"""Tests for the training and inference cost of feed-forward networks on synthetic data."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from tidewell.operators.learning import networks
from tidewell.operators.learning.examples import ExampleBlock, assign_cv_runs, prepared
from tidewell.operators.learning.networks import FeedForward, NetworkSettings
from tidewell.runtime import map_concurrently


def make_untrained_network(*sizes):
    n_weights = sum(
        (n_inputs + 1) * n_outputs for n_inputs, n_outputs in zip(sizes, sizes[1:])
    )
    weights = np.float32(np.random.default_rng(0).normal(0, 0.1, n_weights))
    return FeedForward(sizes, weights, np.zeros(sizes[0]), np.ones(sizes[0]))


def test_grid_fit_matches_individual_fits(spark):
    features_expr = "array(sin(id), cos(id * id)) features"
    df = spark.range(400).selectExpr(
        "id", "int(sin(id) > 0) label", features_expr, "int(id % 2) fold"
    )
    grid = [
        NetworkSettings((6, 4), passes=1, activation=a, l2=l2)
        for l2 in (0.0, 0.5)
        for a in networks.ACTIVATIONS
    ]
    with prepared(assign_cv_runs(df)) as data:
        grid_models = networks.fit_network_grid(data, grid)
        individual_models = map_concurrently(
            spark, lambda settings: networks.fit_network(data, settings), grid
        )
    for actual, expected in zip(grid_models, individual_models, strict=True):
        assert all(
            actual[run].weights == pytest.approx(expected[run].weights, abs=1e-6)
            for run in (0, 1)
        )


def test_dead_units_do_not_produce_subnormal_floats():
    rng = np.random.default_rng(0)
    network = make_untrained_network(2, 4, 2)
    networks._unflatten_layers(network.weights, network.sizes)[0][-1, 0] = -100
    x = np.float32(rng.normal(size=(16, 2)))
    trainer = networks._LocalTrainer(network, NetworkSettings((4,), l2=0.01), rng)
    for _ in range(2_000):
        trainer._backpropagate(x, (x[:, 0] > 0).astype(int))
        trainer._step()
    magnitudes = np.abs([trainer.network.weights, trainer.mean, trainer.square])
    assert magnitudes[magnitudes > 0].min() >= np.finfo(np.float32).tiny


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_training_task_holds_one_float32_copy_of_its_partition(monkeypatch):
    monkeypatch.setattr(
        networks.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    blocks = (
        ExampleBlock(np.ones((500, 100)), np.zeros(500, int), np.full(500, -1))
        for _ in range(40)
    )
    initial_models = {0: make_untrained_network(100, 4, 2)}
    settings = NetworkSettings((4,), epochs_per_pass=1)
    assert (
        measure_peak_memory(
            lambda: networks._train_task(blocks, initial_models, settings)
        )
        < 6 * 40 * 500 * 100
    )


def test_scoring_bounds_hidden_activation_memory():
    network = make_untrained_network(3, 512, 2)
    x = np.random.default_rng(0).normal(size=(10_000, 3))
    assert measure_peak_memory(lambda: network(x)) < 8 * 10_000 * 512 / 3
    assert np.allclose(network(x), network.activations(x)[-1], rtol=0, atol=1e-12)
