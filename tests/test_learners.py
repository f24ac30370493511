"""Tests for dense-feature learners on synthetic data, checked against MLlib and brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan
from tidewell.operators.convergence import ConvergenceWarning
from tidewell.operators.dialogue.messages import classify_intents
from tidewell.operators.graph.communities import louvain
from tidewell.operators.graph.memberships import group_memberships
from tidewell.operators.learning import (
    cells,
    density,
    examples,
    neighbours,
    networks,
    spatial,
)
from tidewell.operators.learning.boosting import fit_adaboost
from tidewell.operators.learning.examples import (
    assign_cv_runs,
    build_examples,
    held_out,
    prepared,
    score,
)
from tidewell.operators.learning.forests import branched_forest_probabilities
from tidewell.operators.learning.kmeans import kmeans
from tidewell.operators.learning.linear import (
    Penalty,
    fit_kernel_svm,
    fit_logistic,
    fit_logistic_grid,
)
from tidewell.operators.learning.neighbours import SearchSettings, nearest_neighbours
from tidewell.operators.learning.networks import NetworkSettings, fit_network
from tidewell.operators.learning.trees import (
    Pruning,
    forest_probabilities,
    max_concurrent_models,
    tree_rules,
)
from tidewell.operators.text.classifiers import compare_tfidf_classifiers
from tidewell.operators.text.polarity import train_by_epochs
from tidewell.runtime import create_local_dataframe, run_concurrently


def make_training_df(spark, x, y, folds=3):
    rows = [
        (i, int(label), list(map(float, point)), i % folds)
        for i, (point, label) in enumerate(zip(x, y))
    ]
    return create_local_dataframe(
        spark, rows, "id bigint, label int, features array<double>, fold int"
    )


def test_elastic_net_with_tree_aggregation_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr(examples, "MIN_ROWS_PER_TASK", 50)
    monkeypatch.setattr(examples, "FAN_IN", 2)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4))
    df = make_training_df(spark, x, x @ [2, -1, 0, 0] + 0.5 > rng.logistic(size=300))
    with prepared(held_out(df)) as data:
        (model,) = fit_logistic_grid(data, [Penalty(l1=15, l2=15)])[0]
    reference = LogisticRegression(
        regParam=30 / 300, elasticNetParam=0.5, standardization=False, tol=1e-9
    )
    reference = reference.fit(df.withColumn("features", array_to_vector("features")))
    assert model.weights == pytest.approx(
        [*reference.coefficients, reference.intercept], abs=1e-3
    )
    assert 0 in model.weights


@pytest.mark.parametrize("fit", [fit_kernel_svm, fit_network])
def test_learns_circular_decision_boundary_across_multiple_tasks(
    spark, monkeypatch, fit
):
    monkeypatch.setattr(examples, "MIN_ROWS_PER_TASK", 200)
    x = np.random.default_rng(1).normal(size=(1200, 2))
    is_inside = np.linalg.norm(x, axis=1) < 1.2
    with prepared(held_out(make_training_df(spark, x[:800], is_inside[:800]))) as data:
        model = fit(data)[0]
    assert np.mean((model(x[800:])[:, -1] > 0.5) == is_inside[800:]) > 0.93


def test_nearest_neighbours_handles_ties_and_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr(cells, "POINTS_PER_BLOCK", 4)
    x = (
        np.vstack(
            [np.random.default_rng(2).integers(0, 7, (400, 3)), np.zeros((200, 3))]
        )
        / 10
    )
    folds = np.arange(600) % 3
    sq_dists = ((x[:, None] - x) ** 2).sum(axis=2).round(12)
    expected = np.argsort(
        np.where(folds[:, None] == folds, np.inf, sq_dists), kind="stable"
    )[:, :5]
    with prepared(assign_cv_runs(make_training_df(spark, x, x[:, 0] > 0.3))) as data:
        assert_rows(
            nearest_neighbours(data).select("id", "neighbours"),
            enumerate(expected.tolist()),
        )


def test_adaboost_stops_early_on_perfect_or_chance_level_stump(spark):
    with prepared(
        held_out(make_training_df(spark, [[0], [1], [2], [3]], [1, 1, 0, 0]))
    ) as data:
        perfect_model = fit_adaboost(data)[0]
    assert (perfect_model.stumps, perfect_model.accuracies) == (
        [(0, 1.0, 1, 0, 0.0, 1.0)],
        [1.0],
    )
    with prepared(
        held_out(make_training_df(spark, [[0], [0], [1], [1]], [1, 0, 1, 0]))
    ) as data:
        assert fit_adaboost(data)[0].stumps == []


@pytest.fixture
def visits(monkeypatch):
    """Reduce the task size and record each spatial join's query row count and the row count of its largest task."""
    monkeypatch.setattr(spatial, "POINTS_PER_TASK", 250)
    stats = []

    def count_rows(queries, candidates):
        return pa.table(
            {"visitors": [len(queries)], "rows": [len(queries) + len(candidates)]}
        )

    def spy_spatial_join(queries, candidates, n_points, *args):
        counts = spatial.meet(
            queries, candidates, n_points, count_rows, "visitors bigint, rows bigint"
        )
        stats.append(
            counts.selectExpr(
                "coalesce(sum(visitors), 0) sent", "coalesce(max(rows), 0) largest"
            ).first()
        )
        return spatial.meet(queries, candidates, n_points, *args)

    for module in (neighbours, density):
        monkeypatch.setattr(module, "meet", spy_spatial_join)
    return stats


def test_nearest_neighbours_bounds_replication_when_features_drift_across_folds(
    spark, visits
):
    x = np.arange(4_000)[:, None] / 4_000 + np.random.default_rng(3).normal(
        scale=0.002, size=(4_000, 3)
    )
    folds = np.arange(4_000) // 800
    df = make_training_df(spark, x, folds % 2).withColumn(
        "fold", F.expr("int(id div 800)")
    )
    sq_dists = (
        np.where(folds == fold, np.inf, ((x - point) ** 2).sum(axis=1).round(12))
        for point, fold in zip(x, folds)
    )
    neighbours_df = nearest_neighbours(build_examples(assign_cv_runs(df))).select(
        "id", "neighbours"
    )
    assert_rows(
        neighbours_df,
        enumerate(np.argsort(row, kind="stable")[:5].tolist() for row in sq_dists),
    )
    assert (
        sum(join.sent for join in visits) < 1.5 * len(x)
        and max(join.largest for join in visits) <= 3 * 250
    )


def test_dbscan_clusters_dense_region_with_bounded_replication(spark, visits):
    dense_df = spark.range(6_000).selectExpr(
        "id", "array(id / 1e9D, sin(id) / 1e4D) as features"
    )
    outer_df = create_local_dataframe(
        spark,
        [(-1, [0.0, 0.05]), (-2, [0.0, 0.09]), (-3, [1.0, 1.0])],
        dense_df.schema.toDDL(),
    )
    n_within_eps = int(
        np.sum(
            np.hypot(np.arange(6_000) / 1e9, 0.05 - np.sin(np.arange(6_000)) / 1e4)
            <= 0.05
        )
    )
    clustered_df = density.dbscan(dense_df.union(outer_df), 0.05, 5)
    expected = [
        (-1, n_within_eps + 2, "core", -1),
        (-2, 2, "border", -1),
        (-3, 1, "noise", None),
    ]
    assert_rows(clustered_df.filter("id < 0"), expected)
    assert_rows(
        clustered_df.filter("id >= 0").drop("id").distinct(),
        [(6_000, "core", -1), (6_001, "core", -1)],
    )
    assert (
        max(join.sent for join in visits) < 2.5 * 6_000
        and max(join.largest for join in visits) <= 3 * 250
    )


def test_decision_tree_isolates_single_row_in_large_table(spark, tmp_path):
    df = spark.range(120_000).selectExpr(
        "id",
        "int(id = 7) as label",
        "array(double(id % 3 = 0 or id = 7), double(id % 3 = 1)) as features",
    )
    with prepared(held_out(df)) as data:
        leaves = tree_rules(data, ["a", "b"], f"{tmp_path}/tree").filter(
            "feature is null and n_positive > 0"
        )
        assert_rows(leaves, [(7, None, None, 1, 1, 1)])


def test_fits_do_not_depend_on_cores_or_shuffle_partitions(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6_500, 3))
    y = x[:, 0] * x[:, 1] > 0

    def fit_all(session):
        df = make_training_df(session, x, y, folds=2).repartition(
            session.sparkContext.defaultParallelism
        )
        posts = df.selectExpr(
            "id",
            "label",
            "array_join(transform(features, (v, i) -> i || int(v)), ' ') clean_text",
        )
        with prepared(assign_cv_runs(df)) as data:
            results = run_concurrently(
                session,
                lambda: forest_probabilities(
                    data, n_trees=3, pruning=Pruning(max_depth=5)
                ),
                lambda: score(
                    data,
                    fit_network(
                        data, NetworkSettings(hidden=(8,), passes=2, epochs_per_pass=1)
                    ),
                ),
                lambda: nearest_neighbours(data, SearchSettings(reach=0.2)),
                lambda: kmeans(df.select("id", "features"), [3], 3),
                lambda: train_by_epochs(posts, posts.filter("id < 500"), "id", 2)[1],
            )
            return [sorted(result.collect()) for result in results]

    baseline = fit_all(spark)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 19)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert fit_all(other_session) == baseline


def test_fits_emit_convergence_warning_at_iteration_limit(spark):
    x = np.random.default_rng(5).normal(size=(200, 2))
    df = make_training_df(spark, x, x[:, 0] > 0)
    text_expr = "'word' || id % 7 || ' word' || label"
    texts = df.selectExpr(
        "id", "string(label) as label", "'train' as split", f"{text_expr} as clean_text"
    )
    messages = texts.withColumnRenamed("clean_text", "plain_text")
    path_graph = group_memberships(
        spark.range(60).selectExpr("(id + 1) div 2 as id", "id div 2 as grp")
    )
    with prepared(held_out(df)) as data, pytest.warns(ConvergenceWarning) as caught:
        fit_logistic(data, max_passes=1)
        kmeans(df.select("id", "features"), [5], 2, max_iterations=1)
        compare_tfidf_classifiers(texts, "id", max_iterations=1)
        classify_intents(messages, messages, max_iterations=1)
        louvain(path_graph, max_sweeps=0, max_levels=1)
    prefixes = {
        str(warning.message).split()[0]
        for warning in caught
        if warning.category is ConvergenceWarning
    }
    assert prefixes == {
        "Newton's",
        "k-means",
        "LogisticRegression",
        "L-BFGS",
        "The",
        "Moving",
        "Merging",
    }


@pytest.mark.parametrize("activation", networks.ACTIVATIONS)
@pytest.mark.parametrize("dropout", [0.0, 0.5])
def test_backpropagation_matches_numerical_gradient_of_regularised_loss(
    activation, dropout
):
    rng = np.random.default_rng(0)
    sizes = (3, 5, 4, 2)
    x = rng.normal(size=(12, 3))
    y = rng.integers(2, size=12)
    initial_weights = rng.normal(size=54)
    settings = NetworkSettings(sizes[1:-1], dropout, activation=activation, l2=0.3)

    def make_network(weights):
        return networks.FeedForward(sizes, weights, np.zeros(3), np.ones(3), activation)

    def loss(weights):
        probabilities = make_network(weights).activations(
            x, dropout, np.random.default_rng(1)
        )[-1]
        squared_norm = sum(
            (layer[:-1] ** 2).sum() for layer in make_network(weights).layers
        )
        return (
            settings.l2 / 2 * squared_norm
            - np.log(probabilities[np.arange(12), y]).sum()
        ) / 12

    trainer = networks._LocalTrainer(
        make_network(initial_weights), settings, np.random.default_rng(1)
    )
    trainer._backpropagate(x, y)
    expected = [
        (loss(initial_weights + step) - loss(initial_weights - step)) / 2e-6
        for step in 1e-6 * np.eye(54)
    ]
    assert trainer.gradient == pytest.approx(expected, abs=1e-6)


def test_forests_are_fitted_sequentially_or_rejected_at_driver_size_limit(spark):
    noise_df = spark.range(1_500).selectExpr(
        "id", "int(hash(id) > 0) label", "array(sin(id), cos(id * id)) features"
    )
    with prepared(
        assign_cv_runs(noise_df.selectExpr("*", "int(id % 3) as fold"))
    ) as data:
        assert [
            max_concurrent_models(data, 100, Pruning(max_nodes=n)) >= 3
            for n in (10**6, 100_000)
        ] == [True, False]
        oversized_scores = forest_probabilities(data, pruning=Pruning(max_nodes=20_000))
        assert_rows(
            oversized_scores, branched_forest_probabilities(data, 100, 30, 1).collect()
        )
        assert oversized_scores.count() == 1_500
        with pytest.raises(ValueError, match="over max_nodes=200"):
            max_concurrent_models(data, 1, Pruning(max_nodes=200))
        sequential_scores = forest_probabilities(
            data, 4, Pruning(max_depth=2, max_nodes=32)
        )
        assert "UDF" not in get_physical_plan(sequential_scores)
        assert_rows(
            sequential_scores,
            forest_probabilities(data, 4, Pruning(max_depth=2)).collect(),
        )


def test_exact_distances_are_computed_only_for_candidate_blocks(monkeypatch):
    x = 1e6 + np.random.default_rng(6).random((4_000, 8))
    fold = np.arange(4_000) % 5
    query_counts = []
    columns = {
        "features": x.tolist(),
        "run": fold,
        "fold": fold,
        "cell": 0 * fold,
        "label": fold % 2,
    }
    points = pa.table(
        columns | {"id": np.arange(4_000), "bound": np.full(4_000, np.inf)}
    )

    def spy_squared_distances(batch, original=cells.Meeting.squared_distances):
        query_counts.append(len(batch.queries))
        return original(batch)

    monkeypatch.setattr(cells.Meeting, "squared_distances", spy_squared_distances)
    actual = SearchSettings().in_cell(points, points)["found"][:200].to_pylist()
    sq_dists = np.where(
        fold[:200, None] == fold, np.inf, ((x[:200, None] - x) ** 2).sum(axis=2)
    )
    assert [
        [neighbour["id"] for neighbour in row] for row in actual
    ] == sq_dists.argsort(axis=1)[:, :5].tolist()
    assert sum(query_counts) < 7 * 4_000
