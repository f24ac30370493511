"""Decision trees and random forests from MLlib.

MLlib builds models on the driver, and an unpruned model grows with the table. Model size is therefore estimated before
fitting, and driver memory limits how many folds are fitted concurrently. Each fold's model is released after scoring.
A tree or forest too large for the driver on its own is trained as subtrees on the executors. The same applies to large
tables unless their models are guaranteed to fit in memory, because even fitting a sample is costly for the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import append
from tidewell.operators.learning.examples import Examples
from tidewell.operators.learning.forests import branched_forest_probabilities
from tidewell.runtime import (
    map_concurrently,
    drop_materialized,
    create_local_dataframe,
    materialize,
)

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
MIN_TRIAL_ROWS = 1_000
LARGE_TABLE_ROWS = 250_000
TREE_BINS = 64

# Declaring both classes saves MLlib a pass and keeps the model valid when only one label is present.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
NODE_SCHEMA = "node_id bigint, feature string, threshold double, n_rows bigint, n_positive bigint, prediction int"


@dataclass(frozen=True)
class Pruning:
    """Stopping criteria for tree growth; by default trees grow until their leaves are pure, regardless of table size.

    ``max_nodes`` is the driver's memory budget, at about 250 bytes per node. It does not prune: larger models stay on
    the executors, and only exporting the rules of such a tree raises an error.
    """

    max_depth: int = MAX_DEPTH
    min_leaf_rows: int = 1
    max_nodes: int = 2_000_000

    @property
    def parameters(self) -> dict[str, int]:
        """The stopping criteria as MLlib estimator parameters."""
        return {"maxDepth": self.max_depth, "minInstancesPerNode": self.min_leaf_rows}


def _to_ml_vectors(examples: Examples) -> DataFrame:
    return examples.rows.withColumn(
        "features", array_to_vector("features")
    ).withMetadata("label", BINARY_LABEL)


def _make_tree_classifier(pruning: Pruning) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxBins=TREE_BINS, seed=0, **pruning.parameters)


def _make_forest_classifier(n_trees: int, pruning: Pruning) -> RandomForestClassifier:
    forest = RandomForestClassifier(
        numTrees=n_trees, featureSubsetStrategy="sqrt", seed=0, **pruning.parameters
    )
    return forest.setCacheNodeIds(True)


def _node_count_upper_bound(n_rows: int, n_trees: int, pruning: Pruning) -> int:
    return n_trees * min(
        2 ** (pruning.max_depth + 1), 2 * n_rows // pruning.min_leaf_rows + 1
    )


def _may_exceed_node_budget(examples: Examples, n_trees: int, pruning: Pruning) -> bool:
    """Return whether the table is large and the models of all runs combined could exceed ``max_nodes``."""
    n_rows = sum(examples.counts.values())
    return (
        n_rows > LARGE_TABLE_ROWS
        and _node_count_upper_bound(n_rows, n_trees, pruning) * len(examples.runs)
        > pruning.max_nodes
    )


def _estimate_node_count(examples: Examples, n_trees: int, pruning: Pruning) -> int:
    """Estimate the number of nodes in one run's model.

    Use the upper bound if it keeps all runs within ``max_nodes``; otherwise fit on a sample and extrapolate linearly.
    Tree size grows sublinearly with row count, so the estimate is conservative.
    """
    n_rows = sum(examples.counts.values())
    n_nodes = _node_count_upper_bound(n_rows, n_trees, pruning)
    if n_nodes * len(examples.runs) > pruning.max_nodes:
        fraction = min(max(pruning.max_nodes / 4, MIN_TRIAL_ROWS) / n_rows, 1.0)
        sample = _to_ml_vectors(examples).sample(fraction, seed=0)
        nodes_per_tree = (
            _make_forest_classifier(2, pruning).fit(sample).totalNumNodes / 2
            if n_trees > 1
            else _make_tree_classifier(pruning).fit(sample).numNodes
        )
        n_nodes = min(n_nodes, round(n_trees * nodes_per_tree / fraction))
    return n_nodes


def max_concurrent_models(examples: Examples, n_trees: int, pruning: Pruning) -> int:
    """Return how many models fit within ``max_nodes``: 0 for an oversized forest, while an oversized tree raises."""
    n_nodes = _estimate_node_count(examples, n_trees, pruning)
    if n_trees == 1 and n_nodes > pruning.max_nodes:
        raise ValueError(
            f"The model would have about {n_nodes} nodes, over max_nodes={pruning.max_nodes}. "
            "Raise that with the driver's memory, or prune by min_leaf_rows or max_depth."
        )
    return pruning.max_nodes // n_nodes


def _fit_predict_probabilities(
    examples: Examples, estimator: Estimator, concurrency: int
) -> DataFrame:
    rows = _to_ml_vectors(examples)

    def score_run(run: int) -> DataFrame:
        scored = rows.filter(f"run = {run}")
        probability = F.lit(0.0)
        if examples.training_size(run):
            scored = (
                estimator.copy().fit(rows.filter(f"fold != {run}")).transform(scored)
            )
            probability = vector_to_array("probability")[1]
        return materialize(
            scored.select("id", "fold", "label", probability.alias("probability"))
        )

    run_batches = batched(examples.runs or [0], concurrency)
    return append(
        [
            scored
            for runs in run_batches
            for scored in map_concurrently(rows.sparkSession, score_run, runs)
        ]
    )


def tree_probabilities(examples: Examples, pruning: Pruning = Pruning()) -> DataFrame:
    """Score each row with its run's decision tree, trained using Gini impurity."""
    may_fit_driver = not _may_exceed_node_budget(examples, 1, pruning)
    if may_fit_driver and (
        concurrency := pruning.max_nodes // _estimate_node_count(examples, 1, pruning)
    ):
        return _fit_predict_probabilities(
            examples, _make_tree_classifier(pruning), concurrency
        )
    limits = pruning.max_depth, pruning.min_leaf_rows
    return branched_forest_probabilities(
        examples, 1, *limits, n_bins=TREE_BINS, is_random=False
    )


def forest_probabilities(
    examples: Examples, n_trees: int = 100, pruning: Pruning = Pruning()
) -> DataFrame:
    """Score each row with its run's random forest (bootstrap samples, Gini impurity, square-root feature subsets)."""
    may_fit_driver = not _may_exceed_node_budget(examples, n_trees, pruning)
    if may_fit_driver and (
        concurrency := max_concurrent_models(examples, n_trees, pruning)
    ):
        return _fit_predict_probabilities(
            examples, _make_forest_classifier(n_trees, pruning), concurrency
        )
    return branched_forest_probabilities(
        examples, n_trees, pruning.max_depth, pruning.min_leaf_rows
    )


def _assign_heap_ids(nodes: DataFrame, depth: int) -> DataFrame:
    """Compute each saved node's heap ``node_id`` by pointer jumping: a 1 bit followed by its path from the root."""
    edges = "posexplode(if(leftChild < 0, null, array(leftChild, rightChild))) as (turns, child)"
    paths = nodes.selectExpr("id", edges).selectExpr(
        "child as id", "id as above", "bigint(turns) as turns", "1 as n"
    )
    paths = paths.union(
        create_local_dataframe(
            nodes.sparkSession, [(0, 0, 0, 0)], "id int, above int, turns bigint, n int"
        )
    )
    for _ in range(max(depth - 1, 0).bit_length()):
        joined = paths.join(paths.toDF("above", "higher", "earlier", "m"), "above")
        previous_paths = paths
        paths = materialize(
            joined.selectExpr(
                "id", "higher above", "shiftleft(earlier, n) + turns turns", "n + m n"
            )
        )
        drop_materialized(previous_paths)
    return paths.selectExpr("id", "shiftleft(1L, n) + turns as node_id")


def tree_rules(
    examples: Examples,
    feature_names: Sequence[str],
    model_path: str,
    pruning: Pruning = Pruning(),
) -> DataFrame:
    """Fit a tree on all rows, save it, and return its nodes; node ``i`` has children ``2i`` and ``2i + 1``."""
    spark = examples.rows.sparkSession
    if not examples.counts:
        return create_local_dataframe(spark, [], NODE_SCHEMA)
    max_concurrent_models(examples, 1, pruning)
    model = _make_tree_classifier(pruning).fit(_to_ml_vectors(examples))
    model.write().overwrite().save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data")
    is_internal = F.col("leftChild") >= 0
    n_negative, n_positive = (
        F.round(F.col("impurityStats")[label]).cast("bigint") for label in (0, 1)
    )
    return nodes.join(_assign_heap_ids(nodes, model.depth), "id").select(
        "node_id",
        F.get(F.lit(list(feature_names)), "split.featureIndex").alias("feature"),
        F.when(is_internal, F.get("split.leftCategoriesOrThreshold", 0)).alias(
            "threshold"
        ),
        (n_negative + n_positive).alias("n_rows"),
        n_positive.alias("n_positive"),
        (n_positive > n_negative).cast("int").alias("prediction"),
    )
