"""k-means for multiple values of ``k``, and silhouette scores computed from cluster moments."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrays import squared_distance
from tidewell.operators.convergence import warn_not_converged
from tidewell.operators.joins import union_with_source
from tidewell.operators.learning.bayes import moment_columns
from tidewell.operators.learning.examples import shuffled, task_count
from tidewell.runtime import map_concurrently, create_local_dataframe, materialize

SILHOUETTE_SUMMARY_SCHEMA = "k int, mean_silhouette double, is_best boolean"


def kmeans(
    rows: DataFrame,
    k_values: Sequence[int],
    width: int,
    seed: int = 0,
    max_iterations: int = 300,
    max_attempts: int = 10,
) -> DataFrame:
    """Cluster (``id``, ``features``) rows reproducibly for each ``k``, adding ``k`` and ``cluster`` columns."""
    n_rows = rows.count()
    with shuffled(
        rows.withColumn("vector", array_to_vector("features")),
        task_count(n_rows, width),
    ) as vectors:

        def fit_predict(k: int) -> DataFrame:
            if not n_rows:
                return vectors.withColumn("cluster", F.lit(0))
            # Retry in two rare cases: duplicate points leave too few initial candidates, or a cluster becomes empty.
            for attempt in range(max_attempts):
                estimator = KMeans(
                    k=k,
                    maxIter=max_iterations,
                    seed=seed + attempt,
                    initSteps=2 + attempt * k,
                )
                model = (
                    estimator.setFeaturesCol("vector")
                    .setPredictionCol("cluster")
                    .fit(vectors)
                )
                n_non_empty = np.count_nonzero(model.summary.clusterSizes)
                if (
                    n_non_empty == k
                    or n_non_empty == vectors.select("features").distinct().count()
                ):
                    break
            else:
                warn_not_converged(f"Filling {k} clusters", max_attempts=max_attempts)
            if model.summary.numIter >= max_iterations:
                warn_not_converged("k-means", max_iterations=max_iterations)
            return model.transform(vectors)

        assignments = dict(
            zip(k_values, map_concurrently(rows.sparkSession, fit_predict, k_values))
        )
        return materialize(union_with_source(assignments, "k").drop("vector"))


def cluster_moments(assignments: DataFrame, width: int) -> DataFrame:
    """Return the size ``n``, the centroid ``means`` and the ``variances`` of each cluster."""
    return assignments.groupBy("k", "cluster").agg(*moment_columns(width))


def silhouettes(assignments: DataFrame, width: int) -> DataFrame:
    """Return each row's squared Euclidean silhouette, the mean score for its ``k``, and whether that ``k`` is best.

    The mean squared distance to a cluster's rows is the squared distance to its centroid plus its variance,
    so no pairwise distances are needed. Only one row per ``k`` is broadcast or collected.
    """
    cluster = F.expr(
        "struct(cluster, n, means, aggregate(variances, 0D, (total, x) -> total + x) as variance)"
    )
    clusters = (
        cluster_moments(assignments, width)
        .groupBy("k")
        .agg(F.collect_list(cluster).alias("clusters"))
    )
    distances = F.transform(
        "clusters",
        lambda c: c.withField(
            "gap", squared_distance("features", c.means) + c.variance
        ),
    )
    own_cluster = "filter(gaps, c -> c.cluster = cluster)"
    scored = materialize(
        assignments.join(F.broadcast(clusters), "k")
        .withColumn("gaps", distances)
        .withColumn(
            "a",
            F.expr(
                f"transform({own_cluster}, c -> try_divide(c.gap * c.n, c.n - 1))[0]"
            ),
        )
        .withColumn(
            "b", F.expr("array_min(filter(gaps, c -> c.cluster != cluster).gap)")
        )
        .selectExpr(
            "k",
            "id",
            "cluster",
            "coalesce(try_divide(b - a, greatest(a, b)), 0D) as silhouette",
        )
    )
    means = dict(scored.groupBy("k").avg("silhouette").collect())
    summary_rows = [
        (k, mean, k == max(sorted(means), key=means.get)) for k, mean in means.items()
    ]
    return scored.join(
        create_local_dataframe(
            scored.sparkSession, summary_rows, SILHOUETTE_SUMMARY_SCHEMA
        ),
        "k",
    )
