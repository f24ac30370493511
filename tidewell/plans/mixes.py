"""Clustering jobs that group country-years by electricity mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.arrays import squared_distance
from tidewell.operators.learning.density import dbscan
from tidewell.operators.learning.kmeans import cluster_moments, kmeans, silhouettes
from tidewell.plans.energy import MIX_FEATURES, mix_features
from tidewell.runtime import new_scratch_path
from tidewell.sources.files import store

N_MIX_TYPES = 6
COMPARED_CLUSTER_COUNTS = range(2, 9)


def _load_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_features(spark, data_dir).selectExpr(
        "row_id as id", f"array({', '.join(MIX_FEATURES)}) as features"
    )


def energy_mix_kmeans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the energy mixes with k-means (k=6) and write each cluster's centroid and size."""
    assignments = kmeans(
        _load_feature_vectors(spark, data_dir), [N_MIX_TYPES], len(MIX_FEATURES)
    )
    moments = cluster_moments(assignments, len(MIX_FEATURES)).selectExpr(
        "cluster", "n as n_rows", "means as centre"
    )
    centroids = store(moments, f"{out_dir or new_scratch_path(spark)}/cluster_centres")
    distance = F.sqrt(squared_distance("features", "centre")).alias("distance")
    return assignments.join(centroids, "cluster").select(
        F.col("id").alias("row_id"), "cluster", distance
    )


def energy_mix_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for k=2 to k=8, for choosing the number of clusters."""
    assignments = kmeans(
        _load_feature_vectors(spark, data_dir),
        COMPARED_CLUSTER_COUNTS,
        len(MIX_FEATURES),
    )
    return silhouettes(assignments, len(MIX_FEATURES)).withColumnRenamed("id", "row_id")


def energy_mix_dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the energy mixes with DBSCAN and identify outliers."""
    return dbscan(
        _load_feature_vectors(spark, data_dir), radius=0.05, min_points=5
    ).withColumnRenamed("id", "row_id")


JOBS = [energy_mix_kmeans, energy_mix_silhouette, energy_mix_dbscan]
