"""DBSCAN (Ester et al., 1996) as a spatial join that does not materialize neighbour pairs.

Duplicate points are collapsed into one weighted point. A region whose diameter is below the radius is handled as a
whole for every point whose neighbourhood contains it, so it needs no pairwise distances to be counted or connected.
A point is replicated only to the remaining cells within its radius. The per-cell clusters are then merged through
their shared points.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import to_matrix
from tidewell.operators.graph.components import (
    connected_components,
    min_component_labels,
)
from tidewell.operators.joins import SaltedTable
from tidewell.operators.learning.cells import BlockIndex, Cells, Meeting
from tidewell.operators.learning.spatial import (
    Regions,
    cell_extents,
    partition_into_cells,
    cell_id_column,
    meet,
    group_by_owner,
)
from tidewell.runtime import drop_materialized, materialize, materialize_with_metrics

# Widens the search slightly so that rounding error never excludes a neighbour exactly on the radius.
RADIUS_SAFETY_FACTOR = 1 + 1e-9


def _iter_candidate_blocks(
    asking: pa.Table, candidates: pa.Table, radius: float
) -> Iterator[Meeting]:
    if len(asking) and len(candidates):
        queries = to_matrix(asking["features"])
        index = BlockIndex(to_matrix(candidates["features"]))
        yield from index.at_home(queries)
        yield from index.around(
            queries, np.full(len(queries), radius**2 * RADIUS_SAFETY_FACTOR)
        )


def _are_neighbours(block: Meeting, radius: float) -> np.ndarray:
    return np.sqrt(block.squared_distances()) <= radius


def _with_reachable_cells(
    points: DataFrame, candidates: DataFrame, cells: Cells, width: int, radius: float
) -> DataFrame:
    """Add the regions and cells within the radius of each point.

    ``units`` holds the first id of each compact region entirely within the radius, ``n_sure`` is the total weight
    of those regions, and ``to_visit`` lists the cells that still need distance checks.
    """
    regions = Regions.of(cells, cell_extents(candidates, width, F.col("copies")), width)
    is_compact = ((regions.high - regions.low) ** 2).sum(
        axis=1
    ) * RADIUS_SAFETY_FACTOR < radius**2

    def is_compact_and_contained(asking: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return is_compact[nodes] & (
            regions.farthest(asking, nodes) * RADIUS_SAFETY_FACTOR < radius**2
        )

    def query_regions(features: pa.Array) -> pa.Array:
        queries, n = to_matrix(features), len(features)
        query_rows, nodes = regions.within(
            queries,
            np.full(n, radius**2 * RADIUS_SAFETY_FACTOR),
            is_compact_and_contained,
        )
        is_contained = is_compact_and_contained(queries[query_rows], nodes)
        n_contained = np.bincount(
            query_rows[is_contained], regions.weight[nodes[is_contained]], n
        ).astype(np.int64)
        representative_ids = group_by_owner(
            regions.first[nodes[is_contained]], query_rows[is_contained], n
        )
        candidate_cells = group_by_owner(
            nodes[~is_contained], query_rows[~is_contained], n
        )
        return pa.StructArray.from_arrays(
            [representative_ids, n_contained, candidate_cells],
            ["units", "n_sure", "to_visit"],
        )

    matches = F.arrow_udf(
        query_regions, "units array<bigint>, n_sure bigint, to_visit array<bigint>"
    )("features")
    return materialize(
        points.withColumn("found", matches).select(*points.columns, "found.*")
    )


def _replicate_to_cells(points: DataFrame, *columns: str) -> DataFrame:
    return points.select(
        "id", "features", *columns, F.explode("to_visit").alias("cell")
    )


def _count_neighbours(
    visitors: pa.Table, residents: pa.Table, radius: float
) -> pa.Table:
    """Count each query point's neighbours in one cell, skipping distances for blocks entirely within the radius."""
    point_weights = residents["copies"].to_numpy()
    counts = np.zeros(len(visitors), np.int64)
    for block in _iter_candidate_blocks(visitors, residents, radius):
        weights = point_weights[block.point_rows]
        all_in_radius = block.squared_span() * RADIUS_SAFETY_FACTOR < radius**2
        counts[block.query_rows] += (
            weights.sum() if all_in_radius else _are_neighbours(block, radius) @ weights
        )
    return pa.table({"id": visitors["id"], "n_neighbours": counts})


def _local_clusters(visitors: pa.Table, cores: pa.Table, radius: float) -> pa.Table:
    """Return one cell's edges from core points to their local cluster, and from non-core points to adjacent ones."""
    core_queries = visitors.filter(visitors["is_core"])
    non_core_queries = visitors.filter(pc.invert(visitors["is_core"]))
    ids, inverse = np.unique(
        np.r_[cores["id"].to_numpy(), core_queries["id"].to_numpy()],
        return_inverse=True,
    )
    (core_idx, query_idx), roots = np.split(inverse, [len(cores)]), np.arange(len(ids))
    for block in _iter_candidate_blocks(core_queries, cores, radius):
        left = roots[query_idx[block.query_rows]]
        right = roots[core_idx[block.point_rows]]
        # Skip the distance computation when all points in the block are already in the same cluster.
        if np.ptp(np.r_[left, right]):
            a, b = np.nonzero(_are_neighbours(block, radius) & (left[:, None] != right))
            roots = (
                min_component_labels(len(ids), left[a], right[b])[roots]
                if len(a)
                else roots
            )
    edges = [np.column_stack([ids, ids[roots]])]
    non_core_ids = non_core_queries["id"].to_numpy()
    for block in _iter_candidate_blocks(non_core_queries, cores, radius):
        a, b = np.nonzero(_are_neighbours(block, radius))
        edges.append(
            np.column_stack(
                [
                    non_core_ids[block.query_rows[a]],
                    ids[roots[core_idx[block.point_rows[b]]]],
                ]
            )
        )
    src, dst = np.concatenate(edges).T
    return pa.table({"src": src, "dst": dst, "is_core": np.arange(len(src)) < len(ids)})


def dbscan(rows: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Return ``n_neighbours``, ``role`` and ``cluster`` for each (``id``, ``features``) row.

    A cluster's id is its smallest core point id. A border point is assigned to the adjacent cluster with the lowest id.
    """
    salted = SaltedTable.of(rows.select("id", "features"))
    distinct = salted.rows.groupBy("features").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct, (n_points, width) = materialize_with_metrics(
        distinct, n=F.count("*"), width=F.max(F.size("features"))
    )
    cells = partition_into_cells(distinct, n_points)

    with_cell = distinct.withColumn("cell", cell_id_column(cells))
    points = _with_reachable_cells(with_cell, with_cell, cells, width or 1, radius)
    cell_points = points.select("cell", "features", "copies")
    count_fn = partial(_count_neighbours, radius=radius)
    cell_counts = meet(
        _replicate_to_cells(points),
        cell_points,
        n_points,
        count_fn,
        "id bigint, n_neighbours bigint",
    )
    counts = cell_counts.union(points.select("id", "n_sure"))
    totals = counts.groupBy("id").agg(F.sum("n_neighbours").alias("n_neighbours"))
    with_counts = materialize(
        points.select("id", *cell_points.columns).join(totals, "id")
    )
    with_counts = with_counts.withColumn("is_core", F.col("n_neighbours") >= min_points)

    cores = with_counts.filter("is_core")
    queries = _with_reachable_cells(with_counts, cores, cells, width or 1, radius)
    cluster_fn = partial(_local_clusters, radius=radius)
    schema = "src bigint, dst bigint, is_core boolean"
    local_edges = meet(
        _replicate_to_cells(queries, "is_core"),
        cores.select("cell", "id", "features"),
        n_points,
        cluster_fn,
        schema,
    )
    edges = SaltedTable.of(
        local_edges.union(queries.select("id", F.explode("units"), "is_core"))
    )
    drop_materialized(distinct, points, queries)

    components = connected_components(edges.rows.filter("is_core")).selectExpr(
        "id as dst", "component"
    )
    clusters = (
        edges.join(materialize(components), ["dst"])
        .groupBy(F.col("src").alias("id"))
        .agg(F.min("component"))
    )
    assignments = with_counts.join(clusters.toDF("id", "cluster"), "id", "left").drop(
        "id"
    )
    role = "case when is_core then 'core' when cluster is not null then 'border' else 'noise' end as role"
    return salted.join(assignments, ["features"]).selectExpr(
        "id", "n_neighbours", role, "cluster"
    )
