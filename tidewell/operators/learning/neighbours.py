"""K-nearest-neighbour classification as a spatial join, avoiding a cross join.

Each query first searches the nearest cell with enough points from other folds, which gives an upper bound on its
k-th neighbour distance. It then searches only the cells that have such points within that bound.
Duplicate query points are searched once, and at most k duplicates per fold are kept as candidates.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import to_lists, to_matrix
from tidewell.operators.joins import SaltedTable
from tidewell.operators.learning.cells import BlockIndex, Meeting
from tidewell.operators.learning.examples import Examples
from tidewell.operators.learning.spatial import (
    Regions,
    cell_extents,
    partition_into_cells,
    cell_id_column,
    meet,
)
from tidewell.operators.ordering import top_per_group
from tidewell.runtime import drop_materialized, materialize, materialize_with_count

# Dot products prune nearly all points in a block, so a few large blocks are cheaper than many small ones.
BLOCK_SCALE = 4

QUERY_SCHEMA = "features array<double>, run int, cell bigint, bound double"
QUERY_RESULT_SCHEMA = (
    f"{QUERY_SCHEMA}, found array<struct<distance:double, id:bigint, label:int>>"
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the k-nearest-neighbour search, which is always exact within a cell.

    A ``reach`` below 1 skips cells beyond that fraction of the k-th distance, trading recall for a smaller shuffle.
    Squared distances are rounded to ``decimals`` places, and ties are broken by the smaller id.
    """

    k: int = 5
    reach: float = 1.0
    decimals: int = 12

    def radius(self, kth_distance: np.ndarray) -> np.ndarray:
        """Return the squared search radius, padded to include all ties."""
        return kth_distance + 10.0**-self.decimals

    def in_cell(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Find each query's nearest ``candidates`` from other folds, using its ``bound`` to prune the search."""
        # Sort by id so that ties resolve to the smallest id.
        candidates = candidates.sort_by("id")
        points = to_matrix(queries["features"])
        ids = candidates["id"].to_numpy()
        uniques, codes = np.unique(
            np.r_[queries["run"].to_numpy(), candidates["fold"].to_numpy()],
            return_inverse=True,
        )
        runs, folds = np.split(
            codes.astype(np.min_scalar_type(len(uniques))), [len(queries)]
        )
        top_k = np.zeros((len(queries), self.k), int)
        distances = np.full((len(queries), self.k), np.inf)
        # An approximate search skips cells, so it may need points beyond its bound to find k neighbours.
        max_distances = (
            queries["bound"].to_numpy()
            if self.reach >= 1
            else np.full(len(queries), np.inf)
        )

        def update_top_k(blocks: Iterator[Meeting]) -> None:
            for block in blocks:
                cutoffs = np.minimum(
                    distances[block.query_rows, -1], max_distances[block.query_rows]
                )
                nearby = block.within(self.radius(cutoffs))
                if not len(nearby.queries):
                    continue
                query_rows = nearby.query_rows
                nearby = nearby.shortlist(
                    self.k,
                    self.radius(0.0),
                    runs[query_rows, None] == folds[nearby.point_rows],
                )
                pair_dists = nearby.squared_distances()
                is_excluded = (
                    runs[query_rows, None] == folds[nearby.point_rows]
                ) | np.isnan(pair_dists)
                candidate_rows = np.broadcast_to(nearby.point_rows, pair_dists.shape)
                pair_dists = np.where(
                    is_excluded, np.inf, pair_dists.round(self.decimals)
                )
                rows = np.arange(len(query_rows))
                indices, dists = [top_k[query_rows]], [distances[query_rows]]
                for _ in range(self.k):
                    nearest_cols = pair_dists.argmin(axis=1)
                    indices.append(candidate_rows[rows, nearest_cols])
                    dists.append(pair_dists[rows, nearest_cols])
                    pair_dists[rows, nearest_cols] = np.inf
                indices, dists = np.column_stack(indices), np.column_stack(dists)
                order = np.lexsort((indices, dists))[:, : self.k]
                top_k[query_rows], distances[query_rows] = (
                    np.take_along_axis(x, order, 1) for x in (indices, dists)
                )

        if len(queries) and len(candidates):
            index = BlockIndex(to_matrix(candidates["features"]), BLOCK_SCALE)
            update_top_k(index.at_home(points))
            update_top_k(
                index.around(
                    points,
                    self.radius(
                        np.minimum(distances[:, -1], queries["bound"].to_numpy())
                    ),
                )
            )
        is_valid = np.isfinite(distances)
        fields = [
            distances[is_valid],
            ids[top_k[is_valid]],
            candidates["label"].to_numpy()[top_k[is_valid]],
        ]
        neighbours = to_lists(
            pa.StructArray.from_arrays(fields, ["distance", "id", "label"]),
            is_valid.sum(axis=1),
        )
        bound = np.minimum(distances[:, -1], queries["bound"].to_numpy())
        query_columns = {name: queries[name] for name in ("features", "run", "cell")}
        return pa.table(query_columns | {"bound": bound, "found": neighbours})

    def first_cell(
        self, points: np.ndarray, usable: Regions
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend toward the nearest box with ``k`` candidates; its farthest corner bounds the k-th distance."""
        nodes = np.zeros(len(points), int)
        bounds = usable.farthest(points, np.zeros(len(points), int))
        while len(active := np.flatnonzero(~usable.cells.is_leaf(nodes))):
            left, queries = usable.cells.lower[nodes[active]], points[active]
            n_left, n_right = (
                np.minimum(usable.weight[child], self.k) for child in (left, left + 1)
            )
            right_is_nearer = usable.nearest(queries, left + 1) < usable.nearest(
                queries, left
            )
            nodes[active] = chosen = left + np.where(
                n_left == n_right, right_is_nearer, n_right > n_left
            )
            bounds[active] = np.where(
                usable.weight[chosen] >= self.k,
                usable.farthest(queries, chosen),
                bounds[active],
            )
        return nodes, self.radius(bounds)

    def visits(
        self, batches: Iterator[pa.RecordBatch], usable: Mapping[int, Regions]
    ) -> Iterator[pa.RecordBatch]:
        """Route new queries to their first cell, and already searched queries to other cells within their bound."""
        for batch in batches:
            for run in np.unique(runs := batch["run"].to_numpy()):
                queries = batch.filter(runs == run)
                points = to_matrix(queries["features"])
                query_rows = np.arange(len(queries))
                if "bound" in queries.column_names:
                    bounds = queries["bound"].to_numpy()
                    query_rows, cells = usable[run].within(
                        points, self.radius(bounds * self.reach**2)
                    )
                    is_new_cell = cells != queries["cell"].to_numpy()[query_rows]
                    query_rows = query_rows[is_new_cell]
                    cells = cells[is_new_cell]
                else:
                    cells, bounds = self.first_cell(points, usable[run])
                routed = queries.select(["features", "run"]).take(query_rows)
                yield pa.record_batch(
                    [*routed.columns, cells, bounds[query_rows]],
                    [*routed.column_names, "cell", "bound"],
                )


def nearest_neighbours(
    examples: Examples, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each row's ``neighbours`` in its run's training set; ``probability`` is the fraction with label 1."""
    candidates = top_per_group(
        examples.rows, ["features", "fold", "run"], ["id"], search.k
    )
    materialized_candidates, n_points = materialize_with_count(candidates)
    cells = partition_into_cells(materialized_candidates, n_points)
    points = materialize(
        materialized_candidates.withColumn("cell", cell_id_column(cells))
    )
    drop_materialized(materialized_candidates)
    extents = cell_extents(points, examples.width, F.lit(1), "fold")
    usable = {
        run: Regions.of(cells, extents.filter(pc.field("fold") != run), examples.width)
        for run in examples.runs
    }

    def search_cells(queries: DataFrame) -> DataFrame:
        routed_queries = queries.mapInArrow(
            partial(search.visits, usable=usable), QUERY_SCHEMA
        )
        return meet(
            routed_queries,
            points.drop("run"),
            n_points,
            search.in_cell,
            QUERY_RESULT_SCHEMA,
        )

    initial_matches = materialize(
        search_cells(points.select("features", "run").distinct())
    )
    other_matches = search_cells(initial_matches.drop("found"))

    top_k = F.expr(
        f"slice(sort_array(flatten(collect_list(found))), 1, {search.k}) as found"
    )
    neighbours = (
        initial_matches.union(other_matches.filter("size(found) > 0"))
        .groupBy("features", "run")
        .agg(top_k)
    )
    probability = "aggregate(found.label, 0, (ones, label) -> ones + label) / greatest(size(found), 1) as probability"
    rows = SaltedTable(examples.rows, sum(examples.counts.values())).join(
        neighbours, ["features", "run"]
    )
    return rows.selectExpr("id", "fold", "label", "found.id as neighbours", probability)
