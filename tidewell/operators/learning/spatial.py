"""Spatial joins between tables of points, where each task processes one cell and a bounded subset of its queries.

Cell boundaries depend only on the data. Cell statistics, such as bounding boxes, are aggregated up the partition
tree, so a query can prune a whole region, or use its aggregates, without being shuffled to it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import to_lists, to_matrix
from tidewell.operators.learning.cells import Cells
from tidewell.runtime import create_local_dataframe, materialize, parallelism

POINTS_PER_TASK = 100_000
# Small tables are still split into this many cells, provided each has enough points to justify a task.
MIN_CELLS, MIN_POINTS_PER_CELL = 8, 256
# Salt buckets are hash partitioned. With this many partitions per bucket, few collide and run sequentially.
PARTITIONS_PER_SHARE = 8
SAMPLE_PER_CELL = 32
SAMPLE_PER_PASS = 1_000_000


def cell_id_column(cells: Cells) -> Column:
    """Return a column with the id of the cell containing each row's ``features``."""

    def assign_cells(features: pa.Array) -> pa.Array:
        return pa.array(cells.home(to_matrix(features)))

    return (
        F.arrow_udf(assign_cells, "bigint")("features")
        if len(cells.lower) > 1
        else F.lit(0).cast("bigint")
    )


def partition_into_cells(points: DataFrame, n_points: int) -> Cells:
    """Partition rows of ``id`` and ``features`` into task-sized cells; each pass samples and splits oversized cells."""
    capacity = min(POINTS_PER_TASK, max(MIN_POINTS_PER_CELL, n_points / MIN_CELLS))
    cells, oversized = Cells(), {0: n_points} if n_points > capacity else {}
    while oversized:
        fraction = min(
            SAMPLE_PER_CELL / capacity, SAMPLE_PER_PASS / sum(oversized.values())
        )
        is_sampled = (
            F.xxhash64("id", F.lit(len(cells.lower))) / 2.0**64 + 0.5 < fraction
        )
        sample = (
            points.filter(is_sampled)
            .filter(cell_id_column(cells).isin(*oversized))
            .select("id", "features")
            .toArrow()
        )
        n_parts = {
            cell: max(2, size * fraction / SAMPLE_PER_CELL - 1e-6)
            for cell, size in oversized.items()
        }
        cells, previous_cells = (
            cells.split(to_matrix(sample.sort_by("id")["features"]), n_parts),
            cells,
        )
        if n_points <= POINTS_PER_TASK or len(cells.lower) == len(previous_cells.lower):
            break
        cell_counts = (
            points.select(cell_id_column(cells).alias("cell")).groupBy("cell").count()
        )
        oversized = dict(cell_counts.filter(F.col("count") > 2 * capacity).collect())
    return cells


def cell_extents(points: DataFrame, width: int, weight: Column, *keys: str) -> pa.Table:
    """Return the bounding box, total ``weight`` and minimum id of the points, grouped by ``cell`` and ``keys``."""
    low, high = (
        F.array(*(agg_fn(F.col("features")[axis]) for axis in range(width)))
        for agg_fn in (F.min, F.max)
    )
    aggregates = (
        low.alias("low"),
        high.alias("high"),
        F.sum(weight).alias("weight"),
        F.min("id").alias("first"),
    )
    return points.groupBy("cell", *keys).agg(*aggregates).toArrow()


@dataclass(frozen=True)
class Regions:
    """Subtree statistics for each node of ``cells``: bounding box, total ``weight`` and minimum id (``first``)."""

    cells: Cells
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, cells: Cells, extents: pa.Table, width: int) -> "Regions":
        """Aggregate the output of ``cell_extents`` from the leaves up to the root."""
        leaves = extents["cell"].to_numpy()
        internal_nodes = np.flatnonzero(cells.lower != np.arange(len(cells.lower)))

        def roll_up(ufunc: np.ufunc, values: np.ndarray, identity: float) -> np.ndarray:
            totals = np.full(
                (len(cells.lower), *values.shape[1:]), identity, values.dtype
            )
            ufunc.at(totals, leaves, values)
            for node in internal_nodes[::-1]:
                totals[node] = ufunc(
                    totals[cells.lower[node]], totals[cells.lower[node] + 1]
                )
            return totals

        return cls(
            cells,
            roll_up(np.minimum, to_matrix(extents["low"]).reshape(-1, width), np.inf),
            roll_up(np.maximum, to_matrix(extents["high"]).reshape(-1, width), -np.inf),
            roll_up(np.add, extents["weight"].to_numpy(), 0),
            roll_up(np.minimum, extents["first"].to_numpy(), np.iinfo(np.int64).max),
        )

    def nearest(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its node's bounding box, or infinity for an empty node."""
        return (
            np.maximum(
                np.maximum(self.low[nodes] - points, points - self.high[nodes]), 0
            )
            ** 2
        ).sum(axis=1)

    def farthest(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the farthest corner of its node's bounding box."""
        return (
            np.maximum(points - self.low[nodes], self.high[nodes] - points) ** 2
        ).sum(axis=1)

    def within(
        self,
        points: np.ndarray,
        squared_radii: np.ndarray,
        should_stop: Callable[..., np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair point indices with the cells within their radius; nodes matching ``should_stop`` are returned whole."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        matches = []
        while not matches or len(indices):
            in_range = (
                self.nearest(points[indices], nodes) <= squared_radii[indices]
            ) & (self.weight[nodes] > 0)
            indices = indices[in_range]
            nodes = nodes[in_range]
            is_done = self.cells.is_leaf(nodes) | (
                should_stop(points[indices], nodes) if should_stop else False
            )
            matches.append((indices[is_done], nodes[is_done]))
            indices = np.repeat(indices[~is_done], 2)
            nodes = (self.cells.lower[nodes[~is_done], None] + [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*matches)))


def group_by_owner(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group id."""
    return to_lists(
        values[np.argsort(group_ids, kind="stable")],
        np.bincount(group_ids, minlength=n_groups),
    )


def meet(
    visitors: DataFrame,
    candidates: DataFrame,
    n_points: int,
    cogroup_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the query rows (``visitors``) and ``candidates`` by ``cell``, and apply ``cogroup_fn`` to each group.

    Each of the ``n_points`` points queries a cell at most once. Cells with too many queries for one task are salted,
    and their candidates are replicated to every salt bucket.
    """
    spark, keys, salt_counts = visitors.sparkSession, ["cell"], []
    if n_points > POINTS_PER_TASK:
        visitors, keys = materialize(visitors), ["cell", "share"]
        salt_counts = (
            visitors.groupBy("cell")
            .agg(F.ceil(F.count("*") / POINTS_PER_TASK))
            .collect()
        )

        def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
            salt_lookup = F.broadcast(
                create_local_dataframe(
                    spark, salt_counts, "cell bigint, n_shares bigint"
                )
            )
            return (
                rows.join(salt_lookup, "cell")
                .withColumn("share", salt)
                .drop("n_shares")
            )

        visitors = add_salt(
            visitors, F.pmod(F.xxhash64(*visitors.columns), F.col("n_shares"))
        )
        candidates = add_salt(candidates, F.expr("explode(sequence(0, n_shares - 1))"))
    # Cells are compute-heavy relative to their data size, so partitions must not be coalesced.
    n_partitions = max(
        parallelism(spark),
        PARTITIONS_PER_SHARE * sum(n_salts for _, n_salts in salt_counts),
    )
    left, right = (
        side.repartition(n_partitions, *keys).groupBy(*keys)
        for side in (visitors, candidates)
    )
    return left.cogroup(right).applyInArrow(
        lambda queries, points: cogroup_fn(queries, points), schema
    )
