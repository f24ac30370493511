"""K-core decomposition by h-index iteration (Montresor, De Pellegrini and Miorandi, 2013).

A node's *level* (its core number estimate) starts at its degree and is lowered to the largest ``h`` such that ``h``
neighbours have a level of at least ``h``, until convergence. A decrease only affects neighbours whose level it crosses,
so updates cascade among nodes with similar levels. These nodes are therefore partitioned into the same bounded block,
where one task propagates the updates locally before the next shuffle. Levels that no decrease crossed are skipped.

Levels change in every round, so broadcasting them would repeatedly send them all through the driver. Instead they are
shuffled to join the links, which are bucketed by node.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.graph.network import Network, degrees
from tidewell.operators.joins import SaltedTable, append
from tidewell.runtime import (
    SHUFFLE_CLEANUP_CONF,
    drop_materialized,
    materialize,
    materialize_bucketed,
    parallelism,
    create_child_session,
)

ROWS_PER_BLOCK = 2_000_000
MIN_BLOCKS = 4
# A block that has not converged after this many sweeps continues in the next round, with updates from other blocks.
MAX_LOCAL_SWEEPS = 200
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# A grade is a logarithmic bin of levels. Levels up to 46 each have their own, and there are at most 2,016 grades.
GRADE_EXPR = "int(32 * log2({}))"
# Row types in a block: a node, an intra-block link, aggregated links leaving the block, or member counts of a home.
ROW_KINDS = ["node", "inner", "outer", "home"]


def _make_level_counter(
    groups: np.ndarray,
    levels: np.ndarray,
    counts: np.ndarray,
    query_groups: np.ndarray,
    max_level: int,
) -> Callable:
    """Return a function that sums each query group's counts at or above a given level (at most ``max_level``)."""
    keys = groups * (max_level + 1) + np.minimum(levels, max_level)
    order = np.argsort(keys)
    keys, prefix_sums = keys[order], np.r_[0, np.cumsum(counts[order])]
    group_end_sums = prefix_sums[
        np.searchsorted(keys, (query_groups + 1) * (max_level + 1))
    ]
    return (
        lambda min_level: group_end_sums
        - prefix_sums[np.searchsorted(keys, query_groups * (max_level + 1) + min_level)]
    )


def _h_index(counters: list[Callable], limit: np.ndarray) -> np.ndarray:
    """Binary search for the largest ``h <= limit`` such that the node and ``h`` neighbours have ``level >= h``."""
    low, high = np.zeros_like(limit), limit
    while (low < high).any():
        middle = (low + high + 1) // 2
        is_feasible = sum(counter(middle) for counter in counters) > middle
        low = np.where(is_feasible, middle, low)
        high = np.where(is_feasible, high, middle - 1)
    return low


def _converge_block(block: pa.Table) -> pa.Table:
    """Run h-index iteration on one block with all other levels fixed, and return the nodes whose level decreased."""

    def get_columns(kind: str, *names: str) -> list[np.ndarray]:
        rows = block.filter(block["kind"].to_numpy() == ROW_KINDS.index(kind)).sort_by(
            "id"
        )
        return [rows[name].to_numpy() for name in names]

    ids, home_ids, initial_levels = get_columns("node", "id", "home", "level")
    (homes, home_indices), node_indices, max_level = (
        np.unique(home_ids, return_inverse=True),
        np.arange(len(ids)),
        initial_levels.max(),
    )
    src, dst = (
        np.searchsorted(ids, endpoints)
        for endpoints in get_columns("inner", "id", "other")
    )
    (outer_ids, *outer_histogram), (member_homes, *home_histogram) = get_columns(
        "outer", "id", "level", "n"
    ), get_columns("home", "home", "level", "n")
    fixed_counters = [
        _make_level_counter(
            np.searchsorted(ids, outer_ids), *outer_histogram, node_indices, max_level
        ),
        _make_level_counter(
            np.searchsorted(homes, member_homes),
            *home_histogram,
            home_indices,
            max_level,
        ),
        # Subtract the block's own nodes from the home counts; they are added back at their current levels below.
        _make_level_counter(
            home_indices,
            initial_levels,
            -np.ones_like(initial_levels),
            home_indices,
            max_level,
        ),
    ]
    levels = initial_levels
    for _ in range(MAX_LOCAL_SWEEPS):
        link_counter = _make_level_counter(
            src, levels[dst], np.ones_like(src), node_indices, max_level
        )
        home_counter = _make_level_counter(
            home_indices, levels, np.ones_like(levels), home_indices, max_level
        )
        levels, previous_levels = (
            _h_index([*fixed_counters, link_counter, home_counter], levels),
            levels,
        )
        if np.array_equal(levels, previous_levels):
            break
    return pa.table({"id": ids, "level": levels}).filter(levels < initial_levels)


def _assign_block(rows_by_grade: Mapping[int, int], seed: int) -> Column:
    """Pack adjacent grades into blocks by row count, hash-partitioning any grade too large for one block."""
    capacity = min(sum(rows_by_grade.values()) // MIN_BLOCKS, ROWS_PER_BLOCK)
    block_ranges, block, block_rows = {}, 0, 0
    for grade, n_rows in sorted(rows_by_grade.items()):
        if block_rows + n_rows > capacity:
            block = block + math.ceil(block_rows / ROWS_PER_BLOCK)
            block_rows = 0
        block_ranges[grade], block_rows = (
            f"array({block}, {math.ceil(n_rows / ROWS_PER_BLOCK)})",
            block_rows + n_rows,
        )
    entries = ", ".join(
        f"{grade}, {block_range}" for grade, block_range in block_ranges.items()
    )
    range_expr = f"try_element_at(map({entries}), {GRADE_EXPR.format('level')})"
    return F.expr(f"{range_expr}[0] + pmod(hash({seed}, id), {range_expr}[1])")


def _compute_level_decreases(network: Network, nodes: DataFrame) -> DataFrame:
    """Compute level decreases per ``block`` from its nodes, its internal links and other neighbour counts by level."""
    active_nodes = nodes.filter("block is not null")
    dst_nodes = nodes.selectExpr(
        "id as other", "level as other_level", "block as other_block"
    )
    src_nodes = active_nodes.select("id", "level", "block").hint("shuffle_hash")
    links = network.links.extend(src_nodes, ["id"]).join(
        dst_nodes.hint("shuffle_hash"), ["other"]
    )
    neighbour_columns = (
        "if(block = other_block, other, null) as other",
        "least(level, other_level) as level",
    )
    neighbours = (
        links.selectExpr("block", "id", *neighbour_columns)
        .groupBy("block", "id", "other", "level")
        .count()
    )

    home_counts = network.across_bridges(nodes.groupBy("home", "level").count())
    if network.overlaps:
        home_counts = home_counts.groupBy("home", "level").agg(
            F.sum("count").alias("count")
        )
    block_home_counts = home_counts.join(
        active_nodes.select("home", "block").distinct(), "home"
    )
    kind_codes = {name: F.lit(code) for code, name in enumerate(ROW_KINDS)}
    parts = [
        active_nodes.select(
            "block", "id", "home", "level", kind_codes["node"].alias("kind")
        ),
        neighbours.withColumn(
            "kind",
            F.when(F.isnull("other"), kind_codes["outer"]).otherwise(
                kind_codes["inner"]
            ),
        ),
        block_home_counts.withColumn("kind", kind_codes["home"]),
    ]
    rows = append(parts, fill=True).withColumnRenamed("count", "n")
    return rows.groupBy("block").applyInArrow(
        _converge_block, "id bigint, level bigint"
    )


def _get_active_grades(nodes: DataFrame, all_awake: bool = False) -> dict[int, int]:
    """Return the row count of each grade crossed by the latest level decreases, or of all grades if ``all_awake``."""
    has_decreased = F.col("level") < F.col("before")
    min_grade, max_grade = (
        F.when(has_decreased, F.expr(GRADE_EXPR.format(level)))
        for level in ("level + 1", "before")
    )
    grade_stats = (
        nodes.groupBy(F.expr(GRADE_EXPR.format("level")))
        .agg(F.sum("load"), F.min(min_grade), F.max(max_grade))
        .collect()
    )
    affected_grades = {
        grade
        for _, _, low, high in grade_stats
        if low is not None
        for grade in range(low, high + 1)
    }
    return {
        grade: n_rows
        for grade, n_rows, _, _ in grade_stats
        if all_awake or grade in affected_grades
    }


def core_numbers(network: Network) -> DataFrame:
    """Return each node's ``degree`` and exact ``core_number``, the largest k whose k-core contains the node."""
    link_counts = network.links.rows.groupBy("id").count()
    initial_columns = [
        "id",
        "home",
        "degree",
        "coalesce(count, 0) + 1 as load",
        "degree as level",
        "degree as before",
    ]
    spark = network.nodes.rows.sparkSession
    child_session = create_child_session(
        spark, SHUFFLE_CLEANUP_CONF | NO_BROADCAST_CONF
    )
    nodes = materialize(
        degrees(network).join(link_counts, "id", "left").selectExpr(*initial_columns),
        child_session,
    )
    links = network.links.rows.select("id", "other").repartition(
        parallelism(spark), "id"
    )
    network = replace(
        network,
        links=SaltedTable(
            materialize_bucketed(links, "id", child_session), network.links.count
        ),
    )
    rows_by_grade = _get_active_grades(nodes, all_awake=True)
    iteration = 0
    while rows_by_grade:
        decreases = _compute_level_decreases(
            network, nodes.withColumn("block", _assign_block(rows_by_grade, iteration))
        ).toDF("id", "fallen")
        updated_columns = {
            "before": F.col("level"),
            "level": F.coalesce("fallen", "level"),
        }
        nodes, previous = (
            materialize(
                nodes.join(decreases, "id", "left")
                .withColumns(updated_columns)
                .drop("fallen")
            ),
            nodes,
        )
        drop_materialized(previous)
        rows_by_grade = _get_active_grades(nodes)
        iteration = iteration + 1
    result = materialize(
        nodes.selectExpr("id", "degree", "int(level) as core_number"), spark
    )
    drop_materialized(nodes, network.links.rows)
    return result
