"""Exact radius, diameter and periphery of each component using eccentricity bounds (Takes and Kosters, 2013).

A breadth-first search (BFS) from one node gives its eccentricity ``e`` and bounds the eccentricity of a node at
distance ``d`` between ``max(d, e - d)`` and ``e + d``. Alternating between central and peripheral sources quickly
prunes every node whose bounds could still change a result. All components are searched at once, with 64 sources per
bitmask word, directly on the memberships, so groups are never expanded into pairs. A BFS from every node is needed
only when nearly all eccentricities are equal, as in a cycle. ``tails`` finishes deep searches without a shuffle per
level.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.graph.components import membership_components, relabel_by_min_id
from tidewell.operators.graph.memberships import MessagePasser
from tidewell.operators.graph.tails import SEARCH_KEYS, finish_tail_searches
from tidewell.operators.joins import SaltedTable, append, semi_join
from tidewell.operators.ordering import top_per_group
from tidewell.runtime import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    run_concurrently,
)

LEVELS_PER_JOB = 6
WORDS_PER_ROW = 4
# Most searches end before this level. From here on, check after each job which ones can finish in a single task.
FAR_LEVEL = 12
# The number of sources per component doubles each iteration within these limits.
FIRST_SOURCES, MAX_SOURCES = 256, 4_096


@dataclass(frozen=True)
class Extents:
    """Per-component metrics, the ``component`` and ``id`` of every peripheral node, and the number of searches."""

    components: DataFrame
    periphery: DataFrame
    n_searches: int


def _group_equivalent_nodes(members: SaltedTable) -> DataFrame:
    """Label nodes that have identical group sets with their minimum id; ``reach`` approximates their degree."""
    group_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "grp")) for seed in range(2)]
    size_aggs = F.expr("sum(size - 1) as reach"), F.expr("count(*) as n_groups")
    signatures = members.rows.groupBy("id").agg(
        F.struct(*group_hashes).alias("label"), *size_aggs
    )
    return relabel_by_min_id(signatures, "twin")


def _choose_sources(candidates: DataFrame, n_sources: int) -> DataFrame:
    """Select likely central and peripheral nodes as BFS sources, assigning each a bit unique within its component."""
    sort_orders = [["lower", F.desc("reach"), "id"], [F.desc("upper"), "reach", "id"]]
    ranked = append(
        top_per_group(candidates, ["component"], order, n_sources // 2).withColumn(
            "side", F.lit(side)
        )
        for side, order in enumerate(sort_orders)
    )
    slots = ranked.groupBy("id", "component").agg(
        F.expr("min(2 * (position - 1) + side) as slot")
    )
    return slots.selectExpr(
        "id", "component", "slot div 64 as word", "shiftleft(1L, slot % 64) as seen"
    )


def _advance_frontier(
    relay: MessagePasser, state: DataFrame, levels: range
) -> DataFrame:
    """Advance the BFS through ``levels``, adding an ``at_<level>`` bitmask of the sources that first arrive at each.

    During message passing, ``WORDS_PER_ROW`` words are packed into one row (a ``band``) so that they share its keys.
    """
    words, keys, mask_cols = (
        range(WORDS_PER_ROW),
        ["component", "band"],
        ["seen", f"at_{levels.start - 1}"],
    )
    pack_exprs = (
        f"bit_or(if(word % {len(words)} = {w}, {name}, 0L)) as {name}_{w}"
        for name in mask_cols
        for w in words
    )
    state = state.groupBy(
        "id", "component", F.expr(f"word div {len(words)} as band")
    ).agg(*map(F.expr, pack_exprs))
    for level in levels:
        messages = {f"heard_{w}": f"at_{level - 1}_{w}" for w in words}
        updates = {
            f"at_{level}_{w}": F.expr(f"heard_{w} & ~coalesce(seen_{w}, 0)")
            for w in words
        }
        updates |= {
            f"seen_{w}": F.expr(f"heard_{w} | coalesce(seen_{w}, 0)") for w in words
        }
        state = (
            relay.step(state, "bit_or", messages, keys)
            .withColumns(updates)
            .drop(*messages)
        )
    mask_cols = ["seen", *(f"at_{level}" for level in levels)]
    stack_rows = (
        ", ".join(
            [f"band * {len(words)} + {w}", *(f"{name}_{w}" for name in mask_cols)]
        )
        for w in words
    )
    unpack_expr = f"stack({len(words)}, {', '.join(stack_rows)}) as (word, {', '.join(mask_cols)})"
    return state.selectExpr("id", "component", unpack_expr).filter("seen != 0")


def _run_bfs(
    nodes: SaltedTable, members: SaltedTable, relay: MessagePasser, sources: DataFrame
) -> SaltedTable:
    """Run a multi-source BFS and materialize, per node and ``word``, the ``bits`` of the sources at each ``distance``."""
    state, level, intermediates, n_rows, n_active = (
        sources.withColumn("at_0", F.col("seen")),
        0,
        [],
        0,
        1,
    )
    distance_dfs = [
        sources.selectExpr("id", *SEARCH_KEYS, "0 as distance", "seen as bits")
    ]
    while n_active:
        levels = range(level + 1, level + LEVELS_PER_JOB + 1)
        state, level = _advance_frontier(relay, state, levels), levels[-1]
        state, (n, n_active) = materialize_with_metrics(
            state, n=F.count("*"), moving=F.expr(f"count_if(at_{level} != 0)")
        )
        stack_args = ", ".join(f"{level}, at_{level}" for level in levels)
        distance_dfs.append(
            state.selectExpr(
                "id",
                *SEARCH_KEYS,
                f"stack({len(levels)}, {stack_args}) as (distance, bits)",
            )
        )
        intermediates = [*intermediates, state]
        n_rows = n_rows + n * (LEVELS_PER_JOB + 1)
        if n_active and level >= FAR_LEVEL:
            frontier_state = SaltedTable(
                state.selectExpr("id", *SEARCH_KEYS, "seen", f"at_{level} as front"), n
            )
            tail_distances, remaining = finish_tail_searches(
                nodes, members, frontier_state, level
            )
            state = remaining.rows.withColumnRenamed("front", f"at_{level}")
            n_active = remaining.count
            distance_dfs.append(tail_distances.rows)
            intermediates = [*intermediates, tail_distances.rows, remaining.rows]
            n_rows = n_rows + tail_distances.count
    distances = materialize(append(distance_dfs).filter("bits != 0"))
    drop_materialized(*intermediates)
    return SaltedTable(distances, n_rows)


def _tighten_bounds(bounds: DataFrame, distances: SaltedTable) -> DataFrame:
    """Tighten each node's eccentricity bounds using its distances from the sources."""
    next_level_bits = F.lead("reached", default=0).over(
        Window.partitionBy(SEARCH_KEYS).orderBy("distance")
    )
    levels = distances.rows.groupBy(*SEARCH_KEYS, "distance").agg(
        F.bit_or("bits").alias("reached")
    )
    last_levels = levels.withColumn(
        "ending", F.col("reached").bitwiseAND(F.bitwise_not(next_level_bits))
    ).filter("ending != 0")
    matched = distances.join(
        last_levels.selectExpr(*SEARCH_KEYS, "distance as eccentricity", "ending"),
        SEARCH_KEYS,
    ).filter("bits & ending != 0")
    bound_exprs = [
        "greatest(distance, eccentricity - distance) as lower",
        "eccentricity + distance as upper",
    ]
    all_bounds = bounds.unionByName(
        matched.selectExpr("id", "component", *bound_exprs), allowMissingColumns=True
    )
    agg_exprs = ["max(reach) as reach", "max(lower) as lower", "min(upper) as upper"]
    return all_bounds.groupBy("id", "component").agg(*map(F.expr, agg_exprs))


def component_extents(
    members: SaltedTable, initial_sources: int = FIRST_SOURCES
) -> Extents:
    """Compute each component's ``n_nodes``, ``radius``, ``diameter`` and ``n_periphery``, and its peripheral nodes.

    Nodes with identical group sets have the same eccentricity, so only the one with the minimum id is searched.
    """
    spark = members.rows.sparkSession
    components, equivalent_nodes = run_concurrently(
        spark,
        lambda: membership_components(members),
        lambda: _group_equivalent_nodes(members),
    )
    nodes = SaltedTable.of(components.join(equivalent_nodes, "id"))
    initial_bounds = "1 as lower", "component_size - twin_size + 1 as upper"
    representatives = nodes.rows.filter("id = twin")
    bounds = representatives.selectExpr("id", "component", "reach", *initial_bounds)
    bfs_nodes = SaltedTable(
        representatives.select("id", "component", "n_groups"), nodes.count
    )
    bfs_members = SaltedTable(
        semi_join(members.rows, representatives, ["id"]), members.count
    )
    run_bfs = partial(_run_bfs, bfs_nodes, bfs_members, MessagePasser(bfs_members))
    n_sources, n_searches = initial_sources, 0
    while True:
        component_bounds = bounds.groupBy("component").agg(
            F.min("upper").alias("radius"), F.max("lower").alias("diameter")
        )
        joined_bounds = SaltedTable(bounds, nodes.count).join(
            component_bounds, ["component"]
        )
        candidates = joined_bounds.filter(
            "lower < upper and (lower < radius or upper >= diameter)"
        )
        sources, n_selected = materialize_with_count(
            _choose_sources(candidates, n_sources)
        )
        if not n_selected:
            break
        previous_bounds = bounds
        distances = run_bfs(sources)
        bounds = materialize(_tighten_bounds(bounds, distances))
        drop_materialized(previous_bounds, sources, distances.rows)
        n_sources = min(2 * n_sources, MAX_SOURCES)
        n_searches = n_searches + n_selected

    peripheral_reps = joined_bounds.filter("lower = diameter").selectExpr(
        "id as twin", "int(radius) as radius", "diameter"
    )
    periphery = materialize(
        nodes.join(peripheral_reps, ["twin"]).withColumnRenamed(
            "component_size", "n_nodes"
        )
    )
    extents = periphery.groupBy("component", "n_nodes", "radius", "diameter").agg(
        F.count("*").alias("n_periphery")
    )
    return Extents(extents, periphery.select("component", "id"), n_searches)
