"""Closeness centrality and eccentricity using bit-parallel multi-source breadth-first search (BFS).

Running BFS from every node gives exact results at quadratic cost. Running it from a fixed number of pivots,
sampled by hash, estimates closeness at a cost linear in the number of memberships.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.graph.components import membership_components
from tidewell.operators.graph.memberships import MessagePasser
from tidewell.operators.joins import SaltedTable
from tidewell.operators.ordering import top_per_group, with_position
from tidewell.runtime import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

LEVELS_PER_JOB = 5
WORDS_PER_ROW = 6


def _distance_totals(
    members: SaltedTable, sources: DataFrame, n_positions: int
) -> DataFrame:
    """For each node, compute the number of sources that reach it and their total and maximum distance.

    Each source has a ``position``, one of ``n_positions`` consecutive values and unique within its component. It maps
    to one bit of a 64-bit word, so a bitwise OR advances 64 searches at once. A *band* is a group of words stored in
    one row so that they share its keys.
    """
    words = range(min(max(math.ceil(n_positions / 64), 1), WORDS_PER_ROW))

    def bit_count_expr(template: str) -> str:
        return " + ".join(f"bit_count({template.format(word)})" for word in words)

    word_index = "((position - 1) div 64)"
    bit_mask = "shiftleft(1L, int((position - 1) % 64))"
    initial_bits = [
        f"if({word_index} % {len(words)} = {w}, {bit_mask}, 0L) as {name}_{w}"
        for name in ("fresh", "seen")
        for w in words
    ]
    state = sources.selectExpr(
        "id",
        f"{word_index} div {len(words)} as band",
        *initial_bits,
        "0L as total",
        "0 as farthest",
    )
    messages = {f"heard_{word}": f"fresh_{word}" for word in words}
    frontier_template = "heard_{0} & ~coalesce(seen_{0}, 0)"
    message_passer = MessagePasser(members)
    depth = 0
    frontier_size = True
    while frontier_size:
        previous = state
        for distance in range(depth + 1, depth + LEVELS_PER_JOB + 1):
            state = message_passer.step(state, "bit_or", messages, ["band"]).selectExpr(
                "id",
                "band",
                *(
                    f"{frontier_template.format(word)} as fresh_{word}"
                    for word in words
                ),
                *(
                    f"heard_{word} | coalesce(seen_{word}, 0) as seen_{word}"
                    for word in words
                ),
                f"coalesce(total, 0) + {distance}L * ({bit_count_expr(frontier_template)}) as total",
                f"if({bit_count_expr(frontier_template)} > 0, {distance}, farthest) as farthest",
            )
        state, (frontier_size,) = materialize_with_metrics(
            state, moving=F.expr(f"count_if({bit_count_expr('fresh_{}')} > 0)")
        )
        drop_materialized(previous)
        depth += LEVELS_PER_JOB
    totals = state.groupBy("id").agg(
        F.expr(f"sum({bit_count_expr('seen_{}')}) as n_sources"),
        F.sum("total").alias("total_distance"),
        F.max("farthest").alias("eccentricity"),
    )
    materialized = materialize(totals)
    drop_materialized(state)
    return materialized


def closeness(members: SaltedTable, sources_per_batch: int = 4_096) -> DataFrame:
    """Return exact distance totals, ``eccentricity``, and ``closeness`` scaled by the fraction of reachable nodes."""
    nodes = with_position(members.rows.select("id").distinct(), ["id"])
    n = nodes.count()
    batch = F.expr(f"(position - 1) div {sources_per_batch}")
    totals = _distance_totals(
        members, nodes.filter(batch == 0), min(n, sources_per_batch)
    )
    for batch_index in range(1, math.ceil(n / sources_per_batch)):
        totals_by_node = totals.union(
            _distance_totals(
                members, nodes.filter(batch == batch_index), sources_per_batch
            )
        ).groupBy("id")
        combined = totals_by_node.agg(
            F.sum("n_sources"), F.sum("total_distance"), F.max("eccentricity")
        )
        totals, previous = materialize(combined.toDF(*totals.columns)), totals
        drop_materialized(previous)
    totals = totals.withColumn("n_reached", F.expr("n_sources - 1"))
    score = f"n_reached / total_distance * (n_reached / {n - 1}) as closeness"
    return totals.selectExpr("id", "n_reached", "total_distance", "eccentricity", score)


def estimate_closeness(members: SaltedTable, n_pivots: int = 384) -> DataFrame:
    """Estimate ``closeness`` from the mean distance to ``n_pivots`` nodes per component (Eppstein and Wang, 2004).

    The result is exact for components with at most ``n_pivots`` nodes.
    """
    nodes, n = materialize_with_count(membership_components(members))
    sources = top_per_group(
        nodes, ["component"], [F.xxhash64("id"), "id"], n_pivots
    ).select("id", "position")
    totals = (
        _distance_totals(members, sources, n_pivots)
        .join(nodes, "id")
        .join(sources, "id", "left")
    )
    mean_distance = "total_distance / (n_sources - int(position is not null))"
    return totals.selectExpr(
        "id", f"(component_size - 1) / {n - 1} / ({mean_distance}) as closeness"
    )
