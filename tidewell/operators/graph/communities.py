"""Community detection using the Louvain method (Blondel et al., 2008) with parallel moves.

Nodes are scored against the communities present in their groups, never pairwise against other members.
At each level, ``memberships`` holds the ``mass`` of each node in each group, and ``state`` holds each node's
community ``label`` and its ``strength``, the sum of its edge weights.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.convergence import warn_not_converged
from tidewell.operators.graph.components import relabel_by_min_id
from tidewell.operators.joins import SaltedTable
from tidewell.runtime import drop_materialized, materialize, materialize_with_metrics

# A level has converged when the total gain of all candidate moves is at most this fraction of the modularity.
MIN_GAIN = 0.01


class ModularityEvaluation(NamedTuple):
    """A state with each node's best ``target``, its modularity (``quality``) and the summed ``gain`` of all moves."""

    state: DataFrame
    quality: float
    gain: float

    def is_settled(self, move_fraction: float = 1.0) -> bool:
        """Return whether applying ``move_fraction`` of the moves would gain too little to justify another sweep."""
        return move_fraction * self.gain <= MIN_GAIN * max(self.quality, MIN_GAIN)


def _evaluate_moves(
    memberships: SaltedTable,
    state: DataFrame,
    total_strength: float,
    is_finest: bool = False,
) -> ModularityEvaluation:
    """Score each node against its current community and every community it shares a group with.

    At the finest level a node has few groups, so map-side aggregation would barely reduce the shuffle. The narrow
    candidate rows are instead partitioned by node before aggregation, so they are shuffled only once.
    """
    volumes = state.groupBy("label").agg(F.sum("strength").alias("volume"))
    labelled = memberships.extend(
        SaltedTable(state, memberships.count).join(volumes, ["label"]), ["id"]
    )
    community_masses = (
        memberships.gather(labelled.rows, ["grp"])
        .groupBy("grp", "label", "volume")
        .agg(F.sum("mass"))
    )
    candidates = memberships.join(
        community_masses.toDF("grp", "target", "target_volume", "present"), ["grp"]
    )
    candidates = candidates.selectExpr(
        "id", "target", "target_volume", "weight * mass * present as pull"
    )
    grouped_candidates = (
        memberships.gather(candidates, ["id"]) if is_finest else candidates
    ).groupBy("id", "target", "target_volume")
    # A node's edge weight to its own community (``pull``) includes its own contribution, which must be subtracted.
    self_weights = memberships.rows.groupBy("id").agg(
        F.expr("sum(weight * mass * mass) own"), F.expr("sum(weight * mass) loops")
    )
    expected_weight = f"strength * (target_volume + if(target = label, 0, strength)) / {total_strength}D"
    best_moves = (
        grouped_candidates.agg(F.sum("pull").alias("pull"))
        .join(state.select("id", "label", "strength").join(self_weights, "id"), "id")
        .selectExpr(
            "*",
            f"pull - if(target = label, own, 0) - {expected_weight} as score",
            "own - loops as inside",
        )
        .groupBy("id", "label", "strength")
        .agg(
            F.expr("max(struct(score, target)).target as target"),
            F.expr("max(if(target = label, score + inside, null)) as quality"),
            F.expr("2 * (max(score) - max(if(target = label, score, null))) as gain"),
        )
    )
    # Round so that floating-point summation order does not affect the search.
    metric_exprs = {
        name: F.expr(f"round(coalesce(sum({name}) / {total_strength}D, 0), 12)")
        for name in ("quality", "gain")
    }
    materialized, metrics = materialize_with_metrics(best_moves, **metric_exprs)
    return ModularityEvaluation(materialized, *metrics)


def _apply_moves(state: DataFrame, seed: int, move_fraction: float) -> DataFrame:
    """Apply ``move_fraction`` of the improving moves, only towards communities with a higher hash to prevent swaps."""
    has_higher_hash = F.xxhash64(F.lit(seed), "target") > F.xxhash64(
        F.lit(seed), "label"
    )
    is_sampled = F.xxhash64("id", F.lit(seed)) / 2.0**64 + 0.5 <= move_fraction
    label = F.when(
        (F.col("gain") > 0) & has_higher_hash & is_sampled, F.col("target")
    ).otherwise(F.col("label"))
    return state.select("id", label.alias("label"), "strength")


def _optimise_modularity(
    memberships: SaltedTable,
    best: ModularityEvaluation,
    total_strength: float,
    max_sweeps: int,
    is_finest: bool,
) -> ModularityEvaluation:
    """Sweep until convergence, halving the move fraction when individually good moves jointly lower modularity."""
    move_fraction = 1.0
    for sweep in count():
        if best.is_settled(move_fraction):
            break
        if sweep == max_sweeps:
            warn_not_converged(
                "Moving nodes between communities", max_sweeps=max_sweeps
            )
            break
        trial = _evaluate_moves(
            memberships,
            _apply_moves(best.state, sweep, move_fraction),
            total_strength,
            is_finest,
        )
        if trial.quality >= best.quality:
            best, trial = trial, best
        else:
            move_fraction /= 2
        drop_materialized(trial.state)
    return best


def _contract_communities(
    memberships: SaltedTable, state: DataFrame
) -> tuple[SaltedTable, DataFrame]:
    """Contract each community into a single node in its own singleton community."""
    grouped_memberships = memberships.join(state, ["id"]).groupBy(
        F.col("label").alias("id"), "grp", "size", "weight"
    )
    strengths = state.groupBy("label").agg(F.sum("strength").alias("strength"))
    return SaltedTable.of(
        grouped_memberships.agg(F.sum("mass").alias("mass"))
    ), strengths.withColumn("id", F.col("label"))


def louvain(
    members: SaltedTable, max_sweeps: int = 100, max_levels: int = 100
) -> DataFrame:
    """Return each node's ``community`` (its smallest member id), the community size and the overall ``modularity``.

    Nodes start in the community of their largest group. After all merging, a final refinement pass may move them again.
    """
    initial_state = members.rows.groupBy("id").agg(
        F.max(F.struct("size", "grp"))["grp"].alias("label"),
        F.expr("sum(double(weight) * (size - 1)) as strength"),
    )
    initial_state, (total_strength,) = materialize_with_metrics(
        initial_state, total=F.expr("coalesce(sum(strength), 1)")
    )
    memberships = finest_memberships = SaltedTable(
        members.rows.withColumn("mass", F.lit(1.0)), members.count
    )

    def move_nodes(state: DataFrame) -> ModularityEvaluation:
        return _optimise_modularity(
            finest_memberships,
            _evaluate_moves(finest_memberships, state, total_strength, is_finest=True),
            total_strength,
            max_sweeps,
            is_finest=True,
        )

    nodes = state = move_nodes(initial_state).state
    for _ in range(max_levels):
        memberships, singletons = _contract_communities(memberships, state)
        baseline = _evaluate_moves(memberships, singletons, total_strength)
        if baseline.is_settled():
            break
        state = _optimise_modularity(
            memberships, baseline, total_strength, max_sweeps, is_finest=False
        ).state
        label_mapping = state.selectExpr("id as label", "label as merged")
        nodes = materialize(
            nodes.join(label_mapping, "label").selectExpr(
                "id", "merged as label", "strength"
            )
        )
    else:
        warn_not_converged("Merging communities", max_levels=max_levels)

    refined = move_nodes(nodes.select("id", "label", "strength"))
    communities = relabel_by_min_id(refined.state.select("id", "label"), "community")
    return communities.withColumn("modularity", F.lit(refined.quality))
