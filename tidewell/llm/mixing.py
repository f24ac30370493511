"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Block ``j`` (zero-based) of a source with share ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Assigning each slot to the released block with the earliest deadline keeps every source less
than one block away from its target share after any number of slots. With integer weights, the schedule repeats with a
period equal to their sum, so only one period is computed, in parallel segments ("stretches"), and blocks are joined to
it to get their slots. In a weights DataFrame, sources of equal weight share one lane round-robin. The lane's weight is
the sum of theirs, so each of its turns falls between the release and the deadline of the block assigned to it. All
steps use native Spark expressions.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.arrays import let
from tidewell.operators.joins import broadcast_if_small
from tidewell.operators.ordering import with_position
from tidewell.runtime import (
    create_local_dataframe,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    parallelism,
)

Weights = Mapping[str | None, int] | DataFrame

MAX_PERIOD = 10_000
TEMPERED_PERIOD = 2_000
# Tempered weights are scaled so the smallest is at least this value, which limits rounding error to 2.5%.
MIN_TEMPERED_WEIGHT = 20
# Significant bits per tempered weight. Keeps the number of distinct weights, and thus lanes, below 8,000 at any scale.
WEIGHT_BITS = 8
STRETCH_SLOTS = 2_500


def compute_tempered_weights(
    docs: DataFrame,
    source: str = "source",
    power: float = 0.5,
    max_boost: float = 1.5,
    block_size: int = 1,
    minor_share: float = 0.02,
) -> DataFrame:
    """Compute a ``weight`` per ``source`` from its row count raised to ``power``, so large sources do not dominate.

    A mixture ends as soon as one source is exhausted, so each source is capped at ``max_boost`` times its share of the
    documents. The sources that would be exhausted first, up to ``minor_share`` of the total weight, are downweighted
    so that their full blocks last as long as those of the next source. Rows with a null source count as one additional
    source. Empty input returns no weights.
    """
    doc_count = F.col("count")
    counts = docs.groupBy(F.col(source).cast("string").alias("source")).count()
    sizes, metrics = materialize_with_metrics(
        counts, total=F.sum(doc_count), scale=F.sum(doc_count**power)
    )
    share = F.least(
        doc_count**power / (metrics.scale or 1),
        max_boost * doc_count / (metrics.total or 1),
    )
    period = max(
        TEMPERED_PERIOD, MIN_TEMPERED_WEIGHT / (sizes.agg(F.min(share)).first()[0] or 1)
    )
    target_weight = _round_weight(period * share, F.bround)
    n_blocks = F.greatest(_div(doc_count, block_size), F.lit(1))
    min_periods = (
        sizes.agg(
            F.percentile(n_blocks / target_weight, minor_share, target_weight)
        ).first()[0]
        or 1.0
    )
    capped_weight = F.greatest(_round_weight(n_blocks / min_periods, F.floor), F.lit(1))
    return sizes.select(
        "source",
        F.when(n_blocks / target_weight < min_periods, capped_weight)
        .otherwise(target_weight)
        .alias("weight"),
    )


def _round_weight(weight: Column, round_fn: Callable[[Column], Column]) -> Column:
    unit = F.pow(2, F.greatest(F.floor(F.log2(weight)) + 1 - WEIGHT_BITS, F.lit(0)))
    return (round_fn(weight / unit) * unit).cast("bigint")


def _factor_type(period: int) -> str:
    """Return a SQL type that can multiply two values up to ``period`` without overflow."""
    return "bigint" if period < 1 << 31 else "decimal(19)"


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _div(dividend + divisor - 1, divisor)


def _split_schedule(
    spark: SparkSession, parts: Column, period: Column, n_stretches: int
) -> DataFrame:
    """Return each stretch's ``start`` slot and the turns ``done`` per lane by then, without simulating the schedule.

    The backlog at a slot (the number of blocks released earlier and still pending) is the same in every schedule with
    no idle slots. The blocks pending at the start of a stretch are those with the latest deadlines, subject to the
    backlog limits at all earlier slots. Among slots with the same backlog, only the last one is a binding constraint.
    """
    n_tasks = min(n_stretches, parallelism(spark))
    slot = F.col("id")
    start = F.col("stretch") * STRETCH_SLOTS
    backlog = F.aggregate(
        parts, -slot, lambda acc, weight: acc + _ceil_div(slot * weight, period)
    ).alias("backlog")
    slots = spark.range(0, (n_stretches - 1) * STRETCH_SLOTS + 1, 1, n_tasks)
    latest_slots = slots.groupBy(
        _ceil_div(slot, STRETCH_SLOTS).alias("since"), backlog
    ).agg(F.max(slot).alias("slot"))
    intervals = latest_slots.withColumn(
        "until", F.lead("since").over(Window.partitionBy("backlog").orderBy("since"))
    )
    stretch = F.explode(
        F.sequence("since", F.coalesce("until", F.lit(n_stretches)) - 1)
    )
    grouped = (
        intervals.withColumn("stretch", stretch)
        .repartition(n_tasks, "stretch")
        .groupBy("stretch")
    )
    limits = grouped.agg(
        F.sort_array(F.collect_list(F.struct("slot", "backlog"))).alias("limits")
    )

    def get_last_released_block(weight: Column, lane: Column) -> Column:
        n_released = _ceil_div(start * weight, period)
        deadline = _ceil_div(n_released * period, weight)
        release = _div((n_released - 1) * period, weight)
        block = F.struct(
            deadline.alias("deadline"), lane.alias("lane"), release.alias("release")
        )
        return F.when(deadline > start, block)

    def apply_backlog_limit(pending_blocks: Column, limit: Column) -> Column:
        released_earlier = F.filter(
            pending_blocks, lambda block: block["release"] < limit["slot"]
        )
        return F.array_except(
            pending_blocks,
            F.filter(released_earlier, lambda _, index: index >= limit["backlog"]),
        )

    def count_completed_turns(pending_lanes: Column) -> Column:
        return F.transform(
            parts,
            lambda weight, lane: _ceil_div(start * weight, period)
            - F.array_contains(pending_lanes, lane).cast("int"),
        )

    open_blocks = F.sort_array(
        F.filter(F.transform(parts, get_last_released_block), F.isnotnull), asc=False
    )
    completed_turns = let(
        F.aggregate("limits", open_blocks, apply_backlog_limit)["lane"],
        count_completed_turns,
    )
    return limits.select(start.alias("start"), completed_turns.alias("done"))


def _build_schedule(spark: SparkSession, weights: list[int], n_slots: int) -> DataFrame:
    """Schedule the first ``n_slots`` of a period and return the slot ``offset`` for each ``lane`` and ``turn``."""
    factor_type = _factor_type(sum(weights))
    period = F.lit(sum(weights)).cast(factor_type)
    lane_weights = F.expr(
        f"array({', '.join(f'{weight}L' for weight in weights)})"
    ).cast(f"array<{factor_type}>")

    def assign_slot(state: Column, slot: Column) -> Column:
        def build_candidate(turn: Column, lane: Column) -> Column:
            is_released = _div(turn * period, lane_weights[lane]) <= slot
            deadline = _ceil_div((turn + 1) * period, lane_weights[lane]).alias(
                "deadline"
            )
            return F.when(
                is_released,
                F.struct(
                    deadline,
                    lane.alias("lane"),
                    turn.alias("turn"),
                    slot.alias("offset"),
                ),
            )

        def update_state(selected: Column) -> Column:
            completed_turns = F.transform(
                state["done"],
                lambda n, lane: n + (lane == selected["lane"]).cast("int"),
            )
            return F.struct(
                completed_turns.alias("done"),
                F.array_append(state["served"], selected).alias("served"),
            )

        return let(
            F.array_min(F.transform(state["done"], build_candidate)), update_state
        )

    turns_type = (
        "array<struct<deadline: bigint, lane: int, turn: bigint, offset: bigint>>"
    )
    initial_state = F.struct("done", F.array()).cast(
        f"struct<done: array<bigint>, served: {turns_type}>"
    )
    slots = F.sequence(
        "start", F.least(F.col("start") + STRETCH_SLOTS, F.lit(n_slots)) - 1
    )
    stretches = _split_schedule(
        spark, lane_weights, period, math.ceil(n_slots / STRETCH_SLOTS)
    )
    return stretches.select(
        F.inline(F.aggregate(slots, initial_state, assign_slot)["served"])
    ).drop("deadline")


def _assign_streams(spark: SparkSession, weights: Weights) -> DataFrame:
    """Assign each source a ``stream`` id. The ``members`` of a lane have consecutive ids starting at ``first``."""
    if isinstance(weights, DataFrame):
        source_weights = weights.selectExpr("string(source) as name", "weight")
        is_valid = F.expr(
            "count(*) = 1 and every(coalesce(weight >= 0 and weight = floor(weight), false))"
        )
        if (
            not source_weights.groupBy("name")
            .agg(is_valid.alias("is_valid"))
            .filter("not is_valid")
            .isEmpty()
        ):
            raise ValueError(
                "Every source must have one weight, a whole number that is not negative."
            )
        integer_weights = source_weights.withColumn(
            "weight", F.col("weight").cast("bigint")
        )
        streams = with_position(
            integer_weights, [F.desc("weight"), "name"], position="stream"
        )
        lanes = streams.groupBy("weight").agg(
            F.min("stream").alias("first"), F.count("*").alias("members")
        )
        return streams.join(F.broadcast(lanes), "weight")

    if not any(weights.values()) or any(
        weight < 0 or weight != int(weight) for weight in weights.values()
    ):
        raise ValueError(
            "Weights must be whole numbers, none negative and at least one positive."
        )
    period = int(sum(weights.values())) // math.gcd(
        *(int(weight) for weight in weights.values())
    )
    if period > MAX_PERIOD:
        raise ValueError(
            f"The weights add up to {period}; round them so that they reach {MAX_PERIOD} at most."
        )
    names = sorted(weights, key=lambda name: (name is None, name))
    rows = [
        (name, int(weights[name]), stream, stream, 1)
        for stream, name in enumerate(names)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "name string, weight bigint, stream bigint, first bigint, members bigint",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    source: str = "source",
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Randomly order each source, split it into blocks of ``block_size`` rows, and interleave them by ``weights``.

    Weights must be integers, given as a DataFrame of ``source`` and ``weight`` of any size, or as a mapping whose
    values sum to at most ``MAX_PERIOD`` after dividing by their GCD. All unlisted sources share the weight of the null
    source. Every row is returned with the following columns added, replacing any of the same name:

    - ``target_share``, and the row's ``block`` within its source. Only the last block may be partial.
    - The block's ``release``, ``deadline`` and ``slot``, and the row's ``position`` in the output, all zero-based.
    - ``selected``: whether the slot precedes the first one for which a source has no full block left. A source
      smaller than one block contributes its partial block. The selected rows form the mixture. The remaining rows
      continue the schedule, with gaps where sources are exhausted.

    Shares are measured in blocks, so with the default block size of 1 they hold for documents, however small a source
    is. Rows from a source with no weight have null scheduling columns and are not selected. Duplicate rows and rows
    with a null id are scheduled like any other. Rows with the same id are ordered by a content hash, which is the only
    use of their text. Empty input returns no rows.
    """
    spark = docs.sparkSession
    streams, n_streams = materialize_with_count(_assign_streams(spark, weights))
    fallback = streams.filter("name is null").first()
    stream_lookup = broadcast_if_small(streams.select("name", "stream"), n_streams)
    random_key = F.xxhash64("doc_id", F.lit(seed))
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col(source).cast("string").alias("name"),
        random_key.alias("draw"),
    )
    stream = F.coalesce("stream", F.lit(fallback.stream if fallback else -1))
    content_hash = F.xxhash64(F.col("row").cast("string")).alias("content")
    stream_docs = keyed_docs.join(stream_lookup, "name", "left").select(
        "row", stream.alias("stream"), "draw", content_hash
    )
    ranked_docs = with_position(stream_docs, ["draw", "content"], ["stream"], "rank")

    lanes = sorted(
        streams.filter("weight > 0")
        .select("first", "weight", "members")
        .distinct()
        .collect()
    )
    weight_gcd = math.gcd(*(lane.weight for lane in lanes)) or 1
    lane_weights = [lane.weight // weight_gcd * lane.members for lane in lanes] or [1]
    period = sum(lane_weights)
    lane_ids = create_local_dataframe(
        spark, enumerate(lane.first for lane in lanes), "lane int, first bigint"
    )
    lane_assignments = streams.join(F.broadcast(lane_ids), "first").selectExpr(
        "stream",
        "lane",
        "members",
        "stream - first as member",
        f"weight div {weight_gcd} as part",
    )

    deadline_expr = f"((block + 1) * {period}BD + part - 1) div part"
    block_counts = stream_docs.groupBy("stream").agg(
        F.expr(f"greatest(count(*) div {block_size}, 1) as block")
    )
    first_missing_blocks, deadline_metrics = materialize_with_metrics(
        lane_assignments.join(block_counts, "stream", "left").fillna(0),
        last=F.max(F.expr(deadline_expr)),
    )
    n_slots = min(period, deadline_metrics.last or 1)
    schedule = broadcast_if_small(
        materialize(_build_schedule(spark, lane_weights, n_slots)), n_slots
    )

    def with_slot(blocks: DataFrame) -> DataFrame:
        turns = blocks.withColumn("turn", F.expr("block % part * members + member"))
        slot = F.expr(f"block div part * {period} + offset")
        return turns.join(schedule, ["lane", "turn"], "left").withColumn("slot", slot)

    end_slot = with_slot(first_missing_blocks).agg(F.min("slot")).first()[0] or 0

    output_exprs = {
        "target_share": f"coalesce(part / {period}, 0)",
        "block": "block",
        "release": f"block * {period}BD div part",
        "deadline": deadline_expr,
        "slot": "slot",
        "position": f"slot * {block_size} + (rank - 1) % {block_size}",
        "selected": f"coalesce(slot < {end_slot}, false)",
    }
    row = F.col("row")
    for name, expr in output_exprs.items():
        row = row.withField(name, F.expr(expr))
    docs_with_lanes = ranked_docs.join(
        broadcast_if_small(lane_assignments, n_streams), "stream", "left"
    )
    blocks = docs_with_lanes.withColumn(
        "block", F.expr(f"if(part > 0, (rank - 1) div {block_size}, null)")
    )
    return with_slot(blocks).select(row.alias("row")).select("row.*")
