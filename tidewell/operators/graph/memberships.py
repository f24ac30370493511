"""A network given by who belongs to which group, such as actors and their films.

Two nodes are linked by every group that they share. The links of a group grow with the square of its
size, so the measures in this package work on the memberships and list pairs only where they must.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import SaltedTable, semi_join
from tidewell.operators.ordering import with_position
from tidewell.runtime import drop_materialized, materialize, parallelism

TILE_MEMBERS = 512
BITMAP_GROUPS = 64

# True in just one of the groups that two members share, so that their pairs need no shuffle to be made distinct.
IS_FIRST_SHARED_GROUP = (
    "a.earlier_bits & b.earlier_bits = 0 and not arrays_overlap(a.earlier, b.earlier)"
)


def with_group_sizes(members: SaltedTable) -> DataFrame:
    """Keep the distinct memberships of groups of two or more, and add the group's ``size``."""
    return members.join(
        members.rows.groupBy("grp").agg(F.count("*").alias("size")).filter("size > 1"),
        ["grp"],
    )


def group_memberships(members: DataFrame, weight: int = 1) -> SaltedTable:
    """Store the distinct (``id``, ``grp``) rows of groups of two or more, with the group's ``size``.

    Each shared group adds ``weight`` to the edge between two nodes.
    """
    distinct = SaltedTable.of(
        members.selectExpr("bigint(id) as id", "bigint(grp) as grp").dropna().distinct()
    )
    stored = materialize(
        with_group_sizes(distinct).withColumn("weight", F.lit(weight).cast("bigint"))
    )
    drop_materialized(distinct.rows)
    return SaltedTable(stored, distinct.count)


def edge_memberships(edges: DataFrame) -> SaltedTable:
    """Store a simple weighted edge list as memberships: every edge is a group of two."""
    groups = edges.withColumn("grp", F.monotonically_increasing_id())
    return SaltedTable.of(
        groups.selectExpr(
            "grp", "explode(array(bigint(src), dst)) as id", "2L as size", "weight"
        )
    )


def assign_node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give named nodes the integer ids that the measures need, in name order.

    Returns the edges, whose names move to ``src_name`` and ``dst_name``, and the nodes (name, id).
    """
    stored = materialize(
        edges.withColumnsRenamed({"src": "src_name", "dst": "dst_name"})
    )
    # One pass gives the names and their degrees, which bound the rows to be joined and show the hot keys of both ends.
    names = stored.selectExpr("explode(array(src_name, dst_name)) as name").dropna()
    nodes = with_position(names.groupBy("name").count(), ["name"], position="id")
    degrees = nodes.select("name", "count")
    numbered = nodes.select("name", "id")
    named = SaltedTable(stored, (degrees.agg(F.sum("count")).first()[0] or 0) // 2)
    for end in ("src", "dst"):
        name = f"{end}_name"
        named = named.sized_by(degrees.toDF(name, "count"), [name]).extend(
            numbered.toDF(name, end), [name]
        )
    return named.rows.select(*edges.columns, "src_name", "dst_name"), numbered


class MessagePasser:
    """Passes values from nodes to their groups and back, at the cost of one row per membership.

    Every node also has a private group that carries its own state along. A step therefore reads the state only
    once, and several steps can be chained in one job, which shares the shuffles of the memberships.
    """

    def __init__(self, members: SaltedTable):
        # The private weight cancels what a node hears of itself through its groups, and adds its value once.
        private = members.rows.groupBy("id").agg((1 - F.sum("weight")).alias("weight"))
        shared = members.rows.selectExpr("id", "weight", "grp", "false as private")
        both = shared.union(private.selectExpr("id", "weight", "id", "true"))
        self._table = SaltedTable(materialize(both), 2 * members.count)
        self.nodes = self._table.rows.filter("private").select("id")

    def step(
        self,
        state: DataFrame,
        combine: str,
        sent: str | Mapping[str, str],
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``heard``: the SQL aggregate ``combine`` of the expression ``sent`` over all of a node's groups.

        Several expressions, given by the names of their results, travel in one row.
        """
        values = {"heard": sent} if isinstance(sent, str) else sent
        carried = [name for name in state.columns if name not in ("id", *keys)]
        gathered = [f"{combine}({value}) {name}" for name, value in values.items()]
        at_groups = (
            self._table.join(state, ["id"])
            .filter(
                " or ".join(
                    ["private", *(f"{value} != 0" for value in values.values())]
                )
            )
            .groupBy("grp", "private", *keys)
            .agg(
                *map(F.expr, gathered),
                *(F.expr(f"max(if(private, {c}, null)) {c}") for c in carried),
            )
        )
        at_nodes = self._table.join(at_groups, ["grp", "private"]).groupBy("id", *keys)
        heard = [f"{combine}({name}) {name}" for name in values]
        return at_nodes.agg(
            *map(F.expr, heard), *(F.expr(f"max({c}) {c}") for c in carried)
        )


def to_undirected(edges: DataFrame, order: Column) -> DataFrame:
    """Keep one edge ``src < dst`` per pair of different nodes, with its last weight in ``order`` and ``n_lines``."""
    ends = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    numbered = edges.select("src", "dst", "weight", order.alias("order")).filter(
        "src != dst"
    )
    return numbered.groupBy(*ends).agg(
        F.max_by("weight", "order").alias("weight"), F.count("*").alias("n_lines")
    )


def expand_cohort(members: DataFrame, seed_groups: DataFrame) -> DataFrame:
    """Return the memberships that the members of the seed groups have in all other groups."""
    # Stored, both lists have a known size, so the memberships are not shuffled while the lists are small.
    seeds = materialize(seed_groups.select("grp").distinct())
    cohort = materialize(semi_join(members, seeds, ["grp"]).select("id").distinct())
    return semi_join(members, cohort, ["id"]).join(seeds, "grp", "left_anti")


def tiled_pair_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair the rows of two tables of ``id``, ``grp`` and ``size`` within each group, as structs ``a`` and ``b``.

    A group's pairs are cut into tiles of about ``TILE_MEMBERS`` squared, so a large one is spread over tasks.
    """
    tiles = f"ceil(size / {TILE_MEMBERS})"
    tile = ["grp", "down", "across"]
    own = f"pmod(xxhash64(id), {tiles})"
    every = f"explode(sequence(0L, {tiles} - 1))"
    rows = left.selectExpr(
        "grp", "struct(*) as a", f"{own} as down", f"{every} as across"
    )
    columns = right.selectExpr(
        "grp", "struct(*) as b", f"{every} as down", f"{own} as across"
    )
    # The join multiplies rows, so it gets all cores even when its inputs are small.
    tasks = parallelism(left.sparkSession)
    return (
        rows.repartition(tasks, *tile)
        .join(columns.repartition(tasks, *tile).hint("merge"), tile)
        .select("a", "b")
    )


def partners(members: DataFrame, active: Column) -> DataFrame:
    """Pair the ``active`` members of each group with all its others, each pair once."""
    marked = members.withColumn("active", active)
    return tiled_pair_join(marked.filter("active"), marked).filter(
        "a.id < b.id or not b.active"
    )


def with_earlier_groups(members: DataFrame) -> DataFrame:
    """Add to memberships that list all their member's groups as ``bases`` what ``MEET_FIRST`` needs.

    The ``BITMAP_GROUPS`` largest groups come first and are bits of one word; any others follow, as a list.
    """
    largest = (
        members.select("grp", "size")
        .distinct()
        .orderBy(F.desc("size"), "grp")
        .take(BITMAP_GROUPS)
    )
    mapped = F.lit([row.grp for row in largest]).cast("array<bigint>")
    place = F.nullif(F.array_position(mapped, F.col("grp")), F.lit(0))
    before = F.slice(mapped, 1, F.coalesce(place - 1, F.size(mapped)))
    is_in = F.transform(before, lambda group: F.array_contains("bases", group))
    bits = F.aggregate(
        is_in,
        F.expr("0L"),
        lambda word, bit: F.shiftleft(word, 1).bitwiseOR(bit.cast("bigint")),
    )
    listed = F.filter(
        F.array_except("bases", mapped),
        lambda group: place.isNull() & (group < F.col("grp")),
    )
    return members.withColumns({"earlier_bits": bits, "earlier": listed})


def cooccurrence_edges(members: DataFrame, active: Column | bool = True) -> DataFrame:
    """List the edges ``src < dst`` with their ``shared`` groups and ``weight``, for when the list itself is wanted.

    With ``active``, only the groups in which one of the two ends is active are counted.
    """
    ends = F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst")
    pairs = partners(members, F.lit(active)).groupBy(*ends)
    return pairs.agg(F.count("*").alias("shared"), F.sum("a.weight").alias("weight"))
