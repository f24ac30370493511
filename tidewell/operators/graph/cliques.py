"""Maximum clique search, parallelised over node neighbourhoods."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.graph.network import Network, closed_wedges, k_core
from tidewell.operators.joins import SaltedTable, semi_join
from tidewell.runtime import materialize, parallelism


def _greedy_colour_count(candidates: int, neighbours: list[int]) -> int:
    """Greedily colour a bitset of nodes and return the colour count, an upper bound on their clique size."""
    n_colours = 0
    while candidates:
        n_colours, available = n_colours + 1, candidates
        while available:
            node = available.bit_length() - 1
            candidates ^= 1 << node
            available &= candidates & ~neighbours[node]
    return n_colours


def _first_largest_clique(neighbours: list[int], at_least: int) -> list[int]:
    """Find the lexicographically smallest maximum clique by branch and bound in ascending node order."""
    best = []
    stack = [([], (1 << len(neighbours)) - 1)]
    while stack:
        clique, candidates = stack.pop()
        if len(clique) + _greedy_colour_count(candidates, neighbours) < max(
            at_least, len(best) + 1
        ):
            continue
        if not candidates:
            best = clique
            continue
        node = (candidates & -candidates).bit_length() - 1
        stack += [
            (clique, candidates ^ (1 << node)),
            ([*clique, node], candidates & neighbours[node]),
        ]
    return best


def _iter_neighbourhoods(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, list[int]]]:
    """From wedges sorted by ``id``, yield each id, its sorted higher-ranked neighbours and their adjacency bitsets."""
    wedges = (wedge for batch in batches for wedge in zip(*batch.columns))
    for centre, rows in groupby(wedges, lambda wedge: wedge[0].as_py()):
        ids = adjacency = None
        for _, higher_neighbours, neighbour, common_neighbours in rows:
            if ids is None:
                ids = np.sort(higher_neighbours.values)
                adjacency = np.zeros(
                    (len(higher_neighbours), len(higher_neighbours)), bool
                )
            adjacency[
                np.searchsorted(ids, neighbour.as_py()),
                np.searchsorted(ids, common_neighbours.values),
            ] = True
        packed = np.packbits(adjacency | adjacency.T, axis=1, bitorder="little")
        yield centre, ids, [int.from_bytes(row, "little") for row in packed]


def _search_neighbourhoods(
    batches: Iterator[pa.RecordBatch], at_least: int
) -> Iterator[pa.RecordBatch]:
    for centre, ids, neighbours in _iter_neighbourhoods(batches):
        if clique := _first_largest_clique(neighbours, at_least - 1):
            at_least = len(clique) + 1
            yield pa.record_batch({"members": [sorted([centre, *ids[clique]])]})


def maximum_clique(edges: DataFrame, at_least: int = 2) -> DataFrame:
    """Return the ``id`` and ``clique_size`` for each member of a maximum clique, breaking ties by smallest ids.

    ``at_least`` is the size of a clique known to exist, such as the largest group. Only the k-core that could contain
    such a clique is searched. Every clique lies among the higher-degree neighbours of its lowest-degree member.
    These neighbourhoods are independent and small even around hubs, so tasks search them in parallel.
    """
    core = k_core(Network.from_edges(edges), at_least - 1).select("id")
    edges = materialize(
        semi_join(
            semi_join(edges, core.toDF("src"), ["src"]), core.toDF("dst"), ["dst"]
        )
    )
    adjacency = SaltedTable.of(
        edges.selectExpr("stack(2, src, dst, dst, src) as (id, other)")
    )
    wedges = closed_wedges(adjacency).filter(F.size("above") >= at_least - 1)
    neighbourhoods = wedges.repartition(
        parallelism(edges.sparkSession), "id"
    ).sortWithinPartitions("id")
    cliques = neighbourhoods.mapInArrow(
        partial(_search_neighbourhoods, at_least=at_least), "members array<bigint>"
    )
    best = (
        cliques.union(edges.selectExpr("array(src, dst)"))
        .orderBy(F.size("members").desc(), "members")
        .limit(1)
    )
    return best.select(
        F.explode("members").alias("id"), F.size("members").alias("clique_size")
    )
