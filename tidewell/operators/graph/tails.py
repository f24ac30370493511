"""Finish the long tail of a breadth-first search (BFS) within a single task.

Each level of a distributed BFS costs two shuffles, however few nodes it reaches. The remaining work depends only on
the frontier and the unvisited nodes. Once these have few enough memberships, one task completes the traversal, so a
path of thousands of edges costs no more shuffles than a short one.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import SaltedTable
from tidewell.runtime import drop_materialized, materialize

# A task traverses at most this many memberships, and so returns at most 64 times as many rows.
MAX_TAIL_ROWS = 50_000

# A search consists of the sources that share one bitmask word within a component.
SEARCH_KEYS = ["component", "word"]
DISTANCES_SCHEMA = "id long, component long, word long, distance int, bits long"


def _make_bit_propagator(
    senders: np.ndarray, receivers: np.ndarray, seen: np.ndarray
) -> Callable:
    """Build a function that propagates bitmasks from senders to receivers, updating ``seen`` in place.

    The function returns the receivers that gained new bits, along with those bits.
    """
    order = np.argsort(senders)
    receivers, offsets = receivers[order], np.searchsorted(
        senders[order], np.arange(senders.max() + 2)
    )

    def propagate(
        active: np.ndarray, bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        degrees = offsets[active + 1] - offsets[active]
        edge_indices = np.arange(degrees.sum()) + np.repeat(
            offsets[active + 1] - np.cumsum(degrees), degrees
        )
        reached, inverse = np.unique(receivers[edge_indices], return_inverse=True)
        new_bits = np.zeros(len(reached), np.int64)
        np.bitwise_or.at(new_bits, inverse, np.repeat(bits, degrees))
        new_bits &= ~seen[reached]
        seen[reached] |= new_bits
        return reached[new_bits != 0], new_bits[new_bits != 0]

    return propagate


def _run_local_bfs(tail: pa.Table) -> pa.Table:
    """Resume one BFS from its frontier (``front``) at distance ``level`` and traverse the remaining memberships."""
    node_ids, first_rows, node_indices = np.unique(
        tail["id"].to_numpy(), return_index=True, return_inverse=True
    )
    group_ids, group_indices = np.unique(tail["grp"].to_numpy(), return_inverse=True)
    seen, frontier_bits = (
        tail[name].to_numpy()[first_rows] for name in ("seen", "front")
    )
    send_to_groups = _make_bit_propagator(
        node_indices, group_indices, np.zeros_like(group_ids)
    )
    send_to_nodes = _make_bit_propagator(group_indices, node_indices, seen)
    frontier = (np.flatnonzero(frontier_bits), frontier_bits[frontier_bits != 0])
    frontiers = []
    while len(frontier[0]):
        frontiers.append(frontier := send_to_nodes(*send_to_groups(*frontier)))
    reached, bits = map(np.concatenate, zip(*frontiers))
    hops = np.repeat(
        np.arange(1, len(frontiers) + 1, dtype=np.int32),
        [len(level_nodes) for level_nodes, _ in frontiers],
    )
    key_cols = {name: pa.repeat(tail[name][0], len(reached)) for name in SEARCH_KEYS}
    return pa.table(
        {
            "id": node_ids[reached],
            **key_cols,
            "distance": tail["level"][0].as_py() + hops,
            "bits": bits,
        }
    )


def finish_tail_searches(
    nodes: SaltedTable, members: SaltedTable, state: SaltedTable, level: int
) -> tuple[SaltedTable, SaltedTable]:
    """Finish the searches whose remaining memberships fit in a single task.

    ``nodes`` holds each ``id`` with its ``component`` and ``n_groups``. For every node that a search has reached,
    ``state`` holds all visited source bits in ``seen`` and those that arrived at the latest ``level`` in ``front``.

    Returns the new distances (``DISTANCES_SCHEMA``) and the state of the unfinished searches.
    """
    active_searches = (
        state.rows.groupBy(SEARCH_KEYS)
        .agg(F.bit_or("front").alias("moving"))
        .filter("moving != 0")
    )
    node_state = (
        nodes.join(active_searches, ["component"])
        .join(state.rows, ["id", *SEARCH_KEYS], "left")
        .fillna(0, ["seen", "front"])
    )
    pending_nodes = SaltedTable.of(
        node_state.filter("front != 0 or moving & ~seen != 0")
    )
    size_flags = materialize(
        pending_nodes.rows.groupBy(SEARCH_KEYS).agg(
            (F.sum("n_groups") <= MAX_TAIL_ROWS).alias("is_short")
        )
    )

    def filter_searches(condition: str) -> DataFrame:
        return size_flags.filter(condition).select(SEARCH_KEYS)

    tail_members = members.join(
        pending_nodes.join(filter_searches("is_short"), SEARCH_KEYS), ["id"]
    )
    tails = tail_members.select(
        *SEARCH_KEYS, "id", "grp", "seen", "front", F.lit(level).alias("level")
    )
    distances = SaltedTable.of(
        tails.groupBy(SEARCH_KEYS).applyInArrow(_run_local_bfs, DISTANCES_SCHEMA)
    )
    remaining = SaltedTable.of(state.join(filter_searches("not is_short"), SEARCH_KEYS))
    drop_materialized(pending_nodes.rows, size_flags)
    return distances, remaining
