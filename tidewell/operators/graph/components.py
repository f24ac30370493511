"""Connected components by repeated contraction (based on Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import SaltedTable
from tidewell.runtime import drop_materialized, materialize, materialize_with_count

EDGES_PER_CHUNK = 1_000_000


def min_component_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n)`` with the smallest node in its component, given edges ``(left[i], right[i])``."""
    root = np.arange(n)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with one star per local component, centred on its lowest-ranked node."""
    for chunk in _chunks(batches):
        endpoints = np.concatenate([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        ranks = np.concatenate(
            [chunk["src_rank"].to_numpy(), chunk["dst_rank"].to_numpy()]
        )
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        left, right = np.split(np.argsort(rank_order)[node_indices], 2)
        centre = rank_order[min_component_labels(len(nodes), left, right)]
        yield pa.record_batch(
            {
                "id": nodes[rank_order],
                "centre": nodes[centre],
                "rank": ranks[first_indices][centre],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` (its smallest node id) and ``component_size`` for each node in ``edges``.

    Each iteration finds local components within every task, assigns each node to its lowest-ranked candidate
    centre, and keeps the edges between different centres. Ranks are rehashed on every iteration, so the node
    count decreases geometrically regardless of the graph's diameter.
    """
    remaining_edges = edges.selectExpr("bigint(src) as src", "bigint(dst) as dst")
    label_mappings = []
    for iteration in count():
        ranks = {
            f"{endpoint}_rank": F.xxhash64(F.lit(iteration), endpoint)
            for endpoint in ("src", "dst")
        }
        stars = materialize(
            remaining_edges.withColumns(ranks).mapInArrow(
                _contract_to_stars, "id long, centre long, rank long"
            )
        )
        labels = materialize(
            stars.groupBy("id").agg(F.min_by("centre", "rank").alias("label"))
        )
        label_mappings.append(labels)
        relabelled = stars.join(labels.toDF("id", "src"), "id").join(
            labels.toDF("centre", "dst"), "centre"
        )
        drop_materialized(remaining_edges)
        remaining_edges, n_edges = materialize_with_count(
            relabelled.select("src", "dst").filter("src != dst").distinct()
        )
        drop_materialized(stars)
        if not n_edges:
            break

    final_labels = label_mappings.pop()
    for labels in reversed(label_mappings):
        later_labels = materialize(final_labels).toDF("label", "later")
        final_labels = labels.join(later_labels, "label", "left").selectExpr(
            "id", "coalesce(later, label) as label"
        )
    return relabel_by_min_id(final_labels, "component")


def relabel_by_min_id(labelled: DataFrame, output_col: str) -> DataFrame:
    """Replace ``label`` with ``output_col``, the smallest ``id`` with that label, and add ``<output_col>_size``."""
    salted = SaltedTable.of(labelled)
    groups = salted.rows.groupBy("label").agg(
        F.min("id").alias(output_col), F.count("*").alias(f"{output_col}_size")
    )
    return salted.join(materialize(groups), ["label"]).drop("label")


def membership_components(members: SaltedTable) -> DataFrame:
    """Find the connected components of a membership network, using one edge per member instead of all pairs."""
    representatives = members.rows.groupBy("grp").agg(F.min("id").alias("dst"))
    return connected_components(
        members.join(representatives, ["grp"]).withColumnRenamed("id", "src")
    )
