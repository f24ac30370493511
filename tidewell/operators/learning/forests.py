"""Distributed random forests, grown top-down (Panda, Herbach, Basu and Bayardo, 2009).

No single machine holds the whole model. The *upper tree* consists of the nodes with too many rows for one task. They
are split using histograms aggregated across tasks, in one pass per level, and are the only nodes held on the driver.
Below them, the rows of each *subtree* are shuffled to one task, which grows it, scores its rows and discards it.

As in MLlib, bin thresholds are sample quantiles, and bootstrapping assigns each row a Poisson weight.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import to_matrix
from tidewell.operators.joins import append
from tidewell.operators.learning.examples import (
    PARTIAL_SCHEMA,
    Examples,
    sum_partials,
    partial_batch,
)
from tidewell.runtime import (
    SHUFFLE_CLEANUP_CONF,
    map_concurrently,
    drop_materialized,
    materialize,
    parallelism,
    create_child_session,
)

N_BINS = 32
QUANTILE_ROWS = 10_000
BRANCH_ROWS = 250_000
ROWS_PER_TASK = 2_000_000
BATCHES_PER_CHUNK = 16
# Votes are summed as fixed-point integers with this scale, so the total is independent of summation order.
VOTE_SCALE = 1 << 40
# A subtree emits one vote record per page of this many consecutive rows.
PAGE_ROWS = 1 << 14

# Lookup table from a 16-bit hash to a Poisson weight.
POISSON_WEIGHTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

PACK_SCHEMA = (
    "tree bigint, node bigint, share bigint, sample binary, asking binary, slots binary"
)
VOTE_SCHEMA = "page bigint, places binary, votes binary"

# (tree index, node id); node ``i`` has children ``2i`` and ``2i + 1``.
Node = tuple[int, int]


def _best_splits(counts: np.ndarray, min_leaf_rows: int) -> tuple[np.ndarray, ...]:
    """Find each node's best split from ``counts``, indexed by label, node, candidate feature and bin.

    Returns, per node, the fraction of label 1, whether a split lowers Gini impurity, and the best candidate and bin.
    """
    left_pos = counts[1].cumsum(axis=2)
    left_count = counts.sum(axis=0).cumsum(axis=2)
    total_pos = left_pos[:, :1, -1:]
    total_count = left_count[:, :1, -1:]
    gains = (left_pos * total_count - total_pos * left_count) ** 2 / np.maximum(
        left_count * (total_count - left_count), 1
    )
    gains = (
        gains * (np.minimum(left_count, total_count - left_count) >= min_leaf_rows)
    ).reshape(len(left_count), -1)
    pos_rates = (total_pos / np.maximum(total_count, 1)).ravel()
    return (
        pos_rates,
        gains.max(axis=1) > 0,
        *np.divmod(gains.argmax(axis=1), counts.shape[-1]),
    )


def _unpack_arrays(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _pack_votes_by_page(slots: np.ndarray, votes: np.ndarray) -> pa.Table:
    """Serialize per-row votes into one ``VOTE_SCHEMA`` record per page."""
    order = np.argsort(slots, kind="stable")
    pages, offsets = np.divmod(slots[order], PAGE_ROWS)
    page_ids, starts = np.unique(pages, return_index=True)

    def serialize(values: np.ndarray) -> pa.Array:
        return pa.array(
            [part.tobytes() for part in np.split(values, starts)[1:]], pa.binary()
        )

    return pa.table(
        {
            "page": page_ids,
            "places": serialize(offsets.astype(np.uint16)),
            "votes": serialize(votes[order]),
        }
    )


def _sum_votes(page: pa.Table) -> pa.Table:
    """Sum the votes of all trees for each row of a page."""
    offsets = _unpack_arrays(page["places"], np.uint16)
    totals = np.zeros(PAGE_ROWS, np.int64)
    np.add.at(totals, offsets, _unpack_arrays(page["votes"], np.int64))
    scored_offsets = np.flatnonzero(np.bincount(offsets))
    return pa.table(
        {
            "slot": page["page"][0].as_py() * PAGE_ROWS + scored_offsets,
            "total": totals[scored_offsets],
        }
    )


@dataclass
class _UpperTrees:
    """The upper levels of one run's trees: ``splits`` maps nodes to (feature, bin), and ``leaves`` to predictions."""

    run: int
    thresholds: np.ndarray
    n_trees: int
    max_depth: int
    min_leaf_rows: int
    is_random: bool
    splits: dict[Node, tuple[int, int]] = field(default_factory=dict)
    leaves: dict[Node, float] = field(default_factory=dict)

    @property
    def n_bins(self) -> int:
        """The number of bins per feature."""
        return self.thresholds.shape[1] + 1

    def candidates(self, rng: np.random.Generator, n_nodes: int) -> np.ndarray:
        """Sample ``ceil(sqrt(n_features))`` candidate features per node, or use them all if ``is_random`` is false."""
        n_features = len(self.thresholds)
        if not self.is_random:
            return np.tile(np.arange(n_features), (n_nodes, 1))
        return rng.random((n_nodes, n_features)).argsort(axis=1)[
            :, : math.ceil(math.sqrt(n_features))
        ]

    def _descend(
        self, node: Node, bins: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[Node, np.ndarray]]:
        if node in self.splits:
            (tree, node_id), (feature, split_bin) = node, self.splits[node]
            is_right = bins[feature].take(rows) > split_bin
            yield from self._descend(
                (tree, 2 * node_id), bins, rows.compress(~is_right)
            )
            yield from self._descend(
                (tree, 2 * node_id + 1), bins, rows.compress(is_right)
            )
        elif len(rows):
            yield node, rows

    def _shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Yield the binned features (feature-major) and the remaining columns for each chunk of batches."""
        for chunk in batched(filter(len, batches), BATCHES_PER_CHUNK):
            rows = pa.Table.from_batches(chunk)
            bins = np.uint8(
                list(
                    map(np.searchsorted, self.thresholds, to_matrix(rows["features"]).T)
                )
            )
            yield bins, {
                name: rows[name].to_numpy()
                for name in rows.column_names
                if name != "features"
            }

    def _bootstrap(
        self, tree: int, columns: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's bootstrap weights and the indices of the rows it trains on or scores."""
        multiplier = np.random.default_rng([self.run, tree]).integers(
            1 << 64, dtype=np.uint64
        ) | np.uint64(1)
        hashes = (columns["lot"].view(np.uint64) * multiplier >> np.uint64(48)).view(
            np.int64
        )
        weights = (POISSON_WEIGHTS.take(hashes) if self.is_random else np.uint8(1)) * (
            columns["fold"] != self.run
        )
        return weights, np.flatnonzero((weights > 0) | (columns["run"] == self.run))

    def count(
        self, batches: Iterator[pa.RecordBatch], wanted: dict[Node, np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Build histograms of per-label weights and row counts for the nodes and candidate features in ``wanted``."""
        n_label_bins = 2 * self.n_bins
        counts = {
            node: np.zeros((3, len(features), self.n_bins))
            for node, features in wanted.items()
        }
        for bins, columns in self._shards(batches):
            label_bins = bins + np.uint8(self.n_bins * columns["label"])
            for tree in {tree for tree, _ in wanted}:
                weights, active_rows = self._bootstrap(tree, columns)
                for node, rows in self._descend((tree, 1), bins, active_rows):
                    for i, feature in enumerate(wanted.get(node, ())):
                        hist_idx = label_bins[feature].take(rows)
                        counts[node][:2, i] += np.bincount(
                            hist_idx, weights.take(rows), n_label_bins
                        ).reshape(2, -1)
                        counts[node][2, i] += (
                            np.bincount(hist_idx, minlength=n_label_bins)
                            .reshape(2, -1)
                            .sum(axis=0)
                        )
        yield partial_batch(np.stack(list(counts.values()), axis=1))

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize the training rows (``sample``) and rows to score (``asking``) for each terminal upper-tree node."""
        for bins, columns in self._shards(batches):
            records = np.column_stack(
                [*bins, np.uint8(columns["label"]), np.zeros_like(bins[0])]
            )
            is_query = columns["run"] == self.run
            for tree in range(self.n_trees):
                weights, active_rows = self._bootstrap(tree, columns)
                records[:, -1] = weights
                for node, rows in self._descend((tree, 1), bins, active_rows):
                    # An upper-tree leaf can have arbitrarily many rows, but they need not be shuffled to the same task.
                    is_leaf = node in self.leaves
                    query_rows = rows.compress(is_query.take(rows))
                    train_rows = (
                        rows[:0] if is_leaf else rows.compress(weights.take(rows) > 0)
                    )
                    payload = {
                        "tree": tree,
                        "node": node[1],
                        "share": int(columns["slot"][0]) if is_leaf else 0,
                        "sample": records.take(train_rows, axis=0).tobytes(),
                        "asking": records.take(query_rows, axis=0)[:, :-2].tobytes(),
                        "slots": columns["slot"].take(query_rows).tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([payload])

    def _grow(self, root: Node, sample: np.ndarray, asking: np.ndarray) -> np.ndarray:
        """Grow a subtree level by level on ``sample`` (bins, label, weight) and return predictions for ``asking``."""
        bins = np.vstack([sample[:, :-2], asking])
        rng = np.random.default_rng([self.run, *root])
        labels = sample[:, -2].astype(np.intp)
        weights = sample[:, -1].astype(float)
        rows = np.arange(len(bins))
        nodes = np.zeros(len(bins), np.intp)
        predictions = np.empty(len(bins))
        n_nodes = 1
        n_bins = self.n_bins
        depth = root[1].bit_length() - 1
        while n_nodes:
            n = np.searchsorted(rows, len(sample))
            starts = rows * bins.shape[1]
            candidates = self.candidates(rng, n_nodes)
            hist_offsets = (labels.take(rows[:n]) * n_nodes + nodes[:n]) * n_bins
            row_weights = weights.take(rows[:n])
            counts = np.empty((2, *candidates.shape, n_bins))
            for i, features in enumerate(candidates.T):
                hist_idx = hist_offsets + bins.take(
                    starts[:n] + features.take(nodes[:n])
                )
                counts[:, :, i] = np.bincount(
                    hist_idx, row_weights, 2 * n_nodes * n_bins
                ).reshape(2, n_nodes, n_bins)
            pos_rates, has_gain, best, split_bins = _best_splits(
                counts, self.min_leaf_rows
            )
            is_split = has_gain & (depth < self.max_depth)
            predictions[rows[n:]] = pos_rates.take(nodes[n:])
            if not is_split.all():
                active = np.flatnonzero(is_split.take(nodes))
                rows = rows.take(active)
                nodes = nodes.take(active)
                starts = starts.take(active)
            is_right = bins.take(
                starts + candidates[np.arange(n_nodes), best].take(nodes)
            ) > np.uint8(split_bins).take(nodes)
            nodes = (2 * np.cumsum(is_split) - 2).take(nodes) + is_right
            n_nodes = 2 * int(is_split.sum())
            depth = depth + 1
        return predictions[len(sample) :]

    def vote(self, payloads: pa.Table) -> pa.Table:
        """Return the tree's votes for the rows to score at one terminal upper-tree node."""
        node = (payloads["tree"][0].as_py(), payloads["node"][0].as_py())
        n_features = len(self.thresholds)
        slots = _unpack_arrays(payloads["slots"], np.int64)
        if node in self.leaves:
            predictions = np.full(len(slots), self.leaves[node])
        else:
            sample, queries = (
                _unpack_arrays(payloads[name], np.uint8)
                for name in ("sample", "asking")
            )
            predictions = self._grow(
                node,
                sample.reshape(-1, n_features + 2),
                queries.reshape(-1, n_features),
            )
        return _pack_votes_by_page(
            slots, np.rint(predictions * VOTE_SCALE).astype(np.int64)
        )


def _compute_bin_thresholds(examples: Examples, run: int, n_bins: int) -> np.ndarray:
    """Return the upper bounds of all bins but the last, for each feature."""
    sampled_rows = (
        examples.rows.filter(F.col("fold") != run)
        .orderBy(F.xxhash64("id"), "features")
        .limit(QUANTILE_ROWS)
    )
    sample = to_matrix(sampled_rows.select("features").toArrow()["features"])
    if not len(sample):
        return np.zeros((examples.width, n_bins - 1))
    return np.quantile(sample, np.arange(1, n_bins) / n_bins, axis=0, method="lower").T


def _fit_upper_trees(
    examples: Examples,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    n_bins: int,
    is_random: bool,
    run: int,
) -> _UpperTrees:
    """Split nodes until each is a leaf or has at most ``BRANCH_ROWS`` rows."""
    upper_trees = _UpperTrees(
        run,
        _compute_bin_thresholds(examples, run, n_bins),
        n_trees,
        max_depth,
        min_leaf_rows,
        is_random,
    )
    rows = examples.rows.withColumn("lot", F.xxhash64("id")).drop("id")
    frontier = [(tree, 1) for tree in range(n_trees)]
    while frontier:
        candidates = {
            node: upper_trees.candidates(np.random.default_rng([run, *node]), 1)[0]
            for node in frontier
        }
        partials = rows.mapInArrow(
            partial(upper_trees.count, wanted=candidates), PARTIAL_SCHEMA
        )
        counts = sum_partials(
            partials,
            examples.tasks,
            (3, len(candidates), len(candidates[frontier[0]]), n_bins),
        )
        frontier = []
        for node, sizes, pos_rate, has_gain, best, split_bin in zip(
            candidates, counts[2], *_best_splits(counts[:2], min_leaf_rows)
        ):
            tree, node_id = node
            if has_gain and node_id.bit_length() <= max_depth:
                upper_trees.splits[node] = int(candidates[node][best]), int(split_bin)
                children = enumerate(np.split(sizes[best], [split_bin + 1]))
                frontier += [
                    (tree, 2 * node_id + side)
                    for side, bin_sizes in children
                    if bin_sizes.sum() > BRANCH_ROWS
                ]
            else:
                upper_trees.leaves[node] = pos_rate
    return upper_trees


def branched_forest_probabilities(
    examples: Examples,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    n_bins: int = N_BINS,
    is_random: bool = True,
) -> DataFrame:
    """Score each row with the mean prediction of its run's trees, regardless of partitioning and row order.

    Supports up to 128 bins per feature. If ``is_random`` is false, bootstrapping and feature subsampling are disabled.
    """
    spark = examples.rows.sparkSession
    n_rows = sum(examples.counts.values())
    fit = partial(
        _fit_upper_trees, examples, n_trees, max_depth, min_leaf_rows, n_bins, is_random
    )
    forests = map_concurrently(spark, fit, examples.runs or [0])
    indexed = examples.rows.withColumns(
        {"slot": F.monotonically_increasing_id(), "lot": F.xxhash64("id")}
    )
    rows = materialize(indexed, create_child_session(spark, SHUFFLE_CLEANUP_CONF))
    n_tasks = max(parallelism(spark), n_trees * n_rows // ROWS_PER_TASK)
    subtree_keys = ["tree", "node", "share"]

    def score_run(upper_trees: _UpperTrees) -> DataFrame:
        payloads = (
            rows.drop("id")
            .mapInArrow(upper_trees.pack, PACK_SCHEMA)
            .repartition(n_tasks, *subtree_keys)
        )
        votes = payloads.groupBy(subtree_keys).applyInArrow(
            lambda group: upper_trees.vote(group), VOTE_SCHEMA
        )
        totals = votes.groupBy("page").applyInArrow(
            _sum_votes, "slot bigint, total bigint"
        )
        means = totals.select(
            "slot", (F.col("total") / (n_trees * VOTE_SCALE)).alias("probability")
        )
        scored = rows.filter(F.col("run") == upper_trees.run).join(
            means.hint("merge"), "slot"
        )
        return materialize(scored.select("id", "fold", "label", "probability"), spark)

    # Score runs sequentially so that only one forest's samples are on disk at a time.
    scored = append([score_run(upper_trees) for upper_trees in forests])
    drop_materialized(rows)
    return scored
