"""The cached training table shared by the dense learners, and aggregations over it.

A *run* is one model fit: run ``r`` trains on the rows whose ``fold`` is not ``r`` and scores the rows whose
``run`` is ``r``. These two columns express both cross-validation and a single hold-out split, and one pass
over the table serves all runs and hyperparameter settings.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import from_matrix, to_matrix

MIN_ROWS_PER_TASK = 2_000
SMALL_TABLE_TASKS = 8
MAX_VALUES_PER_TASK = 16_000_000
BLOCK_ROWS = 10_000
FAN_IN = 32
PARTIAL_SCHEMA = "task int, partial binary"

Model = Callable[[np.ndarray], np.ndarray]


class ExampleBlock(NamedTuple):
    """A block of consecutive examples from one partition."""

    features: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    def training(self, run: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the training features and labels for a run."""
        is_training = self.folds != run
        return self.features[is_training], self.labels[is_training]


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ExampleBlock]:
    """Rebatch a partition into blocks of ``BLOCK_ROWS`` so that rounding is independent of the Arrow batch size."""

    def to_block(rows: pa.Table) -> ExampleBlock:
        return ExampleBlock(
            to_matrix(rows["features"]),
            rows["label"].to_numpy(),
            rows["fold"].to_numpy(),
        )

    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while len(rows) >= BLOCK_ROWS:
            yield to_block(rows.slice(0, BLOCK_ROWS))
            rows = rows.slice(BLOCK_ROWS)
        buffered = list(filter(len, rows.to_batches()))
    if buffered:
        yield to_block(pa.Table.from_batches(buffered))


def task_count(n_rows: int, width: int) -> int:
    """Return the number of tasks, at least two, for a table of ``n_rows`` by ``width`` values.

    Seeded sampling and model averaging depend on this number, so it must not depend on the cluster or the session.
    """
    return max(
        2,
        min(SMALL_TABLE_TASKS, n_rows // MIN_ROWS_PER_TASK),
        math.ceil(n_rows * width / MAX_VALUES_PER_TASK),
    )


@contextmanager
def shuffled(df: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Cache rows in a pseudorandom order that depends only on ``id``, so that seeded fits are reproducible."""
    rows = (
        df.repartition(tasks, "id")
        .sortWithinPartitions(F.xxhash64("id"), "id")
        .persist()
    )
    try:
        yield rows
    finally:
        rows.unpersist()


def partial_batch(partial: np.ndarray) -> pa.RecordBatch:
    """Serialize one task's partial sum as a row of ``PARTIAL_SCHEMA``."""
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    return pa.record_batch(
        {"task": partition_id, "partial": [partial.astype(np.float64).tobytes()]}
    )


def _sum_partial_group(group: pa.Table) -> pa.Table:
    ordered = group.sort_by("task")
    total = sum(np.frombuffer(partial.as_py()) for partial in ordered["partial"])
    return pa.table(
        {
            "task": pa.array([group["task"][0].as_py() // FAN_IN], pa.int32()),
            "partial": [total.tobytes()],
        }
    )


def sum_partials(partials: DataFrame, tasks: int, shape: tuple[int, ...]) -> np.ndarray:
    """Sum one array per task with a fixed-order tree aggregation, so that no node holds more than ``FAN_IN`` arrays."""
    while tasks > FAN_IN:
        partials = partials.groupBy(F.expr(f"task div {FAN_IN}")).applyInArrow(
            _sum_partial_group, PARTIAL_SCHEMA
        )
        tasks = math.ceil(tasks / FAN_IN)
    return sum(
        (
            np.frombuffer(partial).reshape(shape)
            for _, partial in sorted(partials.collect())
        ),
        np.zeros(shape),
    )


@dataclass(frozen=True)
class Examples:
    """A dataset of (id, label, features, fold, run) ``rows``, with row counts per (fold, label)."""

    rows: DataFrame
    runs: tuple[int, ...]
    counts: Mapping[tuple[int, int], int]
    width: int
    tasks: int

    def training_size(self, run: int, label: int | None = None) -> int:
        """Return the number of training rows for a run, optionally restricted to one label."""
        return sum(
            n
            for (fold, value), n in self.counts.items()
            if fold != run and label in (None, value)
        )

    def sum_over_tasks(
        self,
        shape: tuple[int, ...],
        aggregate: Callable[[Iterator[ExampleBlock]], np.ndarray],
    ) -> np.ndarray:
        """Aggregate each partition's blocks into a model-sized array and return the sum of the arrays, in one pass."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield partial_batch(aggregate(_iter_blocks(batches)))

        return sum_partials(
            self.rows.mapInArrow(aggregate_partition, PARTIAL_SCHEMA), self.tasks, shape
        )

    def sum_per_run(
        self, shape: tuple[int, ...], term: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Sum ``term(run, features, labels)`` over the training rows of each run, in one pass."""
        runs = self.runs

        def aggregate(blocks: Iterator[ExampleBlock]) -> np.ndarray:
            totals = np.zeros((len(runs), *shape))
            for block in blocks:
                for total, run in zip(totals, runs):
                    total += term(run, *block.training(run))
            return totals

        return self.sum_over_tasks((len(runs), *shape), aggregate)

    def feature_moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and the population variances of the features, one row per run."""
        sums = self.sum_per_run(
            (2, self.width),
            lambda _, x, y: np.array([x.sum(axis=0), (x * x).sum(axis=0)]),
        )
        sizes = np.array(
            [max(self.training_size(run), 1) for run in self.runs]
        ).reshape(-1, 1)
        means = sums[:, 0] / sizes
        return means, np.maximum(sums[:, 1] / sizes - means**2, 0)


def build_examples(rows: DataFrame, tasks: int | None = None) -> Examples:
    """Build uncached ``Examples`` from (id, label, features, fold, run) rows, sufficient for non-iterative learners."""
    aggregations = F.count("*").alias("n"), F.max(F.size("features")).alias("width")
    stats = rows.groupBy("fold", "label", "run").agg(*aggregations).collect()
    counts = {(row.fold, row.label): row.n for row in stats}
    runs = tuple(sorted({row.run for row in stats}))
    width = max((row.width for row in stats), default=1)
    tasks = tasks or task_count(sum(counts.values()), width)
    return Examples(
        rows.select("id", "label", "features", "fold", "run"),
        runs,
        counts,
        width,
        tasks,
    )


@contextmanager
def prepared(rows: DataFrame, tasks: int | None = None) -> Iterator[Examples]:
    """Yield ``Examples`` hash-partitioned by id into ``tasks`` partitions and cached for iterative training."""
    examples = build_examples(rows, tasks)
    with shuffled(examples.rows, examples.tasks) as cached:
        yield replace(examples, rows=cached)


def assign_cv_runs(rows: DataFrame) -> DataFrame:
    """Set ``run`` to ``fold`` so that each row is scored by the model trained without its fold."""
    return rows.withColumn("run", F.col("fold"))


def held_out(rows: DataFrame, is_training: Column | bool = True) -> DataFrame:
    """Assign rows to a single run that trains on those matching ``is_training`` (fold -1) and scores all of them."""
    return rows.withColumns(
        {"fold": F.when(F.lit(is_training), -1).otherwise(0), "run": F.lit(0)}
    )


def model_outputs(
    models: Mapping[int, Sequence[Model]],
    features: Column | str = "features",
    run: Column | str = "run",
) -> Column:
    """Return an array column with the concatenated outputs of the models for each row's run."""

    def apply(feature_arrays: pa.Array, runs: pa.Array) -> pa.Array:
        matrix, runs, outputs = to_matrix(feature_arrays), runs.to_numpy(), None
        for run_id in np.unique(runs):
            run_outputs = np.column_stack(
                [model(matrix[runs == run_id]) for model in models[run_id]]
            )
            outputs = (
                np.empty((len(runs), run_outputs.shape[1]))
                if outputs is None
                else outputs
            )
            outputs[runs == run_id] = run_outputs
        return from_matrix(outputs)

    # Marked non-deterministic only to stop Spark from duplicating the UDF call in a pushed-down filter.
    return F.arrow_udf(apply, "array<double>").asNondeterministic()(features, run)


@contextmanager
def transformed(examples: Examples, models: Sequence[Model]) -> Iterator[Examples]:
    """Replace the features with each model's single output, and cache the result to avoid recomputing it per pass."""
    rows = examples.rows.withColumn(
        "features", model_outputs({0: models}, run=F.lit(0))
    ).persist()
    try:
        yield replace(examples, rows=rows, width=len(models))
    finally:
        rows.unpersist()


def score(examples: Examples, models: Mapping[int, Model]) -> DataFrame:
    """Return each row's ``probability`` of label 1, which is the last output of its run's model."""
    outputs = model_outputs({run: [model] for run, model in models.items()})
    return examples.rows.select(
        "id", "fold", "label", F.element_at(outputs, -1).alias("probability")
    )
