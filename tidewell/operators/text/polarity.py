"""A binary sentiment classifier trained in epochs, with per-batch metrics.

The model is a logistic regression on hashed words, so its size is independent of the corpus. In each epoch
every task runs mini-batch AdaGrad on its own partition and the weights are averaged (Zinkevich et al., 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.functions.arrow import list_lengths
from tidewell.functions.strings import words
from tidewell.operators.joins import union_with_source
from tidewell.operators.learning.examples import sum_partials, shuffled, task_count
from tidewell.operators.learning.linear import sigmoid
from tidewell.runtime import collect_bounded, create_local_dataframe, materialize
from tidewell.sources.files import read_table, write_table

N_BUCKETS = 1 << 18
BATCH_SIZE = 16
LEARNING_RATE = 0.5
TYPICAL_WORDS_PER_TEXT = 30
WEIGHT_SCHEMA = "bucket int, weight double"
EPOCH_SCHEMA = "task int, batch int, loss double, accuracy double, partial binary"


def hash_words(text: Column | str) -> Column:
    """Return the distinct hash buckets of a text's lower-cased words, plus bucket 0 for the intercept."""
    buckets = F.transform(
        words(F.lower(text)), lambda word: F.pmod(F.hash(word), N_BUCKETS - 1) + 1
    )
    return F.array_distinct(F.array_prepend(buckets, 0))


class _SparseTextBatch:
    """A batch of hashed texts as a sparse matrix with L2-normalised rows."""

    def __init__(self, bucket_lists: pa.Array):
        lengths = list_lengths(bucket_lists)
        self.rows = np.repeat(np.arange(len(bucket_lists)), lengths)
        self.buckets = pc.list_flatten(bucket_lists).to_numpy()
        self.values = (1 / np.sqrt(lengths))[self.rows]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.buckets])

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's distinct buckets and the gradient of the mean loss for each."""
        buckets, inverse = np.unique(self.buckets, return_inverse=True)
        return buckets, np.bincount(inverse, errors[self.rows] * self.values) / len(
            errors
        )


def _run_epoch(
    blocks: Iterator[pa.RecordBatch], start: np.ndarray, rate: float, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad on a partition; yield batch metrics and, if training, the row count and count-scaled weights."""
    weights = start.copy()
    squared_grad_sums = np.full(len(start), 1e-4)
    partition_id = TaskContext.get().partitionId()
    n_rows = 0
    n_batches = 0
    for block in blocks:
        metrics = []
        for offset in range(0, len(block), BATCH_SIZE):
            batch = block.slice(offset, BATCH_SIZE)
            features = _SparseTextBatch(batch["features"])
            labels = batch["label"].to_numpy()
            margins = features.margins(weights)
            loss = np.logaddexp(0, margins * (1 - 2 * labels)).mean()
            accuracy = np.mean((margins > 0) == labels)
            metrics.append(
                {
                    "task": partition_id,
                    "batch": n_batches + len(metrics),
                    "loss": loss,
                    "accuracy": accuracy,
                }
            )
            buckets, grads = features.gradient(sigmoid(margins) - labels)
            squared_grad_sums[buckets] += grads**2
            weights[buckets] -= rate * grads / np.sqrt(squared_grad_sums[buckets])
        n_rows = n_rows + len(block)
        n_batches = n_batches + len(metrics)
        yield pa.RecordBatch.from_pylist(metrics, schema)
    if rate:
        yield pa.RecordBatch.from_pylist(
            [{"task": partition_id, "partial": (n_rows * np.r_[1, weights]).tobytes()}],
            schema,
        )


@dataclass(frozen=True)
class PolarityModel:
    """A logistic regression model with one weight per ``hash_words`` bucket."""

    weights: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is positive."""

        def predict(bucket_lists: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(_SparseTextBatch(bucket_lists).margins(self.weights))
            )

        return F.arrow_udf(predict, "double")(hash_words(text))

    def run_epoch(self, df: DataFrame, rate: float) -> DataFrame:
        """Run one epoch over ``df`` in mini-batches; a learning ``rate`` of 0 evaluates without training."""
        schema = StructType.fromDDL(EPOCH_SCHEMA)
        process_partition = partial(
            _run_epoch, start=self.weights, rate=rate, schema=to_arrow_schema(schema)
        )
        return df.mapInArrow(process_partition, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights as a table."""
        (buckets,) = np.nonzero(self.weights)
        write_table(
            create_local_dataframe(
                spark, zip(buckets, self.weights[buckets]), WEIGHT_SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PolarityModel":
        """Read a saved model."""
        weights = np.zeros(N_BUCKETS)
        for bucket, weight in collect_bounded(
            read_table(spark, path, WEIGHT_SCHEMA), N_BUCKETS, "weights"
        ):
            weights[bucket] = weight
        return cls(weights)


def train_by_epochs(
    train_df: DataFrame,
    validation_df: DataFrame,
    key: str,
    n_epochs: int,
    n_tasks: int | None = None,
) -> tuple[dict[int, PolarityModel], DataFrame]:
    """Train a model to predict ``label`` from ``clean_text``; return each epoch's model and the per-batch metrics."""
    train_df, validation_df = (
        df.select(
            F.col(key).alias("id"), "label", hash_words("clean_text").alias("features")
        )
        for df in (train_df, validation_df)
    )
    n_tasks = n_tasks or task_count(train_df.count(), TYPICAL_WORDS_PER_TEXT)
    model = PolarityModel(np.zeros(N_BUCKETS))
    models = {}
    metrics = {}
    with shuffled(train_df, n_tasks) as cached_train, shuffled(
        validation_df, n_tasks
    ) as cached_validation:
        for epoch in range(1, n_epochs + 1):
            epoch_df = materialize(
                model.run_epoch(
                    cached_train, LEARNING_RATE * (1 - (epoch - 1) / n_epochs)
                )
            )
            totals = sum_partials(
                epoch_df.select("task", "partial").dropna(), n_tasks, (1 + N_BUCKETS,)
            )
            models[epoch] = model = PolarityModel(totals[1:] / max(totals[0], 1))
            metrics[epoch] = union_with_source(
                {
                    "train": epoch_df,
                    "validation": model.run_epoch(cached_validation, 0.0),
                },
                "phase",
            )
        return models, materialize(
            union_with_source(metrics, "epoch").drop("partial").dropna()
        )
