"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

The covariance is computed in one pass. Each batch is centred on its own mean before multiplication, and the results
are merged pairwise (Chan, Golub and LeVeque, 1979), so a large common offset causes no loss of precision. Only
width-by-width matrices are exchanged and the projection is broadcast, so the input rows are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.arrow import from_matrix, to_matrix
from tidewell.llm.batches import broadcast_lazy
from tidewell.llm.eigen import leading_eigenpairs
from tidewell.runtime import (
    drop_materialized,
    create_local_dataframe,
    materialize_with_metrics,
)
from tidewell.sources.files import read_table, write_table

# A covariance matrix of this width takes 128 MiB, which also bounds the broadcast size.
MAX_WIDTH = 4_096
MERGE_BYTES = 64 << 20
MAX_FAN_IN = 256
# Components below this fraction of the total variance are rounding noise that whitening would amplify.
MIN_VARIANCE_RATIO = 1e-12

PARTIAL_SCHEMA = "task long, n long, mean binary, scatter binary"
MODEL_SCHEMA = "component int, n long, vector array<double>, variance double"


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (sum of centred outer products) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of a matrix's rows."""
        if not len(matrix):
            return cls(0, np.zeros(matrix.shape[1]), matrix.T @ matrix)
        # Shift by the first row so that the mean of identical values is exact.
        mean = matrix[0] + (matrix - matrix[0]).mean(axis=0)
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred)

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets."""
        n = self.n + other.n
        delta = other.mean - self.mean
        shift = delta * (other.n / max(n, 1))
        return Moments(
            n,
            self.mean + shift,
            self.scatter + other.scatter + np.outer(self.n * shift, delta),
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (divisor ``n``)."""
        return self.scatter / max(self.n, 1)


def _moments_to_row(task: int, moments: Moments) -> dict:
    return {
        "task": [task],
        "n": [moments.n],
        "mean": [moments.mean.tobytes()],
        "scatter": [moments.scatter.tobytes()],
    }


def _merge_moments(partials: Iterable[Moments], width: int) -> Moments:
    return reduce(Moments.merge, partials, Moments.of(np.empty((0, width))))


def _merge_partial_rows(partials: pa.Table, width: int) -> Moments:
    rows = zip(
        *partials.sort_by("task").select(["n", "mean", "scatter"]).to_pydict().values()
    )
    moments = (
        Moments(n, np.frombuffer(mean), np.frombuffer(scatter).reshape(width, width))
        for n, mean, scatter in rows
    )
    return _merge_moments(moments, width)


def _filter_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the finite vectors of length ``width``, and those vectors as a matrix."""
    indices = np.flatnonzero(
        pc.list_value_length(vectors).fill_null(-1).to_numpy() == width
    )
    matrix = to_matrix(vectors.take(indices)).reshape(len(indices), width)
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def compute_moments(df: DataFrame, column: str, width: int) -> Moments:
    """Compute moments of the finite vectors of length ``width`` in one pass, using an ordered tree aggregation."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = _merge_moments(
            (
                Moments.of(_filter_valid_vectors(batch.column(0), width)[1])
                for batch in batches
            ),
            width,
        )
        yield pa.record_batch(_moments_to_row(TaskContext.get().partitionId(), moments))

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _moments_to_row(
                group["task"][0].as_py() // fan_in, _merge_partial_rows(group, width)
            )
        )

    fan_in = int(np.clip(MERGE_BYTES // (8 * width**2 + 1), 2, MAX_FAN_IN))
    task_moments = df.select(F.col(column).cast("array<double>")).mapInArrow(
        aggregate_partition, PARTIAL_SCHEMA
    )
    materialized, (max_task_id,) = materialize_with_metrics(
        task_moments, last_task=F.coalesce(F.max("task"), F.lit(0))
    )
    partials = materialized
    while max_task_id >= fan_in:
        partials = partials.groupBy(F.expr(f"task div {fan_in}")).applyInArrow(
            merge_group, PARTIAL_SCHEMA
        )
        max_task_id //= fan_in
    total = _merge_partial_rows(partials.toArrow(), width)
    drop_materialized(materialized)
    return total


def _most_common_width(df: DataFrame, column: str) -> int:
    is_finite = F.forall(column, lambda x: F.abs(x.cast("double")) < math.inf)
    widths = (
        df.filter(is_finite).select(F.size(column).alias("width")).filter("width > 0")
    )
    return widths.agg(F.mode("width", deterministic=True)).first()[0] or 0


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``n`` vectors. ``components`` are unit-norm rows in descending variance order."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, n_components: int, width: int | None = None
    ) -> "Whitening":
        """Fit the model on all valid vectors in ``column``, including duplicates.

        A vector is invalid if it is null, contains a null or non-finite element, or its length differs from ``width``
        (by default the most common length). Zero-variance directions are dropped, so the model may have fewer than
        ``n_components`` components, and has none if the input is empty or all vectors are equal. Components with equal
        variance form an arbitrary orthonormal basis of their subspace. Widths above ``MAX_WIDTH`` raise ValueError.
        """
        width = _most_common_width(df, column) if width is None else width
        if width > MAX_WIDTH:
            raise ValueError(
                f"Expected vectors of at most {MAX_WIDTH} entries, but they have {width}."
            )
        moments = compute_moments(df, column, width)
        total_var = float(np.trace(moments.covariance))
        variances, components = leading_eigenpairs(
            moments.covariance, n_components, MIN_VARIANCE_RATIO * total_var
        )
        return cls(moments.n, moments.mean, components, variances, total_var)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single Parquet table. Component 0 holds the mean and the total variance."""
        rows = zip(
            [self.mean, *self.components], [self.total_variance, *self.variances]
        )
        write_table(
            create_local_dataframe(
                spark, [(i, self.n, *row) for i, row in enumerate(rows)], MODEL_SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model to project new vectors, such as queries, into the same space with the same signs."""
        table = read_table(spark, path, MODEL_SCHEMA).toArrow().sort_by("component")
        vectors = to_matrix(table["vector"])
        variances = table["variance"].to_numpy()
        return cls(
            table["n"][0].as_py(),
            vectors[0],
            vectors[1:],
            variances[1:],
            float(variances[0]),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def transform(
        self, df: DataFrame, column: str, output: str = "whitened"
    ) -> DataFrame:
        """Add or replace the array column ``output`` with one value per component, or null for invalid vectors."""
        affine_map = self.mean, self.components.T / np.sqrt(self.variances)
        get_affine_map = broadcast_lazy(df.sparkSession, lambda: affine_map)

        def project(vectors: pa.Array) -> pa.Array:
            mean, projection = get_affine_map()
            valid_indices, matrix = _filter_valid_vectors(vectors, len(mean))
            take_indices = np.full(len(vectors), -1)
            take_indices[valid_indices] = np.arange(len(valid_indices))
            return from_matrix((matrix - mean) @ projection).take(
                pa.array(take_indices, mask=take_indices < 0)
            )

        # Marked non-deterministic only to stop Spark from duplicating the UDF call in a pushed-down filter.
        project_udf = F.arrow_udf(project, "array<double>").asNondeterministic()
        return df.withColumn(output, project_udf(F.col(column).cast("array<double>")))

    def identity_error(self, df: DataFrame, column: str) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        k = len(self.variances)
        covariance = compute_moments(
            self.transform(df.select(column), column), "whitened", k
        ).covariance
        return float(np.abs(covariance - np.eye(k)).max(initial=0))
