"""Runtime utilities for multi-step jobs: shared scratch storage, lineage truncation and bounded collects."""

import math
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8
ROWS_PER_TASK = 1_000_000
# Delete a query's shuffle files when it completes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_lock = threading.Lock()
_scratch_roots: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_scratch_tables: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewell-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the application's shared scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            root = f"{get_checkpoint_dir(spark)}/tidewell-{uuid.uuid4().hex}"
            fs, hadoop_path = get_file_system(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[app_id] = root
    return f"{_scope_folder.get() or _scratch_roots[app_id]}/{uuid.uuid4().hex}"


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that inherits the parent's SQL config and applies ``settings`` without affecting other jobs."""
    child_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - child_session.conf.getAll.items():
        child_session.conf.set(name, value)
    return child_session


def get_session_for_row_count(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session that scans and shuffles ``n_rows`` narrow rows in partitions of about ``ROWS_PER_TASK``.

    Spark sizes scan partitions by compressed bytes and fixes the shuffle partition count; neither bounds keys per task.
    """
    n_partitions = str(max(parallelism(spark), math.ceil(n_rows / ROWS_PER_TASK)))
    return create_child_session(
        spark,
        {
            "spark.sql.files.minPartitionNum": n_partitions,
            "spark.sql.shuffle.partitions": n_partitions,
        },
    )


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` to shared scratch storage and reading it back, using ``session`` if given.

    The result survives executor loss. Unlike a checkpoint, it also has accurate size statistics and
    supports column pruning, which helps the optimizer plan joins in iterative jobs.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    materialized_df = (session or df.sparkSession).read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def choose_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count based on current parallelism, which can change as executors are added or removed."""
    return min(
        parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def materialize_bucketed(
    df: DataFrame,
    key: str,
    session: SparkSession | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key`` to avoid shuffling it in joins and aggregations on that key."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    table_name = f"tidewell_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets or choose_bucket_count(spark), key).saveAsTable(
        table_name, "parquet", path=path
    )
    materialized_df = (session or spark).table(table_name)
    # Safe to drop: the DataFrame has already resolved the bucket spec, and an external table's files are kept.
    spark.sql(f"DROP TABLE {table_name}")
    _scratch_tables[materialized_df] = path
    return materialized_df


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and return it with the aggregates in ``metrics``."""
    # An Observation would avoid this scan, but in Spark 4.1 using one breaks MLlib's transform for the whole session.
    materialized_df = materialize(df)
    return (
        materialized_df,
        materialized_df.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        ).collect()[0],
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the scratch files backing the given materialized DataFrames; other DataFrames are ignored."""
    for table in tables:
        path = _scratch_tables.pop(table, None)
        if path:
            fs, hadoop_path = get_file_system(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so that they do not accumulate in a long-running session.

    Results may be backed by these files, so write or collect them inside the block.
    """
    scope_dir = new_scratch_path(spark)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = get_file_system(spark, scope_dir)
        fs.delete(hadoop_path, True)


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Return all rows of ``df`` if there are at most ``limit``, else None."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for a step that is compute-intensive relative to its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Return ``action(item)`` for each item, submitting the Spark jobs concurrently from a thread pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
