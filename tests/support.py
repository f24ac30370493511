"""Helpers for comparing Spark results with expected rows and writing small input datasets."""

import math
import os
import subprocess
import sys
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.sources.tables import SCHEMAS

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def runs(*jobs):
    """Parametrize a test over the given jobs; the ``result`` fixture holds each job's output."""
    return pytest.mark.parametrize("job", jobs)


def run_in_new_process(job, **options):
    """Run a job through the CLI in a subprocess with its own Spark session."""
    command = [
        sys.executable,
        "-m",
        "tidewell",
        job,
        *(f"--{name}={value}" for name, value in options.items()),
    ]
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": "--conf spark.sql.shuffle.partitions=8 pyspark-shell"
    }
    subprocess.run(
        command, cwd=Path(__file__).parents[1], env=env, check=True, timeout=900
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for every input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path}', can_have_nan = true)"
            )
    return connection


def write_inputs(data_dir, **tables):
    """Write tuples or dicts as Parquet input tables, filling missing columns with nulls, and return the directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(path):
    """Return the rows of a Parquet file or directory as dicts."""
    return pq.read_table(path).to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, round(value, 5)
    return (0, 0) if value is None else (1, value)


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_columns(df, schema):
    """Assert that the column names, order and types match the DDL schema."""
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ], df.dtypes


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows, in any order, and no unscalable operators in its plan."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    plan = get_physical_plan(df)
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan], plan


def _to_spark_type(duckdb_type):
    name = str(duckdb_type)
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else SPARK_TYPES.get(name, name.lower())
    )


def assert_matches_sql(df, connection, sql, tolerance=1e-9):
    """Assert that ``df`` matches the columns, types and rows of a DuckDB query."""
    result = connection.execute(sql)
    expected_dtypes = [
        (name, _to_spark_type(duckdb_type))
        for name, duckdb_type, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows(df, result.fetchall(), tolerance)
