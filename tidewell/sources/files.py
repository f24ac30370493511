"""Parquet and CSV I/O. Tables are always read with an explicit schema, and CSV files have a header."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewell.runtime import map_concurrently, get_file_system

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a nullValue that never occurs in the data, an empty field reads as null if unquoted and as "" if quoted.
CSV_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\u0000"}

# Recovery relies on _SUCCESS markers, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

_stored_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    fmt: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Read a table with ``schema``. ``multiline`` allows quoted line breaks but makes CSV files unsplittable."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS, multiLine=multiline)
    return reader.load(path)


def read_csv_by_header(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read the ``schema`` columns from CSV by name, ignoring header whitespace, column order and extra columns."""
    expected_schema = StructType.fromDDL(schema)
    header = (
        spark.read.options(**CSV_READ_OPTIONS, multiLine=multiline).csv(path).columns
    )
    file_cols = [name.strip() for name in header]
    missing_cols = [name for name in expected_schema.names if name not in file_cols]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {missing_cols}.")
    fields = [
        (
            expected_schema[name]
            if name in expected_schema.names
            else StructField(name, StringType())
        )
        for name in file_cols
    ]
    return read_table(spark, path, StructType(fields), "csv", multiline).select(
        *expected_schema.names
    )


def file_order_key() -> Column:
    """Return a sort key that orders rows by file path, then position in the file. Apply it directly after the read."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a stage output, overwriting any existing data at ``path``."""
    options = {**SUCCESS_MARKER_OPTIONS, **(CSV_DIALECT if fmt == "csv" else {})}
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def store(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a stage output and read it back."""
    write_table(df, path, fmt)
    has_string_cols = any(dtype == "string" for _, dtype in df.dtypes)
    stored_df = read_table(
        df.sparkSession, path, df.schema, fmt, multiline=has_string_cols
    )
    _stored_paths[stored_df] = path
    return stored_df


def get_stored_path(df: DataFrame) -> str | None:
    """Return the path of ``df`` if it was returned directly by ``store`` or ``store_corpus``, otherwise None."""
    return _stored_paths.get(df)


def write_reports(out_dir: str, **reports: DataFrame) -> None:
    """Write independent Parquet tables concurrently, each to ``<out_dir>/<keyword>``."""
    spark = next(iter(reports.values())).sparkSession
    map_concurrently(
        spark, lambda name: write_table(reports[name], f"{out_dir}/{name}"), reports
    )


def store_corpus(df: DataFrame, path: str) -> DataFrame:
    """Write a corpus partitioned by ``split`` and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "split"
    ).parquet(path)
    stored_df = read_table(df.sparkSession, path, df.schema).select(*df.columns)
    _stored_paths[stored_df] = path
    return stored_df


def read_corpus(
    spark: SparkSession, path: str, schema: str | StructType, split: str
) -> DataFrame:
    """Read one split of a stored corpus, using partition pruning to skip the others."""
    return read_table(spark, path, schema).filter(F.col("split") == split)
