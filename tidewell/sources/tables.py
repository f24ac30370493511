"""Input table schemas and loaders."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.runtime import get_size_in_bytes
from tidewell.sources.files import glob_paths, read_csv_by_header, read_table

ELECTRICITY_SOURCES = [
    "biofuel",
    "coal",
    "gas",
    "hydro",
    "nuclear",
    "oil",
    "solar",
    "wind",
]
RENEWABLE_SOURCES = ["solar", "wind", "hydro"]
CONSUMED_SOURCES = ["coal", "gas", "hydro", "nuclear", "oil"]
MIX_SHARES = sorted([*ELECTRICITY_SOURCES, "fossil", "low_carbon"])
ENERGY_MEASURES = [
    "electricity_generation",
    "electricity_demand",
    *(f"{source}_share_energy" for source in RENEWABLE_SOURCES),
    *(f"{source}_consumption" for source in CONSUMED_SOURCES),
    *(f"{source}_elec_per_capita" for source in ELECTRICITY_SOURCES),
    *(
        f"{source}_share_elec"
        for source in [*ELECTRICITY_SOURCES, "fossil", "low_carbon", "renewables"]
    ),
]

# The emission factors spreadsheet has one column per year from 1990 to 2022, named by position.
SHEET_FIRST_YEAR = 1990
SHEET_COLUMNS = [f"v{position:02d}" for position in range(33)]


def double_columns_ddl(columns: list[str]) -> str:
    """Return a DDL string that declares ``columns`` as doubles."""
    return ", ".join(f"{name} double" for name in columns)


SCHEMAS = {
    "load_readings": "zone_id bigint, read_at string, load_mw double, delivered_on date",
    "energy_panel": f"row_id bigint, country string, year int, iso_code string, gdp double, {double_columns_ddl(ENERGY_MEASURES)}",
    "emission_factors": f"sheet_row bigint, country string, {double_columns_ddl(SHEET_COLUMNS)}",
    "film_cast": "actor_id bigint, actor string, film_id bigint, film string, year int",
    "social_posts": "post_id bigint, text string, sentiment string",
    "product_texts": "product_id bigint, label string, text string",
    "abstracts": (
        "paper_id bigint, split string, title string, abstract string, keyphrases array<string>, "
        "prmu array<string>, suggested string"
    ),
    "word_vectors": "token string, kind string, vector array<float>",
    "lookups": "list_name string, term string, lemma string, score double, code int",
    "sentiment_model": "model_id bigint, onnx binary",
    "bot_training": "kind string, title string, step int, event_type string, name string, text string",
    "dialogue_events": (
        "event_id bigint, conversation_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
        "event_type string, name string, text string"
    ),
    "api_responses": (
        "request_id bigint, conversation_id bigint, event_id bigint, kind string, asked string, "
        "fetched_at timestamp_ntz, body string"
    ),
}


class Stage(NamedTuple):
    """An intermediate table that downstream jobs can read instead of its ``source`` input table."""

    source: str
    schema: str
    fmt: str = "parquet"


STAGES = {
    "panel": Stage(
        "energy_panel",
        f"row_id bigint, country string, year int, {double_columns_ddl(['gdp', 'emission_factor', *ENERGY_MEASURES])}",
    ),
    "class_features": Stage(
        "energy_panel",
        f"row_id bigint, label int, {double_columns_ddl(ELECTRICITY_SOURCES)}",
    ),
    "mix_features": Stage(
        "energy_panel",
        f"row_id bigint, {double_columns_ddl(['emission_factor', *MIX_SHARES])}",
    ),
    "weekly": Stage(
        "load_readings",
        "zone_id bigint, week_end date, n_days int, mean_mw double",
        "csv",
    ),
    "cohort_edges": Stage(
        "film_cast",
        "src bigint, dst bigint, src_name string, dst_name string, shared_films bigint, weight bigint",
        "csv",
    ),
}

# Tables without free text: their CSV files contain no quoted line breaks, so they are splittable.
SINGLE_LINE_TABLES = {"load_readings", "energy_panel"}

# Spark's minimum input split size is 4 MiB, so less data per core than that leaves cores idle.
MIN_SPLIT_BYTES = 4 << 20
SPREAD_BYTES_PER_TASK = 128 << 10


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table stored at ``path`` across cores if it has too few splits. Large tables are unchanged."""
    spark = df.sparkSession
    size_bytes = get_size_in_bytes(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * SPREAD_BYTES_PER_TASK <= size_bytes < n_cores * MIN_SPLIT_BYTES:
        return df.repartition(min(n_cores, size_bytes // SPREAD_BYTES_PER_TASK))
    return df


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to ``<name>.csv`` if only the CSV exists.

    ``spread`` repartitions a small Parquet table to parallelize expensive per-row work.
    """
    path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if glob_paths(spark, csv_path) and not glob_paths(spark, path):
        return read_csv_by_header(
            spark, csv_path, SCHEMAS[name], multiline=name not in SINGLE_LINE_TABLES
        )
    df = read_table(spark, path, SCHEMAS[name])
    return repartition_if_small(df, path) if spread else df


def read_stored_stage(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read ``<data_dir>/<name>`` if ``data_dir`` is a job's output, i.e. it has this stage but not its source table."""
    (source, schema, fmt), path = STAGES[name], f"{data_dir}/{name}"
    if glob_paths(spark, path) and not glob_paths(
        spark, f"{data_dir}/{source}.{{parquet,csv}}"
    ):
        return read_table(spark, path, schema, fmt, multiline=" string" in schema)
    return None


def load_word_list(
    spark: SparkSession, data_dir: str, name: str, *attributes: str
) -> DataFrame:
    """Load the terms of one list from the lookups table, dropping rows with a null term or null ``attributes``."""
    return (
        load(spark, data_dir, "lookups")
        .filter(F.col("list_name") == name)
        .select("term", *attributes)
        .dropna()
    )
