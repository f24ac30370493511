"""Corpus table schemas and DataFrame helpers shared by several operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.sieves import anti_join
from tidewell.runtime import materialize_with_count
from tidewell.sources.files import read_table
from tidewell.sources.tables import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; ``spread`` repartitions a small table across all cores."""
    path = f"{data_dir}/{name}.parquet"
    table = read_table(spark, path, SCHEMAS[name])
    return repartition_if_small(table, path) if spread else table


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded_docs`` (null-safe); ``anti_join`` avoids shuffling the text."""
    ids, n_ids = materialize_with_count(excluded_docs.select("doc_id"))
    return anti_join(docs, "doc_id", ids, n_ids, match_nulls=True)
