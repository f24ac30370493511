"""Build a training stream from raw documents: filter, strip boilerplate, deduplicate, decontaminate, mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the ``documents`` columns and pass any extra columns through unchanged.

All stages treat null text as empty, process long text without truncation, treat a null source or language as a separate
group, and return empty output for empty input. Stages that filter by id keep or drop all rows with the same id (null
included) together; rows with a null id are never near-duplicates. Duplicate rows each get their own stream position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.boilerplate import remove_boilerplate
from tidewell.llm.corpus import load
from tidewell.llm.decontamination import drop_contaminated
from tidewell.llm.mixing import mix_sources, compute_tempered_weights
from tidewell.llm.near_duplicates import drop_near_duplicates
from tidewell.llm.quality_classifier import TextEvidence, drop_rejected
from tidewell.runtime import drop_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as low-quality or toxic by a classifier trained on ``labels``."""
    return drop_rejected(docs, TextEvidence.fit(docs, load(spark, sf_dir, "labels")))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, except from their first document, and drop documents that become blank."""
    other_columns = F.struct("*").dropFields("text").alias("rest")
    stripped_df = remove_boilerplate(
        docs.select("doc_id", "source", "text", other_columns), keep_first=True
    )
    is_unchanged = F.col("n_removed_lines") == 0
    text = F.col("text")
    n_chars = F.when(is_unchanged, F.col("rest.n_chars")).otherwise(F.length(text))
    row = F.col("rest").withField("text", text).withField("n_chars", n_chars)
    return stripped_df.filter(is_unchanged | text.rlike(r"\S")).select(
        *(row[name].alias(name) for name in docs.columns)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the longest stream that satisfies the temperature-scaled source weights; ``position`` gives its order.

    Schedule columns overwrite input columns with the same names, and any ``selected`` column is dropped.
    """
    return (
        mix_sources(docs, compute_tempered_weights(docs))
        .filter("selected")
        .drop("selected")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, storing each one's result for the next to read."""
    docs = load(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        drop_materialized(previous_docs)
    return docs
