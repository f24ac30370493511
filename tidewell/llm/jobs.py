"""Jobs that run each operator with production settings on the full tables in a data directory."""

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.strings import find_all
from tidewell.llm.boilerplate import remove_boilerplate
from tidewell.llm.chats import format_chats
from tidewell.llm.corpus import load
from tidewell.llm.decontamination import flag_contamination
from tidewell.llm.language_id import LanguageIdentifier
from tidewell.llm.language_model import fit_and_score
from tidewell.llm.lexical_index import LexicalIndex
from tidewell.llm.lexical_search import search
from tidewell.llm.mixing import mix_sources, compute_tempered_weights
from tidewell.llm.near_duplicates import find_near_duplicate_groups
from tidewell.llm.quality_classifier import (
    TextEvidence,
    classify_quality,
    parse_url_site,
)
from tidewell.llm.quality_rules import apply_quality_rules
from tidewell.llm.repeat_groups import maximal_repeats
from tidewell.llm.repeats import remove_repeats
from tidewell.llm.token_counts import (
    longest_prefix_within,
    tokens_in_prefix,
    with_prefix_counts,
)
from tidewell.llm.whitening import Whitening
from tidewell.runtime import materialize

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Embeddings are quantised to steps of 1/64 around this zero point, so that their sums are exact.
STEPS_PER_UNIT, ZERO_POINT = 64, 1_000_000
WHITENED_COMPONENTS = 32
HITS_PER_ITEM = 50
PARAGRAPH_PATTERN = r"(?i)<p(?:\s[^<>]*+)?>((?:[^<]++|<(?!/?p[\s>]))*+)"


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training stream that mixes sources by temperature-scaled weights."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_tempered_weights(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.75 on five-word shingles, keeping the first per group."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents", spread=True))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from all documents."""
    return remove_boilerplate(
        load(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def chat_records(
    spark: SparkSession, data_dir: str, tools_path: str | None = None
) -> DataFrame:
    """Format conversations as canonical JSON, validating tool calls against a JSON file of schemas by tool name."""
    tools = (
        json.loads(spark.read.text(tools_path, wholetext=True).first().value)
        if tools_path
        else {}
    )
    return format_chats(load(spark, data_dir, "conversations"), tools)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree model trained on a 90% split plus all documents with a null id."""
    docs = load(spark, data_dir, "documents", spread=True)
    is_held_out = F.expr("crc32(string(doc_id)) % 10 <=> 0")
    return fit_and_score(docs, ~is_held_out).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        "mean_context",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing some word substitutions."""
    return flag_contamination(
        load(spark, data_dir, "documents", spread=True),
        load(spark, data_dir, "benchmark"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count each document's tokens and report how many characters fit in a 4,096-token context window."""
    tokenizer_path = (
        tokenizer_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
    )
    return with_prefix_counts(
        load(spark, data_dir, "documents", spread=True), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        tokens_in_prefix().alias("n_tokens"),
        (tokens_in_prefix() > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(CONTEXT_TOKENS).alias("fitting_chars"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and divergence from typical text in its language."""
    return apply_quality_rules(load(spark, data_dir, "documents", spread=True))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is neither low-quality nor toxic, given its text and site."""
    docs = load(spark, data_dir, "documents", spread=True)
    return classify_quality(
        docs, TextEvidence.fit(docs, load(spark, data_dir, "labels"))
    )


def page_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's paragraphs using the document classifier and the reputation of its host and directory."""
    evidence = TextEvidence.fit(
        load(spark, data_dir, "documents", spread=True), load(spark, data_dir, "labels")
    )
    paragraphs = F.regexp_replace(
        F.array_join(find_all("html", PARAGRAPH_PATTERN, 1), "\n"), "<[^<>]*+>", ""
    ).alias("text")
    pages = load(spark, data_dir, "pages", spread=True).select(
        F.col("page_id").alias("doc_id"), "url", paragraphs
    )
    return classify_quality(pages, evidence, *parse_url_site("url")).withColumnRenamed(
        "doc_id", "page_id"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return removal statistics per document."""
    return remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every maximal repeat of at least 100 bytes, with its occurrence counts and first location."""
    occurrences_by_doc = maximal_repeats(load(spark, data_dir, "documents")).groupBy(
        "repeat_id", "length", "doc_id"
    )
    groups = occurrences_by_doc.agg(
        F.count("*").alias("n"), F.min("start").alias("start")
    ).groupBy("repeat_id", "length")
    totals = F.sum("n").alias("n_occurrences"), F.count("*").alias("n_documents")
    repeat_stats = groups.agg(
        *totals, F.min(F.struct("doc_id", "start")).alias("first")
    )
    return repeat_stats.selectExpr("* except (first)", "first.*")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using references built from the labelled texts in a 75% training split."""
    docs = load(spark, data_dir, "documents", spread=True)
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def _quantise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Quantise embeddings into ``x``, dropping vectors with entries that are non-finite or would overflow 64 bits."""
    finite = embeddings.filter(
        F.forall("embedding", lambda entry: F.abs(entry) < 2.0**62 / STEPS_PER_UNIT)
    )
    quantised = f"transform(embedding, entry -> try_add(floor({STEPS_PER_UNIT} * double(entry)), {ZERO_POINT})) as x"
    return materialize(finite.selectExpr("vec_id", quantised))


def _with_deviation(vectors: DataFrame, n: Column) -> DataFrame:
    by_dimension = (
        vectors.select(F.posexplode("x")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = F.from_json(
        F.lit(json.dumps([total for _, total in sorted(by_dimension.collect())])),
        "array<bigint>",
    )
    diffs = F.zip_with(
        "x", sums, lambda entry, total: F.try_subtract(F.try_multiply(n, entry), total)
    )
    sum_of_squares = F.aggregate(
        diffs,
        F.expr("0L"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    return vectors.withColumn("deviation", sum_of_squares)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the quantised embeddings to 32 components, and report how far their covariance is from the identity.

    Returns one row per finite vector and component. ``deviation`` is exactly n squared times the vector's squared
    distance from the mean, or null on 64-bit overflow.
    """
    vectors = _quantise_embeddings(load(spark, data_dir, "embeddings", spread=True))
    model = Whitening.fit(vectors, "x", WHITENED_COMPONENTS)
    n = F.lit(model.n).cast("bigint")
    whitened = model.transform(
        _with_deviation(vectors.filter(F.size("x") == len(model.mean)), n), "x"
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained).cast("array<double>"), "place").alias("explained"),
        F.lit(model.identity_error(vectors, "x")).alias("identity_error"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = LexicalIndex.build(load(spark, data_dir, "documents", spread=True))
    return search(index, load(spark, data_dir, "benchmark"), HITS_PER_ITEM)


JOBS = [
    source_mixture,
    near_duplicates,
    boilerplate_removal,
    chat_records,
    language_model_scores,
    benchmark_leaks,
    token_counts,
    quality_rules,
    quality_scores,
    page_quality_scores,
    repeat_removal,
    maximal_repeat_groups,
    languages,
    whitened_embeddings,
    benchmark_search,
]
