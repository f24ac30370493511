"""Word vectors trained on the input corpus.

Skip-gram (Mikolov et al., 2013) implicitly factorises the word-context pointwise mutual information (PMI) matrix
(Levy and Goldberg, 2014). This module counts co-occurrences once and factorises the positive PMI matrix directly by
subspace iteration (Halko et al., 2011), so an epoch reads each distinct pair once, regardless of its frequency.

The vectors being trained are held in memory in every task and on the driver, so words are counted first and only the
most frequent that fit the size limit are trained. Each remaining word gets the mean vector of its context words (after
Khodak et al., 2018), computed by an aggregation that has no size limit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import from_matrix
from tidewell.operators.joins import SaltedTable
from tidewell.operators.text.cooccurrence import PairCounts
from tidewell.operators.text.embeddings import WordVectors, mean_embedding
from tidewell.runtime import (
    drop_materialized,
    create_local_dataframe,
    materialize,
    materialize_with_count,
)

WORD_VECTOR_SCHEMA = (
    "token string, n_occurrences bigint, vector array<float>, is_trained boolean"
)
# Each trained word has an input and an output vector, both float32.
BYTES_PER_DIMENSION = 8
# Components with less than this fraction of the largest variance are lost to float32 rounding error.
MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class SkipGramSettings:
    """Training settings: a word needs ``min_count`` occurrences, and its context is up to ``window`` words per side.

    Each of the ``epochs`` is one pass over the co-occurrence counts.
    """

    width: int = 300
    min_count: int = 5
    window: int = 5
    epochs: int = 5
    max_model_bytes: int = 256 << 20


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest orthonormal matrix, which keeps the dominant components spread across all columns."""
    matrix64 = matrix.astype(float)
    eigvals, eigvecs = np.linalg.eigh(matrix64.T @ matrix64)
    mask = eigvals > MIN_VARIANCE * eigvals[-1]
    return matrix @ (
        eigvecs[:, mask] / np.sqrt(eigvals[mask]) @ eigvecs[:, mask].T
    ).astype(np.float32)


def _factorise(
    pairs: PairCounts, n_words: int, settings: SkipGramSettings
) -> np.ndarray:
    """Factorise the positive PMI matrix into a unit vector per word; all-zero vectors use their random initial value."""
    marginals = pairs.times(np.ones((n_words, 1))).ravel()
    grand_total = marginals.sum()

    def compute_ppmi(
        counts: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return np.log(
            np.maximum(counts * grand_total / (marginals[rows] * marginals[columns]), 1)
        )

    vectors = initial_vectors = np.random.default_rng(0).standard_normal(
        (n_words, settings.width), np.float32
    )
    for _ in range(settings.epochs):
        vectors = pairs.times(_orthonormalize(vectors), compute_ppmi)
    vectors = np.where(vectors.any(axis=1, keepdims=True), vectors, initial_vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _train_vectors(
    texts: DataFrame, vocab_df: DataFrame, settings: SkipGramSettings
) -> DataFrame:
    vocabulary = vocab_df.select("token").toArrow()["token"].combine_chunks()
    pairs = PairCounts.of(texts, vocabulary, settings.window)
    model_bc = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, _factorise(pairs, len(vocabulary), settings))
    )
    drop_materialized(pairs.tiles)

    def lookup_vectors(tokens: pa.Array) -> pa.Array:
        words, matrix = model_bc.value
        return from_matrix(matrix).take(pc.index_in(tokens, words))

    vectors = materialize(
        vocab_df.select(
            "token",
            F.arrow_udf(lookup_vectors, "array<float>")("token").alias("vector"),
        )
    )
    model_bc.unpersist()
    return vectors


def _weighted_mean_vector(vectors: Column | str, weight: Column) -> Column:
    return vector_to_array(
        Summarizer.mean(array_to_vector(vectors), weight.cast("double")), "float32"
    ).alias("vector")


def _infer_vectors_from_context(
    texts: DataFrame, key: str, untrained_df: DataFrame, vectors: DataFrame, window: int
) -> DataFrame:
    """Average each untrained word's context vectors; a context with no trained word uses the global mean vector."""
    context_expr = f"slice(tokens, greatest(place - {window}, 0) + 1, least(place, {window}) + {window + 1}) as around"
    exploded_df = texts.select(
        key, "tokens", F.posexplode("tokens").alias("place", "token")
    )
    contexts = SaltedTable.of(
        exploded_df.selectExpr(key, "place", "token", context_expr)
    ).join(untrained_df.select("token"), ["token"])
    embedded_df = mean_embedding(
        contexts, [key, "place"], F.col("around"), WordVectors(vectors)
    )
    global_mean = F.lit(
        vectors.agg(_weighted_mean_vector(F.col("vector"), F.lit(1))).first().vector
    )
    context_vector = F.when(F.col("n_known") > 0, F.col("embedding")).otherwise(
        global_mean
    )
    return embedded_df.groupBy("token").agg(
        _weighted_mean_vector(context_vector, F.greatest("n_known", F.lit(1)))
    )


def train_word_vectors(
    df: DataFrame,
    key: str,
    tokens: Column,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Return a ``WORD_VECTOR_SCHEMA`` row per word with at least ``min_count`` occurrences; ``key`` must be unique."""
    texts = materialize(df.select(key, tokens.alias("tokens")))
    counts = (
        texts.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n_occurrences"))
    )
    vocab_df, n_words = materialize_with_count(
        counts.filter(F.col("n_occurrences") >= settings.min_count)
    )
    if not n_words:
        return create_local_dataframe(df.sparkSession, [], WORD_VECTOR_SCHEMA)

    max_trained_words = max(
        settings.max_model_bytes // (BYTES_PER_DIMENSION * settings.width), 1
    )
    top_words = vocab_df.orderBy(F.desc("n_occurrences"), "token").limit(
        min(max_trained_words, n_words)
    )
    vectors = _train_vectors(texts, top_words, settings)
    all_vectors = vectors.withColumn("is_trained", F.lit(True))
    if n_words > max_trained_words:
        inferred_df = _infer_vectors_from_context(
            texts,
            key,
            vocab_df.join(vectors, "token", "left_anti"),
            vectors,
            settings.window,
        )
        all_vectors = all_vectors.unionByName(
            inferred_df.withColumn("is_trained", F.lit(False))
        )
    return vocab_df.join(all_vectors, "token")
