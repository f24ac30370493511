"""TF-IDF weights over a size-limited vocabulary, and a multinomial naive Bayes classifier that uses them.

Only fitting requires a shuffle. Weighting and scoring are computed per row.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.functions.arrays import argmax, let, evaluate_once, term_counts, total
from tidewell.functions.strings import find_all
from tidewell.operators.tables import MAX_LABELS, decode_labels
from tidewell.operators.text.lexicon import Lexicon
from tidewell.runtime import collect_bounded, create_local_dataframe, materialize
from tidewell.sources.files import read_table, write_reports

TERM_PATTERN = r"(?U)\w\w+"
VOCABULARY_SCHEMA = "term string, index int, idf double"
PRIOR_SCHEMA = "label string, log_prior double"
LIKELIHOOD_SCHEMA = "term string, log_likelihoods array<double>"


def with_term_counts(texts: DataFrame) -> DataFrame:
    """Replace ``clean_text`` with ``terms``, the sorted term counts used for both fitting and weighting."""
    return texts.withColumn(
        "terms", evaluate_once(term_counts(find_all("clean_text", TERM_PATTERN)))
    ).drop("clean_text")


def fit_vocabulary(texts: DataFrame, vocab_size: int = 5000) -> DataFrame:
    """Return the ``vocab_size`` most frequent ``terms``, indexed in sorted order, with a smoothed ``idf``."""
    by_term = texts.select(F.inline("terms")).groupBy("term")
    ranked_df = by_term.agg(
        F.sum("term_count").alias("n"), F.count("*").alias("n_texts")
    ).orderBy(F.desc("n"), "term")
    index = F.row_number().over(Window.orderBy("term")) - 1
    idf = F.log((1 + texts.count()) / (1 + F.col("n_texts"))) + 1
    return ranked_df.limit(vocab_size).select(
        "term", index.alias("index"), idf.alias("idf")
    )


def build_term_index(vocabulary: DataFrame) -> Lexicon:
    """Build the term lookup for ``compute_tfidf_weights`` from a fitted vocabulary."""
    return Lexicon(vocabulary.select("term", F.struct("index", "idf").alias("value")))


def compute_tfidf_weights(texts: DataFrame, key: str, lexicon: Lexicon) -> DataFrame:
    """Replace ``terms`` with ``weights``: each in-vocabulary term with its count, index and L2-normalised weight."""
    enriched_df = lexicon.lookup(texts, key, "terms.term", "_entries")
    raw_weights = F.expr(
        "filter(zip_with(terms, _entries, (c, e) -> struct(c.term as term, c.term_count as term_count, "
        "e.index as index, c.term_count * e.idf as weight)), t -> t.weight is not null)"
    )

    def l2_normalize(terms: Column) -> Column:
        l2_norm = F.sqrt(
            total(F.transform(terms, lambda term: term.weight * term.weight))
        )
        return let(
            l2_norm,
            lambda norm: F.transform(
                terms, lambda term: term.withField("weight", term.weight / norm)
            ),
        )

    return enriched_df.select(
        *texts.drop("terms").columns,
        evaluate_once(let(raw_weights, l2_normalize)).alias("weights"),
    )


def to_sparse_vector(size: int) -> Column:
    """Convert ``weights`` to an MLlib sparse vector; a JSON round trip is the only way to do this within the JVM."""
    fields = f"named_struct('type', 0, 'size', {size}, 'indices', weights.index, 'values', weights.weight)"
    return F.from_json(
        F.expr(f"to_json(named_struct('v', {fields}))"),
        StructType().add("v", VectorUDT()),
    )["v"]


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model stored as prior and likelihood tables; each term's likelihoods are in sorted label order."""

    priors: DataFrame
    likelihoods: DataFrame

    @classmethod
    def fit(cls, tfidf_df: DataFrame, vocabulary: DataFrame) -> "NaiveBayes":
        """Fit with add-one smoothing on rows of ``label`` and ``weights``."""
        exploded_df = tfidf_df.select(
            "label", F.posexplode_outer("weights").alias("place", "cell")
        )
        agg_exprs = F.sum("cell.weight").alias("mass"), F.expr(
            "count_if(coalesce(place, 0) = 0) as n"
        )
        sums = materialize(exploded_df.groupBy("cell.term", "label").agg(*agg_exprs))
        totals = sums.groupBy("label").agg(
            F.sum("n").alias("n"), F.coalesce(F.sum("mass"), F.lit(0.0)).alias("mass")
        )
        label_stats = sorted(collect_bounded(totals, MAX_LABELS, "labels"))
        n_texts = sum(row.n for row in label_stats)
        n_terms = vocabulary.count()
        by_term = sums.groupBy("term").agg(
            F.expr("map_from_entries(collect_list((label, mass))) as masses")
        )
        likelihoods = F.zip_with(
            F.lit([row.label for row in label_stats]).cast("array<string>"),
            F.lit([n_terms + row.mass for row in label_stats]).cast("array<double>"),
            lambda label, denom: F.log(
                (1 + F.coalesce(F.try_element_at("masses", label), F.lit(0.0))) / denom
            ),
        )
        priors = [(row.label, math.log(row.n / n_texts)) for row in label_stats]
        return cls(
            create_local_dataframe(tfidf_df.sparkSession, priors, PRIOR_SCHEMA),
            vocabulary.join(by_term, "term", "left").select(
                "term", likelihoods.alias("log_likelihoods")
            ),
        )

    def save(self, model_dir: str) -> None:
        """Write both tables under ``model_dir``."""
        write_reports(model_dir, priors=self.priors, likelihoods=self.likelihoods)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NaiveBayes":
        """Read a saved model."""
        priors = read_table(spark, f"{model_dir}/priors", PRIOR_SCHEMA)
        return cls(
            priors, read_table(spark, f"{model_dir}/likelihoods", LIKELIHOOD_SCHEMA)
        )

    @cached_property
    def _prepared(self) -> tuple[list[Row], Lexicon]:
        priors = sorted(collect_bounded(self.priors, MAX_LABELS, "labels"))
        return priors, Lexicon(self.likelihoods.toDF("term", "value"))

    def predict(self, tfidf_df: DataFrame, key: str) -> DataFrame:
        """Replace ``weights`` with the most probable label and its ``probability``; ties go to the smallest label."""
        priors, likelihoods = self._prepared
        enriched_df = likelihoods.lookup(tfidf_df, key, "weights.term", "_logs")
        scores = F.aggregate(
            F.expr(
                "zip_with(weights, _logs, (term, logs) -> transform(logs, x -> term.weight * x))"
            ),
            F.lit([row.log_prior for row in priors]).cast("array<double>"),
            lambda acc, term_scores: F.zip_with(acc, term_scores, lambda a, b: a + b),
        )

        def to_prediction(logits: Column) -> Column:
            sum_exp = let(
                F.array_max(logits),
                lambda max_logit: total(
                    F.transform(logits, lambda x: F.exp(x - max_logit))
                ),
            )
            return F.struct(
                argmax(logits).alias("prediction"),
                F.try_divide(F.lit(1.0), sum_exp).alias("probability"),
            )

        scored_df = enriched_df.select(
            *tfidf_df.drop("weights").columns,
            F.inline(F.transform(F.array(scores), to_prediction)),
        )
        return decode_labels(scored_df, [row.label for row in priors], "prediction")
