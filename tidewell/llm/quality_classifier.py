"""Document quality classifier that combines text features with empirical Bayes site priors.

One sparse logistic regression per defect type, such as junk or toxicity, scores a text from its shape features and
cue terms. The scores are then aggregated by host and by path within each host. Each level is shrunk toward its parent
with a prior strength estimated from the between-group variance, so sites with few documents stay near the global rate.
The leave-one-out rate of a document's path is used as the prior for that document's score.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import from_matrix, list_lengths, to_lists, to_matrix
from tidewell.llm.batches import (
    lengths_to_offsets,
    to_byte_buffer,
    offsets_to_parent_indices,
    lookup_indices,
    slice_text_batches,
)
from tidewell.llm.corpus import exclude_documents
from tidewell.llm.words import Words, distinct_per_text, mix64, hash_shingles
from tidewell.operators.joins import SaltedTable
from tidewell.operators.learning.linear import sigmoid
from tidewell.runtime import drop_materialized, materialize, materialize_with_metrics

# SQL predicate over the ``labels`` table for each defect type.
DEFECT_CONDITIONS = {"junk": "quality = 0", "toxic": "toxic = 1"}

BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
]
N_SHAPE_FEATURES = len(BYTE_CLASSES) + 3
# Word prefixes are also used as terms, so one cue covers rare and unseen forms of a short or long stem.
STEM_BYTES = (4, 6)
# Candidate step sizes, in log odds, for increasing a cue's weight.
CUE_STEPS = (2.0, 5.0, 9.0)

EPSILON = 1e-9
MAX_STRENGTH = 1e9


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a matrix of shape features in [0, 1], all word and stem hashes, and each text's term offsets."""
    data, text_offsets = to_byte_buffer(texts)
    byte_counts = np.bincount(
        offsets_to_parent_indices(text_offsets) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    class_counts = [
        byte_counts[:, list(byte_class.encode())].sum(axis=1)
        for byte_class in BYTE_CLASSES
    ]
    shape_features = [
        np.sqrt(count / (np.diff(text_offsets) + 20)) for count in class_counts
    ]

    words = Words.normalised(texts)
    hashes = words.hashes()
    text_idx = offsets_to_parent_indices(words.bounds)
    adjacent_dup_rows = text_idx[1:][
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ]
    trigrams, trigram_offsets = hash_shingles(hashes, words.counts, 3)
    n_dup_trigrams = np.diff(trigram_offsets) - np.diff(
        distinct_per_text(trigrams, trigram_offsets)[1]
    )
    for count in (
        np.bincount(adjacent_dup_rows, minlength=len(texts)),
        n_dup_trigrams,
        np.full(len(texts), 5),
    ):
        shape_features.append(count / (words.counts + 5))
    terms = np.stack(
        [hashes, *(mix64(words.stems(n_bytes)) for n_bytes in STEM_BYTES)], axis=1
    )
    return (
        np.stack(shape_features, axis=1),
        terms.ravel().view(np.int64),
        terms.shape[1] * words.bounds,
    )


def _match_cue_terms(
    cues: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, cue index) pairs for the cues found in each text."""
    cue_idx = lookup_indices(cues, terms)
    matches = np.flatnonzero(cue_idx >= 0)
    pairs = np.unique(
        (np.searchsorted(offsets, matches, "right") - 1) * (len(cues) + 1)
        + cue_idx[matches]
    )
    return np.divmod(pairs, len(cues) + 1)


def _fit_defect_model(
    shape_features: np.ndarray,
    row_idx: np.ndarray,
    cue_idx: np.ndarray,
    n_cues: int,
    y: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with forward selection of cues; return the intercept, shape weights and cue weights.

    A cue is added only if it reduces the log loss by more than the log of the number of cues, a description length
    penalty. Terms that merely co-occur with a predictive cue give no further gain and are not selected.
    """
    design = np.c_[np.ones(len(shape_features)), shape_features]
    weights = np.zeros(N_SHAPE_FEATURES + 1)
    cue_weights = np.zeros(n_cues)
    cue_logits = np.zeros(len(shape_features))
    ridge = np.diag([1e-3] + [1e-2] * N_SHAPE_FEATURES)
    while True:
        step = np.inf
        while np.abs(step).max() > 1e-4:
            p = sigmoid(design @ weights + cue_logits)
            hessian = design.T * (p * (1 - p)) @ design + ridge
            step = np.linalg.solve(hessian, design.T @ (y - p) - ridge @ weights)
            weights += step / max(1, np.abs(design @ step).max(initial=0) / 2)
        gains = [
            np.bincount(
                cue_idx, (y * delta - np.log1p(p * np.expm1(delta)))[row_idx], n_cues
            )
            for delta in CUE_STEPS
        ]
        if np.max(gains, initial=0) <= np.log(n_cues + 1):
            return np.r_[weights, cue_weights]
        best_step, best_cue = np.unravel_index(
            np.argmax(gains), (len(CUE_STEPS), n_cues)
        )
        cue_weights[best_cue] += CUE_STEPS[best_step]
        cue_logits[row_idx[cue_idx == best_cue]] += CUE_STEPS[best_step]


def _featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        shape_features, terms, offsets = _extract_features(docs["text"])
        terms, offsets = distinct_per_text(terms, offsets)
        yield pa.record_batch(
            [
                docs["draw"],
                docs["flaws"],
                from_matrix(shape_features),
                to_lists(terms, np.diff(offsets)),
            ],
            ["draw", "flaws", "shapes", "terms"],
        )


def _select_cue_terms(
    examples: DataFrame, defect_rates: list[float], cues_per_defect: int
) -> tuple[np.ndarray, int]:
    """Return the terms most significantly associated with each defect, and the number of other recurring terms."""
    by_term = examples.select("flaws", F.explode("terms").alias("term")).groupBy("term")
    z_scores = [
        (F.sum(F.col("flaws")[i] - rate) / F.sqrt(F.count("*"))).alias(f"z{i}")
        for i, rate in enumerate(defect_rates)
    ]
    term_scores = materialize(
        by_term.agg(*z_scores, F.count("*").alias("count")).filter("count > 1")
    )
    top_terms = [
        term_scores.orderBy(F.desc(f"z{i}"), "term")
        .select("term")
        .take(cues_per_defect)
        for i in range(len(defect_rates))
    ]
    cues = np.unique(
        np.array([row.term for rows in top_terms for row in rows], np.int64)
    )
    n_terms = term_scores.count()
    drop_materialized(term_scores)
    return cues, n_terms - len(cues)


@dataclass(frozen=True)
class TextEvidence:
    """Document-level classifier, with one row of ``weights`` per defect and the base rate of clean training texts."""

    flaws: list[str]
    cues: np.ndarray
    weights: np.ndarray
    base_rate: float
    n_untried_terms: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        defects: Mapping[str, str] = DEFECT_CONDITIONS,
        max_examples: int = 20_000,
        cues_per_defect: int = 1_000,
    ) -> "TextEvidence":
        """Train on at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

        A document has a defect if any of its label rows matches the predicate. It is excluded if a predicate is null
        for all its rows, and identical examples are deduplicated. With no examples, every text is predicted clean.
        The ``cues_per_defect`` most significant terms are candidate cues; ``n_untried_terms`` counts the recurring
        terms that this limit excludes.
        """
        defect_flags = F.array(
            *(F.max(F.expr(condition).cast("int")) for condition in defects.values())
        )
        labelled = (
            labels.groupBy("doc_id")
            .agg(defect_flags.alias("flaws"))
            .filter(F.forall("flaws", F.isnotnull))
        )
        sample = F.broadcast(
            labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
            sample, "doc_id"
        )
        deduplicated = texts.select(
            F.xxhash64("text", "flaws").alias("draw"), "text", "flaws"
        ).distinct()
        examples, metrics = materialize_with_metrics(
            deduplicated.mapInArrow(
                _featurise_batches,
                "draw long, flaws array<int>, shapes array<double>, terms array<long>",
            ),
            rates=F.array(
                *(
                    F.coalesce(F.avg(F.col("flaws")[i]), F.lit(0.0))
                    for i in range(len(defects))
                )
            ),
        )
        cues, n_untried_terms = _select_cue_terms(
            examples, metrics.rates, cues_per_defect
        )

        def encode_cue_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms = batch["terms"].flatten().to_numpy()
                offsets = lengths_to_offsets(list_lengths(batch["terms"]))
                row_idx, cue_idx = _match_cue_terms(cues, terms, offsets)
                yield batch.set_column(
                    3,
                    "terms",
                    to_lists(cue_idx, np.bincount(row_idx, minlength=len(batch))),
                )

        table = (
            examples.mapInArrow(encode_cue_terms, examples.schema)
            .toArrow()
            .sort_by("draw")
        )
        drop_materialized(examples)
        weights = np.zeros((len(defects), 1 + N_SHAPE_FEATURES + len(cues)))
        weights[:, 0] = np.log(EPSILON)
        shape_features = to_matrix(table["shapes"])
        targets = to_matrix(table["flaws"])
        cue_lists = table["terms"].combine_chunks()
        for i, y in enumerate(targets.T):
            row_idx = offsets_to_parent_indices(
                lengths_to_offsets(list_lengths(cue_lists))
            )
            weights[i] = _fit_defect_model(
                shape_features, row_idx, cue_lists.flatten().to_numpy(), len(cues), y
            )
        base_rate = (np.count_nonzero(~targets.any(axis=1)) + 1) / (len(targets) + 2)
        return cls(list(defects), cues, weights, base_rate, n_untried_terms)

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``p_<defect>`` column per defect and ``p_clean``, the probability of no defects."""
        prob_cols = [f"p_{defect}" for defect in self.flaws]
        cues = self.cues
        weights = self.weights

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                shape_features, terms, offsets = _extract_features(batch["text"])
                row_idx, cue_idx = _match_cue_terms(cues, terms, offsets)
                cue_logits = [
                    np.bincount(
                        row_idx, coefs[1 + N_SHAPE_FEATURES :][cue_idx], len(batch)
                    )
                    for coefs in weights
                ]
                p = sigmoid(
                    weights[:, :1]
                    + weights[:, 1 : 1 + N_SHAPE_FEATURES] @ shape_features.T
                    + cue_logits
                )
                passthrough = {
                    name: batch[name] for name in batch.column_names if name != "text"
                }
                yield pa.record_batch(
                    passthrough
                    | dict(zip(prob_cols, p))
                    | {"p_clean": (1 - p).prod(axis=0)}
                )

        output_template = docs.drop("text").withColumns(
            {name: F.lit(None).cast("double") for name in [*prob_cols, "p_clean"]}
        )
        return docs.fillna("", ["text"]).mapInArrow(predict, output_template.schema)


def parse_url_site(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, for use as site keys in corpora that have URLs."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the prior's pseudo-count by the method of moments: within-group over between-group variance.

    Each row has a document count ``n``, an expected clean count ``clean``, and ``parent_n`` and ``parent_clean``.
    """
    moments = group_stats.selectExpr(
        "try_divide(sum(clean * (1 - clean / n)), sum(n - 1)) as within",
        "sum(n * pow(clean / n - parent_clean / parent_n, 2)) as spread",
        "sum(1 - n / parent_n) as freedom",
        "sum(n * (1 - n / parent_n)) as scale",
    ).first()
    if (
        moments.within is None
        or (excess_dispersion := moments.spread - moments.freedom * moments.within)
        <= EPSILON
    ):
        return MAX_STRENGTH
    return min(
        max(moments.within * moments.scale / excess_dispersion, 1.0), MAX_STRENGTH
    )


def _logit(p: Column) -> Column:
    clipped = F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1 - EPSILON))
    return F.log(clipped / (1 - clipped))


def with_site_posteriors(scored: DataFrame, base_rate: float) -> DataFrame:
    """Add ``host_prior``, ``path_prior`` and the posterior ``quality`` to rows of ``host``, ``path`` and ``p_clean``.

    ``base_rate`` is the prior that ``p_clean`` was computed under; the posterior replaces it with the path prior.
    """
    salted_scores = SaltedTable.of(scored)
    agg_exprs = F.count("*").alias("n"), F.sum("p_clean").alias("clean")
    path_stats = SaltedTable.of(
        salted_scores.rows.groupBy("host", "path").agg(*agg_exprs)
    )
    host_stats, global_stats = materialize_with_metrics(
        path_stats.rows.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("clean").alias("clean")
        ),
        n=F.coalesce(F.sum("n"), F.lit(1)),
        clean=F.coalesce(F.sum("clean"), F.lit(0.0)),
    )
    site_stats = materialize(
        path_stats.join(
            host_stats.toDF("host", "parent_n", "parent_clean"),
            ["host"],
            match_nulls=True,
        )
    )
    global_cols = {
        "parent_n": F.lit(global_stats.n),
        "parent_clean": F.lit(global_stats.clean),
    }
    host_strength = _estimate_prior_strength(host_stats.withColumns(global_cols))
    path_strength = _estimate_prior_strength(site_stats)

    def smooth_leave_one_out(
        n: Column, n_clean: Column, prior: Column, strength: float
    ) -> Column:
        return (n_clean - F.col("p_clean") + strength * prior) / (n - 1 + strength)

    global_prior = smooth_leave_one_out(
        F.lit(global_stats.n), F.lit(global_stats.clean), F.lit(base_rate), 2.0
    )
    host_prior = smooth_leave_one_out(
        F.col("parent_n"), F.col("parent_clean"), global_prior, host_strength
    )
    path_prior = smooth_leave_one_out(
        F.col("n"), F.col("clean"), host_prior, path_strength
    )
    log_odds = _logit(F.col("p_clean")) - _logit(F.lit(base_rate)) + _logit(path_prior)
    return salted_scores.join(site_stats, ["host", "path"], match_nulls=True).select(
        *scored.columns,
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        (1 / (1 + F.exp(-log_odds))).alias("quality"),
    )


def classify_quality(
    docs: DataFrame,
    model: TextEvidence,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, site, defect probabilities, priors, ``quality`` and ``kept`` flag.

    ``kept`` is true when ``quality >= threshold``. By default the source is the host and the language is the path;
    see ``parse_url_site`` for URLs. A null host or path forms its own group, null text is treated as empty, and long
    texts are not truncated. IDs are passed through, duplicate rows each count, and empty input returns no rows.
    """
    docs_with_site = docs.select(
        F.col("doc_id").cast("bigint"), host, path, "text"
    ).toDF("doc_id", "host", "path", "text")
    posteriors = with_site_posteriors(model.score(docs_with_site), model.base_rate)
    return posteriors.withColumn("kept", F.col("quality") >= threshold)


def drop_rejected(docs: DataFrame, model: TextEvidence) -> DataFrame:
    """Drop documents that have any row rejected by ``classify_quality``, preserving all columns."""
    return exclude_documents(docs, classify_quality(docs, model).filter("not kept"))
