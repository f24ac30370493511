"""Language-model scores from a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a smoothed unigram distribution over the training words. Longer contexts use a reduced alphabet: each
frequent word has its own symbol, and rare words are bucketed by their last byte. A symbol's probability is split among
its words in proportion to their unigram probabilities. Contexts are extended one symbol at a time, using exact counts
over all training tokens. A context is retained if its next-symbol distribution diverges enough from that of its
longest retained suffix.

Every level grows with the corpus, so each is a distributed table keyed by the 64-bit hash of an n-gram.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.token_blocks import UNKNOWN, BUCKET_PRESERVING_CONF, TokenBlocks
from tidewell.operators.joins import append
from tidewell.runtime import (
    SHUFFLE_CLEANUP_CONF,
    drop_materialized,
    create_local_dataframe,
    materialize,
    create_child_session,
)


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for training the suffix tree.

    ``min_count`` is the number of occurrences an n-gram needs to be a candidate, and a word to get its own symbol,
    regardless of corpus size. A context is retained if its count times its Kullback-Leibler divergence exceeds
    ``gain`` nats per stored successor. Its distribution is interpolated with its suffix's, which is weighted as
    ``smoothing`` observations, after ``discount`` is subtracted from each count. The root uses additive smoothing
    with ``pseudo_count``.
    """

    depth: int = 3
    min_count: int = 5
    gain: float = 2.0
    smoothing: float = 50.0
    discount: float = 1.5
    pseudo_count: float = 0.1


def _build_unigrams(
    word_counts: DataFrame, smoothed_total: float, config: TreeConfig
) -> DataFrame:
    """Return the count and smoothed unigram probability of each symbol."""
    symbol = F.when(F.col("total") >= config.min_count, F.col("key")).otherwise(
        F.col("key").bitwiseAND(255)
    )
    words = word_counts.union(
        create_local_dataframe(
            word_counts.sparkSession, [(UNKNOWN, 0)], "key long, total long"
        )
    )
    return words.groupBy(symbol.alias("key")).agg(
        F.sum("total").alias("total"),
        ((F.sum("total") + config.pseudo_count * F.count("*")) / smoothed_total).alias(
            "probability"
        ),
        F.lit(0.0).alias("weight"),
    )


def _materialize_level(
    ngrams: DataFrame, retained: DataFrame | None = None
) -> DataFrame:
    """Materialize n-grams with backoff weights; ``retained`` has each retained context's ``key`` and ``backoff``."""
    if retained is None:
        with_backoff = ngrams.withColumn("backoff", F.lit(None).cast("double"))
    else:
        with_backoff = ngrams.join(retained.hint("merge"), "key", "left")
    backoff = F.coalesce("backoff", F.lit(1.0))
    columns = {
        "is_retained": F.isnotnull("backoff"),
        "backoff": backoff,
        "weight": F.col("weight") + F.log10(backoff),
    }
    return materialize(with_backoff.withColumns(columns))


def _prune_contexts(
    parents: DataFrame, ngram_counts: DataFrame, config: TreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Retain contexts that diverge from their suffixes; return their level and the next level's smoothed n-grams."""
    suffixes = parents.selectExpr("key as suffix", "probability as inherited")
    successors = materialize(ngram_counts.join(suffixes.hint("merge"), "suffix"))
    total = F.col("total")
    suffix_prob = F.col("inherited")
    n = F.col("n")
    context_stats = successors.groupBy("context").agg(
        F.count("*").alias("size"),
        F.sum(total).alias("total"),
        F.sum(suffix_prob).alias("inherited"),
        F.sum(total * F.log(total / suffix_prob)).alias("surprise"),
    )
    contexts = context_stats.join(
        parents.selectExpr("key as context", "total as n").hint("merge"), "context"
    )

    n_other = n - total
    other_suffix_prob = F.greatest(1 - suffix_prob, F.lit(1e-300))
    divergence = F.col("surprise") - total * F.log(n)
    divergence += n_other * F.log(
        F.greatest(n_other, F.lit(1)) / (n * other_suffix_prob)
    )
    reserved_mass = config.smoothing + config.discount * F.col("size")
    backoff = (
        (n_other / other_suffix_prob + reserved_mass) / (n + config.smoothing)
    ).alias("backoff")
    is_divergent = divergence > config.gain * F.col("size")
    retained = materialize(
        contexts.filter(is_divergent).select("context", "n", "size", backoff)
    )

    smoothed_prob = (total - config.discount + reserved_mass * suffix_prob) / (
        n + config.smoothing
    )
    probability = F.coalesce(smoothed_prob, suffix_prob).alias("probability")
    weight = F.coalesce(
        F.log10(smoothed_prob / (suffix_prob * F.col("backoff"))), F.lit(0.0)
    ).alias("weight")
    joined = successors.join(retained.hint("merge"), "context", "left")
    children = materialize(
        joined.select("key", "context", "suffix", "total", probability, weight)
    )
    level = _materialize_level(
        parents, retained.selectExpr("context as key", "backoff")
    )
    drop_materialized(successors, retained)
    return level, children


def _select_weights(level: DataFrame) -> DataFrame:
    return level.select("key", "is_retained", "weight").filter(
        "is_retained or weight != 0"
    )


def _make_unigram_scorer(
    n_tokens: int, n_words: int, pseudo_count: float
) -> Callable[[np.ndarray], np.ndarray]:
    return lambda counts: np.log10(
        (counts + pseudo_count) / (n_tokens + pseudo_count * (n_words + 1))
    )


class _TreeTrainer:
    """Training state for a suffix tree: word counts, and token blocks that advance one level at a time."""

    def __init__(self, docs: DataFrame, learns: Column, config: TreeConfig):
        self.growth = config
        session = create_child_session(
            docs.sparkSession, SHUFFLE_CLEANUP_CONF | BUCKET_PRESERVING_CONF
        )
        self.blocks = TokenBlocks.of(docs, learns, config.min_count, session).descend()
        self.word_counts = materialize(self.blocks.found.select("key", "total"))
        self.n_tokens, self.n_words = self.word_counts.agg(
            F.coalesce(F.sum("total"), F.lit(0)), F.count("*")
        ).first()

    def levels(self) -> Iterator[DataFrame]:
        """Yield each level after pruning its contexts using the next level's counts."""
        smoothed_total = self.n_tokens + self.growth.pseudo_count * (self.n_words + 1)
        parents = materialize(
            _build_unigrams(self.word_counts, smoothed_total, self.growth)
        )
        for _ in range(self.growth.depth):
            self.blocks = self.blocks.descend()
            if self.blocks.found.isEmpty():
                break
            level, children = _prune_contexts(parents, self.blocks.found, self.growth)
            drop_materialized(parents)
            parents, self.blocks = children, self.blocks.without_finds()
            yield level
        yield _materialize_level(parents)
        drop_materialized(parents)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: ``word_counts`` (``key``, ``total``), and one table of frequent n-grams per order.

    Each n-gram has a ``key``, a ``total`` count and, below the root, the keys of its ``context`` and ``suffix``.
    ``probability`` is that of the last symbol given the longest retained suffix of its context. If the n-gram
    ``is_retained`` as a context, ``backoff`` scales the probabilities of symbols not stored as its successors.
    ``weight`` is what one occurrence adds to a text's log10 probability, combining its prediction and backoff terms.
    """

    word_counts: DataFrame
    n_tokens: int
    n_words: int
    levels: list[DataFrame]
    growth: TreeConfig

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TreeConfig = TreeConfig()
    ) -> "SuffixTreeModel":
        """Train on all rows, including duplicates. Null text is treated as empty, and empty input is allowed."""
        trainer = _TreeTrainer(docs, F.lit(True), config)
        levels = list(trainer.levels())
        drop_materialized(trainer.blocks.texts, *trainer.blocks.states)
        return cls(
            trainer.word_counts, trainer.n_tokens, trainer.n_words, levels, config
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``mean_context`` for every row.

        Text is tokenized on ASCII whitespace, with A to Z lower-cased and an end-of-text token appended. Null text
        is treated as empty, and long text is never truncated. ``score`` is the text's log10 probability, with all
        unknown words mapped to one token; ``base_score`` is the same under the unigram model alone. ``mean_context``
        is the mean length of the retained contexts that predicted the tokens. Ids are passed through, so they may be
        null or duplicated. Empty input returns no rows.
        """
        blocks = TokenBlocks.of(
            docs, F.lit(False), self.growth.min_count, self.word_counts.sparkSession
        )
        for known_ngrams in [self.word_counts, *self.levels[1:]]:
            blocks = blocks.descend(known_ngrams)
        unigram_scorer = _make_unigram_scorer(
            self.n_tokens, self.n_words, self.growth.pseudo_count
        )
        return blocks.scores(
            unigram_scorer, append(map(_select_weights, self.levels)), docs.sparkSession
        )


def fit_and_score(
    docs: DataFrame, learns: Column, config: TreeConfig = TreeConfig()
) -> DataFrame:
    """Train on rows where ``learns`` is true (not false or null), and score all rows in the same tree traversal.

    Returns the output of ``SuffixTreeModel.score`` plus a ``train_tokens`` count. The model is discarded.
    """
    trainer = _TreeTrainer(docs, learns, config)
    weights = []
    for level in trainer.levels():
        weights.append(materialize(_select_weights(level)))
        drop_materialized(level, trainer.word_counts)
    unigram_scorer = _make_unigram_scorer(
        trainer.n_tokens, trainer.n_words, config.pseudo_count
    )
    scores = trainer.blocks.scores(unigram_scorer, append(weights), docs.sparkSession)
    drop_materialized(*weights)
    return scores.withColumn("train_tokens", F.lit(trainer.n_tokens).cast("bigint"))
