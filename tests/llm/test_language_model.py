import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, ZipfTextGenerator, collect_by_id, table
from tests.support import assert_rows
from tidewell.llm import jobs, packets
from tidewell.llm.language_model import (
    SHUFFLE_CLEANUP_CONF,
    TreeConfig,
    SuffixTreeModel,
    fit_and_score,
)

END_TOKEN = " "


def tokenize(text):
    return [*plain.split_lowercase_words(text), END_TOKEN]


class ReferenceSuffixTree:
    """Recursive pure-Python reference implementation of ``SuffixTreeModel``, with one dict per context."""

    def __init__(self, texts, config):
        self.growth = config
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.root = Counter({None: self.base(None)})
        self.next = defaultdict(Counter)
        for word in self.words:
            self.root[self.symbol(word)] += self.base(word)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(len(context)):
                    self.next[context[start:]][symbol] += 1

    def base(self, word):
        return (self.words[word] + 0.1) / (
            self.words.total() + 0.1 * (len(self.words) + 1)
        )

    def symbol(self, word):
        if word not in self.words:
            return None
        return (
            word
            if self.words[word] >= self.growth.min_count or word == END_TOKEN
            else word.encode()[-1]
        )

    def events(self, text):
        symbols = [END_TOKEN, *map(self.symbol, tokenize(text))]
        return [
            (tuple(symbols[max(i - self.growth.depth, 0) : i]), symbols[i])
            for i in range(1, len(symbols))
        ]

    def probability(self, context, symbol):
        if not context:
            return self.root[symbol]
        config = self.growth
        n = self.next[context].total()
        suffix_prob = self.probability(context[1:], symbol)
        frequent = {
            s: c for s, c in self.next[context].items() if c >= config.min_count
        }
        explicit = {
            s: (c, self.probability(context[1:], s)) for s, c in frequent.items()
        }
        residual = n - sum(c for c, _ in explicit.values()), 1 - sum(
            p for _, p in explicit.values()
        )
        divergence = sum(
            c * math.log(c / n / p) for c, p in [*explicit.values(), residual] if c
        )
        if not explicit or divergence <= config.gain * len(explicit):
            return suffix_prob
        mass = config.smoothing + config.discount * len(explicit)
        smoothed = {
            s: (c - config.discount + mass * p) / (n + config.smoothing)
            for s, (c, p) in explicit.items()
        }
        return smoothed.get(
            symbol, suffix_prob * (1 - sum(smoothed.values())) / residual[1]
        )

    def score(self, text):
        return sum(
            math.log10(
                self.probability(context, symbol) * self.base(word) / self.root[symbol]
            )
            for word, (context, symbol) in zip(tokenize(text), self.events(text))
        )


@pytest.fixture(scope="module")
def training_texts():
    """Return texts in which the word after "fox runs" depends on the word before it."""
    generator = ZipfTextGenerator()
    phrases = ["red fox runs north", "grey fox runs south", "the end"]
    return [
        " ".join(
            f"{generator.random.choice(phrases)} {generator.text(2)}" for _ in range(4)
        )
        for _ in range(120)
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return SuffixTreeModel.fit(
        table(
            spark,
            enumerate([*training_texts, *EDGE_CASE_TEXTS]),
            clashing=["block", "key"],
        )
    )


def test_job_computes_exact_base_scores_and_improves_on_held_out_texts(
    spark, given_dir, texts
):
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out
        for token in tokenize(text)
    )
    n, expected = counts.total(), []
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((c + 0.1) / (n + 0.1 * (len(counts) + 1))) for c in token_counts
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                n,
                base_score,
            )
        )
    result = jobs.language_model_scores(spark, given_dir).cache()
    assert result.columns[:7] == [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    ]
    assert_rows(result.select(result.columns[:6]), expected)
    assert (
        result.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


def test_scores_match_reference_across_multiple_blocks(
    spark, monkeypatch, model, training_texts
):
    monkeypatch.setattr(packets, "BLOCK_BYTES", 1_000)
    reference = ReferenceSuffixTree([*training_texts, *EDGE_CASE_TEXTS], TreeConfig())
    eval_texts = [*training_texts[:8], *EDGE_CASE_TEXTS, "RED Fox unheard-of"]
    scored = model.score(
        table(spark, enumerate(eval_texts), clashing=["block", "score"])
    )
    assert_rows(
        scored.select("doc_id", "score"),
        [(i, reference.score(text)) for i, text in enumerate(eval_texts)],
    )


def test_fit_and_score_trains_on_selected_rows_and_matches_reference_on_all(
    spark, monkeypatch, training_texts
):
    monkeypatch.setattr(packets, "BLOCK_BYTES", 20_000)
    long_text = "the end " * 20_000
    texts = [*training_texts, *EDGE_CASE_TEXTS, long_text, *["only here"] * 6]
    rows = [
        (i, text, [True, True, False, None][i % 4] if i < 128 else False)
        for i, text in enumerate(texts)
    ]
    reference = ReferenceSuffixTree(
        [text for _, text, is_train in rows if is_train], TreeConfig()
    )
    reference.probability, reference.base = cache(reference.probability), cache(
        reference.base
    )
    docs = table(
        spark, rows, "doc_id bigint, text string, chosen boolean", ["learns", "row"]
    )
    scores = fit_and_score(docs, F.col("chosen"))
    assert_rows(
        scores.select("doc_id", "score"),
        [(i, reference.score(text)) for i, text in enumerate(texts)],
    )
    assert scores.sparkSession is spark and [
        spark.conf.get(name) for name in SHUFFLE_CLEANUP_CONF
    ] == ["false"]


def test_longest_context_disambiguates_next_word(spark, model):
    scored = collect_by_id(
        model.score(
            table(spark, enumerate(["red fox runs north", "red fox runs south"]))
        )
    )
    assert scored[0].base_score == pytest.approx(scored[1].base_score, abs=0.1)
    assert scored[0].score > scored[1].score + 0.5 and scored[0].mean_context > 1


def test_probabilities_sum_to_one_per_context(model):
    unigrams, bigrams = (level.collect() for level in model.levels[:2])
    unigram_probs = {row.key: row.probability for row in unigrams}
    for context in unigrams:
        explicit = [row for row in bigrams if row.context == context.key]
        residual_mass = 1 - sum(unigram_probs[row.suffix] for row in explicit)
        assert sum(
            row.probability for row in explicit
        ) + context.backoff * residual_mass == pytest.approx(1)
    assert sum(unigram_probs.values()) == pytest.approx(1)


def test_learns_bigram_seen_five_times_among_millions_of_tokens(spark):
    texts = ["a " * 50_000] * 110 + ["red", "fox", "owl"] * 200 + ["red fox", "owl"] * 5
    fitted = SuffixTreeModel.fit(table(spark, enumerate(texts)), TreeConfig(depth=1))
    scored = collect_by_id(
        fitted.score(table(spark, enumerate(["red fox", "red owl"])))
    )
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert scored[0].score > scored[1].score + 2


def test_large_vocabulary_retains_every_word_seen_five_times(spark):
    texts = [
        " ".join(f"w{i}x" for i in range(start, start + 1_000))
        for start in range(0, 70_000, 1_000)
    ] * 5
    fitted = SuffixTreeModel.fit(table(spark, enumerate(texts)), TreeConfig(depth=1))
    scored = collect_by_id(
        fitted.score(table(spark, enumerate(["w1x w2x w3x", "w1x w69002x w3x"])))
    )
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert scored[0].score > scored[1].score + 5
    assert fitted.levels[0].filter("total = 5").count() == 70_000


def test_prunes_most_contexts_when_words_are_independent(spark):
    generator = ZipfTextGenerator()
    fitted = SuffixTreeModel.fit(
        table(spark, [(i, generator.text(500)) for i in range(100)]),
        TreeConfig(depth=2),
    )
    assert (
        sum(level.filter("is_retained").count() for level in fitted.levels)
        < 0.15 * fitted.levels[1].count()
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, model):
    rows = model.score(
        table(spark, [(None, "the end"), (1, "the end"), (1, "the end")])
    ).collect()
    assert (
        Counter(row.doc_id for row in rows) == {None: 1, 1: 2}
        and len({row[1:] for row in rows}) == 1
    )
    assert_rows(model.score(table(spark, [])), [])
    untrained = SuffixTreeModel.fit(table(spark, []))
    assert_rows(untrained.score(table(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0, 0.0)])
