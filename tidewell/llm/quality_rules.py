"""Quality rules that measure how far a document deviates from typical text in its language.

Each document is summarised by two histograms: character classes, and occurrences of its language's most common
words. Each is compared with the language profile by Jensen-Shannon distance. Histograms with few observations
are noisy, so each rule applies only above a minimum length. All steps are native Spark expressions, and
texts are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrays import collect_in_order, let, evaluate_once, total
from tidewell.operators.joins import broadcast_if_small, enrich
from tidewell.operators.ordering import top_per_group
from tidewell.runtime import materialize, materialize_with_count

# Order matters: a character belongs to the first class it matches. Unmatched characters form an extra class.
CHARACTER_CLASSES = {
    "listed_symbols": r"[#*$%&|<>]",
    "capitals": r"\p{Lu}",
    "other_letters": r"[\p{L}\p{M}]",
    "digits": r"\p{N}",
    "stops": r"[.,]",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document fails outright if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them
    are in repeated trigrams. The two distances require ``min_characters`` and ``min_words_for_usage`` respectively, and
    a language profile built from at least ``min_profile_words``. Their maxima are the semi-axes of an ellipse, so a
    document that is close to both limits also fails. The word histogram has one bin for each of the language's
    ``n_common_words`` most frequent words, and one for all other words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.3
    min_characters: int = 200
    min_words_for_usage: int = 80
    min_profile_words: int = 1_000
    n_common_words: int = 16


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _filter_duplicated(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``items`` and keep the elements that match an adjacent element."""
    return let(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: is_match(item, F.get(sorted_items, i + 1))
            | is_match(item, F.get(sorted_items, i - 1)),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, finding candidates by hash and then comparing them exactly."""

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(F.array(*get_trigram(start)).alias("run"), start.alias("start"))

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.transform(
        start_words,
        lambda word, i: F.shiftleft(
            F.hash(word, *get_trigram(i)[1:]).cast("bigint"), 32
        )
        + i,
    )
    candidates = _filter_duplicated(
        keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    repeats = _filter_duplicated(
        F.transform(candidates, decode_key), lambda a, b: a["run"] == b["run"]
    )
    return let(
        F.sort_array(repeats["start"]),
        lambda starts: total(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
            )
        ),
    )


def _character_counts(text: Column) -> Column:
    """Count whitespace, a-z, ``CHARACTER_CLASSES`` and the rest, stripping common classes first to shorten the text."""

    def count_and_strip(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(remaining))
        return let(
            F.regexp_replace(remaining, f"{patterns[0]}+", ""),
            lambda stripped: F.array_prepend(
                count_and_strip(stripped, patterns[1:]),
                F.length(remaining) - F.length(stripped),
            ),
        )

    def move_spaces_to_whitespace_bin(counts: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        return let(
            n_spaces,
            lambda n: F.concat(
                F.array(counts[1] + n, counts[0] - n), F.slice(counts, 3, 99)
            ),
        )

    return let(
        count_and_strip(text, ["[a-z ]", r"\s", *CHARACTER_CLASSES.values()]),
        move_spaces_to_whitespace_bin,
    )


def _word_counts(words: Column, common_words: Column, n_common: int) -> Column:
    """Return the word histogram: the out-of-vocabulary count, followed by a count for each of ``common_words``."""

    def build_histogram(ranks: Column) -> Column:
        counts = [
            F.size(ranks) - F.size(F.array_remove(ranks, rank))
            for rank in range(1, n_common + 1)
        ]
        return F.array(F.size(words) - F.size(ranks), *counts)

    max_word_bytes = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    candidates = let(
        max_word_bytes,
        lambda n_bytes: F.filter(words, lambda word: F.octet_length(word) <= n_bytes),
    )
    return let(
        F.array_remove(
            F.transform(candidates, lambda word: F.array_position(common_words, word)),
            0,
        ),
        build_histogram,
    )


def jensen_shannon(left: Column | str, right: Column | str) -> Column:
    """Return the Jensen-Shannon distance between two histograms, in [0, 1], or null if either is empty."""

    def normalise(counts: Column | str) -> Column:
        return let(
            total(counts),
            lambda n: F.transform(counts, lambda count: F.try_divide(count, n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    return F.sqrt(
        F.abs(
            total(
                F.zip_with(
                    normalise(left),
                    normalise(right),
                    lambda p, q: kl_term(p, q) + kl_term(q, p),
                )
            )
            / 2
        )
    )


def _join_language_stats(
    df: DataFrame, language_stats: DataFrame, rules: QualityRules
) -> DataFrame:
    materialized_stats, n_languages = materialize_with_count(language_stats)
    return enrich(
        df,
        broadcast_if_small(materialized_stats, n_languages * rules.n_common_words),
        ["lang"],
        match_nulls=True,
    )


def find_common_words(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the most frequent alphabetic words (case-sensitive) for each ``lang`` as the ``common`` array."""
    words = docs.select("lang", F.explode(F.split("text", r"\s+")).alias("word"))
    counts = words.groupBy("lang", "word").count()
    # Put the regex in the sort key so it is evaluated once per distinct word instead of once per occurrence.
    counts = counts.withColumn(
        "count", F.when(F.col("word").rlike(r"^\p{L}+\z"), F.col("count"))
    )
    top_words = top_per_group(
        counts, ["lang"], [F.desc("count"), "word"], rules.n_common_words
    ).dropna(subset="count")
    return top_words.groupBy("lang").agg(
        collect_in_order("word", "position").alias("common")
    )


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, counts, ``base_failed``, and ``characters`` and ``usage`` histograms."""
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    words = F.col("words")
    common_words = F.coalesce("common", F.array().cast("array<string>"))
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenised = _join_language_stats(
        texts, find_common_words(texts, rules), rules
    ).withColumn("words", evaluate_once(_split_words(text)))
    with_char_counts = tokenised.withColumn(
        "characters", evaluate_once(_character_counts(text))
    )
    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(text) - F.col("characters")[0],
        "n_symbols": F.col("characters")[2],
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics = with_char_counts.select(
        "doc_id",
        "lang",
        *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items()),
        "characters",
        _word_counts(words, common_words, rules.n_common_words).alias("usage"),
    )
    failure_condition = f"n_words < {rules.min_words} or 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return materialize(metrics).withColumn("base_failed", F.expr(failure_condition))


def build_language_profiles(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Sum the histograms by ``lang``, keeping languages with at least ``rules.min_profile_words`` words."""
    n_bins = {
        "characters": len(CHARACTER_CLASSES) + 3,
        "usage": rules.n_common_words + 1,
    }
    agg_exprs = [
        F.array(*(F.sum(F.col(name)[i]) for i in range(n))).alias(f"usual_{name}")
        for name, n in n_bins.items()
    ]
    return (
        metrics.groupBy("lang")
        .agg(*agg_exprs)
        .filter(total("usual_usage") >= rules.min_profile_words)
    )


def score_against_profiles(
    metrics: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``character_distance`` and ``word_distance`` (null when there is too little data) and the ``kept`` flag."""
    has_enough_characters = total("characters") >= rules.min_characters
    has_enough_words = F.col("n_words") >= rules.min_words_for_usage
    distances = {
        "character_distance": F.when(
            has_enough_characters, jensen_shannon("characters", "usual_characters")
        ),
        "word_distance": F.when(
            has_enough_words, jensen_shannon("usage", "usual_usage")
        ),
    }
    limits = {
        "character_distance": rules.max_character_distance,
        "word_distance": rules.max_word_distance,
    }
    is_within_limits = (
        F.hypot(
            *(F.coalesce(name, F.lit(0.0)) / limit for name, limit in limits.items())
        )
        <= 1
    )
    scored = (
        _join_language_stats(metrics, profiles, rules)
        .withColumns(distances)
        .drop("usual_characters", "usual_usage")
    )
    return scored.withColumn("kept", ~F.col("base_failed") & is_within_limits)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score each (``doc_id``, ``lang``, ``text``) row against language profiles built from the corpus itself.

    Junk would skew the profiles, so they are rebuilt from the documents that pass a first round. Each output row has:

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, their total length in code points;
    - ``n_symbols``, the count of ``#*$%&|<>``, and ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by repeated trigrams;
    - ``base_failed``, ``kept`` and the two distances.

    Null text is treated as empty and fails, and long texts are not truncated. A null language forms its own group,
    and word frequency ties are broken in lexicographic order. IDs are passed through, duplicate rows each count,
    and empty input returns no rows.
    """
    metrics = compute_quality_metrics(docs, rules)
    first_pass = score_against_profiles(
        metrics,
        build_language_profiles(metrics.filter("not base_failed"), rules),
        rules,
    )
    second_pass = score_against_profiles(
        metrics, build_language_profiles(first_pass.filter("kept"), rules), rules
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return second_pass.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )
