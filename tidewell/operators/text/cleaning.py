"""Cleaning of social posts, shop descriptions and scientific text, in native expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrays import evaluate_once
from tidewell.functions.strings import find_all, normalise_name, words
from tidewell.operators.text.lexicon import (
    Lexicon,
    build_normalization_lexicon,
    replace_nested_tokens,
    replace_tokens,
)

UNMAPPED_LABEL = -1
MAX_CATALOG_WORDS = 100

# Emoji and other astral code points, and all but letters, non-decimal numbers, white space and underscores.
SOCIAL_NOISE_PATTERN = r"(?U)[\x{10000}-\x{10FFFF}]|[^\p{L}\p{Nl}\p{No}\s_]"


def drop_empty_tokens(tokens: Column | str) -> Column:
    """Drop the tokens that cleaning has emptied."""
    return F.array_remove(tokens, "")


def clean_social(posts: DataFrame, key: str, banned: DataFrame) -> DataFrame:
    """Add ``clean_text``: the words of ``text`` without emoji, punctuation, digits and ``banned`` terms; case stays."""
    split = posts.withColumn(
        "_words", words(F.regexp_replace("text", SOCIAL_NOISE_PATTERN, ""))
    )
    blanks = build_normalization_lexicon(
        stop_words=banned.select(F.lower("term").alias("term"))
    )
    marked = blanks.lookup(split, key, F.transform("_words", F.lower), "_blanks")
    kept = F.array_join(drop_empty_tokens(F.zip_with("_blanks", "_words", F.nvl)), " ")
    return marked.select(
        *posts.columns,
        evaluate_once(F.when(F.isnotnull("text"), kept)).alias("clean_text")
    )


def map_labels(posts: DataFrame, column: str, emotions: DataFrame) -> DataFrame:
    """Add the ``score`` of the emotion named in ``column``, and as ``label`` its whole part or ``UNMAPPED_LABEL``."""
    scores = emotions.groupBy(normalise_name("term").alias("_emotion")).agg(
        F.max("score").alias("score")
    )
    scored = (
        posts.withColumn("_emotion", normalise_name(column))
        .join(scores, "_emotion", "left")
        .drop("_emotion")
    )
    return scored.withColumn(
        "label", F.coalesce(F.col("score").try_cast("int"), F.lit(UNMAPPED_LABEL))
    )


def build_catalog_lexicon(stop_words: DataFrame, lemmas: DataFrame) -> Lexicon:
    """Prepare the word lists for ``clean_catalog``, in which a lemma always stays one word."""
    return build_normalization_lexicon(
        stop_words, lemmas.withColumn("lemma", F.replace("lemma", F.lit(" ")))
    )


def clean_catalog(
    products: DataFrame, key: str, rules: Lexicon, max_words: int = MAX_CATALOG_WORDS
) -> DataFrame:
    """Replace non-null ``text`` by ``clean_text``: up to ``max_words`` lemmas of a to z, without stop words or links.

    The word lists apply before lower-casing, so a capitalised or punctuated stop word survives.
    """
    split = products.dropna(subset="text").withColumn("text", words("text"))
    replaced = replace_tokens(split, key, "text", rules)
    letters = F.regexp_replace(F.lower(F.array_join("text", " ")), "[^a-z ]+", "")
    kept = find_all(F.regexp_replace(letters, "(?:http|www)[a-z]+", ""), "[a-z]+")
    return replaced.withColumn(
        "clean_text", F.array_join(F.slice(kept, 1, max_words), " ")
    ).drop("text")


def lemmatize(
    df: DataFrame, key: str, texts: Column, lemmas: Lexicon, output: str
) -> DataFrame:
    """Add ``output``: an array of ``texts`` in lower case, each run of letters replaced by its lemma."""
    pieces = df.withColumn(
        output,
        F.transform(texts, lambda text: find_all(F.lower(text), r"\p{L}+|\P{L}+")),
    )
    replaced = replace_nested_tokens(pieces, key, output, lemmas)
    return replaced.withColumn(
        output,
        evaluate_once(F.transform(output, lambda parts: F.array_join(parts, ""))),
    )
