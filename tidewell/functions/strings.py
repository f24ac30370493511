"""Unicode-aware string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.arrays import empty_if_null


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern``, or an empty array for null input."""
    return empty_if_null(F.regexp_extract_all(text, F.lit(pattern), group))


def words(text: Column | str) -> Column:
    """Split on Unicode whitespace, returning an empty array for null or blank input."""
    return find_all(text, r"(?U)\S+")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, unlike ``trim``, which only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalise_name(text: Column | str) -> Column:
    """Normalise a name by stripping surrounding whitespace and lowercasing it."""
    return F.lower(strip(text))


def split_phrases(text: Column | str) -> Column:
    """Split on commas and strip each item, keeping empty items; return an empty array for null input."""
    return empty_if_null(F.transform(F.split(text, ","), strip))


def character_ngrams(word: Column, min_n: int, max_n: int) -> Column:
    """Return all whitespace-free n-grams of ``min_n`` to ``max_n`` characters, including duplicates."""
    return F.concat(
        *(
            find_all(word, rf"(?U)(?=(\S{{{length}}}))\S", 1)
            for length in range(min_n, max_n + 1)
        )
    )
