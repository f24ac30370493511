"""Exact semi-joins and anti-joins that avoid shuffling wide rows, even when there are too many keys to broadcast.

Each Bloom filter uses one byte per key, with no false negatives and a false positive rate of about 1 in 30. False
positives are found by joining only the key column and are stored in a second filter, whose false positives go into a
third, until the remaining keys can be broadcast (a filter cascade; Larisch et al., 2017). The cascade gives an exact
membership test for every key in the table. All steps are native Spark expressions.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import broadcast_if_small, is_small
from tidewell.runtime import drop_materialized, materialize, materialize_with_count

# Limit on the total number of keys across the Bloom filters of one join, which caps their size at 128 MiB.
MAX_BLOOM_FILTER_KEYS = 128 << 20
# Each key sets a few bits in a single 64-bit word. Each row of the filter stores one page of words.
BITS_SET, KEYS_PER_WORD, PAGE_WORDS = 4, 8, 32


def _locate_bloom_bits(
    key: Column, n_pages: int, seed: int
) -> tuple[Column, Column, Column]:
    """Return a key's page index, its word index within the page, and its bitmask within the word."""
    page_hash, bit_hash = (
        F.xxhash64(F.lit(2 * seed + offset), key) for offset in range(2)
    )
    masks = (
        F.call_function("shiftleft", F.expr("1L"), _extract_hash_digit(bit_hash, i, 64))
        for i in range(BITS_SET)
    )
    return (
        F.pmod(page_hash, F.lit(n_pages)),
        _extract_hash_digit(bit_hash, BITS_SET, PAGE_WORDS),
        reduce(Column.bitwiseOR, masks),
    )


def _extract_hash_digit(hash_value: Column, byte_index: int, base: int) -> Column:
    return F.pmod(F.shiftright(hash_value, 8 * byte_index), F.lit(base)).cast("int")


@dataclass(frozen=True)
class _Sieve:
    pages: DataFrame
    n_pages: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, seed: int) -> "_Sieve":
        n_pages = math.ceil(n_keys / (KEYS_PER_WORD * PAGE_WORDS))
        bit_locations = keys.select(
            *_locate_bloom_bits(keys["key"], n_pages, seed)
        ).toDF("page", "word", "bits")
        words = F.array(
            *(
                F.expr(f"bit_or(if(word = {word_index}, bits, 0))")
                for word_index in range(PAGE_WORDS)
            )
        )
        return cls(
            materialize(bit_locations.groupBy("page").agg(words.alias("words"))),
            n_pages,
            seed,
        )

    def attach(self, df: DataFrame, key: Column) -> tuple[DataFrame, Column]:
        """Join each row to its Bloom filter page; return the joined DataFrame and the membership predicate."""
        page_index, word_index, mask = _locate_bloom_bits(key, self.n_pages, self.seed)
        joined = df.join(
            F.broadcast(self.pages), self.pages["page"] == page_index, "left"
        )
        return joined, F.get(self.pages["words"], word_index).bitwiseAND(
            mask
        ).eqNullSafe(mask)


def _build_bloom_cascade(
    lookup_keys: DataFrame, probe_keys: DataFrame
) -> tuple[list[_Sieve], DataFrame] | None:
    """Build a Bloom filter cascade that distinguishes ``lookup_keys`` from all other ``probe_keys``.

    Returns the filters and the residual keys to broadcast, or None if the filters would exceed their size limit.
    """
    (included, n_included), excluded = (
        materialize_with_count(lookup_keys.distinct()),
        probe_keys,
    )
    bloom_filters = []
    remaining_capacity = MAX_BLOOM_FILTER_KEYS
    while not is_small(n_included):
        remaining_capacity -= n_included
        if remaining_capacity < 0:
            drop_materialized(
                included,
                excluded,
                *(bloom_filter.pages for bloom_filter in bloom_filters),
            )
            return None
        bloom_filters.append(_Sieve.of(included, n_included, seed=len(bloom_filters)))
        joined, might_contain = bloom_filters[-1].attach(excluded, excluded["key"])
        candidates = joined.filter(might_contain).select("key").distinct()
        false_positives = materialize_with_count(
            candidates.join(
                included, candidates["key"].eqNullSafe(included["key"]), "left_anti"
            )
        )
        drop_materialized(excluded)
        (included, n_included), excluded = false_positives, included
    drop_materialized(excluded)
    return bloom_filters, included


def _filter_by_membership(
    df: DataFrame,
    on: str,
    other: DataFrame,
    n_other: int,
    match_nulls: bool,
    keep: bool,
) -> DataFrame:
    other_keys = other.select(F.col(on).alias("key"))
    # Cast both sides to a common type, since equal keys of different types can hash differently.
    key_type = other_keys.union(df.select(on)).schema["key"].dataType
    join_key = df[on].cast(key_type)
    lookup_keys = other_keys.filter(F.lit(match_nulls) | F.isnotnull("key")).select(
        F.col("key").cast(key_type)
    )
    cascade = (
        None
        if is_small(n_other)
        else _build_bloom_cascade(lookup_keys, df.select(join_key.alias("key")))
    )
    if cascade is None:
        join_condition = (
            df[on].eqNullSafe(other_keys["key"])
            if match_nulls
            else df[on] == other_keys["key"]
        )
        return df.join(
            broadcast_if_small(other_keys, n_other),
            join_condition,
            "left_semi" if keep else "left_anti",
        )

    bloom_filters, residual_keys = cascade
    flagged_keys = residual_keys.withColumn("mark", F.lit(True))
    joined = df.join(
        F.broadcast(flagged_keys), join_key.eqNullSafe(flagged_keys["key"]), "left"
    )
    is_member = flagged_keys["mark"].isNotNull()
    for bloom_filter in reversed(bloom_filters):
        joined, might_contain = bloom_filter.attach(joined, join_key)
        is_member = might_contain & ~is_member
    return joined.filter(is_member == keep).select(df["*"])


def keep_listed(
    df: DataFrame, on: str, other: DataFrame, n_other: int, match_nulls: bool = False
) -> DataFrame:
    """Left semi-join ``df`` with ``other`` on the column ``on``. ``other`` must have at most ``n_other`` rows.

    Up to ``MAX_BLOOM_FILTER_KEYS``, only the key column is shuffled; larger inputs fall back to a regular join with the
    same result. ``df`` is scanned twice, once for the key column only, and must return the same keys both times.
    Duplicate rows are preserved, and ``match_nulls`` enables null-safe key matching.
    """
    return _filter_by_membership(df, on, other, n_other, match_nulls, keep=True)


def anti_join(
    df: DataFrame, on: str, other: DataFrame, n_other: int, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other``; the complement of ``keep_listed``."""
    return _filter_by_membership(df, on, other, n_other, match_nulls, keep=False)
