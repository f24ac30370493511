"""Joins and unions. A table is broadcast only if Spark or an earlier row count has shown it to be small."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.runtime import materialize_with_count

HOT_KEY_ROWS = 2_000_000
MAX_HOT_KEYS = 2_000
MAX_HINTED_ROWS = 500_000


def is_small(n_rows: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return n_rows <= MAX_HINTED_ROWS


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow table if its known row count is small. Useful when Spark can only estimate its size."""
    return F.broadcast(df) if is_small(n_rows) else df


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose join key occurs in ``other``."""
    return df.join(other, list(on), "left_semi").select(*df.columns)


def _join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return df.join(other, list(on), how)
    aliases = {name: f"_other_{name}" for name in on}
    condition = F.expr(
        " and ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return df.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def enrich(
    df: DataFrame, other: DataFrame, on: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Left join ``other`` to add its columns; ``match_nulls`` enables null-safe key comparison."""
    return _join(df, other, on, "left", match_nulls)


class SaltedTable:
    """A materialized table whose joins salt hot keys to spread them across tasks.

    Adaptive query execution cannot split a skewed partition when the other side is a newly computed aggregate,
    which is the usual case in iterative jobs. A key is hot if it has more than ``HOT_KEY_ROWS`` rows and more than
    ``1 / MAX_HOT_KEYS`` of the table, so the number of hot keys is bounded by construction.
    ``count`` is the row count, or an upper bound on it.
    """

    def __init__(self, rows: DataFrame, count: int):
        self.rows = rows
        self.count = count
        self._hot_keys: dict[tuple[str, ...], dict[int, int]] = {}

    @classmethod
    def of(cls, df: DataFrame) -> "SaltedTable":
        """Materialize ``df`` for repeated joins."""
        return cls(*materialize_with_count(df))

    def join(
        self,
        other: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Inner or left join with ``other``, replicating its hot-key rows once per salt value."""
        hot_key_salts = self._salts_per_hot_key(tuple(on))
        if not hot_key_salts:
            return _join(self.rows, other, on, how, match_nulls)
        key_hash = F.xxhash64(
            *(F.col(name).cast(self.rows.schema[name].dataType) for name in on)
        )
        n_salts = F.when(
            key_hash.isin(*hot_key_salts), max(hot_key_salts.values())
        ).otherwise(1)
        left = self.rows.withColumn(
            "_salt", F.pmod(F.hash(*self.rows.columns), n_salts)
        )
        right = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        return _join(left, right, [*on, "_salt"], how, match_nulls).drop("_salt")

    def extend(self, other: DataFrame, on: Sequence[str]) -> "SaltedTable":
        """Inner join a lookup table with one row per key, reusing the cached hot keys for the result."""
        extended = SaltedTable(self.join(other, on), self.count)
        extended._hot_keys = self._hot_keys
        return extended

    def gather(self, derived: DataFrame, on: Sequence[str]) -> DataFrame:
        """Repartition rows derived from this table so later aggregations share one shuffle, unless a key is hot."""
        return (
            derived if self._salts_per_hot_key(tuple(on)) else derived.repartition(*on)
        )

    def sized_by(self, key_counts: DataFrame, on: Sequence[str]) -> "SaltedTable":
        """Detect hot keys from a precomputed ``count`` per key to avoid counting the rows again."""
        self._salts_per_hot_key(tuple(on), key_counts.select(F.xxhash64(*on), "count"))
        return self

    def _salts_per_hot_key(
        self, on: tuple[str, ...], key_counts: DataFrame | None = None
    ) -> dict[int, int]:
        threshold = max(HOT_KEY_ROWS, self.count // MAX_HOT_KEYS)
        if self.count <= threshold:
            return {}
        if on not in self._hot_keys:
            key_counts = (
                self.rows.groupBy(F.xxhash64(*on)).count()
                if key_counts is None
                else key_counts
            )
            hot_key_counts = key_counts.filter(F.col("count") > threshold).collect()
            self._hot_keys[on] = {
                key_hash: n_rows // threshold + 1 for key_hash, n_rows in hot_key_counts
            }
        return self._hot_keys[on]


def append(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates; ``fill`` fills missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def union_with_source(dfs: Mapping[str | int, DataFrame], column: str) -> DataFrame:
    """Union DataFrames, tagging each row with its source name in a new leading ``column``."""
    return append(df.select(F.lit(name).alias(column), "*") for name, df in dfs.items())
