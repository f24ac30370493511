"""Order-preserving lookup of tokens in a table of terms."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from tidewell.functions.arrays import collect_in_order, let, empty_if_null
from tidewell.operators.joins import SaltedTable, append
from tidewell.runtime import collect_if_small, materialize

MAX_INLINE_TERMS = 50_000
MAX_INLINE_ENTRY_BYTES = 512


class Lexicon:
    """A lookup table from ``term``, which must be unique and non-null, to ``value``.

    A table within ``MAX_INLINE_TERMS`` and ``MAX_INLINE_ENTRY_BYTES`` is inlined in the plan as a literal, so lookups
    need no Python UDF or shuffle. A larger table is joined to the exploded tokens, with frequent tokens salted.
    """

    def __init__(self, entries: DataFrame):
        entries = entries.select("term", "value")
        entry_json = F.to_json(F.struct("term", "value"))
        inline_json = F.when(
            F.octet_length(entry_json) <= MAX_INLINE_ENTRY_BYTES, entry_json
        )
        rows = collect_if_small(
            entries.select(F.hash("term"), inline_json), MAX_INLINE_TERMS
        )
        can_inline = rows is not None and all(payload for _, payload in rows)
        self._entries = None if can_inline else materialize(entries)
        if can_inline:
            # Map lookups in Spark are linear scans, so the literal is an array of small maps indexed by hash.
            buckets = [{} for _ in range(len(rows) // 4 + 1)]
            for term_hash, payload in rows:
                fields = json.loads(payload)
                buckets[term_hash % len(buckets)][fields["term"]] = fields.get("value")
            schema = ArrayType(MapType(StringType(), entries.schema["value"].dataType))
            self._buckets = F.from_json(F.lit(json.dumps(buckets)), schema)
            self._n_buckets = len(buckets)

    def lookup(
        self, df: DataFrame, key: str, tokens: Column | str, output_col: str
    ) -> DataFrame:
        """Add the array ``output_col`` with each token's value, or null if unmatched; ``key`` must be unique."""
        if self._entries is None:
            return df.withColumn(
                output_col, F.transform(tokens, lambda token: self._value(token))
            )
        exploded = SaltedTable.of(
            df.select(key, F.posexplode(tokens).alias("place", "term"))
        )
        joined_df = exploded.join(self._entries, ["term"], "left")
        values_df = joined_df.groupBy(key).agg(
            collect_in_order("value", "place").alias(output_col)
        )
        return df.join(values_df, key, "left").withColumn(
            output_col, empty_if_null(output_col)
        )

    def _value(self, token: Column) -> Column:
        return F.try_element_at(
            F.get(self._buckets, F.pmod(F.hash(token), self._n_buckets)), token
        )


def replace_tokens(
    df: DataFrame, key: str, column: str, replacements: Lexicon
) -> DataFrame:
    """Replace each token in the array ``column`` that has a value in ``replacements``, non-recursively."""
    enriched_df = replacements.lookup(df, key, column, "_replacements")
    return enriched_df.withColumn(
        column, F.zip_with("_replacements", column, F.nvl)
    ).drop("_replacements")


def replace_nested_tokens(
    df: DataFrame, key: str, column: str, replacements: Lexicon
) -> DataFrame:
    """Apply ``replace_tokens`` to an array of token arrays, preserving its shape."""

    def unflatten(flat: Column, nested: Column) -> Column:
        starts = F.aggregate(
            nested,
            F.lit([1]),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + F.size(x)),
        )
        return F.zip_with(
            nested,
            F.slice(starts, 1, F.size(nested)),
            lambda x, start: F.slice(flat, start, F.size(x)),
        )

    replaced_df = replace_tokens(
        df.withColumn("_flat", F.flatten(column)), key, "_flat", replacements
    )
    return replaced_df.withColumn(
        column, let("_flat", lambda flat: unflatten(flat, F.col(column)))
    ).drop("_flat")


def build_normalization_lexicon(
    stop_words: DataFrame | None = None, lemmas: DataFrame | None = None
) -> Lexicon:
    """Build a lexicon of stop words (term), mapped to "", and lemmas (term, lemma); stop words take precedence."""
    sources = [(stop_words, "'' as value"), (lemmas, "lemma as value")]
    entries = append(
        df.selectExpr("term", value_expr)
        for df, value_expr in sources
        if df is not None
    )
    return Lexicon(entries.groupBy("term").agg(F.min("value").alias("value")))
