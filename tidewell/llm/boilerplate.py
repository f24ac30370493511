"""Removal of boilerplate lines shared by many sites, such as licence notices and cookie banners.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches support partial aggregation, so even a line
in a third of all documents costs only one sketch per task. Exact counts are computed only for lines whose estimate
is too close to the threshold to be reliable. All steps are native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrays import let
from tidewell.operators.joins import SaltedTable, broadcast_if_small
from tidewell.runtime import drop_materialized, materialize, materialize_with_count

# Skip the exact count when the estimate is more than this many standard errors from the threshold.
MARGIN_STANDARD_ERRORS = 6
LINE_PADDING = " \t\x0b\f\r"


def _explode_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Explode documents into one row per non-blank line, with its content hash, position and site hash."""
    site_name = (F.col(site) if isinstance(site, str) else site).cast("string")
    pages = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("version"),
        F.xxhash64(site_name).alias("site"),
    )
    lines = pages.select(
        "doc_id",
        "version",
        "site",
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(LINE_PADDING))
    return lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "line", F.xxhash64(trimmed_line)
    )


def _find_boilerplate_lines(
    lines: SaltedTable, min_sites: int, precision: int, keep_first: bool
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with ``keeper``: the ``doc_id`` that retains it, if any."""
    error_margin = max(
        1.0, min_sites * MARGIN_STANDARD_ERRORS * 1.04 / 2 ** (precision / 2)
    )
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    exempt_doc_id = (
        F.min("doc_id")
        if keep_first
        else F.lit(None).cast(lines.rows.schema["doc_id"].dataType)
    ).alias("keeper")
    line_stats = lines.rows.groupBy("line").agg(
        approx_sites.alias("n_sites"), F.count("*").alias("count"), exempt_doc_id
    )
    frequent_lines = line_stats.filter(
        (F.col("n_sites") >= min_sites - error_margin) & (F.col("count") >= min_sites)
    )
    candidates, n_candidates = materialize_with_count(frequent_lines)
    lines.sized_by(candidates, ["line"])

    is_above_margin = F.col("n_sites") > min_sites + error_margin
    borderline = broadcast_if_small(
        candidates.filter(~is_above_margin).select("line", "keeper"), n_candidates
    )
    exact_counts = (
        lines.join(borderline, ["line"])
        .groupBy("line", "keeper")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).select(
        "line", "keeper"
    )
    boilerplate = materialize(
        candidates.filter(is_above_margin).select("line", "keeper").union(confirmed)
    )
    drop_materialized(candidates)
    return broadcast_if_small(boilerplate, n_candidates)


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    precision: int = 10,
    keep_first: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct sites.

    With ``keep_first``, each such line is retained in the document with the smallest id that contains it, which
    preserves one copy of a widely syndicated article. A row with a null id is never chosen as that document.

    All input rows and columns are returned, plus ``n_lines`` and ``n_removed_lines``, which overwrite existing columns
    of the same name. Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
    Blank lines are kept, and repeats within one site count only once. Null text stays null and has zero lines. Rows
    with a null site count as one site; null or duplicate ids are supported. Very long texts are read in full, and
    empty input returns no rows. Each HyperLogLog sketch has ``2 ** precision`` registers.
    """
    lines = SaltedTable.of(_explode_lines(docs, site))
    boilerplate = _find_boilerplate_lines(lines, min_sites, precision, keep_first)
    lines_to_remove = lines.join(boilerplate, ["line"]).filter(
        "(doc_id = keeper) is not true"
    )
    removals_by_doc = materialize(
        lines_to_remove.groupBy("doc_id", "version").agg(
            F.collect_set("place").alias("places")
        )
    )
    drop_materialized(lines.rows)

    pages = docs.select(F.struct("*").alias("page"))
    text = F.col("page.text")
    removed_positions = F.col("places")
    join_condition = F.col("page.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64(text) == F.col("version")
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removed_positions
        )
        return F.array_join(
            F.transform(retained_positions, lambda pos: all_lines[pos]), "\n"
        )

    cleaned_page = (
        F.col("page")
        .withField(
            "text",
            F.when(removed_positions.isNull(), text).otherwise(
                let(F.split(text, "\n"), rebuild_text)
            ),
        )
        .withField(
            "n_lines",
            F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast("bigint"),
        )
        .withField(
            "n_removed_lines",
            F.coalesce(F.array_size(removed_positions), F.lit(0)).cast("bigint"),
        )
    )
    return (
        pages.join(removals_by_doc, join_condition, "left")
        .select(cleaned_page.alias("page"))
        .select("page.*")
    )
