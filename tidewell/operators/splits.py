"""Exact, deterministic dataset splits. Sizes use integer arithmetic, and results do not depend on input partitioning."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ordering import Order, with_position

# Each fraction applies to the rows remaining after the preceding splits, and the row count is rounded down.
HOLDOUT_80_20 = {"train": Fraction(4, 5), "test": Fraction(1)}
HOLDOUT_70_30 = {"train": Fraction(7, 10), "test": Fraction(1)}
HOLDOUT_70_15_15 = {
    "train": Fraction(7, 10),
    "validation": Fraction(1, 2),
    "test": Fraction(1),
}


def ordered_split(
    df: DataFrame,
    order: Order,
    split_fractions: Mapping[str, Fraction],
    strata: Sequence[str] = (),
    column: str = "split",
) -> DataFrame:
    """Divide each stratum, sorted by ``order``, into contiguous splits sized by ``split_fractions``."""
    ranked = with_position(df, order, strata, position="_position", size="_n")
    cutoff_sql, cases = "0", []
    for name, fraction in split_fractions.items():
        cutoff_sql = f"({cutoff_sql} + (_n - {cutoff_sql}) * {fraction.numerator} div {fraction.denominator})"
        cases.append(F.when(F.expr(f"_position <= {cutoff_sql}"), name))
    return ranked.withColumn(column, F.coalesce(*cases)).drop("_position", "_n")


def random_split(
    df: DataFrame,
    key: str,
    split_fractions: Mapping[str, Fraction],
    strata: Sequence[str] = (),
    column: str = "split",
    seed: int = 0,
) -> DataFrame:
    """Split each stratum by ``split_fractions``, ordering rows by a seeded hash of the unique ``key``."""
    return ordered_split(
        df, [F.xxhash64(F.lit(seed), key), key], split_fractions, strata, column
    )


def assign_stratified_folds(
    df: DataFrame, order: Order, strata: Sequence[str], n_folds: int = 5
) -> DataFrame:
    """Add ``fold``, dividing each stratum, sorted by ``order``, into ``n_folds`` contiguous folds of near-equal size."""
    ranked = with_position(df, order, strata, position="_position", size="_n")
    return ranked.select(
        *df.columns, F.expr(f"int({n_folds} * (_position - 1) div _n) as fold")
    )
