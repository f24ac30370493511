"""Helpers for building small test datasets. All text is synthetic."""

import random
from itertools import accumulate, product

from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tidewell.runtime import create_local_dataframe

SYLLABLES = ["ba", "de", "fi", "go", "ku", "la", "me", "ni", "ño", "ru", "sa", "té"]
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)
]
CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "No Break É é 😀 中文",
    "w" * 30_000,
]


class ZipfTextGenerator:
    """Generates random text with Zipf-distributed word frequencies."""

    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def words(self, n):
        return self.random.choices(VOCABULARY, cum_weights=CUMULATIVE_WEIGHTS, k=n)

    def text(self, n):
        return " ".join(self.words(n))

    def edit(self, text, n_edits):
        """Replace ``n_edits`` randomly chosen words with unique tokens."""
        words = text.split(" ")
        for position in self.random.sample(range(len(words)), n_edits):
            words[position] = f"edit{self.random.getrandbits(40)}"
        return " ".join(words)


def table(spark, rows, schema="doc_id bigint, text string", clashing=()):
    """Create a three-partition DataFrame, adding the columns in ``clashing`` to test for name collisions."""
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *(F.lit(name).alias(name) for name in clashing))
    )


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_no_python_udfs(df):
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow")
        if keyword in get_physical_plan(df)
    ]
