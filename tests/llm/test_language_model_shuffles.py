"""Tests for the language model's shuffle behaviour."""

from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.samples import table
from tests.llm.test_language_model import ReferenceSuffixTree
from tests.support import assert_rows
from tidewell import runtime
from tidewell.llm.language_model import TreeConfig, fit_and_score

ROWS = [
    *[(1, "red fox runs north"), (None, "grey fox runs south")] * 20,
    (2, None),
    (3, ""),
    (None, None),
    (4, "fox"),
]


def iter_shuffled_columns(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    if node.nodeName() == "Exchange" and not node.child().toString().startswith(
        "LocalTableScan <empty>"
    ):
        yield set(node.schema().fieldNames())
    for index in range(node.children().size()):
        yield from iter_shuffled_columns(node.children().apply(index))


@pytest.fixture(scope="module")
def walk(spark):
    """Return the scores for ``ROWS`` and the columns of every shuffle upstream of a table write."""
    original_write = DataFrame.write.fget
    shuffles = []
    core_counts = count(8)

    def spy_write(df):
        shuffles.extend(iter_shuffled_columns(df._jdf.queryExecution().executedPlan()))
        return original_write(df)

    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(spy_write))
        # Simulate executors being added while the job runs.
        patch.setattr(runtime, "parallelism", lambda _: next(core_counts))
        scores = fit_and_score(table(spark, ROWS).repartition(4), F.lit(True))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    return scores, shuffles


def test_scores_match_reference_for_null_empty_and_duplicate_rows(walk):
    reference = ReferenceSuffixTree([text for _, text in ROWS], TreeConfig())
    assert_rows(
        walk[0].select("doc_id", "score"),
        [(doc_id, reference.score(text)) for doc_id, text in ROWS],
    )


def test_texts_and_states_are_not_shuffled(walk):
    assert walk[1] and not any(columns & {"spelling", "state"} for columns in walk[1])


def test_sharded_weights_are_not_reshuffled(walk):
    assert not any({"shard", "weight"} <= columns for columns in walk[1])
