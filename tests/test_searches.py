"""Tests for multi-source breadth-first search, which packs each node's bitset words into one row."""

import pytest

from tests.support import assert_rows
from tidewell.operators.graph.closeness import estimate_closeness
from tidewell.operators.graph.extent import component_extents
from tidewell.operators.graph.memberships import MessagePasser, group_memberships


@pytest.fixture
def star(spark):
    """Build a star graph in which node 0 shares one group with each of the nodes 1 to 200."""
    return group_memberships(
        spark.range(1, 201).selectExpr("id as grp", "explode(array(0, id)) as id")
    )


@pytest.fixture
def rows_after_one_step(monkeypatch):
    counts, original_step = [], MessagePasser.step

    def spy_step(*args):
        state = original_step(*args)
        if not counts:
            counts.append(state.groupBy("id").count().agg({"count": "max"}).first()[0])
        return state

    monkeypatch.setattr(MessagePasser, "step", spy_step)
    return counts


def test_closeness_uses_one_state_row_per_node(star, rows_after_one_step):
    assert_rows(
        estimate_closeness(star),
        [(0, 1.0), *((leaf, 200 / 399) for leaf in range(1, 201))],
    )
    assert rows_after_one_step == [1]


def test_component_extents_use_one_state_row_per_node(star, rows_after_one_step):
    assert_rows(component_extents(star).components, [(0, 201, 1, 2, 200)])
    assert rows_after_one_step == [1]
