"""Tests that importing an edge list needs few scans, even when a hub node skews the join keys."""

import re

import pytest

from tests.support import assert_rows, read_rows
from tidewell.operators import joins
from tidewell.operators.graph.memberships import assign_node_ids
from tidewell.plans.edge_lists import import_edge_list
from tidewell.runtime import create_local_dataframe


@pytest.fixture(autouse=True)
def small_hubs(monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)


def test_import_scans_edges_twice_with_one_salted_join_per_endpoint(
    spark, tmp_path, plans
):
    (tmp_path / "list.csv").write_text(
        "from,to,weight\na,m,1\nm,b,2\nc,m,3\nm,x,4\ny,m,5\nm,z,6\nm,a,7\nq,q,1\n,r,1\n"
    )
    edges_df = import_edge_list(
        spark, str(tmp_path / "list.csv"), str(tmp_path / "out")
    )
    plan_text = "".join(plans)
    assert [
        plan_text.count(scan)
        for scan in ("FileScan csv", "FileScan parquet [src_name#")
    ] == [1, 2]
    assert [
        "_salt" in join_keys for join_keys in re.findall(r"Join (\[.*?\])", plan_text)
    ] == [True, True]
    edges_to_hub = [
        ("a", "m", 1, 4, 7, 2),
        ("b", "m", 2, 4, 2, 1),
        ("c", "m", 3, 4, 3, 1),
    ]
    assert_rows(
        edges_df,
        [
            *edges_to_hub,
            ("m", "x", 4, 5, 4, 1),
            ("m", "y", 4, 6, 5, 1),
            ("m", "z", 4, 7, 6, 1),
        ],
    )
    nodes = sorted(read_rows(tmp_path / "out/nodes"), key=lambda node: node["id"])
    assert nodes == [
        {"name": name, "id": node_id} for node_id, name in enumerate("abcmxyz", 1)
    ]


def test_import_without_valid_rows_returns_empty_graph(spark, tmp_path):
    (tmp_path / "list.csv").write_text("from,to,weight\na,a,1\na,a,1\na,,1\na,b,\n")
    assert_rows(
        import_edge_list(spark, str(tmp_path / "list.csv"), str(tmp_path / "out")), []
    )
    assert (
        read_rows(tmp_path / "out/nodes") == []
        and len(read_rows(tmp_path / "out/set_aside")) == 4
    )


def test_assign_node_ids_keeps_duplicates_self_loops_and_non_null_endpoints(spark):
    rows = [("b", "c"), ("b", "c"), ("b", "b"), ("a", None), (None, None), ("", "c")]
    edges_df, nodes_df = assign_node_ids(
        create_local_dataframe(spark, rows, "src string, dst string")
    )
    assert_rows(nodes_df, [("", 1), ("a", 2), ("b", 3), ("c", 4)])
    assert_rows(
        edges_df,
        [(3, 4, "b", "c"), (3, 4, "b", "c"), (3, 3, "b", "b"), (1, 4, "", "c")],
    )
