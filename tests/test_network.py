import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_graph as plain
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    read_rows,
    runs,
    write_inputs,
)
from tidewell.operators.graph import cliques, memberships
from tidewell.operators.graph.closeness import closeness
from tidewell.operators.graph.components import connected_components
from tidewell.operators.graph.eigenvector import eigenvector_centrality
from tidewell.operators.graph.summary import graph_summary
from tidewell.plans import edge_lists, network, network_sql
from tidewell.runtime import create_local_dataframe

CASES = [
    (network.cohort_edges_build, network_sql.COHORT_EDGES),
    (network.costar_edges_upsert, network_sql.COSTAR_EDGES),
    (network.costar_top_edges, network_sql.HEAVIEST_EDGES),
    (network.costar_degree_ranking, network_sql.DEGREE_RANKING),
    (network.costar_clustering, network_sql.LOCAL_CLUSTERING),
    (network.costar_ego_networks, network_sql.EGO_NETWORKS),
]


@pytest.fixture(scope="module")
def cohort(duck):
    return plain.build_graph(
        duck.execute(
            f"SELECT src, dst, weight FROM ({network_sql.COHORT_EDGES})"
        ).fetchall()
    )


@pytest.fixture(scope="module")
def costars(duck):
    return plain.build_graph(
        duck.execute(
            f"SELECT src, dst, weight FROM ({network_sql.COSTAR_EDGES})"
        ).fetchall()
    )


def make_edges_df(spark, edges):
    return create_local_dataframe(
        spark,
        [(src, dst, 2) for src, dst in edges],
        "src bigint, dst bigint, weight bigint",
    )


def add_ranks(rows):
    return [
        (*row, rank)
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-round(row[-1], 9), row[0])), 1
        )
    ]


@pytest.mark.parametrize(
    "edges, expected",
    [
        ([(1, 2), (1, 3), (2, 3), (3, 4)], (4, 4, 2 / 3, True, 1, 2, 3, 7 / 12)),
        ([(1, 2), (3, 4)], (4, 2, 1 / 3, False, None, None, None, 0.0)),
        ([], (0, 0, None, None, None, None, None, None)),
    ],
    ids=["connected", "disconnected", "empty"],
)
def test_graph_summary_matches_hand_computed_values(spark, edges, expected):
    assert_rows(graph_summary(make_edges_df(spark, edges)), [expected])


def count_bridges(graph):
    home_ids = graph.nodes.rows.select("home").distinct()
    return graph.across_bridges(home_ids).count() - home_ids.count()


def test_clique_search_enumerates_triangles_only_in_k_core(spark, monkeypatch):
    row_counts = []
    closed_wedges = cliques.closed_wedges
    monkeypatch.setattr(
        cliques,
        "closed_wedges",
        lambda rows: row_counts.append(rows.count) or closed_wedges(rows),
    )
    triangle_strip = [(node, node + step) for node in range(5, 200) for step in (1, 2)]
    clique_df = cliques.maximum_clique(
        make_edges_df(spark, [*combinations(range(6), 2), *triangle_strip]), at_least=6
    )
    assert_rows(clique_df, [(node, 6) for node in range(6)])
    assert row_counts == [30]


def test_eigenvector_centrality_reports_non_convergence(spark):
    edges = [(1, 2, 1000), (3, 4, 1001), (4, 5, 1)]
    members = memberships.edge_memberships(
        create_local_dataframe(spark, edges, "src long, dst long, weight long")
    )
    expected = plain.eigenvector(plain.build_graph(edges))
    assert expected[0][2:] == (1000, False)
    assert_rows(eigenvector_centrality(members), expected)


def test_to_undirected_keeps_latest_weight_per_edge(spark):
    edges = create_local_dataframe(
        spark,
        [(1, 2, 5, 0), (2, 1, 3, 1), (4, 4, 9, 2)],
        "src long, dst long, weight long, line int",
    )
    assert_rows(memberships.to_undirected(edges, F.col("line")), [(1, 2, 3, 2)])


def test_node_ids_are_assigned_in_name_order(spark):
    rows = [("Cy", "Al", 2), ("Bo", "Cy", 4), (None, "Al", 2)]
    named_edges = create_local_dataframe(
        spark, rows, "src string, dst string, weight int"
    )
    edges, names = memberships.assign_node_ids(named_edges)
    assert_rows(names, [("Al", 1), ("Bo", 2), ("Cy", 3)])
    assert_rows(edges, [(3, 1, 2, "Cy", "Al"), (2, 3, 4, "Bo", "Cy")])


def test_long_path_across_partitions_forms_one_component(spark):
    ids = random.Random(0).sample(range(-500, 500), 1000)
    edges = make_edges_df(
        spark, [*zip(ids, ids[1:]), (700, 701), (701, 700), (900, 900)]
    ).repartition(16)
    expected = [(node, -500, 1000) for node in ids] + [
        (700, 700, 2),
        (701, 700, 2),
        (900, 900, 1),
    ]
    assert_rows(connected_components(edges), expected)


def test_edges_match_sql_with_small_tiles_low_weights_and_special_characters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(memberships, "TILE_MEMBERS", 4)
    names = ['Ana "Bo", Jr.', " padded ", "", None, "two\nlines", "back\\slash"]
    cast = [
        (actor, names[actor % 6], film, f"film {film}")
        for actor in range(15)
        for film in (actor % 2, 2)
    ]
    cast += [(None, "nobody", 0), (3, "a", None), (20, "solo", 5)]
    inputs = write_inputs(
        tmp_path / "dense", film_cast=cast, lookups=[("cohort_film", "film 2")]
    )
    assert_matches_sql(
        network.cohort_edges_build(spark, inputs),
        connect_duckdb(inputs),
        network_sql.COHORT_EDGES,
    )

    sparse_cast = [(actor, None, 0) for actor in range(30)] + [
        (1, None, 1),
        (29, None, 1),
        (-4, None, 1),
    ]
    inputs = write_inputs(tmp_path / "sparse", film_cast=sparse_cast)
    assert_matches_sql(
        network.costar_top_edges(spark, inputs),
        connect_duckdb(inputs),
        network_sql.HEAVIEST_EDGES,
    )


def test_edge_upsert_recovers_from_partially_written_batch_and_ingests_new_credits(
    spark, tmp_path
):
    cast = [
        (actor, spelling, film)
        for actor in range(8)
        for film in (actor % 3, 3)
        for spelling in "ab"
    ]
    inputs = write_inputs(tmp_path, film_cast=cast)
    out = tmp_path / "out"
    network.costar_edges_upsert(spark, inputs, str(out))
    for path in [
        *out.glob("edges/part=*/*"),
        *(out / "checkpoints/edges/commits").glob("*2*"),
    ]:
        path.unlink()
    write_inputs(tmp_path, film_cast=[*cast, cast[0], (9, "new", 3), (0, "a", 1)])
    resumed_df = network.costar_edges_upsert(spark, inputs, str(out))
    assert_matches_sql(resumed_df, connect_duckdb(inputs), network_sql.COSTAR_EDGES)


def test_imports_named_edge_list_and_computes_metrics_without_cast_data(
    spark, tmp_path
):
    input_dir = tmp_path / "lists"
    out = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(
        'from,to,weight\nBo,Al,1\n"Cy, Jr.",Bo,4\nAl,Al,2\n'
    )
    (input_dir / "2.csv").write_text(
        'from,to,weight\nAl,Bo,5\nAl,Bo,3\n,Al,2\n"",Al,2\nAl,Di,heavy\nal,"Cy, Jr.",2\n'
    )
    edge_lists.import_edge_list(spark, str(input_dir / "1.csv"), str(out))
    edges = edge_lists.import_edge_list(spark, str(input_dir), str(out))
    assert_rows(
        edges,
        [
            ("Al", "Bo", 1, 2, 3, 3),
            ("Bo", "Cy, Jr.", 2, 3, 4, 1),
            ("Cy, Jr.", "al", 3, 4, 2, 1),
        ],
    )
    rejection_counts = Counter(row["fault"] for row in read_rows(out / "set_aside"))
    assert rejection_counts == {"loop": 1, "missing_name": 2, "bad_weight": 1}
    assert_rows(
        edge_lists.network_summary(spark, str(out)), [(4, 3, 0.5, True, 2, 3, 2, 0.0)]
    )
    scores = edge_lists.network_centralities(spark, str(out)).select(
        "name", "betweenness", "closeness"
    )
    assert_rows(
        scores,
        [
            ("Al", 0.0, 0.5),
            ("Bo", 2 / 3, 0.75),
            ("Cy, Jr.", 2 / 3, 0.75),
            ("al", 0.0, 0.5),
        ],
    )
