"""Jobs that import a weighted edge list of named nodes and compute metrics on the stored network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.graph.memberships import (
    edge_memberships,
    assign_node_ids,
    to_undirected,
)
from tidewell.operators.graph.network import Network
from tidewell.operators.graph.summary import centralities, graph_summary
from tidewell.operators.ordering import top_k
from tidewell.operators.tables import project
from tidewell.runtime import drop_materialized, materialize, new_scratch_path
from tidewell.sources.files import (
    file_order_key,
    read_table,
    store,
    write_reports,
    write_table,
)

LINE_SCHEMA = "source string, target string, weight bigint"
NODE_SCHEMA = "name string, id bigint"
EDGE_SCHEMA = "source string, target string, source_id bigint, target_id bigint, weight bigint, n_lines bigint"

REJECTION_REASON_SQL = """case
    when coalesce(source, '') = '' or coalesce(target, '') = '' then 'missing_name'
    when source = target then 'loop'
    when weight is null then 'bad_weight' end"""


def import_edge_list(
    spark: SparkSession, path: str, out_dir: str | None = None, multiline: bool = False
) -> DataFrame:
    """Import a CSV edge list (source, target, weight) as an undirected network and report rejected rows.

    Duplicate edges take the weight of their last row, with files ordered by name. ``multiline`` allows line
    breaks in quoted names but limits parallelism to one task per file.
    """
    out_dir = out_dir or new_scratch_path(spark)
    raw_lines = read_table(spark, path, LINE_SCHEMA, "csv", multiline)
    lines = materialize(
        raw_lines.withColumns(
            {"place": file_order_key(), "fault": F.expr(REJECTION_REASON_SQL)}
        )
    )
    valid_lines = lines.filter("fault is null").withColumnsRenamed(
        {"source": "src", "target": "dst"}
    )
    edges, nodes = assign_node_ids(to_undirected(valid_lines, F.col("place")))
    write_reports(
        out_dir, nodes=nodes, set_aside=lines.filter("fault is not null").drop("place")
    )
    drop_materialized(lines)
    endpoint_columns = {
        "source": "src_name",
        "target": "dst_name",
        "source_id": "src",
        "target_id": "dst",
    }
    return store(
        project(edges, endpoint_columns | {"weight": "weight", "n_lines": "n_lines"}),
        f"{out_dir}/edges",
    )


def _read_stored_edges(spark: SparkSession, network_dir: str) -> DataFrame:
    return read_table(spark, f"{network_dir}/edges", EDGE_SCHEMA).selectExpr(
        "source_id src", "target_id dst", "weight"
    )


def store_summary(edges: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``summary`` and ``heaviest_edges`` tables for a simple graph and return the summary."""
    write_table(
        top_k(edges, [F.desc("weight"), "src", "dst"]), f"{out_dir}/heaviest_edges"
    )
    return store(graph_summary(edges), f"{out_dir}/summary")


def network_summary(
    spark: SparkSession, network_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an imported network's size, distance and clustering metrics and its top ten edges by weight."""
    return store_summary(
        _read_stored_edges(spark, network_dir), out_dir or new_scratch_path(spark)
    )


def network_centralities(spark: SparkSession, network_dir: str) -> DataFrame:
    """Compute degree, betweenness, closeness and eigenvector centrality for each node of an imported network."""
    edges = _read_stored_edges(spark, network_dir)
    scores = centralities(edge_memberships(edges), Network.from_edges(edges))
    return read_table(spark, f"{network_dir}/nodes", NODE_SCHEMA).join(scores, "id")


JOBS = [import_edge_list, network_summary, network_centralities]
