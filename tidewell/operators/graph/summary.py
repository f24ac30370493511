"""Graph-level summary statistics (size, density, extent and clustering) and per-node centralities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.graph.betweenness import betweenness
from tidewell.operators.graph.closeness import closeness
from tidewell.operators.graph.eigenvector import eigenvector_centrality
from tidewell.operators.graph.memberships import edge_memberships
from tidewell.operators.graph.network import Network, clustering, degrees
from tidewell.operators.joins import SaltedTable
from tidewell.runtime import run_concurrently


def graph_summary(edges: DataFrame) -> DataFrame:
    """Summarize a simple edge list in one row; radius, diameter and periphery are null for a disconnected graph."""
    clustering_df, closeness_df = run_concurrently(
        edges.sparkSession,
        lambda: clustering(Network.from_edges(edges)),
        lambda: closeness(edge_memberships(edges)),
    )
    by_eccentricity = clustering_df.join(closeness_df, "id").groupBy("eccentricity")
    agg_exprs = [
        "count(*) n",
        "sum(degree) ends",
        "min(n_reached) reached",
        "sum(clustering) clustering",
    ]
    is_connected = "min(reached) = sum(n) - 1"
    return by_eccentricity.agg(*map(F.expr, agg_exprs)).selectExpr(
        "coalesce(sum(n), 0) as n_nodes",
        "coalesce(sum(ends), 0) div 2 as n_edges",
        "sum(ends) / sum(n) / (sum(n) - 1) as density",
        f"{is_connected} as connected",
        f"if({is_connected}, min(eccentricity), null) as radius",
        f"if({is_connected}, max(eccentricity), null) as diameter",
        f"if({is_connected}, max_by(n, eccentricity), null) as n_periphery",
        "sum(clustering) / sum(n) as mean_clustering",
    )


def centralities(members: SaltedTable, graph: Network) -> DataFrame:
    """Compute the exact degree, betweenness, closeness and eigenvector centrality of every node."""
    betweenness_df, closeness_df, eigenvector_df = run_concurrently(
        members.rows.sparkSession,
        lambda: betweenness(graph),
        lambda: closeness(members),
        lambda: eigenvector_centrality(members),
    )
    joined = (
        degrees(graph)
        .join(betweenness_df, "id")
        .join(closeness_df, "id")
        .join(eigenvector_df, "id")
    )
    degree_expr = f"degree / {graph.nodes.count - 1} as degree_centrality"
    return joined.selectExpr(
        "id", degree_expr, "betweenness", "closeness", "centrality as eigenvector"
    )
