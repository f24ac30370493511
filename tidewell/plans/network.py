"""Graph analytics jobs on the co-star network, for a seed-film cohort and for all actors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.graph import network
from tidewell.operators.graph.betweenness import betweenness
from tidewell.operators.graph.cliques import maximum_clique
from tidewell.operators.graph.closeness import closeness, estimate_closeness
from tidewell.operators.graph.communities import louvain
from tidewell.operators.graph.components import membership_components
from tidewell.operators.graph.cores import core_numbers
from tidewell.operators.graph.eigenvector import eigenvector_centrality
from tidewell.operators.graph.extent import component_extents
from tidewell.operators.graph.memberships import (
    cooccurrence_edges,
    expand_cohort,
    group_memberships,
    to_undirected,
)
from tidewell.operators.graph.network import Network
from tidewell.operators.graph.summary import centralities
from tidewell.operators.joins import SaltedTable, enrich, semi_join
from tidewell.operators.ordering import with_position
from tidewell.plans.edge_lists import store_summary
from tidewell.runtime import materialize, new_scratch_path
from tidewell.sources.files import file_order_key, store, write_table
from tidewell.sources.tables import load, read_stored_stage, load_word_list
from tidewell.streaming.inbox import (
    REPLAY_BATCHES,
    backfill,
    process_available,
    make_range_splitter,
    read_inbox,
)
from tidewell.streaming.network import StoredNetwork

# Each shared film counts twice, once per actor in the pair.
WEIGHT_PER_FILM = 2
CORE_DEGREE = 15
BETWEENNESS_PIVOTS = 384


def _to_memberships(cast: DataFrame) -> DataFrame:
    return cast.dropna(subset=["actor_id", "film_id"]).withColumnsRenamed(
        {"actor_id": "id", "film_id": "grp"}
    )


def _load_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _to_memberships(load(spark, data_dir, "film_cast"))


def _load_all_memberships(spark: SparkSession, data_dir: str) -> SaltedTable:
    return group_memberships(_load_credits(spark, data_dir), WEIGHT_PER_FILM)


def _load_cohort_memberships(spark: SparkSession, data_dir: str) -> SaltedTable:
    """Load the film memberships of actors in the seed films, excluding the seed films themselves."""
    cast = _load_credits(spark, data_dir)
    seed_credits = semi_join(
        cast, load_word_list(spark, data_dir, "cohort_film").toDF("film"), ["film"]
    )
    return group_memberships(expand_cohort(cast, seed_credits), WEIGHT_PER_FILM)


def _with_actor_names(edges: DataFrame, cast: DataFrame) -> DataFrame:
    """Add ``src_name`` and ``dst_name``, using each actor's lexicographically smallest name."""
    names = materialize(cast.groupBy("id").agg(F.min("actor").alias("name")))
    for endpoint in ("dst", "src"):
        edges = enrich(edges, names.toDF(endpoint, f"{endpoint}_name"), [endpoint])
    return edges


def _rename_id_to_actor_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "actor_id")


def _rank_by_score(scores: DataFrame, score: str) -> DataFrame:
    """Rank by descending score, rounded so that floating-point summation order does not break ties."""
    return _rename_id_to_actor_id(
        with_position(scores, [F.round(score, 9).desc(), "id"])
    )


def cohort_edges_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cohort's co-star edge list as CSV, weighted by shared films other than the seed films."""
    memberships = _load_cohort_memberships(spark, data_dir).rows
    edges = _with_actor_names(
        cooccurrence_edges(memberships),
        semi_join(_load_credits(spark, data_dir), memberships, ["id"]),
    )
    edge_list = edges.selectExpr(
        "src", "dst", "src_name", "dst_name", "shared as shared_films", "weight"
    )
    return store(edge_list, f"{out_dir or new_scratch_path(spark)}/cohort_edges", "csv")


def cohort_graph_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load or build the cohort graph and write its size, extent, clustering and top ten edges by weight."""
    out_dir = out_dir or new_scratch_path(spark)
    edge_list = read_stored_stage(
        spark, data_dir, "cohort_edges"
    ) or cohort_edges_build(spark, data_dir, out_dir)
    return store_summary(
        materialize(to_undirected(edge_list, file_order_key()).drop("n_lines")), out_dir
    )


def cohort_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cohort actors by exact betweenness centrality."""
    return _rank_by_score(
        betweenness(
            Network.from_memberships(_load_cohort_memberships(spark, data_dir))
        ),
        "betweenness",
    )


def cohort_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cohort actors by exact closeness centrality and include their eccentricity."""
    return _rank_by_score(
        closeness(_load_cohort_memberships(spark, data_dir)), "closeness"
    )


def cohort_centralities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree, betweenness, closeness and eigenvector centrality for each cohort actor."""
    memberships = _load_cohort_memberships(spark, data_dir)
    return _rename_id_to_actor_id(
        centralities(memberships, Network.from_memberships(memberships))
    )


def cohort_maximum_clique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the cohort graph's maximum clique."""
    memberships = _load_cohort_memberships(spark, data_dir).rows
    edges, (max_cast_size,) = (
        materialize(cooccurrence_edges(memberships)),
        memberships.agg(F.max("size")).first(),
    )
    clique = materialize(maximum_clique(edges, at_least=max_cast_size or 2))
    candidate_edges = semi_join(edges, clique.withColumnRenamed("id", "src"), ["src"])
    return candidate_edges.join(clique.withColumnRenamed("id", "dst"), "dst").select(
        "src", "dst", "weight", "clique_size"
    )


def follow_credits(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Incrementally merge new files from ``<inbox>/film_cast`` into the stored co-star network."""
    stored_network = StoredNetwork(spark, out_dir)
    stream = _to_memberships(read_inbox(spark, inbox, "film_cast"))
    process_available(
        stream,
        f"{out_dir}/checkpoints/edges",
        lambda df, batch_id: stored_network.merge(batch_id, df),
    )
    edges = stored_network.edges.read().withColumnRenamed("shared", "shared_films")
    return edges.withColumn("weight", WEIGHT_PER_FILM * F.col("shared_films"))


def costar_edges_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing credits into the stored co-star network; a film's credits may span several batches."""
    batch_key = F.pmod(
        F.xxhash64("actor_id", "actor", "film_id"), F.lit(REPLAY_BATCHES)
    )
    return backfill(
        spark,
        data_dir,
        out_dir,
        follow_credits,
        film_cast=make_range_splitter(batch_key),
    )


def costar_top_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten actor pairs with the most shared films."""
    top_edges = materialize(
        network.heaviest_edges(_load_all_memberships(spark, data_dir))
    )
    cast = semi_join(
        _load_credits(spark, data_dir),
        top_edges.selectExpr("explode(array(src, dst)) as id"),
        ["id"],
    )
    return _with_actor_names(top_edges, cast).select(
        "src", "dst", "position", "src_name", "dst_name", "weight"
    )


def costar_degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all actors by degree (number of distinct co-stars)."""
    graph = Network.from_memberships(_load_all_memberships(spark, data_dir))
    scores = network.degrees(graph).selectExpr(
        "id", "degree", f"degree / {graph.nodes.count - 1} as centrality"
    )
    return _rank_by_score(scores, "degree")


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star network."""
    return _rename_id_to_actor_id(
        membership_components(_load_all_memberships(spark, data_dir))
    )


def costar_component_extent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the exact radius and diameter of each connected component and write its peripheral nodes."""
    extents = component_extents(_load_all_memberships(spark, data_dir))
    write_table(
        _rename_id_to_actor_id(extents.periphery),
        f"{out_dir or new_scratch_path(spark)}/periphery",
    )
    return extents.components


def costar_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's local clustering coefficient."""
    return _rename_id_to_actor_id(
        network.clustering(
            Network.from_memberships(_load_all_memberships(spark, data_dir))
        )
    )


def costar_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's weighted eigenvector centrality."""
    return _rename_id_to_actor_id(
        eigenvector_centrality(_load_all_memberships(spark, data_dir))
    )


def costar_k_core(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the actors in the k-core (k=15) and write the edges between them."""
    memberships = _load_all_memberships(spark, data_dir)
    core = network.k_core(Network.from_memberships(memberships), CORE_DEGREE)
    core_edges = cooccurrence_edges(semi_join(memberships.rows, core, ["id"]))
    write_table(core_edges, f"{out_dir or new_scratch_path(spark)}/core_edges")
    return _rename_id_to_actor_id(core)


def costar_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's core number, the largest k for which they belong to the k-core."""
    return _rename_id_to_actor_id(
        core_numbers(Network.from_memberships(_load_all_memberships(spark, data_dir)))
    )


def costar_ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each actor's ego network from edges with at least two shared films."""
    return network.ego_networks(
        network.repeated_edges(_load_all_memberships(spark, data_dir))
    )


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the co-star network with the Louvain algorithm."""
    return _rename_id_to_actor_id(louvain(_load_all_memberships(spark, data_dir)))


def costar_betweenness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each actor's betweenness centrality using shortest paths from a set of pivot nodes."""
    return _rename_id_to_actor_id(
        betweenness(
            Network.from_memberships(_load_all_memberships(spark, data_dir)),
            BETWEENNESS_PIVOTS,
        )
    )


def costar_closeness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each actor's closeness centrality from distances to pivot nodes in the same component."""
    return _rename_id_to_actor_id(
        estimate_closeness(_load_all_memberships(spark, data_dir))
    )


JOBS = [
    cohort_edges_build,
    cohort_graph_summary,
    cohort_betweenness,
    cohort_closeness,
    cohort_centralities,
    cohort_maximum_clique,
    follow_credits,
    costar_edges_upsert,
    costar_top_edges,
    costar_degree_ranking,
    costar_components,
    costar_component_extent,
    costar_clustering,
    costar_eigenvector,
    costar_k_core,
    costar_core_numbers,
    costar_ego_networks,
    costar_communities,
    costar_betweenness_approx,
    costar_closeness_approx,
]
