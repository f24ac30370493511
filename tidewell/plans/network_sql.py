"""DuckDB reference queries for the co-star network jobs, computed over all actor pairs."""

_CAST = "FROM film_cast WHERE actor_id IS NOT NULL AND film_id IS NOT NULL"
_NAMES = f"SELECT actor_id, min(actor) AS name {_CAST} GROUP BY actor_id"
_SEED_FILMS = f"SELECT film_id {_CAST} AND film IN (SELECT term FROM lookups WHERE list_name = 'cohort_film')"


def _edges_sql(condition: str) -> str:
    return f"""
    WITH credits AS (SELECT DISTINCT actor_id, film_id {_CAST} AND {condition})
    SELECT a.actor_id AS src, b.actor_id AS dst, count(*) AS shared_films, 2 * count(*) AS weight
    FROM credits a JOIN credits b ON a.film_id = b.film_id AND a.actor_id < b.actor_id GROUP BY ALL"""


def _named_edges_sql(edges_query: str) -> str:
    return f"""
    SELECT e.*, s.name AS src_name, d.name AS dst_name
    FROM ({edges_query}) e JOIN ({_NAMES}) s ON s.actor_id = src JOIN ({_NAMES}) d ON d.actor_id = dst"""


def _node_counts_sql(edges_query: str) -> str:
    return f"""
    WITH edges AS MATERIALIZED ({edges_query}),
    ends AS (SELECT unnest([src, dst]) AS actor_id FROM edges),
    corners AS (
        SELECT unnest([a.src, a.dst, b.dst]) AS actor_id
        FROM edges a JOIN edges b ON a.dst = b.src JOIN edges c ON c.src = a.src AND c.dst = b.dst
    )
    SELECT actor_id, degree, coalesce(triangles, 0) AS triangles
    FROM (SELECT actor_id, count(*) AS degree FROM ends GROUP BY ALL)
    LEFT JOIN (SELECT actor_id, count(*) AS triangles FROM corners GROUP BY ALL) USING (actor_id)"""


_IN_COHORT = f"film_id NOT IN ({_SEED_FILMS}) AND actor_id IN (SELECT actor_id {_CAST} AND film_id IN ({_SEED_FILMS}))"

COHORT_EDGES = f"SELECT src, dst, src_name, dst_name, shared_films, weight FROM ({_named_edges_sql(_edges_sql(_IN_COHORT))})"

COSTAR_EDGES = _edges_sql("true")

HEAVIEST_EDGES = f"""
SELECT src, dst, (row_number() OVER (ORDER BY weight DESC, src, dst))::INT AS position, src_name, dst_name, weight
FROM ({_named_edges_sql(COSTAR_EDGES)}) ORDER BY position LIMIT 10
"""

DEGREE_RANKING = f"""
SELECT actor_id, count(*) AS degree, count(*) / (count(*) OVER () - 1) AS centrality,
       row_number() OVER (ORDER BY count(*) DESC, actor_id) AS position
FROM (SELECT unnest([src, dst]) AS actor_id FROM ({COSTAR_EDGES})) GROUP BY actor_id
"""

LOCAL_CLUSTERING = f"""
SELECT *, if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering FROM ({_node_counts_sql(COSTAR_EDGES)})
"""

_REPEATED_EDGES = f"FROM ({COSTAR_EDGES}) WHERE weight > 2"

EGO_NETWORKS = f"""
SELECT ego, neighbour, weight, degree + 1 AS n_nodes, degree + triangles AS n_edges
FROM (SELECT unnest([src, dst]) AS ego, unnest([dst, src]) AS neighbour, weight FROM ({_REPEATED_EDGES}))
JOIN ({_node_counts_sql(_REPEATED_EDGES)}) ON actor_id = ego
"""

_ARCS = f"SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other FROM ({COSTAR_EDGES})"

COMPONENT_EXTENTS = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({_ARCS}),
paths(source, id, distance) USING KEY (source, id) AS (
    SELECT DISTINCT id, id, 0 FROM arcs
    UNION ALL
    SELECT DISTINCT p.source, a.other, p.distance + 1
    FROM paths p JOIN arcs a ON a.id = p.id ANTI JOIN recurring.paths r ON r.source = p.source AND r.id = a.other
),
nodes AS (SELECT min(id) AS component, max(distance) AS eccentricity FROM paths GROUP BY source),
rings AS (SELECT component, eccentricity, count(*) AS n FROM nodes GROUP BY ALL)
SELECT component, sum(n)::BIGINT AS n_nodes, min(eccentricity) AS radius, max(eccentricity) AS diameter,
       arg_max(n, eccentricity) AS n_periphery
FROM rings GROUP BY component
"""

# k-core decomposition: each iteration removes nodes with remaining degree <= k, or increases k if there are none.
CORE_NUMBERS = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({_ARCS}),
remaining(id, k) AS (
    SELECT DISTINCT id, 0::BIGINT FROM arcs
    UNION ALL
    SELECT id, greatest(k, min(count(*)) OVER ()) FROM remaining JOIN arcs USING (id)
    WHERE other IN (SELECT id FROM remaining) GROUP BY id, k QUALIFY count(*) > k
)
SELECT id AS actor_id, degree, max(k)::INT AS core_number
FROM remaining JOIN (SELECT id, count(*) AS degree FROM arcs GROUP BY id) USING (id) GROUP BY id, degree
"""
