"""DuckDB reference queries for the energy panel jobs."""

from tidewell.plans.energy import CLASS_FEATURES, MIX_FEATURES, MIX_SHARES
from tidewell.sources.tables import CONSUMED_SOURCES, ENERGY_MEASURES, SHEET_COLUMNS

_METRIC_COLUMNS = ["gdp", "emission_factor", *ENERGY_MEASURES]


def _minmax_scale_sql(column: str, alias: str) -> str:
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0) AS {alias}"


def _column_profile_sql(
    column: str, missing_predicate: str, zero_predicate: str
) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({missing_predicate}) AS n_missing, count(*) FILTER ({zero_predicate}) AS n_zero
    FROM merged"""


MERGED_PANEL = f"""
SELECT p.*, [{", ".join(SHEET_COLUMNS)}][p.year - 1989] AS emission_factor
FROM energy_panel p
JOIN (FROM emission_factors QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY country)) s ON p.country = s.country
WHERE p.year BETWEEN 1990 AND 2022
"""

CLEAN_PANEL = f"""
SELECT row_id, country, year, {", ".join(f"if(NOT isnan({name}), {name}, 0) AS {name}" for name in _METRIC_COLUMNS)}
FROM ({MERGED_PANEL}) WHERE year >= 2000
"""

_COLUMN_PROFILE_QUERIES = [
    *(
        _column_profile_sql(name, f"{name} IS NULL", "false")
        for name in ["country", "iso_code"]
    ),
    *(
        _column_profile_sql(name, f"{name} IS NULL OR isnan({name})", f"{name} = 0")
        for name in ["year", *_METRIC_COLUMNS]
    ),
]

PANEL_PROFILE = f"""
WITH merged AS ({MERGED_PANEL})
SELECT column_name, n_rows, (count(*) OVER ())::INT AS n_columns, n_missing, n_zero, n_missing + n_zero AS n_zero_filled
FROM ({" UNION ALL ".join(_COLUMN_PROFILE_QUERIES)})
"""

RENEWABLE_SHARE_STACK = f"""
SELECT row_id, source, country, year, share, band_bottom, band_bottom + share AS band_top
FROM (
    SELECT row_id, country, year, unnest(['solar', 'wind', 'hydro']) AS source,
           unnest([solar_share_energy, wind_share_energy, hydro_share_energy]) AS share,
           unnest([0, solar_share_energy, solar_share_energy + wind_share_energy]) AS band_bottom
    FROM ({CLEAN_PANEL})
)
"""

CONSUMPTION_BY_SOURCE = f"""
SELECT row_id, source, country, year,
       row_number() OVER (PARTITION BY country, source ORDER BY year, row_id) AS position, consumption
FROM (
    SELECT row_id, country, year, unnest({CONSUMED_SOURCES}) AS source,
           unnest([{", ".join(f"{source}_consumption" for source in CONSUMED_SOURCES)}]) AS consumption
    FROM ({CLEAN_PANEL})
)
"""

TOP_ELECTRICITY_PRODUCERS = f"""
SELECT country, (row_number() OVER (ORDER BY avg(electricity_generation) DESC, country))::INT AS position,
       avg(electricity_generation) AS mean_generation, avg(fossil_share_elec) AS mean_fossil_share,
       avg(renewables_share_elec) AS mean_renewables_share
FROM ({CLEAN_PANEL}) WHERE country <> 'World' GROUP BY country ORDER BY position LIMIT 10
"""

TOP_BIOFUEL_SHARES = f"""
SELECT *, 100 * total / nullif(sum(total) OVER (), 0) AS percentage
FROM (
    SELECT country, (row_number() OVER (ORDER BY round(sum(biofuel_share_elec), 6) DESC, country))::INT AS position,
           sum(biofuel_share_elec) AS total
    FROM ({CLEAN_PANEL}) WHERE country NOT IN ('World', 'Asia') GROUP BY country ORDER BY position LIMIT 5
)
"""

COUNTRY_MAP_METRICS = f"""
SELECT m.term AS country, count(row_id) AS n_rows, avg(emission_factor) AS mean_emission_factor,
       avg(electricity_demand) AS mean_demand
FROM lookups m LEFT JOIN ({CLEAN_PANEL}) p ON p.country = m.term
WHERE m.list_name = 'map_country' GROUP BY m.term
"""

CLASS_TABLE = f"""
SELECT row_id, (emission_factor > 2.322)::INT AS label,
       {", ".join(_minmax_scale_sql(f"{name}_elec_per_capita", name) for name in CLASS_FEATURES)}
FROM ({CLEAN_PANEL})
"""

MIX_TABLE = f"""
SELECT row_id, {_minmax_scale_sql("emission_factor", "emission_factor")},
       {", ".join(_minmax_scale_sql(f"{name}_share_elec", name) for name in MIX_SHARES)}
FROM ({CLEAN_PANEL})
"""

_UNPIVOTED_MIX = f"""
SELECT row_id, unnest({MIX_FEATURES}) AS name, unnest([{", ".join(MIX_FEATURES)}]) AS x FROM ({MIX_TABLE})
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT 'class' AS dataset, row_id, unnest({["label", *CLASS_FEATURES]}) AS name,
           unnest([label, {", ".join(CLASS_FEATURES)}]) AS x
    FROM ({CLASS_TABLE})
    UNION ALL SELECT 'mix', * FROM ({_UNPIVOTED_MIX})
)
SELECT dataset, a.name AS column_a, b.name AS column_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
FROM cells a JOIN cells b USING (dataset, row_id) GROUP BY ALL
"""

MIX_PAIR_DENSITY = f"""
WITH bins AS (SELECT row_id, name, least(9, floor(10 * x + 1e-9))::INT AS bin FROM ({_UNPIVOTED_MIX}))
SELECT a.name AS column_a, b.name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n_rows
FROM bins a JOIN bins b ON a.row_id = b.row_id AND a.name <= b.name GROUP BY ALL
"""
