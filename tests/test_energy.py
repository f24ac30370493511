import pytest

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    read_rows,
    runs,
    write_inputs,
)
from tidewell.plans import energy, energy_sql

CASES = [
    (energy.energy_panel_build, energy_sql.CLEAN_PANEL),
    (energy.energy_panel_profile, energy_sql.PANEL_PROFILE),
    (energy.renewable_share_stack, energy_sql.RENEWABLE_SHARE_STACK),
    (energy.consumption_by_source, energy_sql.CONSUMPTION_BY_SOURCE),
    (energy.top_electricity_producers, energy_sql.TOP_ELECTRICITY_PRODUCERS),
    (energy.top_biofuel_shares, energy_sql.TOP_BIOFUEL_SHARES),
    (energy.country_map_metrics, energy_sql.COUNTRY_MAP_METRICS),
    (energy.emission_class_features, energy_sql.CLASS_TABLE),
    (energy.energy_mix_features, energy_sql.MIX_TABLE),
    (energy.feature_correlations, energy_sql.FEATURE_CORRELATIONS),
    (energy.energy_mix_pair_density, energy_sql.MIX_PAIR_DENSITY),
]


def test_panel_builds_from_csv_and_overwrites_previous_output(spark, tmp_path):
    nan = float("nan")
    parquet_dir = write_inputs(
        tmp_path / "parquet",
        energy_panel=[
            (1, "Àrda, Rep. of", 2000, None, nan),
            (2, "Àrda, Rep. of", 2000, "AR", 5.0),
            (3, "Àrda, Rep. of", 1990),
            (4, None, 2001),
            (5, "Bree", 2001),
        ],
        emission_factors=[
            {"sheet_row": 2, "country": "Àrda, Rep. of", "v10": 9.0},
            {"sheet_row": 1, "country": "Àrda, Rep. of", "v10": 2.322},
            {"sheet_row": 3},
            {"sheet_row": 4, "country": " Bree"},
        ],
    )
    connection = connect_duckdb(parquet_dir)
    for name in ["energy_panel", "emission_factors"]:
        connection.execute(f"COPY {name} TO '{tmp_path}/{name}.csv' (HEADER)")

    energy.energy_panel_build(spark, parquet_dir, f"{tmp_path}/out")
    panel_df = energy.energy_panel_build(spark, str(tmp_path), f"{tmp_path}/out")

    assert_matches_sql(panel_df, connection, energy_sql.CLEAN_PANEL)
    stored_rows = sorted(
        (row["row_id"], row["gdp"], row["emission_factor"])
        for row in read_rows(tmp_path / "out/panel")
    )
    assert stored_rows == [(1, 0.0, 2.322), (2, 5.0, 2.322)]
    assert len(read_rows(tmp_path / "out/merged_panel")) == 3
