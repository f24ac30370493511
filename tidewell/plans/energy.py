"""Jobs that build and profile the country-year energy panel and derive feature tables from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import summaries, tables
from tidewell.operators.joins import semi_join
from tidewell.operators.ordering import first_per_key, with_position
from tidewell.runtime import materialize, new_scratch_path
from tidewell.sources.files import store
from tidewell.sources.tables import (
    CONSUMED_SOURCES,
    ELECTRICITY_SOURCES,
    ENERGY_MEASURES,
    MIX_SHARES,
    RENEWABLE_SOURCES,
    SHEET_COLUMNS,
    SHEET_FIRST_YEAR,
    load,
    read_stored_stage,
    load_word_list,
)

MERGED_YEARS = (1990, 2022)
ANALYSED_YEARS = (2000, 2022)

# A country-year whose emission factor is above this value is a high emitter.
HIGH_EMISSION_FACTOR = 2.322

CLASS_FEATURES = ELECTRICITY_SOURCES
MIX_FEATURES = ["emission_factor", *MIX_SHARES]

# Map each feature table column to its source column in the labelled panel.
CLASS_COLUMNS = {"label": "label"} | {
    source: f"{source}_elec_per_capita" for source in CLASS_FEATURES
}
MIX_COLUMNS = {"emission_factor": "emission_factor"} | {
    source: f"{source}_share_elec" for source in MIX_SHARES
}


def merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the energy panel with the emission factor sheet, deduplicated to the first row per country."""
    sheet = first_per_key(
        load(spark, data_dir, "emission_factors"), ["country"], ["sheet_row"]
    )
    factors = tables.unpivot_periods(
        sheet, ["country"], SHEET_COLUMNS, SHEET_FIRST_YEAR, "year", "emission_factor"
    )
    panel = tables.filter_rows(
        load(spark, data_dir, "energy_panel"), between={"year": MERGED_YEARS}
    )
    return panel.join(factors, ["country", "year"]).select(
        "row_id",
        "country",
        "year",
        "iso_code",
        "gdp",
        "emission_factor",
        *ENERGY_MEASURES,
    )


def clean_panel(merged: DataFrame) -> DataFrame:
    """Filter the merged panel to the analysis years and fill missing values with 0."""
    return tables.fill_missing(
        tables.filter_rows(merged, between={"year": ANALYSED_YEARS}).drop("iso_code")
    )


def load_analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned panel from storage or as a lazy plan, so that queries benefit from column pruning."""
    return read_stored_stage(spark, data_dir, "panel") or clean_panel(
        merged_panel(spark, data_dir)
    )


def _add_emission_label(panel: DataFrame) -> DataFrame:
    return tables.binarize(panel, "emission_factor", HIGH_EMISSION_FACTOR)


def _materialize_features(panel: DataFrame, columns: dict[str, str]) -> DataFrame:
    return materialize(
        tables.project(_add_emission_label(panel), {"row_id": "row_id", **columns})
    )


def build_classification_table(panel: DataFrame) -> DataFrame:
    """Label high emitters and min-max scale each source's per-capita electricity to [0, 1]."""
    return tables.minmax_scale(
        _materialize_features(panel, CLASS_COLUMNS), CLASS_FEATURES
    )


def build_mix_table(panel: DataFrame) -> DataFrame:
    """Min-max scale the emission factor and each source's electricity share to [0, 1]."""
    return tables.minmax_scale(_materialize_features(panel, MIX_COLUMNS), MIX_FEATURES)


def class_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classification features, or build them from the latest stage stored in ``data_dir``."""
    return read_stored_stage(
        spark, data_dir, "class_features"
    ) or build_classification_table(load_analysis_panel(spark, data_dir))


def mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the electricity mix features, or build them from the latest stage stored in ``data_dir``."""
    return read_stored_stage(spark, data_dir, "mix_features") or build_mix_table(
        load_analysis_panel(spark, data_dir)
    )


def energy_panel_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the energy data with the emission factors, clean the result and write both stages."""
    out_dir = out_dir or new_scratch_path(spark)
    merged = store(merged_panel(spark, data_dir), f"{out_dir}/merged_panel")
    return store(clean_panel(merged), f"{out_dir}/panel")


def energy_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and zero values per column of the merged panel to show the impact of zero-filling."""
    column_stats = summaries.profile(merged_panel(spark, data_dir).drop("row_id"))
    return column_stats.withColumn("n_zero_filled", F.expr("n_missing + n_zero"))


def renewable_share_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked chart bands for the solar, wind and hydro energy shares of each country-year."""
    share_columns = {source: f"{source}_share_energy" for source in RENEWABLE_SOURCES}
    bands = summaries.stack_shares(
        load_analysis_panel(spark, data_dir),
        ["row_id", "country", "year"],
        share_columns,
    )
    return bands.select(
        "row_id", "source", "country", "year", "share", "band_bottom", "band_top"
    )


def consumption_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot consumption into a yearly series per country and source, with a row number within each series."""
    keys = ["row_id", "country", "year"]
    columns = {key: key for key in keys} | {
        source: f"{source}_consumption" for source in CONSUMED_SOURCES
    }
    series = with_position(
        tables.project(load_analysis_panel(spark, data_dir), columns),
        ["year", "row_id"],
        ["country"],
    )
    return series.unpivot(
        [*keys, "position"], CONSUMED_SOURCES, "source", "consumption"
    ).select("row_id", "source", "country", "year", "position", "consumption")


def top_electricity_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean fossil and renewable shares for the top ten countries by mean electricity generation."""
    mean_columns = {
        "mean_generation": "electricity_generation",
        "mean_fossil_share": "fossil_share_elec",
        "mean_renewables_share": "renewables_share_elec",
    }
    countries = tables.filter_rows(
        load_analysis_panel(spark, data_dir), exclude={"country": ["World"]}
    )
    return summaries.top_groups(
        countries, "country", mean_columns, by="mean_generation"
    ).select("country", "position", *mean_columns)


def top_biofuel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by summed biofuel share, each with its percentage of the top-five total."""
    countries = tables.filter_rows(
        load_analysis_panel(spark, data_dir), exclude={"country": ["World", "Asia"]}
    )
    top_countries = summaries.top_share(countries, "country", "biofuel_share_elec")
    return top_countries.select("country", "position", "total", "percentage")


def country_map_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean emission factor and electricity demand for each map country, or null if it has no data."""
    regions = load_word_list(spark, data_dir, "map_country").toDF("country")
    matched_panel = semi_join(
        load_analysis_panel(spark, data_dir), regions, ["country"]
    )
    mean_columns = {
        "mean_emission_factor": "emission_factor",
        "mean_demand": "electricity_demand",
    }
    return summaries.region_means(regions, matched_panel, "country", mean_columns)


def emission_class_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the emission classifiers' feature table from the stored panel."""
    out_dir = out_dir or new_scratch_path(spark)
    panel = read_stored_stage(spark, data_dir, "panel") or store(
        load_analysis_panel(spark, data_dir), f"{out_dir}/panel"
    )
    return store(build_classification_table(panel), f"{out_dir}/class_features")


def energy_mix_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the electricity mix feature table for clustering from the stored panel."""
    out_dir = out_dir or new_scratch_path(spark)
    panel = read_stored_stage(spark, data_dir, "panel") or store(
        load_analysis_panel(spark, data_dir), f"{out_dir}/panel"
    )
    return store(build_mix_table(panel), f"{out_dir}/mix_features")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation matrices for both feature tables, skipping scaling because it does not affect Pearson's r."""
    datasets = {"class": CLASS_COLUMNS, "mix": MIX_COLUMNS}
    return summaries.correlation_matrices(
        _add_emission_label(load_analysis_panel(spark, data_dir)), datasets
    )


def energy_mix_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1D and 2D histograms of the electricity mix features for a scatter matrix."""
    return summaries.pair_density(
        build_mix_table(load_analysis_panel(spark, data_dir)), MIX_FEATURES
    )


JOBS = [
    energy_panel_build,
    energy_panel_profile,
    renewable_share_stack,
    consumption_by_source,
    top_electricity_producers,
    top_biofuel_shares,
    country_map_metrics,
    emission_class_features,
    energy_mix_features,
    feature_correlations,
    energy_mix_pair_density,
]
