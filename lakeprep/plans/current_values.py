"""Jobs over current values merged from all releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import analysis, grouping, releases, reshape
from lakeprep.session import source_lake
from lakeprep.sources.tables import export_lines, read_table


def current_values(spark: SparkSession, tables_dir: str, *datasets: str) -> DataFrame:
    """Current values of ``datasets``, or of all; only their lines are read."""
    lines = export_lines(spark, tables_dir)
    rows, _ = reshape.clean_exports(lines.where(F.col("dataset").isin(*datasets)) if datasets else lines)
    return releases.latest_values(rows)


def latest_indicator_values(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert every release into the persistent current-values table and return it.

    The table lives under ``table`` (default ``<lake>/current_values``); a
    rerun over files it has already merged leaves it unchanged.
    """
    rows, _ = reshape.clean_exports(export_lines(spark, tables_dir))
    version = releases.upsert_current_values(spark, rows, table or f"{source_lake(spark, tables_dir)}/current_values")
    return releases.read_current_values(spark, version)


def value_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = reshape.clean_exports(export_lines(spark, tables_dir))
    return releases.value_revisions(rows)


def gdp_per_capita_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.gdp_per_capita_panel(current_values(spark, tables_dir, analysis.POPULATION, analysis.GDP))


def female_population_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.female_population_share(current_values(spark, tables_dir, analysis.POPULATION, analysis.FEMALE_POPULATION))


def population_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.population_growth(current_values(spark, tables_dir, analysis.POPULATION))


def indicator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.indicator_coverage(current_values(spark, tables_dir), read_table(spark, tables_dir, "country_meta"))


def regional_population_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.regional_population_totals(
        current_values(spark, tables_dir, analysis.POPULATION), read_table(spark, tables_dir, "country_meta")
    )


def top_gdp_countries(spark: SparkSession, tables_dir: str, year: int = 2023, k: int = 25) -> DataFrame:
    return analysis.top_gdp_countries(
        current_values(spark, tables_dir, analysis.GDP), read_table(spark, tables_dir, "country_meta"), year, k
    )


def country_latest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.country_latest_year(current_values(spark, tables_dir))


def income_group_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.income_group_medians(current_values(spark, tables_dir, analysis.GDP_PER_CAPITA), read_table(spark, tables_dir, "country_meta"))


def population_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.population_trend_slope(current_values(spark, tables_dir, analysis.POPULATION))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_value_quantiles(current_values(spark, tables_dir))


def latest_values_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.latest_values_wide(current_values(spark, tables_dir))


# The lake's indicator datasets in their standard column order: population
# first, then GDP, then the other indicators as the exports list them.
STANDARD_DATASETS = (
    "population_data", "gdp_data", "gdp_per_capita_data", "population_growth_data", "urban_population_data",
    "female_population_data", "life_expectancy_data", "birth_rate_data", "death_rate_data", "inflation_data",
    "exports_data", "imports_data", "unemployment_data", "co2_data", "forest_area_data", "land_area_data",
    "electricity_access_data", "internet_use_data", "literacy_data", "gni_per_capita_data",
)


def indicator_datasets(spark: SparkSession, tables_dir: str) -> list[str]:
    """Dataset names of the indicator metadata (a small list), in a stable order.

    The standard datasets come first in their standard order, then any other
    dataset in name order, so the columns never depend on the table's row order.
    """
    meta = read_table(spark, tables_dir, "indicator_meta").select("dataset").distinct()
    names = {r["dataset"] for r in meta.collect()}
    return [d for d in STANDARD_DATASETS if d in names] + sorted(names.difference(STANDARD_DATASETS))


def country_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.country_year_panel(current_values(spark, tables_dir), indicator_datasets(spark, tables_dir))


def indicator_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-year value per dataset and country from its linear trend."""
    return analysis.indicator_forecast(current_values(spark, tables_dir))


def indicator_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year change of every indicator per country."""
    return analysis.indicator_growth(current_values(spark, tables_dir))


def indicator_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-country correlation of GDP per capita and life expectancy per year."""
    return analysis.indicator_correlation(current_values(spark, tables_dir, analysis.GDP_PER_CAPITA, "life_expectancy_data"), read_table(spark, tables_dir, "country_meta"))


def indicator_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current value there has been, with the period in which it was current."""
    rows, _ = reshape.clean_exports(export_lines(spark, tables_dir))
    return releases.value_history(rows)


def fill_indicator_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values with the years missing between known ones filled in."""
    return analysis.fill_gaps(current_values(spark, tables_dir))


def country_trend_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries grouped by how their population and GDP grew."""
    return grouping.country_trend_groups(gdp_per_capita_panel(spark, tables_dir), read_table(spark, tables_dir, "country_meta"))
