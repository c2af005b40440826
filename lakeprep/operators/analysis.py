"""Analyses over current values (one row per dataset, country and year).

Two datasets are combined by conditional aggregation over one shuffle on
(country_code, year) rather than by a self-join, and country metadata, a
lookup table of a few hundred rows, joins through a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


POPULATION = "population_data"
GDP = "gdp_data"
GDP_PER_CAPITA = "gdp_per_capita_data"
FEMALE_POPULATION = "female_population_data"


def _pair(latest: DataFrame, first: str, second: str) -> DataFrame:
    """Rows of (country_code, year) present in both datasets, side by side."""
    both = latest.where(F.col("dataset").isin(first, second)).groupBy("country_code", "year").agg(
        F.max(F.when(F.col("dataset") == first, F.col("value"))).alias("_a"),
        F.max(F.when(F.col("dataset") == second, F.col("value"))).alias("_b"),
        F.max(F.when(F.col("dataset") == first, F.col("country_name"))).alias("_name"),
    )
    return both.where(F.col("_a").isNotNull() & F.col("_b").isNotNull())


def gdp_per_capita_panel(latest: DataFrame) -> DataFrame:
    pair = _pair(latest, POPULATION, GDP)
    return pair.select(
        "country_code",
        "year",
        F.col("_name").alias("country_name"),
        F.col("_a").alias("population"),
        F.col("_b").alias("gdp"),
        F.when(F.col("_a") != 0, F.col("_b") / F.col("_a")).alias("gdp_per_capita"),
    )


def female_population_share(latest: DataFrame) -> DataFrame:
    pair = _pair(latest, POPULATION, FEMALE_POPULATION)
    return pair.select(
        "country_code",
        "year",
        F.col("_a").alias("total"),
        F.col("_b").alias("female"),
        F.when(F.col("_a") != 0, 100.0 * F.col("_b") / F.col("_a")).alias("female_share_pct"),
    )


def population_growth(latest: DataFrame) -> DataFrame:
    """Year-on-year change; a missing year gives nulls in the next one.

    A country has at most one row per year, so each window group is bounded
    by the number of years.
    """
    pop = latest.where(F.col("dataset") == POPULATION).select("country_code", "year", "value")
    w = Window.partitionBy("country_code").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_val = F.lag("value").over(w)
    out = pop.select(
        "country_code",
        "year",
        "value",
        F.when(prev_year == F.col("year") - 1, prev_val).alias("prev_value"),
    )
    return out.select(
        "*",
        (F.col("value") - F.col("prev_value")).alias("change"),
        F.when(F.col("prev_value") != 0, 100.0 * (F.col("value") / F.col("prev_value") - 1)).alias("growth_pct"),
    )


def _with_meta(latest: DataFrame, country_meta: DataFrame, how: str = "inner") -> DataFrame:
    meta = country_meta.select("country_code", "region", "income_group", "is_aggregate")
    return latest.join(meta, "country_code", how)


def indicator_coverage(latest: DataFrame, country_meta: DataFrame) -> DataFrame:
    """Countries, aggregates and unknown codes with a value, per dataset and year.

    Current values are unique per (dataset, country_code, year), so counting
    rows counts distinct codes.
    """
    joined = _with_meta(latest.select("dataset", "country_code", "year"), country_meta, "left")
    agg = F.col("is_aggregate")
    return joined.groupBy("dataset", "year").agg(
        F.sum(F.when(agg == F.lit(False), 1).otherwise(0)).cast("bigint").alias("n_countries"),
        F.sum(F.when(agg == F.lit(True), 1).otherwise(0)).cast("bigint").alias("n_aggregates"),
        F.sum(F.when(agg.isNull(), 1).otherwise(0)).cast("bigint").alias("n_unknown"),
    )


def regional_population_totals(latest: DataFrame, country_meta: DataFrame) -> DataFrame:
    pop = latest.where(F.col("dataset") == POPULATION)
    joined = _with_meta(pop, country_meta).where(~F.col("is_aggregate") & F.col("region").isNotNull())
    return joined.groupBy("region", "year").agg(
        F.sum("value").alias("population"),
        F.count(F.lit(1)).alias("n_countries"),
    )


def top_gdp_countries(latest: DataFrame, country_meta: DataFrame, year: int = 2023, k: int = 25) -> DataFrame:
    """The k largest current GDP values of one year, countries only."""
    countries = country_meta.where(~F.col("is_aggregate")).select("country_code").distinct()
    gdp = latest.where((F.col("dataset") == GDP) & (F.col("year") == year)).join(countries, "country_code", "left_semi")
    top = gdp.orderBy(F.col("value").desc(), F.col("country_code").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("country_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "country_code", "country_name", "value")


def country_latest_year(latest: DataFrame) -> DataFrame:
    grouped = latest.groupBy("dataset", "country_code").agg(
        F.max(F.struct("year", "value")).alias("_last"),
        F.count(F.lit(1)).alias("n_years"),
    )
    return grouped.select(
        "dataset",
        "country_code",
        F.col("_last")["year"].alias("latest_year"),
        F.col("_last")["value"].alias("value"),
        "n_years",
    )


def income_group_medians(latest: DataFrame, country_meta: DataFrame) -> DataFrame:
    """Exact median of GDP per capita per income group and year."""
    rows = latest.where(F.col("dataset") == GDP_PER_CAPITA)
    joined = _with_meta(rows, country_meta).where(~F.col("is_aggregate") & F.col("income_group").isNotNull())
    return joined.groupBy("income_group", "year").agg(
        F.median("value").alias("median"),
        F.count(F.lit(1)).alias("n_countries"),
    )


def population_trend_slope(latest: DataFrame) -> DataFrame:
    """Ordinary least-squares line value = intercept + slope * year per country."""
    pop = latest.where(F.col("dataset") == POPULATION)
    grouped = pop.groupBy("country_code").agg(
        F.regr_slope("value", "year").alias("slope"),
        F.regr_intercept("value", "year").alias("intercept"),
        F.count(F.lit(1)).alias("n_years"),
        F.avg("value").alias("mean_value"),
        F.count_distinct("year").alias("_years"),
    )
    return grouped.where(F.col("_years") >= 2).drop("_years")


def approx_value_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 per dataset and year; rank error 1/accuracy."""
    grouped = latest.groupBy("dataset", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        "dataset", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def latest_values_wide(latest: DataFrame, start: int = 2010, stop: int = 2025) -> DataFrame:
    """Current values back in the wide shape, one column per year."""
    years = list(range(start, stop))
    wide = latest.groupBy("dataset", "country_code").pivot("year", years).agg(F.first("value"))
    return wide.select("dataset", "country_code", *[F.col(str(y)).cast("double").alias(str(y)) for y in years])


def country_year_panel(latest: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """One row per (country_code, year), one value column per dataset."""
    wide = latest.groupBy("country_code", "year").pivot("dataset", list(datasets)).agg(F.first("value"))
    return wide.select("country_code", "year", *[F.col(d).cast("double").alias(d) for d in datasets])


def indicator_forecast(latest: DataFrame, window_years: int | None = None) -> DataFrame:
    """Next-year forecast per dataset and country from a local linear trend.

    Fits value = a + b * year by least squares over all years of the country
    with a value, or only the last ``window_years``, and extrapolates one
    year past its latest year.  With one year only, the forecast repeats it.
    """
    key = ["dataset", "country_code"]
    if window_years is not None:
        # A window over one dataset and country (at most one row per year)
        # finds its latest year; the fit then groups on the same key, so the
        # current values are computed once and shuffled once.
        last_year = F.max("year").over(Window.partitionBy(*key))
        latest = latest.withColumn("_last_year", last_year).where(F.col("year") > F.col("_last_year") - window_years)
    fit = latest.groupBy(*key).agg(
        F.max(F.struct("year", "value")).alias("_last"),
        F.regr_slope("value", "year").alias("slope"),
        F.regr_intercept("value", "year").alias("intercept"),
        F.count(F.lit(1)).alias("n_years"),
    )
    target = F.col("_last")["year"] + 1
    forecast = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * target).otherwise(
        F.col("_last")["value"]
    )
    return fit.select(
        *key,
        F.col("_last")["year"].alias("last_year"),
        F.col("_last")["value"].alias("last_value"),
        target.cast("int").alias("forecast_year"),
        forecast.alias("forecast_value"),
        "slope",
        "n_years",
    )


def indicator_growth(latest: DataFrame) -> DataFrame:
    """Year-on-year change of every dataset's current values per country.

    Each window group is one dataset and country: at most one row per year.
    """
    w = Window.partitionBy("dataset", "country_code").orderBy("year")
    out = latest.select(
        "dataset",
        "country_code",
        "year",
        "value",
        F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("value").over(w)).alias("prev_value"),
    )
    return out.select(
        "*",
        (F.col("value") - F.col("prev_value")).alias("change"),
        F.when(F.col("prev_value") != 0, 100.0 * (F.col("value") / F.col("prev_value") - 1)).alias("growth_pct"),
    )


def indicator_correlation(
    latest: DataFrame,
    country_meta: DataFrame,
    x: str = GDP_PER_CAPITA,
    y: str = "life_expectancy_data",
) -> DataFrame:
    """Pearson correlation across countries of two indicators, per year.

    Countries only (no aggregates); a country counts in a year when it has
    both values.  Null when fewer than two countries or no variance.
    """
    pair = _pair(latest, x, y)
    countries = country_meta.where(~F.col("is_aggregate")).select("country_code").distinct()
    pair = pair.join(countries, "country_code", "left_semi")
    return pair.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.corr("_a", "_b").alias("correlation"),
    )


def fill_gaps(latest: DataFrame) -> DataFrame:
    """Every country's series with the years between known values filled in.

    A missing year lies on the straight line between the nearest known years
    around it; nothing is added before the first or after the last.  filled
    tells such rows from known ones.  Each window group is one dataset and
    country: at most one row per year.
    """
    w = Window.partitionBy("dataset", "country_code").orderBy("year")
    steps = latest.select(
        "dataset", "country_code", F.col("year").alias("_from"), F.col("value").alias("_value"),
        F.lead("year").over(w).alias("_to"), F.lead("value").over(w).alias("_next"),
    )
    years = F.sequence(F.col("_from"), F.coalesce(F.col("_to") - 1, F.col("_from")))
    filled = F.col("year") != F.col("_from")
    line = F.col("_value") + (F.col("_next") - F.col("_value")) * (F.col("year") - F.col("_from")) / (F.col("_to") - F.col("_from"))
    return steps.select("*", F.explode(years).alias("year")).select(
        "dataset", "country_code", "year", F.when(filled, line).otherwise(F.col("_value")).alias("value"), filled.alias("filled")
    )
