"""Grouping rows by nearness, and the countries whose economies developed alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Nearer by less than this does not count.
TOLERANCE = 1e-6
FEWEST_YEARS = 2


def _distance(columns: Sequence[str], center: Sequence[float]) -> Column:
    return F.sqrt(sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(columns, center)), F.lit(0.0)))


def _far_apart(points: DataFrame, columns: Sequence[str], k: int) -> list[list[float]]:
    """Up to ``k`` different points, each the farthest from those before it."""
    centers: list[list[float]] = []
    while len(centers) < k:
        distance = F.least(*[_distance(columns, c) for c in centers], F.lit(float("inf"))) if centers else _distance(columns, [0.0] * len(columns)) + 1
        # Ties go to the greatest coordinates, so that runs over the same rows start alike.
        far = points.agg(F.max(F.struct(distance.alias("distance"), *columns)).alias("far")).first()["far"]
        if far is None or far["distance"] == 0:
            break
        centers.append([far[c] for c in columns])
    return centers


def nearest_groups(points: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """``points`` with group_no, from 1 to ``k``, none of them empty.

    No point is nearer to another group's mean than to its own, by more than
    ``TOLERANCE``.  Equal points share a group; with at most ``k`` different
    points, each is a group.  ``columns`` hold finite numbers.

    Each round assigns every point to its nearest center, in one pass that
    returns the means of the new groups and how far the rule is from holding
    for the means before.  Every round lowers the distances to the means, so
    the rounds end; only ``k`` means reach the driver.
    """
    centers = _far_apart(points, columns, k)
    if not centers:
        return points.withColumn("group_no", F.lit(1))
    while True:
        choices = F.array(*[F.struct(_distance(columns, c).alias("distance"), F.lit(n + 1).alias("group_no")) for n, c in enumerate(centers)])
        grouped = points.withColumn("group_no", F.array_min(choices)["group_no"])
        means = [F.avg(c).alias(f"mean_{k}") for k, c in enumerate(columns)]
        found = {r["group_no"]: list(r)[1:] for r in grouped.groupBy("group_no").agg(*means).collect()}
        if len(found) == len(centers):
            means_now = [found[n + 1] for n in range(len(centers))]
            own = F.element_at(F.array(*[_distance(columns, m) for m in means_now]), F.col("group_no"))
            nearest = F.array_min(F.array(*[_distance(columns, m) for m in means_now]))
            gap = grouped.agg(F.max(own - nearest)).first()[0]
            if gap <= TOLERANCE:
                return grouped
            centers = means_now
        else:
            # A group that lost all points starts again at the point farthest from its own center.
            distance = F.array_min(choices)["distance"]
            far = points.agg(F.max(F.struct(distance.alias("distance"), *columns)).alias("far")).first()["far"]
            lost = next(n for n in range(len(centers)) if n + 1 not in found)
            centers = [found.get(n + 1, c) for n, c in enumerate(centers)]
            centers[lost] = [far[c] for c in columns]


def yearly_growth(panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Mean yearly growth in percent of each measure, from a country's first to its last year with all of them above 0."""
    positive = panel.where(" AND ".join(f"{m} > 0" for m in measures))
    ends = positive.groupBy("country_code").agg(
        F.min(F.struct("year", *measures)).alias("first"), F.max(F.struct("year", *measures)).alias("last"), F.count_distinct("year").alias("n")
    )
    years = F.col("last.year") - F.col("first.year")
    rates = [(100 * ((F.col(f"last.{m}") / F.col(f"first.{m}")) ** (1 / years) - 1)).alias(f"{m}_growth_pct") for m in measures]
    return ends.where(F.col("n") >= FEWEST_YEARS).select("country_code", *rates)


def country_trend_groups(panel: DataFrame, country_meta: DataFrame, k: int = 5) -> DataFrame:
    """Countries (no aggregates) in ``k`` groups of like growth of population and GDP.

    Both rates are compared in standard deviations from their mean, so
    neither outweighs the other.
    """
    countries = country_meta.where(~F.col("is_aggregate")).select("country_code").distinct()
    rates = ["population_growth_pct", "gdp_growth_pct"]
    growth = yearly_growth(panel.join(countries, "country_code", "left_semi"), ["population", "gdp"]).cache()
    about = growth.agg(*[f(r).alias(f"{name}_{r}") for r in rates for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    scaled = growth.select("*", *[
        ((F.col(r) - about[f"mean_{r}"]) / about[f"spread_{r}"] if about[f"spread_{r}"] else F.lit(0.0)).alias(f"_{r}") for r in rates
    ])
    grouped = nearest_groups(scaled, [f"_{r}" for r in rates], k)
    sizes = grouped.groupBy("group_no").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_no").select("country_code", *rates, "group_no", "group_size")
