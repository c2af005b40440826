"""The rule that groups keep, checked for every point."""

from __future__ import annotations

import math
import random

import pytest

from lakeprep.operators import grouping
from lakeprep.plans import current_values
from tests.conftest import tables_dir


def assert_rule(rows: list[tuple[tuple[float, ...], int]], k: int) -> None:
    groups: dict[int, list] = {}
    for point, group in rows:
        groups.setdefault(group, []).append(point)
    assert sorted(groups) == list(range(1, min(k, len({p for p, _ in rows})) + 1))
    means = {g: [sum(x) / len(x) for x in zip(*points)] for g, points in groups.items()}
    for point, group in rows:
        assert all(math.dist(point, means[group]) <= math.dist(point, m) + 1e-6 for m in means.values())
    assert len({(p, g) for p, g in rows}) == len({p for p, _ in rows})


@pytest.mark.parametrize("seed,n,k,grid", [(1, 300, 5, 1000), (2, 60, 5, 3), (3, 9, 5, 1000), (4, 30, 5, 1), (5, 200, 12, 40)])
def test_no_point_is_nearer_to_another_group(spark, seed, n, k, grid):
    rng = random.Random(seed)
    points = [(rng.randint(0, grid) / 7, rng.choice((0, 0, 50)) + rng.randint(0, grid) / 3) for _ in range(n)]
    found = grouping.nearest_groups(spark.createDataFrame(points, "x double, y double"), ["x", "y"], k).collect()
    assert len(found) == n
    assert_rule([((r.x, r.y), r.group_no) for r in found], k)


def test_equal_points_are_one_group_and_no_points_none(spark):
    same = spark.createDataFrame([(0.0, 0.0)] * 4, "x double, y double")
    assert {r.group_no for r in grouping.nearest_groups(same, ["x", "y"], 5).collect()} == {1}
    assert grouping.nearest_groups(same.limit(0), ["x", "y"], 5).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_country_groups_keep_the_rule(spark, tables):
    rows = current_values.country_trend_groups(spark, tables_dir(tables)).collect()
    panel = current_values.gdp_per_capita_panel(spark, tables_dir(tables)).where("population > 0 AND gdp > 0").collect()
    series: dict[str, dict] = {}
    for r in panel:
        series.setdefault(r.country_code, {})[r.year] = (r.population, r.gdp)
    for r in rows:
        first, last = min(series[r.country_code]), max(series[r.country_code])
        for k, rate in enumerate((r.population_growth_pct, r.gdp_growth_pct)):
            ratio = series[r.country_code][last][k] / series[r.country_code][first][k]
            assert rate == pytest.approx(100 * (ratio ** (1 / (last - first)) - 1), abs=1e-9)
    points = []
    for name in ("population_growth_pct", "gdp_growth_pct"):
        values = [r[name] for r in rows]
        mean = sum(values) / len(values)
        spread = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        points.append([(v - mean) / spread if spread else 0.0 for v in values])
    assert_rule([(p, r.group_no) for p, r in zip(zip(*points), rows)], 5)
    assert all(r.group_size == sum(s.group_no == r.group_no for s in rows) for r in rows)
