"""Every query with a statement in reference SQL returns the same rows as it."""

from __future__ import annotations

import pytest

from lakeprep.operators import reference_sql as R
from lakeprep.plans import checks, current_values
from tests.compare import duck
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    exact = dict(duck(folder).sql(R.APPROX_DISTINCT_COUNTRIES_SQL).fetchall())
    got = {r["dataset"]: r["approx_countries"] for r in checks.approx_distinct_countries(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_rank_tolerance(spark):
    folder = tables_dir("sf0.01")
    latest: dict[tuple, list] = {}
    for r in current_values.latest_indicator_values(spark, folder).select("dataset", "year", "value").collect():
        latest.setdefault((r["dataset"], r["year"]), []).append(r["value"])
    for r in current_values.approx_value_quantiles(spark, folder).collect():
        values = sorted(latest[(r["dataset"], r["year"])])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
