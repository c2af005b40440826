"""Next-year forecasts, checked against a brute-force least-squares fit."""

from __future__ import annotations

import math

import numpy as np

from lakeprep.operators import analysis
from lakeprep.plans import current_values
from tests.conftest import tables_dir

LATEST = "dataset string, country_code string, year int, value double, country_name string, file_name string"


def _brute_force(rows, window_years=100):
    series: dict[tuple, dict[int, float]] = {}
    for r in rows:
        series.setdefault((r["dataset"], r["country_code"]), {})[r["year"]] = r["value"]
    out = {}
    for key, values in series.items():
        last = max(values)
        years = [y for y in values if y > last - window_years]
        xs = np.array(years, dtype=float)
        ys = np.array([values[y] for y in years], dtype=float)
        if len(years) >= 2 and np.ptp(xs) > 0:
            slope, intercept = np.polyfit(xs, ys, 1)
            out[key] = (last + 1, intercept + slope * (last + 1), len(years))
        else:
            out[key] = (last + 1, values[last], len(years))
    return out


def test_forecast_matches_brute_force_fit(spark):
    folder = tables_dir("sf0.01")
    latest = current_values.current_values(spark, folder).cache()
    expected = _brute_force(latest.collect())
    got = {(r["dataset"], r["country_code"]): r for r in current_values.indicator_forecast(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (year, value, n) in expected.items():
        r = got[key]
        assert (r["forecast_year"], r["n_years"]) == (year, n)
        assert math.isclose(r["forecast_value"], value, rel_tol=1e-6, abs_tol=1e-6 * max(1.0, abs(value))), (key, r, value)


def test_forecast_small_cases(spark):
    rows = [("d", "AAA", y, 10.0 + 2.0 * y, "A", "f") for y in range(2000, 2024)]  # a straight line
    rows += [("d", "BBB", 2015, 7.0, "B", "f")]  # one year only: the forecast repeats it
    rows += [("d", "CCC", 2010, 1.0, "C", "f"), ("d", "CCC", 2012, 5.0, "C", "f")]  # a gap year
    out = {r["country_code"]: r for r in analysis.indicator_forecast(spark.createDataFrame(rows, LATEST)).collect()}
    assert (out["AAA"]["forecast_year"], out["AAA"]["n_years"]) == (2024, 24)
    assert math.isclose(out["AAA"]["forecast_value"], 10.0 + 2.0 * 2024)
    assert (out["BBB"]["forecast_year"], out["BBB"]["forecast_value"], out["BBB"]["slope"]) == (2016, 7.0, None)
    assert math.isclose(out["CCC"]["forecast_value"], 7.0)
    recent = analysis.indicator_forecast(spark.createDataFrame(rows, LATEST), window_years=10)
    assert {r["country_code"]: r["n_years"] for r in recent.collect()} == {"AAA": 10, "BBB": 1, "CCC": 2}
