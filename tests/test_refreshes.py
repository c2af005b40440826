"""Monthly refreshes against current values computed anew for each month."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeprep.operators import releases, reshape
from lakeprep.plans import current_values, refreshes
from lakeprep.sinks.versioned import current_version
from lakeprep.sources.tables import export_lines
from tests.conftest import tables_dir


def expected_report(spark, folder: str) -> set[tuple]:
    rows, rejected = reshape.clean_exports(export_lines(spark, folder))
    files = export_lines(spark, folder).groupBy("file_name").agg(F.min("received_at").alias("at"), F.min("dataset").alias("dataset")).collect()
    refused = {r.file_name for r in rejected.collect()}
    found = releases.candidates(rows).collect()
    out, before = set(), {}
    for month in sorted({r["at"].date().replace(day=1) for r in files}):
        taken = {r.file_name for r in files if r["at"].date().replace(day=1) <= month}
        best: dict[tuple, tuple] = {}
        for r in (r for r in found if r.file_name in taken):
            order = (r.release_date or dt.date.min, r.first_received_at, r.file_name, r.line_no, r.value)
            best[r.dataset, r.country_code, r.year] = max(best.get((r.dataset, r.country_code, r.year), order), order)
        for dataset in {r.dataset for r in files if r["at"].date().replace(day=1) == month}:
            new = [r for r in files if r.dataset == dataset and r["at"].date().replace(day=1) == month]
            keys = [k for k in best if k[0] == dataset]
            changed = sum(k in before and before[k] != best[k][-1] for k in keys)
            out.add((month, dataset, len(new), sum(r.file_name in refused for r in new), sum(k not in before for k in keys), changed, len(keys)))
        before = {k: v[-1] for k, v in best.items()}
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_refresh_reports_what_it_changed(spark, scratch_dir, tables):
    folder, root = tables_dir(tables), f"{scratch_dir}/refreshes"
    found = refreshes.refresh_new_deliveries(spark, folder, root)
    expected = expected_report(spark, folder)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    version = current_version(spark, root)
    held = {tuple(r) for r in releases.read_current_values(spark, f"{version}/values").collect()}
    assert held == {tuple(r) for r in current_values.current_values(spark, folder).collect()}
    # Nothing new: the same report, and no new version.
    assert {tuple(r) for r in refreshes.refresh_new_deliveries(spark, folder, root).collect()} == expected
    assert current_version(spark, root) == version


def test_a_stopped_refresh_merges_its_files_once(spark, scratch_dir, monkeypatch):
    folder, root = tables_dir("sf0.001"), f"{scratch_dir}/refreshes"
    merge, calls = releases.merge_candidates, []

    def stop_once(*args, **more):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return merge(*args, **more)

    monkeypatch.setattr(releases, "merge_candidates", stop_once)
    with pytest.raises(RuntimeError):
        refreshes.refresh_new_deliveries(spark, folder, root)
    found = refreshes.refresh_new_deliveries(spark, folder, root).collect()
    assert {tuple(r) for r in found} == expected_report(spark, folder) and len(found) == len(set(found))


def test_a_refresh_lists_only_the_folder_of_its_month(spark, scratch_dir):
    # Made-up files of one country line each, one a month.
    years = list(range(2010, 2025))
    head = ["", "", '"Last Updated Date","2024-01-01",', "", ",".join(f'"{x}"' for x in ("Country Name", "Country Code", *years))]
    texts = [*head, ",".join(f'"{x}"' for x in ("Aland", "ALD", *years))]
    schema = "line_id bigint, dataset string, file_name string, line_no int, text string, received_at timestamp_ntz"

    def jobs(months: int) -> int:
        rows = [(10 * m + n, "d", f"{m}.csv", n, t, dt.datetime(2024, m, 2)) for m in range(1, months + 1) for n, t in enumerate(texts, 1)]
        root, group = f"{scratch_dir}/{months}", f"refresh-{months}"
        new = refreshes.clean_new_files(spark, spark.createDataFrame(rows, schema), root)
        spark.sparkContext.setJobGroup(group, group)
        try:
            version = refreshes.refresh(spark, new, dt.date(2024, 1, 1), root)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [tuple(r) for r in spark.read.parquet(f"{version}/report").collect()] == [(dt.date(2024, 1, 1), "d", 1, 0, 15, 0, 15)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    spark.conf.set(threshold, "1")
    try:
        assert jobs(4) == jobs(1) > 0
    finally:
        spark.conf.unset(threshold)
