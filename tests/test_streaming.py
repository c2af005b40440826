"""Streaming cleaning and current values equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from lakeprep.operators import releases, reshape
from lakeprep.streaming import exports as streaming
from tests.test_reshape import _export, _lines

T0 = dt.datetime(2025, 2, 1, 9, 0, 0)


YEARS = list(range(2010, 2025))


def _row(name, code, first, second):
    """A country line with two leading values and empty later years."""
    return f'"{name}","{code}","P","X",{first},{second}' + "," * (len(YEARS) - 2)


def _arrivals():
    """Made-up deliveries in arrival order: a late file with an older release
    arrives after a newer one, and one file is delivered twice."""
    new = _export("new.csv", "2025-03-01", YEARS, [_row("A", "AAA", 5, 6), _row("B", "BBB", 7, "")], received=T0)
    other = _export("gdp.csv", "2025-03-02", YEARS, [_row("A", "AAA", 1, 2)], received=T0 + dt.timedelta(hours=1),
                    dataset="gdp_data")
    late = _export("old.csv", "2024-12-01", YEARS, [_row("A", "AAA", 1, 1), _row("C", "CCC", 3, 3)],
                   received=T0 + dt.timedelta(days=2))
    again = _export("new.csv", "2025-03-01", YEARS, [_row("A", "AAA", 5, 6), _row("B", "BBB", 7, "")],
                    received=T0 + dt.timedelta(days=3))
    return new + other + late + again


def _write_arrivals(spark, rows, folder, chunks):
    """Write lines as Parquet files in arrival order; deliveries may straddle files."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // chunks)
    base = len(os.listdir(folder))
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if not part:
            continue
        path = f"{folder}/part-{base + i:05d}.parquet"
        _lines(spark, part).toPandas().to_parquet(path, coerce_timestamps="us")
        stamp = 1_700_000_000 + (base + i) * 10
        os.utime(path, (stamp, stamp))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_clean_equals_batch_and_survives_restart(spark, scratch_dir):
    rows = _arrivals()
    source, state = f"{scratch_dir}/in", f"{scratch_dir}/state"
    _write_arrivals(spark, rows[:17], source, 3)
    streaming.stream_clean(spark, streaming.parquet_line_stream(spark, source), state)
    _write_arrivals(spark, rows[17:], source, 2)
    got = streaming.stream_clean(spark, streaming.parquet_line_stream(spark, source), state)
    expected, _ = reshape.clean_exports(_lines(spark, rows), 2010, 2025)
    assert _sorted(got) == _sorted(expected.select(*reshape.CLEAN_COLUMNS))
    assert got.count() == 5 * 15


def test_a_batch_stores_its_parts_at_once_and_commits_only_all(spark, scratch_dir):
    state = f"{scratch_dir}/state"

    def fail(lines, folder, last):
        raise ValueError("made up for the test")

    def wait_for_held_lines(lines, folder, last):
        end = time.monotonic() + 60
        while not os.path.exists(f"{folder}/held/_SUCCESS"):
            assert time.monotonic() < end
            time.sleep(0.05)
        return {}

    with pytest.raises(ValueError):
        streaming.CompletedFiles(spark, state, fail).process(_lines(spark, _arrivals()), 0)
    assert streaming.last_commit(spark, state) is None
    streaming.CompletedFiles(spark, state, wait_for_held_lines).process(_lines(spark, _arrivals()), 0)
    assert streaming.last_commit(spark, state)["last_stream_batch"] == 0


def test_stream_latest_keeps_newer_release(spark, scratch_dir):
    rows = _arrivals()
    source, state = f"{scratch_dir}/in", f"{scratch_dir}/state"
    _write_arrivals(spark, rows, source, 6)
    got = streaming.stream_latest(spark, streaming.parquet_line_stream(spark, source), state)
    clean, _ = reshape.clean_exports(_lines(spark, rows), 2010, 2025)
    assert _sorted(got) == _sorted(releases.latest_values(clean))
    values = {(r["country_code"], r["year"]): r["value"] for r in got.where("dataset = 'population_data'").collect()}
    assert values[("AAA", 2010)] == 5.0 and values[("CCC", 2011)] == 3.0


def test_stream_state_compacts_without_changing_results(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streaming, "COMPACT_EVERY", 2)
    rows = _arrivals()
    source = f"{scratch_dir}/in"
    _write_arrivals(spark, rows, source, 6)
    clean, _ = reshape.clean_exports(_lines(spark, rows), 2010, 2025)
    latest = streaming.stream_latest(spark, streaming.parquet_line_stream(spark, source), f"{scratch_dir}/latest")
    assert _sorted(latest) == _sorted(releases.latest_values(clean))
    cleaned = streaming.stream_clean(spark, streaming.parquet_line_stream(spark, source), f"{scratch_dir}/clean")
    assert _sorted(cleaned) == _sorted(clean.select(*reshape.CLEAN_COLUMNS))
    last = streaming.last_commit(spark, f"{scratch_dir}/latest")
    assert all(len(paths) == 1 for part in ("state", "done") for paths in last[part].values())


def test_a_batch_changes_only_the_buckets_of_its_datasets(spark, scratch_dir):
    rows = _arrivals()
    source, state = f"{scratch_dir}/in", f"{scratch_dir}/state"
    _write_arrivals(spark, rows, source, 1)
    streaming.stream_latest(spark, streaming.parquet_line_stream(spark, source), state)
    before = streaming.last_commit(spark, state)["state"]
    more = [_export(f"{k}.csv", "2026-01-01", YEARS, [_row("A", "AAA", k, k)], received=T0 + dt.timedelta(days=4 + k), dataset="gdp_data") for k in (1, 2)]
    _write_arrivals(spark, more[0] + more[1], source, 1)
    got = streaming.stream_latest(spark, streaming.parquet_line_stream(spark, source), state)
    after = streaming.last_commit(spark, state)["state"]
    assert len(before) == 2 and [b for b in after if after[b] != before[b]] == [
        str(spark.sql(f"select pmod(hash('gdp_data'), {streaming.BUCKETS})").first()[0])
    ]
    clean, _ = reshape.clean_exports(_lines(spark, rows + more[0] + more[1]), 2010, 2025)
    assert _sorted(got) == _sorted(releases.latest_values(clean))


def test_a_stream_stopped_within_a_batch_goes_on_from_its_state(spark, scratch_dir, monkeypatch):
    rows = _arrivals()
    source, state = f"{scratch_dir}/in", f"{scratch_dir}/state"
    _write_arrivals(spark, rows, source, 4)
    write, calls = streaming.write_text_file, []

    def stop_once(*args):
        calls.append(1)
        if len(calls) == 3:
            raise OSError("stopped")
        write(*args)

    monkeypatch.setattr(streaming, "write_text_file", stop_once)
    with pytest.raises(Exception, match="stopped"):
        streaming.stream_clean(spark, streaming.parquet_line_stream(spark, source), state)
    assert streaming.last_commit(spark, state)["seq"] == 1
    got = streaming.stream_clean(spark, streaming.parquet_line_stream(spark, source), state)
    assert len(calls) == 5
    expected, _ = reshape.clean_exports(_lines(spark, rows), 2010, 2025)
    assert _sorted(got) == _sorted(expected.select(*reshape.CLEAN_COLUMNS))
