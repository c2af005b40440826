"""Dataset folders after changed manifests, on files made up for the tests."""

from __future__ import annotations

import os

from lakeprep.plans.dataset_folders import DatasetFolders

MANIFEST = "entry_id bigint, path string, dataset string"


def write_files(root: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    return root


def stored(root: str) -> dict[str, tuple[str, int]]:
    """Text and time of change of every file in the dataset folders."""
    found = {}
    for folder, _, names in os.walk(f"{root}/datasets"):
        for path in (f"{folder}/{n}" for n in names if not n.startswith(".")):
            with open(path, encoding="utf-8") as text:
                found[path[len(root) + 10 :]] = (text.read(), os.stat(path).st_mtime_ns)
    return found


def changes(report) -> dict[str, str]:
    rows = report.collect()
    assert len(rows) == len({r.target for r in rows})
    assert all((r.sha256 is None) == (r.n_bytes is None) == (r.change == "removed") for r in rows)
    return {r.target.removeprefix("datasets/"): r.change for r in rows}


def test_folders_equal_those_of_a_fresh_run(spark, scratch_dir):
    first = write_files(f"{scratch_dir}/first", {"a.csv": "1", "b/c.csv": "22", "same.csv": "s", "moved.csv": "m", "empty.csv": "", "x": "x"})
    second = write_files(f"{scratch_dir}/second", {"a.csv": "2", "b/c.csv": "22", "same.csv": "s", "moved.csv": "m", "new +%.csv": "n", "c.csv": "cc", "x/y": "y"})
    old = spark.createDataFrame(
        [(1, "a.csv", "d"), (2, "b/c.csv", "d"), (3, "same.csv", "d/"), (4, "moved.csv", "d"), (5, "empty.csv", "e"), (6, "../a.csv", "d"), (7, "x", "d")], MANIFEST
    )
    # Entries 2 and 8 have one target; the later one wins.
    new = spark.createDataFrame(
        [(1, "a.csv", "d"), (2, "b/c.csv", "d"), (8, "c.csv", "d/b"), (3, "same.csv", "d"), (4, "moved.csv", "e"), (9, "new +%.csv", "d"), (10, "none.csv", "d"), (11, None, "d"), (12, "x/y", "d")],
        MANIFEST,
    )
    folders = DatasetFolders(spark, f"{scratch_dir}/lake")
    assert set(changes(folders.sync(old, first)).values()) == {"added"}
    before = stored(folders.root)
    assert changes(folders.sync(new, second)) == {
        "d/a.csv": "replaced", "d/b/c.csv": "replaced", "d/same.csv": "kept", "d/moved.csv": "removed", "e/moved.csv": "added",
        "e/empty.csv": "removed", "d/new +%.csv": "added",
    } | {"d/x": "removed", "d/x/y": "added"}
    after = stored(folders.root)
    assert after["d/same.csv"] == before["d/same.csv"]
    fresh = DatasetFolders(spark, f"{scratch_dir}/fresh")
    fresh.sync(new, second)
    assert {k: v[0] for k, v in after.items()} == {k: v[0] for k, v in stored(fresh.root).items()}
    assert set(folders.files().collect()) == set(fresh.files().collect())
    # Nothing to do: no file is written again.
    assert set(changes(folders.sync(new, second)).values()) == {"kept"} and stored(folders.root) == after


def test_files_of_earlier_runs_leave_the_index_only(spark, scratch_dir):
    source = write_files(f"{scratch_dir}/source", {"a": "1", "b": "2"})
    both = spark.createDataFrame([(1, "a", "d"), (2, "b", "d")], MANIFEST)
    DatasetFolders(spark, f"{scratch_dir}/lake").sync(both, source)
    later = DatasetFolders(spark, f"{scratch_dir}/lake")
    assert changes(later.sync(both.where("path = 'a'"), source)) == {"d/a": "kept", "d/b": "removed"}
    assert [r.target for r in later.files().collect()] == ["datasets/d/a"]
    assert [r.key for r in later.left_over().collect()] == ["datasets/d/b"] and "d/b" in stored(later.root)


def test_damaged_files_are_copied_again(spark, scratch_dir):
    source = write_files(f"{scratch_dir}/source", {"a": "1", "b": "2"})
    manifest = spark.createDataFrame([(1, "a", "d"), (2, "b", "d")], MANIFEST)
    folders = DatasetFolders(spark, f"{scratch_dir}/lake")
    folders.sync(manifest, source)
    # As a sync leaves them that was stopped half-way.
    write_files(f"{folders.root}/datasets", {"d/a": "9"})
    os.remove(f"{folders.root}/datasets/d/b")
    assert set(changes(folders.sync(manifest, source)).values()) == {"kept"}
    assert {k: v[0] for k, v in stored(folders.root).items()} == {"d/a": "1", "d/b": "2"}
    assert set(changes(folders.sync(manifest.limit(0), source)).values()) == {"removed"} and not stored(folders.root)
