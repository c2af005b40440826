"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from lakeprep.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def all_pairs(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    usable = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(usable.get(vec_id, row), row)
    out = set()
    for a in anchors & usable.keys():
        label, vector = usable[a]
        scored = sorted(
            (-sum(x * y for x, y in zip(vector, other)), b, other_label)
            for b, (other_label, other) in usable.items() if b != a and len(other) == len(vector)
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            far = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out |= {(a, positive, k + 1, b, -score, -s) for k, (s, b, _) in enumerate(far)}
    return out


@pytest.mark.parametrize("block_rows,block_anchors", [(8192, 1024), (60, 7)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, block_rows, block_anchors):
    """Few different components make many ties; some rows are unusable, repeated, or of another length."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 4)
    rng = random.Random(block_rows)
    rows = [(k, [rng.choice((-0.5, -0.1, 0.0, 0.25, 0.7)) for _ in range(6)], rng.randrange(3), "kept out") for k in range(400)]
    rows += [rows[5], (5, [0.1] * 6, 0, None), (401, [0.5] * 3, 1, None), (402, [0.4] * 3, 1, None), (403, [0.45] * 3, 2, None)]
    rows += [(404, None, 1, None), (405, [0.1, None], 1, None), (406, [math.nan] * 6, 1, None), (407, [math.inf] * 6, 1, None)]
    rows += [(None, [0.1] * 6, 1, None), (408, [0.7] * 6, None, None), (409, [], 1, None)]
    stored = spark.createDataFrame(rows, SCHEMA)
    anchors = {k for k in range(0, 410, 9)} | {401, 404, 409}
    usable = hard_negatives.usable_rows(stored)
    found = hard_negatives.mine(usable, spark.createDataFrame([(a,) for a in anchors], "vec_id long"))
    rows_found = [tuple(r) for r in found.collect()]
    expected = all_pairs(rows, anchors)
    assert len(expected) > 100
    assert len(rows_found) == len(expected) and set(rows_found) == expected


def test_no_rows_give_no_negatives(spark):
    none = hard_negatives.usable_rows(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.mine(none, none).count() == 0
