"""Periodic runs of words: stretches that repeat one phrase over and over.

A run of period q is a longest stretch of consecutive words in which words q
apart are equal, at least ``TIMES`` periods and ``LEAST_WORDS`` long.  So each
of its words but the last q matches the word q further on, and the matching
stretch lies on a diagonal of lag q.

Seeds find these diagonals.  A gram of k words with q <= k < 2q fits into
every run of period q together with its copy one period on, and as it spans
a whole period, its next occurrence is that copy.  So for k = 1, 2, 4, ... the
next occurrence of a gram gives all runs whose period is above k / 2 and at
most k.  Each such pair is extended both ways along its diagonal, and a table
of how far each lag is covered keeps a diagonal from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.shared import in_batches

TIMES = 4
LEAST_WORDS = 6
#: Documents of similar length are searched together, about so many words at once.
GROUP_WORDS = 1_000_000


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of ``a`` and ``b`` are equal, compared in blocks that double."""
    done, size, most = 0, 32, min(len(a), len(b))
    while done < most:
        to = min(most, done + size)
        equal = a[done:to] == b[done:to]
        if not equal.all():
            return done + int(equal.argmin())
        done, size = to, 2 * size
    return most


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in ``words``, numbers that stand for words, by start and period.

    ``longest`` is the length of the longest part that a run can lie in.
    """
    longest, runs, k, grams = longest or len(words), [], 1, words
    while TIMES * (k // 2 + 1) <= longest:
        order = np.argsort(grams, kind="stable")
        new = np.diff(grams[order]) != 0
        lags = np.where(new, 0, np.diff(order))
        # A run holds more than k / 2 seeds in a row, so one of them has a number divisible by k / 2.
        seeds = (lags > k // 2) & (lags <= k) & (order[:-1] % max(1, k // 2) == 0)
        starts, periods = order[:-1][seeds], lags[seeds]
        by_start = np.argsort(starts)
        covered: dict[int, int] = {}
        for at, period in zip(starts[by_start].tolist(), periods[by_start].tolist()):
            if at < covered.get(period, 0):
                continue
            end = at + _matching(words[at:], words[at + period :])
            start = at - _matching(words[:at][::-1], words[: at + period][::-1])
            covered[period] = end
            length = end + period - start
            if length >= max(LEAST_WORDS, TIMES * period):
                runs.append((start, length, period))
        if len(grams) <= k:
            break
        # Twice as long grams are pairs of grams that follow each other, all numbered anew.
        numbers = np.empty(len(grams), dtype=np.int64)
        numbers[order] = np.r_[0, np.cumsum(new)]
        grams = numbers[:-k] * len(grams) + numbers[k:]
        k *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _search(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each of several texts, given as words."""
    numbers: dict[bytes, int] = {}
    found = [numbers.setdefault(w, len(numbers)) for words in texts for w in [*words, b""]]
    # A number of its own ends each text, so that no run crosses it.
    words = np.array(found, dtype=np.int64)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    words[ends] = len(numbers) + np.arange(len(texts))
    runs = find_runs(words, max(map(len, texts)))
    at = 0
    for end, text in zip(ends.tolist(), texts):
        first = end - len(text)
        own = []
        while at < len(runs) and runs[at][0] < end:
            own.append((runs[at][0] - first, *runs[at][1:]))
            at += 1
        yield own


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, less those that a run contains after its first period."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join([words[k] for k in np.flatnonzero(keep)])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every whole text.

    Words are what lies between ASCII white space.  ``runs`` holds (start,
    length, period) by start, then period; ``collapsed`` is the text with each
    run reduced to one period.  A null or empty text has no runs and
    collapses to ""; rows with the same or no doc_id are searched each for
    itself; other columns are left out.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            group, held = [], 0
            by_length = sorted((k for k, t in enumerate(texts) if len(t) >= LEAST_WORDS), key=lambda k: len(texts[k]))
            for k in by_length:
                if group and (held > GROUP_WORDS or len(texts[k]) > 2 * len(texts[group[0]])):
                    for j, found in zip(group, _search([texts[j] for j in group])):
                        runs[j] = found
                    group, held = [], 0
                group.append(k)
                held += len(texts[k])
            if group:
                for j, found in zip(group, _search([texts[j] for j in group])):
                    runs[j] = found
            rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
            collapsed = [collapse(t, r).decode() for t, r in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(run_type)), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
            )

    kind = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return in_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, kind)


def summary(found: DataFrame) -> DataFrame:
    """One row for each document of ``repeated_runs``: its most repetitive run, and digests of all runs and of the collapsed text.

    That run has the most periods; ties go to the first by start, then period.
    """
    first = F.get("runs", F.lit(0))
    best = F.reduce("runs", first, lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_best.*",
        F.expr("(1000 * _best.length) DIV _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
