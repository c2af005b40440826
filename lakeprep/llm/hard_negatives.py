"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

A hard negative of an anchor and one of its positives is a row of another
label that scores almost as high as the positive, but not so high that its
label is in doubt.  The score is an integer inner product.

The rows are dealt into blocks.  In each block every dimension has a list of
rows sorted by their component.  An anchor reads all lists from the end that
its own component favours, scores each row it meets for the first time, and
adds up what a row could score at most that no list has shown yet.  It stops
when this threshold is below the last score that each of its windows still
needs.  Blocks give their best rows, and the best of these are the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.shared import saved, ship_package

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least and at most these shares of the positive's score, in percent.
LEAST_SHARE, MOST_SHARE = 50, 95
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
FIRST_DEPTH = 64

FOUND = "anchor_id long, window int, vec_id long, score long"


def usable_rows(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector array<long>): rows with an id, a label and only finite components, scaled and rounded down.

    Of rows with one vec_id, the first by label and vector stands for all.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("_row"))
    return rows.groupBy("vec_id").agg(F.min("_row").alias("_row")).select("vec_id", "_row.*")


@dataclass
class Candidates:
    """One block's rows of one dimension count, by id, with a sorted list for each dimension and direction."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        rising = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)
        #: lists[0] starts with the largest components, lists[1] with the smallest.
        self.lists = np.stack([rising[:, ::-1], rising])
        self.values = np.take_along_axis(self.vectors.T[None], self.lists, axis=2)
        # Sums of products that stay below these limits are exact, and faster, as floating-point numbers.
        most = int(np.abs(self.vectors).max(initial=0)) ** 2 * self.vectors.shape[1]
        self.factors = self.vectors.astype(np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: Sequence[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window (least and most score), positions of its first ``k`` allowed rows by score, then id."""
        dims, n = np.arange(len(anchor)), len(self.ids)
        side = (anchor < 0).astype(int)
        factors = anchor.astype(self.factors.dtype)
        seen = ~allowed
        scores = np.zeros(n, dtype=np.int64)
        held = [np.empty(0, dtype=np.int64) for _ in windows]
        start, stop = 0, min(FIRST_DEPTH, n)
        while start < n:
            met = np.zeros(n, dtype=bool)
            met[self.lists[side, dims, start:stop]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            scores[new] = self.factors[new] @ factors
            threshold = int(self.values[side, dims, stop - 1] @ anchor)
            by_score = new[np.argsort(-scores[new], kind="stable")]
            falling = -scores[by_score]
            needed = False
            for w, (least, most) in enumerate(windows):
                first = falling.searchsorted(-most)
                inside = by_score[first : min(first + k, falling.searchsorted(-least, side="right"))]
                if len(inside):
                    rows = np.r_[held[w], inside]
                    held[w] = rows[np.lexsort((rows, -scores[rows]))[:k]]
                last = scores[held[w][-1]] if len(held[w]) == k else least
                # A row not met yet may still tie with the last one and have a smaller id.
                needed |= threshold >= last
            if not needed or seen.all():
                break
            start, stop = stop, min(2 * stop, n)
        return [np.column_stack([self.ids[rows], scores[rows]]) for rows in held]


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows for each window of ``anchors`` (vec_id, label, vector, windows), as (anchor_id, window, vec_id, score).

    ``windows`` holds (least, most) scores.  Each pair of a part of the
    anchors and a block of the rows is one group, bounded at any size.
    """
    n_parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))

    def dealt(df: DataFrame, n: int, name: str, other: int, other_name: str) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
        return df.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name))

    columns = ["block", "part", "vec_id", "label", "vector", "windows"]
    none = F.lit(None).cast(anchors.schema["windows"].dataType)
    together = dealt(anchors, n_parts, "part", n_blocks, "block").select(columns).union(
        dealt(rows, n_blocks, "block", n_parts, "part").withColumn("windows", none).select(columns)
    )

    def search(group: pa.Table) -> pa.Table:
        ids, labels = group.column("vec_id").to_numpy(), group.column("label").to_numpy()
        vectors = group.column("vector").combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        windows = group.column("windows").to_pylist()
        is_anchor = np.array([w is not None for w in windows], dtype=bool)
        flat, starts = vectors.flatten().to_numpy(), np.r_[0, np.cumsum(sizes)]
        found: list[tuple[int, int, np.ndarray]] = []
        for size in np.unique(sizes[is_anchor]):
            at = np.flatnonzero(~is_anchor & (sizes == size))
            if not len(at):
                continue
            at = at[np.argsort(ids[at])]
            block = Candidates(ids[at], labels[at], flat[starts[at][:, None] + np.arange(size)])
            for a in np.flatnonzero(is_anchor & (sizes == size)):
                allowed = (block.labels == labels[a]) == same_label
                allowed &= block.ids != ids[a]
                limits = [(w["least"], w["most"]) for w in windows[a]]
                for w, best in enumerate(block.best(flat[starts[a] : starts[a] + size], allowed, limits, k)):
                    found.append((ids[a], w, best))
        counts = [len(best) for *_, best in found]
        best = np.concatenate([b for *_, b in found]) if found else np.empty((0, 2), dtype=np.int64)
        anchor = np.repeat(np.array([a for a, *_ in found], dtype=np.int64), counts)
        window = np.repeat(np.array([w for _, w, _ in found], dtype=np.int32), counts)
        return pa.table([anchor, window, best[:, 0], best[:, 1]], names=["anchor_id", "window", "vec_id", "score"])

    ship_package(rows.sparkSession)
    found = together.groupBy("block", "part").applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives among ``rows`` (see ``usable_rows``) for the rows whose vec_id is in ``anchors``.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  An anchor's positives are its ``positives``
    best-scoring rows of the same label; for each, the best ``negatives`` rows
    of other labels that score ``LEAST_SHARE`` to ``MOST_SHARE`` percent of the
    positive are returned.  Ties go to the smaller vec_id, and only rows with
    as many components as the anchor are compared.  A positive with a score
    below 0 has no such rows.
    """
    rows = saved(rows)
    chosen = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    any_score = F.array(F.struct(F.lit(-(2**62)).alias("least"), F.lit(2**62).alias("most")))
    near = saved(_search(chosen.withColumn("windows", any_score), rows, True, positives))
    least, most = F.expr(f"({LEAST_SHARE} * score + 99) DIV 100"), F.expr(f"({MOST_SHARE} * score) DIV 100")
    pairs = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", least.alias("least"), most.alias("most")))).alias("windows")
    )
    windows = F.transform("windows", lambda w: F.struct(w["least"].alias("least"), w["most"].alias("most")))
    far = _search(saved(chosen.join(pairs, "vec_id").withColumn("windows", windows)), rows, False, negatives)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
