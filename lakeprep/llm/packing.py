"""Packing tokenized documents into fixed windows with little padding.

Best-fit decreasing: a document longer than a window is first cut into full
windows; the rests are placed longest first, each into the open window that
it fills best, found in a segment tree over remaining capacities.  Each task
packs the documents it reads, block by block, so no text is shuffled and
memory does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.shared import in_batches
from lakeprep.llm.tokens import tokenizer_text, word_tokenizer

WINDOW = 1024
END_ID = 0
#: Rests packed together: at most this many windows' tokens are held.
BLOCK = 4096
#: Where the rests fit badly, so many are cut that no more than this share of a block is padding.
MAX_PADDING = 0.005

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that knows which capacities occur."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, left: int) -> None:
        self.windows[left].append(window)
        self._change(left, 1)

    def _change(self, left: int, by: int) -> None:
        at = left + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, capacity) of the smallest capacity of at least ``length``."""
        at = length + self.leaves
        while not self.count[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at *= 2
            at += not self.count[at]
        left = at - self.leaves
        self._change(left, -1)
        return self.windows[left].pop(), left


def best_fit(lengths: list[int], size: int = WINDOW, max_padding: float = MAX_PADDING) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``size`` into windows of ``size``.

    Returns (piece, start in the piece, length, window, offset), windows
    numbered from 0.  If more than ``max_padding`` would be padding, the
    emptiest windows are dissolved and their pieces cut to fill the gaps.
    """
    tree, held, used = OpenWindows(size), [], []
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        need = lengths[piece]
        found = tree.take_tightest(need)
        if found is None:
            found = len(held), size
            held.append([])
            used.append(0)
        window, left = found
        held[window].append(piece)
        used[window] += need
        if left > need:
            tree.add(window, left - need)
    total = sum(lengths)
    enough = max(-(-total // size), int(total / (size * (1 - max_padding))))
    by_use = sorted(range(len(held)), key=lambda w: -used[w])
    kept, dissolved = by_use[:enough], by_use[enough:]
    placed = []
    for number, window in enumerate(kept):
        offset = 0
        for piece in held[window]:
            placed.append((piece, 0, lengths[piece], number, offset))
            offset += lengths[piece]
    at = len(kept) - 1
    for piece in (p for w in dissolved for p in held[w]):
        start = 0
        while start < lengths[piece]:
            while used[kept[at]] == size:
                at -= 1
            length = min(lengths[piece] - start, size - used[kept[at]])
            placed.append((piece, start, length, at, used[kept[at]]))
            used[kept[at]] += length
            start += length
    return placed


def pack(docs: DataFrame, tokenizer_folder: str | None = None, window: int = WINDOW, end_id: int = END_ID, block: int = BLOCK) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them into windows.

    Returns a row per piece: doc_id, start (the document's ids before it),
    length, doc_tokens, sequence_id, offset in the sequence, and the piece's
    ids as little-endian unsigned 32-bit integers.  Each id lies in exactly
    one piece.  A null or empty text is the end id alone; rows with the same
    or no doc_id are packed each for itself.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_folder))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        first_id = TaskContext.get().partitionId() << 40
        rests: list[tuple[int | None, int, bytes, int]] = []
        made = 0

        def rows(found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*found), kinds)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal made
            placed = best_fit([len(r[2]) // 4 for r in rests], window)
            for at in range(0, len(placed), 2048):
                yield rows([
                    (rests[k][0], rests[k][1] + start, length, rests[k][3], first_id + made + number, offset, rests[k][2][4 * start : 4 * (start + length)])
                    for k, start, length, number, offset in placed[at : at + 2048]
                ])
            made += 1 + max(p[3] for p in placed)
            rests.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                ids, texts = batch.slice(at, 1024).columns
                full = []
                for doc_id, tokens in zip(ids.to_pylist(), tokenizer.encode(texts)):
                    tokens += end
                    n = len(tokens) // 4
                    cut = n - n % window
                    for start in range(0, cut, window):
                        full.append((doc_id, start, window, n, first_id + made, 0, tokens[4 * start : 4 * (start + window)]))
                        made += 1
                    if cut < n:
                        rests.append((doc_id, cut, tokens[4 * cut :], n))
                if full:
                    yield rows(full)
                if len(rests) >= block:
                    yield from packed()
        if rests:
            yield from packed()

    return in_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, PIECES)
