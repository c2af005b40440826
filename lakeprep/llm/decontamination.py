"""Finding benchmark passages in a corpus, reworded ones too, by latent semantic retrieval.

1. Passages of all documents are counted over the terms of the benchmark.  A
   randomised SVD of their TF-IDF matrix needs one pass: each task multiplies
   its passages with a random matrix and back, and the products are summed.
   The benchmark's own passages weigh as much as the corpus, so that the
   latent space keeps them apart even if they are rare in it.
2. Overlapping windows of every document are compared with every item by the
   cosine in that space.  A window holds little of a long item, so long items
   are compared in overlapping parts of a window's size.
3. A candidate counts if most of the whole item's words appear in order
   (longest common subsequence) and so do its rarest terms, which carry its
   answer.

Items are searched in blocks of ``BLOCK_ITEMS``, each against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.shared import in_batches

BLOCK_ITEMS = 256
#: Words of half a window; a passage to count is one whole window.
HALF_WINDOW = 20
#: Items of more words are compared in parts.
LONG_ITEM = 3 * HALF_WINDOW
#: Size of the latent space, and of the random matrix that finds it.
RANK, SKETCH = 96, 112
#: A word in more than this share of the items' parts, and in more than 3 items, tells none of them apart.
COMMON_TERM = 0.05
#: Least cosine of a candidate, and least share of the vector of an item, or of its part, that the window holds.
MIN_COSINE, MIN_HELD = 0.35, 0.35
#: Share of an item's words that must follow in order; all of them in items under SHORT_ITEM words.
MIN_COMMON, SHORT_ITEM = 0.7, 10
#: The share of rarest terms that carry an item's answer; half of them must be there.
ANSWER_TERMS = 0.25
#: Documents are read in groups of about so many words.
GROUP_WORDS = 60_000
TERMS_IN_ROW = 1024
#: Windows and parts are compared in blocks of about so many pairs.
BLOCK_PAIRS = 4_000_000

_SPACES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
MATCHES = "item_id long, common_share double, word long"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates."""
    return (text or "").lower().encode().translate(_SPACES).split()


def parts_of(words: list[bytes]) -> list[list[bytes]]:
    """Overlapping parts of a window's size that cover a long item; a short one is its only part."""
    if len(words) <= LONG_ITEM:
        return [words]
    last = len(words) - 2 * HALF_WINDOW
    return [words[at : at + 2 * HALF_WINDOW] for at in (*range(0, last, HALF_WINDOW), last)]


@dataclass
class Items:
    """A block of benchmark items and, once fitted, the place of their parts in the latent space."""

    ids: list[int]
    words: list[list[bytes]]
    terms: dict[bytes, int] = field(default_factory=dict)
    places: np.ndarray | None = None
    vectors: np.ndarray | None = None
    answers: list[frozenset[bytes]] = field(default_factory=list)
    bits: list[dict[bytes, int]] = field(default_factory=list)
    #: The item that each part belongs to.
    owners: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        parts = [(k, part) for k, words in enumerate(self.words) for part in parts_of(words)]
        self.owners = [k for k, _ in parts]
        in_items = Counter(w for words in self.words for w in set(words))
        in_parts = Counter(w for _, part in parts for w in set(part))
        common = {w for w, n in in_parts.items() if in_items[w] > 3 and n > COMMON_TERM * len(parts)}
        for _, part in parts:
            own = set(part) - common
            for w in sorted(own if len(own) >= len(set(part)) / 4 else set(part)):
                self.terms.setdefault(w, len(self.terms))
        for words in self.words:
            bits: dict[bytes, int] = {}
            for k, w in enumerate(words):
                bits[w] = bits.get(w, 0) | 1 << k
            self.bits.append(bits)

    def part_terms(self) -> list[list[int]]:
        """The terms of each part, repeated ones too."""
        return [[self.terms[w] for w in part if w in self.terms] for words in self.words for part in parts_of(words)]

    def random(self) -> np.ndarray:
        return np.random.default_rng(0).standard_normal((len(self.terms), SKETCH), dtype=np.float32)


def common_words(bits: dict[bytes, int], n: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence with an item of ``n`` words, a bit for each."""
    row = whole = (1 << n) - 1
    for w in words:
        if (at := bits.get(w)) is not None:
            both = row & at
            row = (row + both | row - both) & whole
    return n - row.bit_count()


def _groups(texts: list[str | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of texts in groups: (position of the first text, words of each)."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append(words_of(text))
        size += len(held[-1])
        if size >= GROUP_WORDS:
            yield first, held
            first, held, size = k + 1, [], 0
    if held:
        yield first, held


def _term_places(docs: list[list[bytes]], terms: dict[bytes, int], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms found and the span of words each lies in, spans numbered through; the first span of each document."""
    sizes = np.array([len(d) for d in docs])
    found = np.fromiter(map(terms.get, chain.from_iterable(docs), repeat(-1)), dtype=np.int32, count=int(sizes.sum()))
    spans = np.maximum(1, -(-sizes // span))
    firsts = np.r_[0, np.cumsum(spans)]
    inside = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hits = np.flatnonzero(found >= 0)
    return found[hits], (np.repeat(firsts[:-1], sizes) + inside // span)[hits], firsts


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]]) if len(sorted_values) else np.empty(0, dtype=int)


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Add up the matrix rows of equal ``part``, streaming."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for part, salt, passages, found, products in zip(*(c.to_pylist() for c in batch.columns)):
                values = passages, np.frombuffer(found, dtype=np.int64), np.frombuffer(products, dtype=np.float32)
                sums[part] = [a + b for a, b in zip(sums[part], values)] if part in sums else list(values)
        yield from (_matrix_rows(part, 0, *values) for part, values in sums.items())

    return in_batches(rows.repartition(*keys), add, "part int, salt int, passages long, found binary, products binary")


def _matrix_rows(part: int, salt: int, passages: int, found: np.ndarray, products: np.ndarray) -> pa.RecordBatch:
    values = [pa.array([part], pa.int32()), pa.array([salt], pa.int32()), pa.array([passages]), pa.array([found.tobytes()]), pa.array([products.astype(np.float32).tobytes()])]
    return pa.RecordBatch.from_arrays(values, ["part", "salt", "passages", "found", "products"])


def fit(docs: DataFrame, items: Items) -> None:
    """Find the latent space of all passages of ``docs`` and place the items in it."""
    shared = docs.sparkSession.sparkContext.broadcast(items.terms)
    random = docs.sparkSession.sparkContext.broadcast(items.random())

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, matrix = shared.value, random.value
        found, products, passages, salt = np.zeros(len(terms), dtype=np.int64), np.zeros_like(matrix), 0, 0
        for batch in batches:
            for _, group in _groups(batch.column(0).to_pylist()):
                term, passage, firsts = _term_places(group, terms, 2 * HALF_WINDOW)
                passages += int(firsts[-1])
                if not len(term):
                    continue
                salt = (salt + int(passage[-1])) % 64
                pairs, counts = np.unique(passage * len(terms) + term, return_counts=True)
                passage, term = np.divmod(pairs, len(terms))
                found += np.bincount(term, minlength=len(terms))
                counts = counts.astype(np.float32)[:, None]
                starts = _starts(passage)
                projected = np.add.reduceat(matrix[term] * counts, starts)
                back = np.repeat(projected, np.diff(np.r_[starts, len(passage)]), axis=0) * counts
                order = np.argsort(term, kind="stable")
                starts = _starts(term[order])
                products[term[order][starts]] += np.add.reduceat(back[order], starts)
        for at in range(0, len(terms), TERMS_IN_ROW):
            yield _matrix_rows(at // TERMS_IN_ROW, salt, passages, found[at : at + TERMS_IN_ROW], products[at : at + TERMS_IN_ROW])

    rows = in_batches(docs.select("text"), multiply, "part int, salt int, passages long, found binary, products binary")
    sums = sorted(_summed(_summed(rows, "part", "salt"), "part").collect(), key=lambda r: r.part)
    found = np.concatenate([np.frombuffer(r.found, dtype=np.int64) for r in sums]) if sums else np.zeros(len(items.terms))
    products = np.concatenate([np.frombuffer(r.products, dtype=np.float32) for r in sums]).reshape(-1, SKETCH) if sums else 0 * items.random()
    rarity = np.log((1 + (sums[0].passages if sums else 0)) / (1 + found)) + 1
    parts, matrix = items.part_terms(), items.random()
    own = np.zeros_like(matrix)
    for part in parts:
        np.add.at(own, part, matrix[part].sum(axis=0))
    own *= max(1.0, np.linalg.norm(products) / max(1e-9, np.linalg.norm(own)))
    axes = np.linalg.svd(rarity[:, None] * (products + own), full_matrices=False)[0][:, :RANK]
    items.places = (rarity[:, None] * axes).astype(np.float32)
    items.vectors = np.array([items.places[part].sum(axis=0) for part in parts])
    weight = dict(zip(items.terms, rarity))
    for words in items.words:
        rarest = sorted({w for w in words if w in weight}, key=lambda w: (-weight[w], w))
        items.answers.append(frozenset(rarest[: max(1, int(ANSWER_TERMS * len(rarest)))]))


def matches(texts: list[str | None], items: Items) -> Iterator[tuple[int, int, float, int]]:
    """(text, item_id, share of common words, word where its window starts) of every item found."""
    size = np.linalg.norm(items.vectors, axis=1)
    directions = (items.vectors / np.maximum(size, 1e-9)[:, None]).T
    for first, group in _groups(texts):
        term, half, firsts = _term_places(group, items.terms, HALF_WINDOW)
        if not len(term):
            continue
        halves = np.zeros((firsts[-1] + 1, items.places.shape[1]), dtype=np.float32)
        starts = _starts(half)
        halves[half[starts]] = np.add.reduceat(items.places[term], starts)
        last = np.zeros(len(halves), dtype=bool)
        last[firsts[1:] - 1] = True
        windows = halves[:-1] + np.where(last[:-1, None], 0, halves[1:])
        lengths = np.linalg.norm(windows, axis=1)[:, None]
        done, tried = set(), None
        step = max(1, BLOCK_PAIRS // len(size))
        for at in range(0, len(windows), step):
            along = windows[at : at + step] @ directions
            near = (along >= MIN_HELD * size) & (along >= MIN_COSINE * lengths[at : at + step]) & (size > 0)
            for window, part in np.argwhere(near):
                window, item = at + int(window), items.owners[part]
                doc = int(np.searchsorted(firsts, window, side="right")) - 1
                if (doc, item) in done or (window, item) == tried:
                    continue
                tried = window, item
                n = len(items.words[item])
                start = (window - int(firsts[doc])) * HALF_WINDOW
                region = group[doc][max(0, start - n) : start + 2 * HALF_WINDOW + n]
                answer = items.answers[item]
                if 2 * len(answer.intersection(region)) < len(answer):
                    continue
                common = common_words(items.bits[item], n, region)
                if common >= (MIN_COMMON * n if n >= SHORT_ITEM else n):
                    done.add((doc, item))
                    yield first + doc, items.ids[item], common / n, start


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's distinct items with words, in blocks of bounded size."""
    known = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    ids, words = [], []
    for row in known.toLocalIterator():
        if found := words_of(row.text):
            ids.append(row.item_id)
            words.append(found)
        if len(ids) == BLOCK_ITEMS:
            yield Items(ids, words)
            ids, words = [], []
    if ids:
        yield Items(ids, words)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, common_share and word (where it is).

    ``benchmark`` has item_id and text; equal texts count as the item with
    the smallest id.  Null and empty texts match nothing, repeated rows match
    each for itself.
    """
    schema = f"doc_id long, {MATCHES}"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        fit(docs, items)
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(matches(batch.column(1).to_pylist(), shared.value))
                if hits:
                    rows, *values = zip(*hits)
                    kinds = (pa.int64(), pa.float64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), *(pa.array(v, kind) for v, kind in zip(values, kinds))],
                        ["doc_id", "item_id", "common_share", "word"],
                    )

        found = found.union(in_batches(docs.select(F.col("doc_id").cast("long"), "text"), search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    at = docs.columns.index("text")
    for items in _blocks(benchmark):
        fit(docs, items)
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[m[0] for m in matches(batch.column(at).to_pylist(), shared.value)]] = False
                yield batch.filter(pa.array(clean))

        docs = in_batches(docs, keep, docs.schema)
    return docs
