"""Text quality by supervised subword embeddings.

Hashed words, word pairs and character n-grams each have a learned vector.
A document is the mean of its vectors, a softmax gives its label, and both
are trained by stochastic gradient descent in numpy on a bounded sample.  As
everything after the lookup is linear, each vector is multiplied by the
output layer once, and scoring a text is a mean of one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.shared import in_batches
from lakeprep.llm.toxicity import bounded_sample

#: Labelled documents to learn from: at most so many of each label, the first by a hash of their id.
MAX_LABELLED = 2_500
BUCKET_BITS = 17
DIMENSIONS = 12
EPOCHS = 6
LEARNING_RATE = 0.4
CHAR_GRAMS = (3, 4)
#: Texts are scored in groups of about this many bytes.
GROUP_BYTES = 4_000_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0x100000001B3
_WORD_BASE_INVERSE = pow(_WORD_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _PRIME) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def feature_groups(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For character n-grams, words and word pairs: (bucket of each, first position of each text).

    Every text has at least one entry in each group.  The hash of a pair is
    that of the difference of its words' hashes, so a word that is repeated
    gives the same bucket whichever word it is.
    """
    pad = b" " * max(CHAR_GRAMS)
    parts = [pad + (t or "").encode() for t in texts]
    data = np.frombuffer(b"".join(parts) + pad, dtype=np.uint8)
    starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
    for n in CHAR_GRAMS:
        gram = np.full(len(data) - n + 1, n, dtype=np.uint32)
        for k in range(n):
            gram *= np.uint32(0x01000193)
            gram += data[k : len(data) - n + 1 + k]
        gram *= np.uint32(0x9E3779B1)
        gram >>= np.uint32(32 - BUCKET_BITS)
        yield gram[: len(data) - len(pad)], starts
    space = (data <= 32) & ((data == 32) | (data >= 9) & (data <= 13))
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_WORD_BASE, len(data)))]
    words = (sums[ends] - sums[begins]) * _powers(_WORD_BASE_INVERSE, len(data))[begins]
    first = np.searchsorted(begins, starts) + np.arange(len(starts))
    words = np.insert(words, first - np.arange(len(starts)), np.uint64(0))
    yield _buckets(words), first
    yield _buckets(np.r_[words[1:], np.uint64(0)] - words + np.uint64(7)), first


@dataclass(frozen=True)
class QualityModel:
    """One number per bucket and feature group, and the bias of the label's log odds."""

    tables: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for table, (buckets, starts) in zip(self.tables, feature_groups(texts)):
            sizes = np.diff(np.r_[starts, len(buckets)])
            total += np.add.reduceat(table[buckets], starts, dtype=np.float64) / sizes
        return 1 / (1 + np.exp(-total))


def _examples(sample: DataFrame) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """(buckets, share of each in its group, label) of every whole text of ``sample`` (text, label).

    The features are counted where the texts are; what comes back for a text
    is bounded by the number of buckets, however long the text is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                buckets, weights = [], []
                for g, (found, _) in enumerate(feature_groups([text])):
                    values, counts = np.unique(found, return_counts=True)
                    buckets.append(values.astype(np.int32) + (g << BUCKET_BITS))
                    weights.append((counts / len(found)).astype(np.float32))
                columns = (pa.array([np.concatenate(c)]) for c in (buckets, weights))
                yield pa.RecordBatch.from_arrays([*columns, pa.array([label], pa.int32())], ["buckets", "weights", "label"])

    rows = in_batches(sample, count, "buckets array<int>, weights array<float>, label int").toArrow()
    return [(b.values.to_numpy(), w.values.to_numpy(), y) for b, w, y in zip(rows["buckets"], rows["weights"], rows["label"].to_pylist())]


def _train(examples: list[tuple[np.ndarray, np.ndarray, int]], share: float) -> QualityModel:
    groups = len(CHAR_GRAMS) + 2
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (groups << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((2, DIMENSIONS), dtype=np.float32)
    steps = EPOCHS * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        k = order[step % len(examples)]
        buckets, weights, label = examples[k]
        rate = LEARNING_RATE * (1 - step / steps)
        rows = vectors[buckets]
        mean = weights @ rows
        logits = output @ mean
        p = np.exp(logits - logits.max())
        error = p / p.sum()
        error[label] -= 1
        back = error @ output
        output -= rate * np.outer(error, mean)
        vectors[buckets] = rows - (rate * 20 * weights)[:, None] * back
    tables = (vectors @ (output[1] - output[0])).reshape(groups, -1)
    seen = np.mean([label for *_, label in examples])
    bias = np.log(share / (1 - share)) - np.log(seen / (1 - seen))
    return QualityModel(tables, float(bias))


def learn(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> QualityModel:
    """Learn from documents that ``labels`` (doc_id, quality) marks 1 (good) or 0.

    With examples of one label only, every text scores as the share of label 1.
    """
    sample = bounded_sample(docs, labels, "quality", most).where("text is not null").select("text", "label")
    examples = _examples(sample)
    share = labels.where("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    if len({label for *_, label in examples}) < 2:
        share = min(max(0.5 if share is None else share, 0.01), 0.99)
        return QualityModel(np.zeros((len(CHAR_GRAMS) + 2, 1 << BUCKET_BITS)), float(np.log(share / (1 - share))))
    return _train(examples, share)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column(1).to_pylist(), 0
            scores = []
            while at < len(texts):
                to, size = at, 0
                while to < len(texts) and size < GROUP_BYTES:
                    size += len(texts[to] or "")
                    to += 1
                scores.append(shared.value.score(texts[at:to]))
                at = to
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [np.empty(0)]))], ["doc_id", "score"])

    return in_batches(docs.select(F.col("doc_id").cast("long"), "text"), compute, "doc_id long, score double")
