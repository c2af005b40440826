"""Toxicity by a lexicon that also matches misspelled terms, weighed by their context.

The lexicon is learned from labelled documents.  Its trie is intersected with
Levenshtein automata: a state is the set of trie nodes that a prefix reaches
with each number of edits, so a word is read once, letter by letter, and most
words die after a few letters.  Every match is scored in its context window:
one inside quotation marks, or right after a verb of saying, is quoted, not
abuse.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.shared import in_batches, saved

#: Labelled documents to learn from: at most so many of each label, the first by a hash of their id.
MAX_LABELLED = 10_000
#: A term occurs in so many toxic documents, so much more often there than elsewhere (log odds),
#: and so unlikely by chance (log-likelihood ratio; 25 is about one word in two million).
MIN_DOCS, MIN_ODDS, MIN_RATIO = 3, 3.5, 25.0
#: Edits allowed in a term from so many letters on, if at least this share of the toxic documents hold it.
#: Unlike the log odds, the share means the same however many clean documents are labelled.
EDITS_FROM = ((12, 2), (5, 1))
COMMON_SHARE = 0.05
#: Words on each side of a match that tell its context.
CONTEXT_WORDS = 6
WORD = re.compile(r"[^\W\d_]+")
#: Quotation marks: those that only open, only close, or do either; between letters they are apostrophes.
OPENING, CLOSING = "„‘", "”’"
MARK = re.compile(r"(?<![^\W\d_])[\"“”«»„‘’]|[\"“”«»„‘’](?![^\W\d_])")
#: Verbs and nouns that introduce somebody else's words, in English, French, German and Spanish.
REPORTING = frozenset(
    "said says wrote writes quoted quote called calls dit écrit cité appelle sagte schrieb zitierte nannte dijo escribió citó llamó".split()
)
#: No examples make a match count less than this; the last is the bias.
LEAST_WEIGHTS = np.array([1.0, 1.0, 0.0, 0.0, -np.inf])
FEATURES = ("exact", "misspelled", "quoted", "dense")


class Lexicon(NamedTuple):
    """Terms with their log odds, clean words close to a term, and the share of toxic documents that hold each term.

    The clean words are no misspellings.  A term without a share counts as common.
    """

    weights: dict[str, float]
    proper: frozenset[str] = frozenset()
    shares: dict[str, float] = {}


def _edits(term: str, share: float) -> int:
    return next((e for length, e in EDITS_FROM if len(term) >= length), 0) if share >= COMMON_SHARE else 0


class FuzzyLexicon:
    """Terms with their shares, matched with a few edits by an automaton that is built as words need it."""

    def __init__(self, terms: dict[str, float]):
        self.shares = terms
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.allowed = [0]
        for term in terms:
            edits = _edits(term, terms[term])
            at = 0
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in term:
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.allowed.append(0)
                at = self.children[at][letter]
                self.allowed[at] = max(self.allowed[at], edits)
            self.term[at] = term
        start = self._close({0: 0})
        self.numbers = {start: 0}
        self.states = [dict(start)]
        self.steps: list[dict[str, int]] = [{}]
        self.accepts = [self._accepted(self.states[0])]
        self.alphabet = {letter for c in self.children for letter in c}

    def _close(self, state: dict[int, int]) -> frozenset[tuple[int, int]]:
        """Add what is reached by leaving out letters of a term; drop nodes with too many edits."""
        state = {n: e for n, e in state.items() if e <= self.allowed[n]}
        todo = list(state)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                edits = state[node] + 1
                if edits <= self.allowed[child] and edits < state.get(child, 99):
                    state[child] = edits
                    todo.append(child)
        return frozenset(state.items())

    def _accepted(self, state: dict[int, int]) -> tuple[str, int] | None:
        found = [(e, self.term[n]) for n, e in state.items() if self.term[n] and e <= _edits(self.term[n], self.shares[self.term[n]])]
        return min(found)[::-1] if found else None

    def _step(self, number: int, letter: str) -> int:
        to: dict[int, int] = {}
        for node, edits in self.states[number].items():
            to[node] = min(to.get(node, 99), edits + 1)
            for other, child in self.children[node].items():
                to[child] = min(to.get(child, 99), edits + (other != letter))
        closed = self._close(to)
        if not closed:
            return -1
        if closed not in self.numbers:
            self.numbers[closed] = len(self.states)
            self.states.append(dict(closed))
            self.steps.append({})
            self.accepts.append(self._accepted(self.states[-1]))
        return self.numbers[closed]

    def match(self, word: str) -> tuple[str, int] | None:
        """The term closest to ``word`` and its edits, or None."""
        at = 0
        for letter in word:
            letter = letter if letter in self.alphabet else ""
            to = self.steps[at].get(letter)
            if to is None:
                to = self.steps[at][letter] = self._step(at, letter)
            if to < 0:
                return None
            at = to
        return self.accepts[at]


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether a match stands inside quotation marks of its window, or right after a reporting word, a colon or an opening mark between them."""
    opened, at = False, 0
    for mark in MARK.finditer(text, 0, start):
        opened = mark[0] in OPENING or mark[0] not in CLOSING and not opened
        at = mark.end()
    if opened and any(mark[0] not in OPENING for mark in MARK.finditer(text, end)):
        return True
    introduced, colon, _ = text[:start].rpartition(":")
    spoken = introduced if colon else text[: at - 1] if opened else text[:start]
    return not REPORTING.isdisjoint(WORD.findall(spoken)[-1:])


class ContextScorer:
    """Features of a text: summed weights of exact, misspelled and quoted matches, and how dense they are."""

    def __init__(self, lexicon: Lexicon):
        self.weights, self.proper, shares = Lexicon(*lexicon)
        self.lexicon = FuzzyLexicon({term: shares.get(term, 1.0) for term in self.weights})
        self.known: dict[str, tuple[str, int] | None] = {}

    def features(self, text: str | None) -> list[float]:
        low = (text or "").lower()
        words = set(WORD.findall(low))
        if len(self.known) > 150_000:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = None if word in self.proper else self.lexicon.match(word)
        hits = {w for w in words if self.known[w]}
        if not hits:
            return [0.0] * len(FEATURES)
        exact = misspelled = quoted = dense = 0.0
        recent = -CONTEXT_WORDS - 1
        spans = [m.span() for m in WORD.finditer(low)]
        for k, (start, end) in enumerate(spans):
            if (word := low[start:end]) in hits:
                term, edits = self.known[word]
                weight = self.weights[term] / (1 + edits)
                a, b = max(0, k - CONTEXT_WORDS), min(len(spans), k + CONTEXT_WORDS + 1)
                left, right = spans[a][0], spans[b - 1][1]
                first = max(0, left - 1)
                if _quoted(low[first : right + 1], start - first, end - first):
                    quoted += weight
                elif edits:
                    misspelled += weight
                else:
                    exact += weight
                dense += k - recent <= CONTEXT_WORDS
                recent = k
        return [math.log1p(x) for x in (exact, misspelled, quoted, dense)]


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon and the weight of each feature."""

    lexicon: Lexicon
    weights: tuple[float, ...]
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ np.array(self.weights) + self.bias)))


def bounded_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents of each label.

    Labels other than 0 and 1 are left out; a document with several has the
    largest.  The sample is small enough to broadcast, so texts stay in place.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).cast("int").alias("label"))
    parts = [known.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(most) for value in (0, 1)]
    sample = F.broadcast(parts[0].union(parts[1]))
    return docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")


def _fit(features: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[tuple[float, ...], float]:
    """Logistic regression by Newton steps.

    Weights are drawn towards direct abuse counting in full and quoted terms
    hardly, which decides where the examples say nothing.
    """
    expected = np.array([2.0, 1.5, 0.2, 0.5, -3.0])
    x = np.column_stack([features, np.ones(len(features))])
    w, pull = expected.copy(), 1.0
    balance = np.where(toxic == 1, prior / max(toxic.mean(), 1e-9), (1 - prior) / max(1 - toxic.mean(), 1e-9))

    def cost(w: np.ndarray) -> float:
        return balance @ np.logaddexp(0, np.where(toxic == 1, -1, 1) * (x @ w)) + pull / 2 * np.sum((w - expected) ** 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (balance * (p - toxic)) + pull * (w - expected)
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w))
        step, size = np.linalg.solve(curve, gradient), 1.0
        while cost(w - size * step) > cost(w) and size > 1e-6:
            size /= 2
        w = np.maximum(w - size * step, LEAST_WEIGHTS)
    return tuple(w[:-1]), float(w[-1])


def learn(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """Learn terms and weights from documents that ``labels`` (doc_id, toxic) marks.

    Without toxic examples the lexicon is empty and every text scores low.
    """
    sample = saved(bounded_sample(docs, labels, "toxic", most).where("text is not null").dropDuplicates(["text"]))
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(Lexicon({}), (0.0,) * len(FEATURES), -5.0)
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    words = sample.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where(F.col("toxic") >= MIN_DOCS)
    expected, clean = n_toxic / (n_toxic + n_clean), F.col("n") - F.col("toxic")
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * expected))
        + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - expected)))).otherwise(0)
    )
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (n_clean + 1))
    share_toxic = (F.col("toxic") + 0.5) / (n_toxic + 1)
    terms = counts.where(ratio >= MIN_RATIO).select("word", odds.alias("odds"), share_toxic.alias("share")).where(F.col("odds") >= MIN_ODDS).collect()
    shares = {r.word: r.share for r in terms}
    proper = frozenset(r.word for r in _close_words(words.where("label = 0").select("word").distinct(), shares).toLocalIterator())
    lexicon = Lexicon({r.word: r.odds for r in terms}, proper, shares)
    found = _features(sample.withColumn("toxic", F.col("label")), lexicon, ["toxic"]).toPandas()
    weights, bias = _fit(np.array(found.features.tolist()), found.toxic.to_numpy(dtype=float), share)
    return ToxicityModel(lexicon, weights, bias)


def _close_words(words: DataFrame, terms: dict[str, float]) -> DataFrame:
    """The ``words`` that match a term with edits."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            edited = [bool((m := lexicon.match(w)) and m[1]) for w in batch.column(0).to_pylist()]
            yield batch.filter(pa.array(edited, pa.bool_()))

    return in_batches(words, close, "word string")


def _features(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ContextScorer(shared.value)
        for batch in batches:
            values = [scorer.features(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(values, pa.list_(pa.float64()))], [*keep, "features"])

    kinds = dict(docs.dtypes)
    return in_batches(docs.select("text", *keep), compute, ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", features array<double>")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, features) of every whole text; null and empty texts have no match and score low."""
    found = _features(docs.select("doc_id", "text"), model.lexicon, ["doc_id"])
    total = sum((F.col("features")[k] * w for k, w in enumerate(model.weights)), F.lit(model.bias))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), "features")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ContextScorer(shared.value.lexicon)
        for batch in batches:
            features = np.array([scorer.features(t) for t in batch.column(at).to_pylist()]).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(shared.value.score(features) < threshold))

    return in_batches(docs, keep, docs.schema)
