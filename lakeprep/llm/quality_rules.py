"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once.  Quantile sketches of the measures are built
for each language and source and merged into sketches for each language and
for everything; a group too small to judge uses the next larger one.  A text
is an outlier if a measure lies further beyond the quartiles of its group
than a few times their distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.shared import in_batches, saved

WINDOW_WORDS = 5
SYMBOLS = re.compile(r"[#*$%&|<>]")
#: A text with fewer words, or a larger share of repeated ones, fails whatever its group.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: A group needs so many texts for thresholds of its own.
MIN_GROUP = 200
#: Distance from the quartiles, in interquartile ranges, beyond which a measure is an outlier.
REACH = 4.0
#: Measures that count only when large, or on either side, and the least distance that matters.
MEASURES = {
    "symbol_share": ("high", 0.05),
    "shout_share": ("high", 0.15),
    "duplicate_line_share": ("high", 0.3),
    "repeated_share": ("high", 0.2),
    "word_length": ("both", 2.0),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of a whole text; words are runs of anything but ASCII white space."""
    text = text or ""
    words = text.encode().split()
    n = len(words)
    white = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    repeated = 0
    windows = list(zip(*(words[k:] for k in range(WINDOW_WORDS))))
    if len(set(windows)) < len(windows):
        times, last = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + WINDOW_WORDS - max(at, last)
                last = at + WINDOW_WORDS
    capitals = sum(map(str.isupper, text)) if text.upper() != text.lower() else 0
    return n, len(text) - white, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated, len(lines), capitals


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and ``COUNTS`` of every row; a null text has no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = zip(*map(text_counts, batch.column(0).to_pylist())) if batch.num_rows else [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", "lang", "source", *COUNTS])

    rows = docs.select("text", F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"))
    return in_batches(rows, compute, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "shout_share": share("n_capitals", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def thresholds(measured: DataFrame) -> DataFrame:
    """For each lang and source: the lowest and highest accepted value of every measure."""
    sketched = saved(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)))
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    by_lang = sketched.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = sketched.agg(F.sum("n").alias("n"), *merged).where("n > 0")

    def bounds(sketches: DataFrame, name: str) -> DataFrame:
        columns = []
        for m, (side, least) in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in (0.25, 0.75))
            reach = F.greatest(REACH * (high - low), F.lit(least))
            columns.append(F.struct((low - reach if side == "both" else F.lit(float("-inf"))).alias("low"), (high + reach).alias("high")).alias(m))
        return sketches.select(*(c for c in ("lang", "source") if c in sketches.columns), F.when(F.col("n") >= MIN_GROUP, F.struct(*columns)).alias(name) if name != "overall" else F.struct(*columns).alias(name))

    own, wider = bounds(sketched, "own"), bounds(by_lang, "by_lang").withColumnRenamed("lang", "_lang")
    widest = bounds(overall, "overall").first()
    if widest is None:
        return sketched.select("lang", "source", F.lit(None).cast(own.schema["own"].dataType).alias("accepted"))
    fixed = F.struct(*(F.struct(*(F.lit(v).alias(k) for k, v in widest.overall[m].asDict().items())).alias(m) for m in MEASURES))
    found = own.join(wider, F.col("lang").eqNullSafe(F.col("_lang")))
    return found.select("lang", "source", F.coalesce("own", "by_lang", fixed).alias("accepted"))


def judge(docs: DataFrame) -> DataFrame:
    """Every row's ``COUNTS`` with base_failed, failed (the measures out of bounds) and kept."""
    measured = saved(measure(docs).withColumns(_measures()))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    limits = thresholds(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    out = [F.when(~F.col(m).between(F.col(f"accepted.{m}.low"), F.col(f"accepted.{m}.high")), F.lit(m)) for m in MEASURES]
    return joined.select(
        "doc_id", *COUNTS, base_failed.alias("base_failed"), F.array_compact(F.array(*out)).alias("failed")
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
