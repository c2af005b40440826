"""Near-duplicate documents by SimHash fingerprints and covering hashing.

Two fingerprints are linked when at most ``RADIUS`` of their 64 bits differ.
Covering locality-sensitive hashing finds every such pair: bit i gets a
non-zero code of RADIUS + 1 bits, and table v keeps the bits whose code has
an odd inner product with v.  For any RADIUS differing bits some v is
orthogonal to all their codes, so that table drops every one of them and the
pair meets in one of its buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.shared import in_batches, linked_groups, saved

BITS = 64
RADIUS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
#: A bucket with more distinct fingerprints is divided again by the bits its table drops.
BUCKET_LIMIT = 4096


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 without words.

    ASCII letters are lower-cased; words are runs of anything but ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < words_per_shingle else map(
        b" ".join, zip(*(words[i:] for i in range(words_per_shingle)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        block = hashes[part : part + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, fingerprint long) of every whole text, and the long columns ``keep``; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words_per_shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            columns = [batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", *keep])

    schema = ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *keep))
    return in_batches(docs.select(F.col("doc_id").cast("long"), "text", *keep), compute, schema)


def covering_masks(radius: int = RADIUS, turn: int = 0) -> list[int]:
    """Masks over the 64 bits such that any ``radius`` of them are all missing from some mask.

    Each ``turn`` deals the codes to the bits anew.
    """
    order = np.random.default_rng(turn).permutation(BITS)
    codes = [1 + int(k) % (2 ** (radius + 1) - 1) for k in order]
    return [
        sum(1 << bit for bit, code in enumerate(codes) if (code & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _close_pairs(nodes: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect one bucket's fingerprints just as all pairs within ``radius`` would.

    Grows each linked group from its first member, so every fingerprint is
    compared with the unreached ones once and gives at most one link.
    """
    left = np.arange(len(prints))
    a, b = [], []
    while len(left):
        reach, left = [left[0]], left[1:]
        while reach and len(left):
            at = reach.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            found = left[near]
            if len(found):
                a.append(np.repeat(nodes[at], len(found)))
                b.append(nodes[found])
                reach.extend(found)
                left = left[~near]
    none = np.empty(0, dtype=np.int64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def _bucket_links(keyed: DataFrame, radius: int, limit: int) -> DataFrame:
    """Links within each bucket of ``keyed`` (bucket, kept, node, fingerprint).

    Rows of a bucket that outgrows ``limit`` come back unlinked, with their
    fingerprint, to be divided further.
    """
    schema = pa.schema([("bucket", pa.int32()), ("kept", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("fingerprint", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), dtype=np.int64)
        too_large = None

        def overflow(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[0].astype(np.int32)), pa.array(rows[1]), pa.array(rows[2]), pa.nulls(rows.shape[1], pa.int64()), pa.array(rows[3])],
                schema=schema,
            )

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.r_[True, np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)]) if rows.shape[1] else np.empty(0, dtype=int)
            ends = np.r_[starts[1:], rows.shape[1]] if len(starts) else starts
            twos = starts[ends - starts == 2]
            twos = twos[np.bitwise_count((rows[3, twos] ^ rows[3, twos + 1]).view(np.uint64)) <= radius]
            found = [(rows[2, twos], rows[2, twos + 1])]
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                if e - s > limit:
                    yield overflow(rows[:, s:e])
                else:
                    found.append(_close_pairs(rows[2, s:e], rows[3, s:e].view(np.uint64), radius))
            a, b = (np.concatenate(x) for x in zip(*found))
            if len(a):
                none = pa.nulls(len(a), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int32()), none, pa.array(a), pa.array(b), none], schema=schema)

        for batch in batches:
            rows = np.vstack([np.asarray(c).astype(np.int64) for c in batch.columns])
            if too_large is not None:
                same = (rows[0] == too_large[0]) & (rows[1] == too_large[1])
                if same.any():
                    yield overflow(rows[:, same])
                    rows = rows[:, ~same]
            if not rows.shape[1]:
                continue
            rows = np.hstack([held, rows])
            last = np.any(rows[:2] != rows[:2, -1:], axis=0)
            cut = int(last.sum())
            yield from links(rows[:, :cut])
            held = rows[:, cut:]
            if held.shape[1] > limit:
                too_large = held[:2, 0].copy()
                yield overflow(held)
                held = held[:, :0]
        yield from links(held)

    dealt = keyed.select("bucket", "kept", "node", "fingerprint").repartition("bucket", "kept").sortWithinPartitions("bucket", "kept")
    return in_batches(dealt, link, "bucket int, kept long, a long, b long, fingerprint long")


def near_links(prints: DataFrame, radius: int = RADIUS, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) between nodes of ``prints`` (node, fingerprint: distinct) within ``radius`` bits.

    They connect exactly the nodes that all such pairs connect.  The rows of
    a bucket over ``limit`` are dealt again by another set of masks, beside
    the bits they share already.  That set covers every pair too, and each
    turn about halves the bits in which a bucket's rows can differ, so no
    bucket grows with the corpus.
    """
    rows = prints.select(F.lit(0).alias("bucket"), F.lit(0).cast("long").alias("kept"), "node", "fingerprint")
    links, turn = None, 0
    while True:
        masks = covering_masks(radius, turn)
        keys = F.array(*(
            F.struct(
                (F.col("bucket") * len(masks) + t).alias("bucket"),
                F.col("kept").bitwiseOR(F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("long"))).alias("kept"),
            )
            for t, m in enumerate(masks)
        ))
        found = saved(_bucket_links(rows.select(F.explode(keys).alias("key"), "node", "fingerprint").select("key.*", "node", "fingerprint"), radius, limit))
        part = found.where("b is not null").select("a", "b")
        links = part if links is None else links.union(part)
        rows = found.where("b is null").select("bucket", "kept", F.col("a").alias("node"), "fingerprint")
        if rows.isEmpty():
            return links
        turn += 1


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, group) of all fingerprints in ``prints`` (doc_id, fingerprint); those without any doc_id stand alone.

    A group is named by its smallest fingerprint, as several texts may share a doc_id.
    """
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    nodes = firsts.where("first is not null").select(F.col("fingerprint").alias("node"), "fingerprint")
    linked = linked_groups(near_links(nodes, radius))
    return firsts.join(linked, firsts.fingerprint == linked.node, "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, radius: int = RADIUS, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every document.

    component_id is the smallest doc_id reachable over links.  Texts without
    words have fingerprint 0 and are linked like any other; repeated rows
    stay, and different texts with one doc_id are linked only if they are
    near; rows without a doc_id keep their fingerprint and get the component
    of the documents with the same one, or null.
    """
    prints = saved(fingerprints(docs, words_per_shingle))
    groups = saved(_groups(prints, radius))
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    component = groups.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, radius: int = RADIUS, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; rows without an id stay.

    Of different texts with one id, each stays unless it is a near-duplicate.
    All columns stay as they are.
    """
    digest = F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("long"), "text", digest.alias("digest"))
    prints = saved(fingerprints(texts, words_per_shingle, ["digest"]))
    groups = _groups(prints, radius).select("fingerprint", "group")
    first = F.min(F.struct("doc_id", "digest"))
    kept = prints.where("doc_id is not null").join(groups, "fingerprint").groupBy("group").agg(first.alias("row")).select("row.*")
    name = next(n for n in (f"digest_{k}" for k in range(len(docs.columns) + 1)) if n not in {c.lower() for c in docs.columns})
    rows = docs.withColumn(name, digest)
    chosen = rows.join(kept, (rows["doc_id"] == kept["doc_id"]) & (rows[name] == kept["digest"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", name]).drop(name).union(docs.where("doc_id is null"))
