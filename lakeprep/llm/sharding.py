"""Assigning documents to shards so that equal texts meet and sizes stay even.

Balanced label propagation: every document starts in a shard by its hash.
In each round a group of linked documents asks for the shard that holds most
of its bytes, of those with room for the whole group; wishes are granted while
there is room, large groups first.  Only settled groups take up room, as all
others are about to leave.  A group is a hub in the graph, so its links are
never listed.  The rounds end when no group fits into a shard any more; the
few that are left are divided over as few shards as possible.  Documents
without links then fill every shard up to the same size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.shared import prefix_sums, saved

#: Linked documents may fill this share of a shard; single ones even out the rest.
LINKED_SHARE = 0.9
#: Groups larger than this share of a shard settle before the others.
LARGE_GROUP = 0.1


def _settle(groups: DataFrame, room: list[float], share: float) -> tuple[DataFrame, DataFrame]:
    """(group, shard) of the groups that fit into a shard, and the other ``groups`` (group, bytes, held)."""
    settled = groups.select("group", F.lit(0).alias("shard")).limit(0)
    for least in (LARGE_GROUP * share, 0):
        while True:
            rooms = F.array(*map(F.lit, room))
            fits = lambda shard: F.get(rooms, shard) >= F.col("bytes")
            own = F.array_max(F.filter("held", lambda h: fits(h.shard))).shard
            others = F.filter(F.array(*map(F.lit, range(len(room)))), fits)
            other = F.get(others, F.pmod(F.xxhash64("group"), F.greatest(F.size(others), F.lit(1))).cast("int"))
            asked = saved(groups.where(F.col("bytes") >= least).select("group", "bytes", F.coalesce(own, other).alias("shard")).where("shard is not null"))
            if asked.isEmpty():
                break
            before = prefix_sums(asked, "shard", "group", F.col("bytes"), "before")
            granted = saved(before.where(F.col("before") + F.col("bytes") <= F.get(rooms, F.col("shard"))).select("group", "shard", "bytes"))
            for shard, taken in granted.groupBy("shard").agg(F.sum("bytes")).collect():
                room[shard] -= taken
            settled = settled.union(granted.select("group", "shard"))
            groups = saved(groups.join(granted.select("group"), "group", "left_anti"))
    return settled, groups


def _divide(groups: list[tuple[int, int]], room: list[float]) -> list[tuple[int, float, float, int]]:
    """(group, first byte, end, shard) of the parts of ``groups`` (group, bytes), each filling the emptiest shard."""
    parts = []
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        at = 0.0
        while at < size:
            shard = max(range(len(room)), key=room.__getitem__)
            end = at + room[shard] if 1 <= room[shard] < size - at else float(size)
            room[shard] -= end - at
            parts.append((group, at, end, shard))
            at = end
    return parts


def _propagate(linked: DataFrame, n_shards: int, capacity: float, share: float) -> DataFrame:
    """Shards of ``linked`` rows (doc_id, size, text_crc32, group), those of one group together where they fit."""
    start = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
    held = linked.groupBy("group", start.alias("shard")).agg(F.sum("size").alias("bytes"))
    groups = saved(held.groupBy("group").agg(F.sum("bytes").alias("bytes"), F.collect_list(F.struct("bytes", F.xxhash64("group", "shard"), "shard")).alias("held")))
    room = [float(capacity)] * n_shards
    settled, left = _settle(groups, room, share)
    # Fewer than n_shards: each is larger than any room, and all of them fit into the rooms together.
    parts = _divide([(r.group, r.bytes) for r in left.select("group", "bytes").collect()], room)
    columns = ["doc_id", "size", "text_crc32", "shard"]
    whole = linked.join(settled, "group").select(columns)
    if not parts:
        return saved(whole)
    places = F.broadcast(linked.sparkSession.createDataFrame(parts, "of long, first double, end double, shard int"))
    rows = prefix_sums(linked.join(F.broadcast(left.select("group")), "group", "left_semi"), "group", "doc_id", F.col("size"), "before")
    inside = (F.col("group") == F.col("of")) & (F.col("before") >= F.col("first")) & (F.col("before") < F.col("end"))
    return saved(whole.union(rows.join(places, inside).select(columns)))


def assign_shards(docs: DataFrame, n_shards: int, group: Column | None = None) -> DataFrame:
    """Put every row of ``docs`` into a shard from 0 to ``n_shards`` - 1 of nearly the same bytes.

    Returns doc_id, size (bytes of the text and 1), text_crc32, shard and
    slot, the row's place in its shard from 0 without gaps.  Rows with the
    same ``group`` (by default the same text; null counts as empty) stay
    together where they fit into a shard.  Repeated rows each get a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        (F.xxhash64(text) if group is None else F.when(group.isNotNull(), F.xxhash64(group))).alias("group"),
    ))
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / n_shards
    groups = rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1 and group is not null")
    marked = saved(rows.join(groups, "group", "left"))
    linked = marked.where("n is not null").drop("n")
    linked_bytes = linked.agg(F.sum("size")).first()[0] or 0
    linked = _propagate(linked, n_shards, max(LINKED_SHARE * share, linked_bytes / n_shards), share)
    settled = dict(linked.groupBy("shard").agg(F.sum("size")).collect())

    free = [max(0.0, share - settled.get(k, 0)) for k in range(n_shards)]
    scale = (total - linked_bytes) / sum(free) if sum(free) else 0
    single = prefix_sums(marked.where("n is null").withColumn("all", F.lit(0)), "all", "doc_id", F.col("size"), "before")
    shard, end = F.lit(n_shards - 1), total - linked_bytes
    for k in reversed(range(n_shards - 1)):
        end -= free[k + 1] * scale
        shard = F.when(F.col("before") + F.col("size") / 2 < end, k).otherwise(shard)
    columns = ["doc_id", "size", "text_crc32", "shard"]
    everything = saved(linked.select(columns).union(single.withColumn("shard", shard).select(columns)))
    return prefix_sums(everything, "shard", "doc_id", F.lit(1), "slot")
