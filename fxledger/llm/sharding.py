"""Sharding: documents into shards of near-equal bytes, copies together.

Documents with equal texts form a group that is never split. Groups are packed
best-fit decreasing: the largest first, each into the fullest shard that still
takes it, found in a balanced tree over the room left. Of all groups, only
those above a fixed fraction of the data can matter one by one, and their
number is bounded by that fraction; the small ones are first thrown together
into parcels by hash. So the plan has a bounded number of entries at any size
of the data.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.tables import written


class RoomTree:
    """Balanced search tree (treap) of (room left, shard)."""

    def __init__(self):
        self.root, self.random = None, Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(left, [(room, shard), self.random.random(), None, None]), right)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least ``size``."""
        left, right = self._split(self.root, (size, -1))
        if right is None:
            self.root = left
            return None
        first = right
        while first[2] is not None:
            first = first[2]
        alone, right = self._split(right, (first[0][0], first[0][1] + 1))
        self.root = self._merge(left, right)
        return alone[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each size (given in descending order), opening a new shard
    only when no open one has room; a size above ``capacity`` gets its own."""
    rooms, out, shards = RoomTree(), [], 0
    for size in sizes:
        room, shard = rooms.take(size) or (max(capacity, size), shards)
        shards += shard == shards
        out.append(shard)
        rooms.add(room - size, shard)
    return out


def equal_shards(sizes: list[int], shards: int) -> list[int]:
    """Best-fit decreasing at the smallest capacity found that needs no more
    than ``shards`` shards (bisection to a ten-thousandth of a shard)."""
    low = max([-(-sum(sizes) // shards), *sizes[:1]])
    high = 2 * low
    best = best_fit_decreasing(sizes, high)
    while high - low > low // 10_000:
        middle = (low + high) // 2
        plan = best_fit_decreasing(sizes, middle)
        if max(plan, default=0) < shards:
            best, high = plan, middle
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int = 16, capacity: int | None = None, parcels: int = 4096) -> DataFrame:
    """Assign every document to a shard by size, keeping equal texts together.

    With ``capacity`` (bytes) as few shards as can be found; without, exactly
    ``shards`` numbers with sizes as equal as can be found. A document's size is
    its text in UTF-8 bytes plus 1; null and empty texts count 1 and form one
    group. Groups above 1/``parcels`` of all bytes are placed one by one, the
    others in ``parcels`` parcels. Returns doc_id, size, text_crc32, shard and
    slot, which counts the documents of a shard without gaps from 0. Repeated
    rows each get a slot; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies")), "sizes")
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    groups = rows.groupBy("copies").agg(F.sum("size").alias("size"))
    large = groups.where(F.col("size") * parcels > F.lit(total or 0))
    parcel = F.pmod("copies", F.lit(parcels))
    small = groups.where(F.col("size") * parcels <= F.lit(total or 0)).groupBy(parcel.alias("parcel")).agg(F.sum("size").alias("size"))
    # At most `parcels` rows each, whatever the size of the data.
    entries = [(r["size"], r["copies"], None) for r in large.collect()] + [(r["size"], None, r["parcel"]) for r in small.collect()]
    entries.sort(key=lambda e: (-e[0], str(e[1:])))
    sizes = [e[0] for e in entries]
    plan = best_fit_decreasing(sizes, capacity) if capacity else equal_shards(sizes, shards)

    spark = docs.sparkSession
    placed = [(c, p, s) for (_, c, p), s in zip(entries, plan, strict=True)]
    alone = spark.createDataFrame([(c, s) for c, p, s in placed if p is None], "copies long, own_shard int")
    together = spark.createDataFrame([(p, s) for c, p, s in placed if p is not None], "parcel long, parcel_shard int")
    assigned = (rows.join(F.broadcast(alone), "copies", "left").withColumn("parcel", parcel).join(F.broadcast(together), "parcel", "left")
                .withColumn("shard", F.coalesce("own_shard", "parcel_shard"))
                .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit((count or 0) // 50_000 + 1))))
    # Slots count on from block to block, so no task orders a whole shard.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = assigned.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    nth = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return assigned.withColumn("nth", nth).join(firsts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))
