"""SimHash near-dedup: documents whose 64-bit fingerprints differ in few bits,
found by pigeonring filtering.

A fingerprint is cut into a ring of eight segments. If two fingerprints differ
in at most ``bits`` bits, then from some segment on, every chain of consecutive
segments differs in at most its share of the bits: ``bits * length / 8``. With
three bits, the first two segments of that chain are equal and the next three
differ in one bit at most, so two of them are equal as well: 32 equal bits to
look candidates up by. Chains are then held against all their shares before the
full distance is taken.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.components import connected_components
from fxledger.llm.tables import map_batches, written

SEGMENTS, WIDTH = 8, 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """A bit is set if it is set in over half of the shingles' hashes.

    Shingles are ``shingle`` consecutive words (ASCII white space splits them,
    A-Z lower-cased) joined by single spaces, repeats included; fewer words make
    one shingle, none give 0. Their hash is XXH64 with seed 42.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    hash_ = xxhash.xxh64_intdigest
    hashes = np.array([hash_(line[a:z], 42) for a, z in zip(starts, (ends[size - 1:] - 1).tolist(), strict=False)], "<u8")
    return int(_majority(hashes))


def _majority(hashes: np.ndarray) -> np.uint64:
    """Bits set in over half of ``hashes``."""
    counts = np.zeros(64, "int64")
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].view("uint8").reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype="int64")
    return np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0]


def _tables(bits: int) -> list[tuple[int, int]]:
    """(first segment, mask of the bits that have to be equal) for each way in
    which a chain can begin."""
    share = [bits * n // SEGMENTS for n in range(1, SEGMENTS + 1)]
    equal = share.count(0)  # segments that have to be equal, at the start
    after = share.count(1)  # further ones with one bit to differ in
    out = []
    for start in range(SEGMENTS):
        for more in combinations(range(equal, equal + after), max(0, after - 1)):
            ring = [(start + i) % SEGMENTS for i in (*range(equal), *more)]
            out.append((start, sum(255 << WIDTH * s for s in ring)))
    return out


def _close(a: np.ndarray, b: np.ndarray, start: np.ndarray, bits: int) -> np.ndarray:
    """Which pairs keep every chain from ``start`` within its share, the whole ring included."""
    differ, turn = a ^ b, (start * WIDTH).astype("uint64")
    ring = differ >> turn | differ << (np.uint64(64) - turn) % np.uint64(64)
    ok = np.ones(len(ring), bool)
    for n in range(1, SEGMENTS + 1):
        mask = np.uint64((1 << WIDTH * n) - 1)
        ok &= np.bitwise_count(ring & mask) <= bits * n // SEGMENTS
    return ok


def _group_links(values: np.ndarray, start: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close within one group of candidates: each
    value with the smallest one of its cluster, at most one link a value."""
    n, turned = len(values), np.array([start], "int64")
    step = (1 << 20) // n + 1

    def near(i: int) -> np.ndarray:
        some = values[i:i + step]
        return _close(np.repeat(some, n), np.tile(values, len(some)), turned, bits).reshape(len(some), n)

    kept = near(0) if step >= n else None
    label = np.arange(n)
    while True:
        new = np.concatenate([np.where(near(i) if kept is None else kept, label, n).min(1) for i in range(0, n, step)])
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(n))
            return values[moved], values[label[moved]]
        label = new


def close_links(prints: DataFrame, bits: int = 3, most: int = 1024) -> DataFrame:
    """Links (a, b) between distinct fingerprints (fingerprint long) that
    connect all those within ``bits`` of each other, directly or over others.

    Candidates meet under the bits that a chain needs equal. A group of over
    ``most`` candidates is dealt out again under 16 further equal bits, which
    leaves 16 bits free: at most 65,536 values in a group.
    """
    tables = _tables(bits)
    schema = "part long, key long, start int, fingerprint long, free long"

    def deal(batches):
        for b in batches:
            values = b["fingerprint"].to_numpy(zero_copy_only=False)
            for part, (start, mask) in enumerate(tables):
                key = values & np.uint64(mask).astype("int64")
                n = len(values)
                yield {"part": np.full(n, part), "key": key, "start": np.full(n, start), "fingerprint": values, "free": np.full(n, ~np.uint64(mask).astype("int64"))}

    def redeal(batches):
        """Of the free bits, cut into six runs, three are equal."""
        for b in batches:
            c = {k: v.to_numpy(zero_copy_only=False) for k, v in b.items()}
            for mask in np.unique(c["free"]).tolist():
                rows = {k: v[c["free"] == mask] for k, v in c.items()}
                runs = np.array_split([1 << i for i in range(64) if mask >> i & 1], 2 * bits)
                for nth, chosen in enumerate(combinations(runs, bits)):
                    more = np.array(sum(int(x) for r in chosen for x in r), "uint64").astype("int64")
                    yield rows | {"part": (rows["part"] + 1) * 1000 + nth, "key": rows["key"] | rows["fingerprint"] & more, "free": np.zeros(len(rows["key"]), "int64")}

    def link(batches):
        """Groups arrive one after the other; one that outgrows ``most`` passes through."""
        held, passing = None, None
        for b in batches:
            c = {k: v.to_numpy(zero_copy_only=False) for k, v in b.items()}
            if passing is not None:
                more = (c["part"] == passing[0]) & (c["key"] == passing[1])
                yield _passed({k: v[more] for k, v in c.items()})
                c = {k: v[~more] for k, v in c.items()}
                if not len(c["key"]):
                    continue
                passing = None
            if held is not None:
                c = {k: np.concatenate([held[k], v]) for k, v in c.items()}
            cuts = np.flatnonzero((np.diff(c["part"]) != 0) | (np.diff(c["key"]) != 0)) + 1
            last = cuts[-1] if len(cuts) else 0
            held = {k: v[last:] for k, v in c.items()}
            yield from _linked({k: v[:last] for k, v in c.items()}, cuts[:-1], bits, most)
            if len(held["key"]) > most and held["free"][0]:
                passing = held["part"][0], held["key"][0]
                yield _passed(held)
                held = None
        if held is not None:
            yield from _linked(held, np.array([], int), bits, most)

    def links(keyed):
        parts = max(1, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return map_batches(keyed.repartition(parts, "part", "key").sortWithinPartitions("part", "key"), link, schema + ", b long")

    first = written(links(map_batches(prints, deal, schema)), "close")
    again = links(map_batches(first.where("b is null").drop("b"), redeal, schema))
    return first.where("b is not null").union(again).select(F.col("fingerprint").alias("a"), "b").distinct()


def _passed(c: dict) -> dict:
    return c | {"b": [None] * len(c["key"])}


def _linked(c: dict, cuts: np.ndarray, bits: int, most: int):
    """Links within each of the groups that ``cuts`` part."""
    if not len(c["key"]):
        return
    starts = np.concatenate([[0], cuts]).astype(int)
    sizes = np.diff(np.concatenate([starts, [len(c["key"])]]))
    prints = c["fingerprint"].view("uint64")
    pairs = starts[sizes == 2]
    near = pairs[_close(prints[pairs], prints[pairs + 1], c["start"][pairs], bits)]
    found = [(prints[near], prints[near + 1])]
    for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        if size > most and c["free"][at]:
            yield _passed({k: v[at:at + size] for k, v in c.items()})
        else:
            found.append(_group_links(prints[at:at + size], int(c["start"][at]), bits))
    a, b = (np.concatenate(x).view("int64") for x in zip(*found, strict=True))
    zero = np.zeros(len(a), "int64")
    yield {"part": zero, "key": zero, "start": zero, "fingerprint": a, "free": zero, "b": b}


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked if their fingerprints differ in at most ``bits`` (1 to
    4) bits; component_id is the smallest doc_id reachable over links, itself
    included. Equal fingerprints are handled as one, so copies cost nothing.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows are returned as often as they occur; other columns are
    ignored; an empty table gives no rows.
    """
    def prints(batches):
        for b in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in b["text"]], "uint64")
            yield {"doc_id": b["doc_id"], "fingerprint": values.view("int64")}

    rows = written(map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), prints, "doc_id long, fingerprint long"), "prints")
    first = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-prints")
    links = close_links(first.select("fingerprint"), bits)
    a = first.select(F.col("fingerprint").alias("a"), F.col("first").alias("doc_a"))
    b = first.select(F.col("fingerprint").alias("b"), F.col("first").alias("doc_b"))
    parts = connected_components(links.join(a, "a").join(b, "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    labels = first.join(parts, F.col("first") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return rows.join(labels, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one document of each component left: the smallest doc_id.

    Rows that repeat a doc_id and its text become one. Rows without a doc_id
    can't be named in a component and stay.
    """
    found = near_duplicates(docs, shingle, bits)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    single = docs.join(copies.union(repeated), "doc_id", "left_anti")
    merged = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(merged).select(*docs.columns)
