"""Suffix-array dedup: remove every byte inside a long string that also
starts anywhere else, in the same or another document.

Equal windows of ``width`` bytes share their minimiser, the smallest hash of a
short gram inside them. So each run of windows with one minimiser is cut out as
a context and sent to where all contexts with that minimiser meet; equal
contexts go as one. There a suffix array is built in blocks by two-stage
sorting: only suffixes smaller than their successors are sorted directly, the
others are induced by scanning the buckets; neighbours in the array with a
common prefix of ``width`` bytes are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.tables import join_counted, map_batches, written

GRAM = 32
_END = 255  # never occurs in UTF-8
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64(0xFFFFFFFF)


def _words(data: bytes, order: str = "<") -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    return np.ndarray((max(0, len(data) - 7),), f"{order}u8", data, 0, (1,))


def contexts(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: its hash, their first start, their number."""
    count = len(data) - width + 1
    if count < 1:
        return (np.zeros(0, "int64"),) * 3
    word, grams = _words(data), len(data) - GRAM + 1
    hashes = np.zeros(grams, "uint64")
    for i in range(0, GRAM, 8):
        hashes = (hashes ^ word[i:i + grams]) * _MIX
        hashes ^= hashes >> np.uint64(32)
    least = hashes & ~_POSITION | np.arange(grams, dtype="uint64")  # the leftmost of equals
    span, reach = width - GRAM + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[:count], least[span - reach:span - reach + count])
    starts = np.flatnonzero(np.concatenate([[True], least[1:count] != least[:count - 1]]))
    keys = hashes[(least[starts] & _POSITION).astype("int64")]
    return keys.view("int64"), starts, np.diff(starts, append=count)


def _sorted_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` by their suffixes, as far as the first ``depth`` bytes tell them apart."""
    at = at[np.argsort(words[at], kind="stable")]
    first = words[at]
    new = np.concatenate([[True], first[1:] != first[:-1]])
    for offset in range(8, depth, 8):
        group = np.cumsum(new)
        tied = ~new
        tied[:-1] |= ~new[1:]
        open_ = np.flatnonzero(tied)
        if not len(open_):
            break
        key = words[at[open_] + offset]
        order = np.lexsort((key, group[open_]))
        at[open_] = at[open_][order]
        key, own = key[order], group[open_]
        new[open_[1:]] = (own[1:] != own[:-1]) | (key[1:] != key[:-1])
    return at


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """All suffixes of ``data`` in order, as far as ``depth`` bytes tell them
    apart, by two-stage sorting."""
    n = len(data)
    codes = np.frombuffer(data, "uint8")
    words = np.ascontiguousarray(_words(data + bytes(depth + 16), ">"), "uint64")
    # A suffix is smaller than its successor if the next other byte is larger.
    change = np.flatnonzero(codes[1:] != codes[:-1])
    following = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, bool)
    some = following < len(change)
    turn = change[following[some]]
    smaller[some] = codes[turn + 1] > codes[turn]
    direct = _sorted_directly(np.flatnonzero(smaller), words, depth + 8)
    bounds = np.searchsorted(codes[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        waiting[codes[-1]].append(np.array([n - 1]))  # induced by the end of the data
    out = []

    def induce(done: np.ndarray, own: int) -> np.ndarray:
        """Hand predecessors that are larger than their successors to their
        buckets; return those of the bucket itself."""
        before = done[done > 0] - 1
        before = before[~smaller[before]]
        code = codes[before]
        order = np.argsort(code, kind="stable")
        before, code = before[order], code[order]
        cuts = np.flatnonzero(np.diff(code)) + 1
        same = before[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if codes[part[0]] == own:
                same = part
            else:
                waiting[codes[part[0]]].append(part)
        return same

    for bucket in range(256):
        parts = waiting[bucket]
        while parts:
            done = np.concatenate(parts)
            out.append(done)
            same = induce(done, bucket)
            parts = [same] if len(same) else []
        sorted_ = direct[bounds[bucket]:bounds[bucket + 1]]
        if len(sorted_):
            out.append(sorted_)
            induce(sorted_, bucket)
    return np.concatenate(out) if out else np.zeros(0, "int64")


def repeated_windows(texts: list[bytes], counts: np.ndarray, times: np.ndarray, width: int) -> list[np.ndarray]:
    """For each context, which of its first ``counts`` windows occur more than
    once in all of them; ``times``: how often a context itself occurs."""
    data = b"".join(t + bytes([_END]) for t in texts)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    weight = np.zeros(len(data), "int64")
    for begin, n, k in zip(begins.tolist(), counts.tolist(), times.tolist(), strict=True):
        weight[begin:begin + n] = k
    order = suffix_order(data, width)
    order = order[weight[order] > 0]
    words = _words(data + bytes(width + 16))
    alike = np.ones(len(order), bool)
    alike[:1] = False
    for offset in [*range(0, width - 7, 8), width - 8]:
        at = np.flatnonzero(alike)
        alike[at] = words[order[at] + offset] == words[order[at - 1] + offset]
    groups = np.flatnonzero(~alike)
    total = np.add.reduceat(weight[order], groups) if len(order) else groups
    repeated = np.zeros(len(data), bool)
    repeated[order] = np.repeat(total, np.diff(groups, append=len(order))) > 1
    return [repeated[b:b + n] for b, n in zip(begins.tolist(), counts.tolist(), strict=True)]


def find_repeats(docs: DataFrame, width: int = 200, block_bytes: int = 1 << 20, most: int = 8 << 20) -> DataFrame:
    """(doc_id, starts) of ``docs``, whose doc_ids are unique: starts of all windows of ``width`` bytes that also
    start elsewhere, as runs of (first, number).

    Contexts that share a minimiser are sorted in one block; where they exceed
    ``most`` bytes, their windows are counted one by one instead, combined
    before they are shuffled.
    """
    def cut(batches):
        for b in batches:
            out: dict[str, list] = {c: [] for c in ("key", "context", "doc_id", "start", "n")}
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
                data = text.as_py().encode()
                keys, starts, counts = contexts(data, width)
                out["key"].append(keys)
                out["start"].append(starts)
                out["n"].append(counts)
                out["doc_id"].append(np.full(len(keys), doc))
                out["context"] += [xxhash.xxh3_64_intdigest(data[s:s + n + width - 1]) - (1 << 63) for s, n in zip(starts.tolist(), counts.tolist(), strict=True)]
            yield {k: v if k == "context" else np.concatenate(v) for k, v in out.items()}

    runs = written(map_batches(docs, cut, "key long, context long, doc_id long, start int, n int"), "runs")
    shared = written(runs.groupBy("key").agg(F.count("*").alias("times")).where("times > 1"), "shared-keys")
    total = shared.agg(F.sum("times")).first()[0] or 0
    runs = written(join_counted(runs, shared, ["key"], total).drop("times"), "shared-runs")
    distinct = runs.groupBy("key", "context").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "n")).alias("at"))
    places = distinct.groupBy("at.doc_id").agg(F.collect_list(F.struct("key", "context", "times", "at.start", "at.n")).alias("places"))

    def extract(batches):
        for b in batches:
            for text, places in zip(b["text"], b["places"], strict=True):
                data, p = text.as_py().encode(), places.values
                starts, counts = p.field("start").to_pylist(), p.field("n").to_pylist()
                yield {k: p.field(k) for k in ("key", "context", "times", "n")} | {"bytes": [data[s:s + n + width - 1] for s, n in zip(starts, counts, strict=True)]}

    pieces = map_batches(docs.join(places, "doc_id").select("text", "places"), extract, "key long, context long, times long, n int, bytes binary")

    def sort(batches):
        """Whole keys at a time, in blocks; a key that outgrows ``most`` passes through."""
        block, group, key, size, group_size, passing = [], [], None, 0, 0, False

        def solve():
            if block:
                flags = repeated_windows([r[4] for r in block], np.array([r[3] for r in block]), np.array([r[2] for r in block]), width)
                hit = [(r, f) for r, f in zip(block, flags, strict=True) if f.any()]
                yield _columns([(*r[:4], np.packbits(f).tobytes(), None) for r, f in hit])

        for b in batches:
            for row in zip(*(b[c].to_pylist() for c in ("key", "context", "times", "n", "bytes")), strict=True):
                if row[0] != key:
                    if passing:
                        yield _columns([(*r[:4], None, r[4]) for r in group])
                    else:
                        block, size = block + group, size + group_size
                    group, group_size, key, passing = [], 0, row[0], False
                    if size >= block_bytes:
                        yield from solve()
                        block, size = [], 0
                group.append(row)
                group_size += len(row[4])
                if group_size > most:
                    yield _columns([(*r[:4], None, r[4]) for r in group])
                    group, group_size, passing = [], 0, True
        if passing:
            yield _columns([(*r[:4], None, r[4]) for r in group])
        else:
            block += group
        yield from solve()

    schema = "key long, context long, times long, n int, hits binary, bytes binary"
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = written(map_batches(pieces.repartition(parts, "key").sortWithinPartitions("key"), sort, schema), "repeats")

    def windows(batches):
        for b in batches:
            for key, context, times, n, data in zip(*(b[c].to_pylist() for c in ("key", "context", "times", "n", "bytes")), strict=True):
                yield {"key": [key] * n, "context": [context] * n, "times": [times] * n, "nth": np.arange(n),
                       "window": [xxhash.xxh3_128_digest(data[i:i + width]) for i in range(n)]}

    large = map_batches(found.where("hits is null").drop("hits"), windows, "key long, context long, times long, nth int, window binary")
    again = large.groupBy("window").agg(F.sum("times").alias("all")).where("`all` > 1")
    single = large.join(again, "window").select("key", "context", "times", "nth", F.lit(1).alias("number"))

    def spans(batches):
        for b in batches:
            out: dict[str, list] = {c: [] for c in ("key", "context", "times", "nth", "number")}
            for key, context, times, n, hits in zip(*(b[c].to_pylist() for c in ("key", "context", "times", "n", "hits")), strict=True):
                flags = np.unpackbits(np.frombuffer(hits, "uint8"), count=n)
                for first, after in np.flatnonzero(np.diff(flags, prepend=0, append=0)).reshape(-1, 2).tolist():
                    for c, v in zip(out, (key, context, times, first, after - first), strict=True):
                        out[c].append(v)
            yield out

    hits = map_batches(found.where("hits is not null").drop("bytes"), spans, "key long, context long, times long, nth int, number int").unionByName(single)
    return join_counted(runs, written(hits, "repeated-spans"), ["key", "context"], total).groupBy("doc_id").agg(
        F.collect_list(F.struct((F.col("start") + F.col("nth")).alias("first"), "number")).alias("starts"))


def _columns(rows: list[tuple]) -> dict[str, list]:
    names = ("key", "context", "times", "n", "hits", "bytes")
    return dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)) if rows else {c: [] for c in names}


def remove_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """What is left of each document without its repeated bytes.

    Texts are judged as UTF-8 bytes, as given: every byte inside a string of
    ``width`` bytes that also starts elsewhere goes, in all places. Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (binary, as a
    cut may part a character). Null and empty texts hold no bytes. Each row is a
    text of its own, also without doc_id or with one that others have. Other
    columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text")), "numbered-texts")
    long = docs.where(F.octet_length("text") >= width).select(F.col("row").alias("doc_id"), "text")
    starts = find_repeats(long, width).withColumnRenamed("doc_id", "row")

    def cut(batches):
        for b in batches:
            out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")}
            for text, found in zip(b["text"], b["starts"], strict=True):
                data = text.as_py().encode()
                drop = np.zeros(len(data) + 1, "int32")
                if found.is_valid:
                    first, number = found.values.field("first").to_numpy(), found.values.field("number").to_numpy()
                    np.add.at(drop, first, 1)
                    np.add.at(drop, first + number + width - 1, -1)
                covered = np.cumsum(drop)[:-1] > 0
                kept = np.frombuffer(data, "uint8")[~covered].tobytes() if found.is_valid else data
                spans = int((np.diff(covered.astype("int8"), prepend=0) == 1).sum())
                for c, v in zip(out, (len(data), len(data) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()), strict=True):
                    out[c].append(v)
            yield {"doc_id": b["doc_id"]} | out

    return map_batches(docs.join(starts, "row", "left"), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
