"""Line dedup: lines that many documents share are dropped everywhere but in
one document.

A line's key is the line without surrounding ASCII white space, A-Z
lower-cased. The keys that enough documents share are spread over shards; a
minimal perfect hash per shard indexes compact arrays with each key's
fingerprint, its number of documents and the document that keeps it. Line
hashes of the documents probe the arrays; no line text is joined or shuffled.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches, written

#: Line hashes that one group looks up.
PROBES = 1_000_000
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = (keys + np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * _MIX
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: levels of bit arrays in
    which a key sits at the first level where it collides with no other."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # bool arrays
        self.ranks = np.cumsum(np.concatenate([[0], *levels]), dtype="int64") if levels else np.zeros(1, "int64")

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            at = (_mixed(keys, len(levels)) % np.uint64(2 * len(keys))).astype("int64")
            once = np.bincount(at, minlength=2 * len(keys)) == 1
            levels.append(once)
            keys = keys[~once[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for a key outside the set."""
        out, left, base = np.full(len(keys), -1, "int64"), np.arange(len(keys)), 0
        for level, bits in enumerate(self.levels):
            at = (_mixed(keys[left], level) % np.uint64(len(bits))).astype("int64")
            here = bits[at]
            out[left[here]] = self.ranks[base + at[here]]
            left, base = left[~here], base + len(bits)
        return out

    def to_bytes(self) -> list[bytes]:
        return [len(b).to_bytes(8, "little") + np.packbits(b).tobytes() for b in self.levels]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> "PerfectHash":
        return cls([np.unpackbits(np.frombuffer(p, "uint8", offset=8), count=int.from_bytes(p[:8], "little")).astype(bool) for p in parts])


def _line_keys(text: str | None, least: int) -> tuple[list[str], list[int | None]]:
    """The lines of a text, and a signed 64-bit hash of each key of at least
    ``least`` code points (None for shorter keys)."""
    lines, keys = (text or "").split("\n"), []
    for line in lines:
        key = line.encode().lower().strip()
        long = len(key) >= least and (key.isascii() or len(key.decode()) >= least)
        keys.append(xxhash.xxh3_64_intdigest(key) - (1 << 63) if long else None)
    return lines, keys


def shared_lines(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """(doc_id, drop): hashes of the line keys that a document has to drop,
    for the documents that have any."""
    def hashes(batches):
        for b in batches:
            yield {"doc_id": b["doc_id"], "keys": [list({k for k in _line_keys(t.as_py(), least_chars)[1] if k is not None}) for t in b["text"]]}

    found = written(map_batches(docs, hashes, "doc_id long, keys array<long>"), "line-keys")
    lines = found.select("doc_id", F.explode("keys").alias("key"))
    counts = lines.distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_docs)
    counts = written(counts, "line-counts")
    keys, rows = counts.agg(F.count("*"), F.sum("n")).first()
    if not keys:
        return lines.select("doc_id", F.array("key").alias("drop")).limit(0)

    # A shard holds 200,000 keys. It is copied to as many groups as it takes for
    # each to be probed about ``PROBES`` times, whether by shared or by other lines.
    shards = keys // 200_000 + 1
    shard = F.pmod(F.xxhash64("key"), F.lit(shards))
    probes = written(lines.groupBy(shard.alias("shard")).agg((F.count("*") / PROBES + 1).cast("int").alias("copies")), "line-probes")

    def index(key, rows):
        import pandas as pd
        all_ = rows["key"].to_numpy("int64").view("uint64")
        table = PerfectHash.build(all_)
        order = np.argsort(table.slots(all_))
        fingerprints, n, keeper = (rows[c].to_numpy("int64")[order].tobytes() for c in ("key", "n", "keeper"))
        return pd.DataFrame({"shard": [key[0]], "levels": [table.to_bytes()], "fingerprints": [fingerprints], "n": [n], "keepers": [keeper]})

    tables = counts.withColumn("shard", shard).groupBy("shard").applyInPandas(
        index, "shard long, levels array<binary>, fingerprints binary, n binary, keepers binary")
    times = F.broadcast(probes.select("shard", F.col("copies").alias("times")))
    copied = tables.join(times, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))

    def probe(group, lines, tables):
        import pandas as pd
        if not len(tables) or not len(lines):
            return pd.DataFrame({"doc_id": [], "key": []})
        t = tables.iloc[0]
        keys = lines["key"].to_numpy("int64")
        slots = PerfectHash.from_bytes(t["levels"]).slots(keys.view("uint64"))
        fingerprints, n, keeper = (np.frombuffer(t[c], "int64") for c in ("fingerprints", "n", "keepers"))
        hit = (slots >= 0) & (fingerprints[slots] == keys) & (n[slots] >= least_docs) & (keeper[slots] != lines["doc_id"].to_numpy())
        return lines.loc[hit, ["doc_id", "key"]]

    spread = (lines.withColumn("shard", shard).join(F.broadcast(probes), "shard")
              .withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("copies")).cast("int")))
    drops = spread.groupBy("shard", "copy").cogroup(copied.groupBy("shard", "copy")).applyInPandas(probe, "doc_id long, key long")
    return drops.groupBy("doc_id").agg(F.collect_list("key").alias("drop"))


def dedupe_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that ``least_docs`` documents share.

    Keys of at least ``least_chars`` code points found in ``least_docs`` or
    more documents lose all their lines except those in the document with the
    largest doc_id. ``text`` becomes the remaining lines; n_lines and n_dropped
    are added (replacing columns of those names). Null and empty texts are one
    empty line; a null doc_id takes no part and its text stays; rows that
    repeat a doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    drops = shared_lines(texts.where("doc_id is not null and text is not null"), least_chars, least_docs)
    given, dropping = docs.drop("n_lines", "n_dropped"), "dropping"
    while dropping in docs.columns:
        dropping += "_"
    drops = drops.select(F.col("doc_id").alias(f"{dropping}_doc"), F.col("drop").alias(dropping))
    joined = given.join(drops, F.col("doc_id").cast("long") == F.col(f"{dropping}_doc"), "left").drop(f"{dropping}_doc")

    def cut(batches):
        for b in batches:
            texts, lines, dropped = b["text"].to_pylist(), [], []
            for i, drop in enumerate(b[dropping].to_pylist()):
                if not drop:
                    lines.append((texts[i] or "").count("\n") + 1)
                    dropped.append(0)
                    continue
                drop = set(drop)
                all_, keys = _line_keys(texts[i], least_chars)
                kept = [line for line, key in zip(all_, keys, strict=True) if key not in drop]
                texts[i] = "\n".join(kept)
                lines.append(len(all_))
                dropped.append(len(all_) - len(kept))
            yield b | {"text": texts, "n_lines": lines, "n_dropped": dropped}

    return map_batches(joined, cut, ", ".join(f"`{c}` {t}" for c, t in given.dtypes) + ", n_lines long, n_dropped long")
