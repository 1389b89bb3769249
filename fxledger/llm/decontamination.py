"""Benchmark decontamination: find benchmark passages in training documents
by their word n-grams, and remove the spans or the documents.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z lower-cased. The n-grams of the benchmark form a hash set that every task
gets; each document's word windows are looked up in it, and hits are verified
word by word.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Columns that the search adds.
ADDED = ("n_words", "n_hit", "items", "clean_text", "hits")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class NgramSet:
    """Word n-grams of benchmark items: hashes to look up, words to verify."""

    def __init__(self, items: list[tuple[str, str]], n: int):
        self.words: dict[bytes, int] = {}
        self.grams: dict[int, dict[tuple, set[str]]] = {}  # length -> word numbers -> items
        for item, text in items:
            found = _WORD.findall((text or "").encode().lower())
            ids = [self.words.setdefault(w, len(self.words)) for w in found]
            size = min(n, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                self.grams.setdefault(size, {}).setdefault(tuple(ids[i:i + size]), set()).add(item)
        self.hashes = {k: np.unique(self._hash(np.array(list(g), "int64").reshape(-1), k)[::k]) for k, g in self.grams.items()}

    @staticmethod
    def _hash(ids: np.ndarray, size: int) -> np.ndarray:
        """A hash of each window of ``size`` consecutive word numbers."""
        out = np.zeros(len(ids) - size + 1, "uint64")
        for i in range(size):
            out = (out ^ ids[i:len(out) + i].astype("uint64")) * _MIX
            out ^= out >> np.uint64(29)
        return out

    def scan(self, raw: bytes) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which words are hit, and the items found."""
        get = self.words.get
        ids = np.array([get(w, -1) for w in _WORD.findall(raw)], "int64")
        hit, items = np.zeros(len(ids), bool), set()
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        for size, hashes in self.hashes.items():
            # Only a window made of benchmark words alone can match.
            at = np.flatnonzero(known[size:] - known[:-size] == size) if len(ids) >= size else ()
            if not len(at):
                continue
            windows = self._hash(ids, size)[at]
            near = np.minimum(np.searchsorted(hashes, windows), len(hashes) - 1)
            for i in at[hashes[near] == windows].tolist():
                if found := self.grams[size].get(tuple(ids[i:i + size].tolist())):
                    hit[i:i + size] = True
                    items |= found
        return len(ids), hit, items


def _without(text: str, raw: bytes, hit: np.ndarray) -> str:
    """``text`` without its hit words and what lies between them."""
    spans, out, at = [m.span() for m in _WORD.finditer(raw)], [], 0
    data = text.encode()
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype("int8")))
    for first, after in edges.reshape(-1, 2).tolist():
        out.append(data[at:spans[first][0]])
        at = spans[after - 1][1]
    return b"".join([*out, data[at:]]).decode()


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds n_words, n_hit (words inside any occurrence of an item's window of
    ``n`` words; an item with fewer words is one window), items (sorted ids of
    the items found) and clean_text (the text without the hit spans; null where
    nothing is hit). Columns of those names are replaced, also one named hits. Null and empty texts have no words; null or
    wordless items never match; an empty benchmark finds nothing.

    The benchmark is sent to all tasks, at most ``block_bytes`` of text at a
    time; a larger one is searched for block by block, spans adding up.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    out = docs.drop(*ADDED).selectExpr("*", "0L n_words", "0L n_hit", "cast(array() as array<string>) items",
                                       "cast(null as string) clean_text", "cast(null as binary) hits")
    for block in range(blocks):
        rows = items.where(part == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])
        out = _search(out, shared, n)
    return out.drop("hits")


def _search(docs: DataFrame, shared, n: int) -> DataFrame:
    """Look for one block of items; adds to what earlier blocks have hit."""
    def search(batches):
        grams = NgramSet(shared.value, n)
        for b in batches:
            out = {c: [] for c in ADDED}
            for text, hit_before, items_before in zip(b["text"], b["hits"].to_pylist(), b["items"].to_pylist(), strict=True):
                text = text.as_py() or ""
                raw = text.encode().lower()
                words, hit, found = grams.scan(raw)
                if hit_before:
                    hit |= np.frombuffer(hit_before, bool)
                out["n_words"].append(words)
                out["n_hit"].append(int(hit.sum()))
                out["items"].append(sorted(found.union(items_before)))
                out["clean_text"].append(_without(text, raw, hit) if hit.any() else None)
                out["hits"].append(hit.tobytes() if hit.any() else None)
            yield b | out

    return map_batches(docs, search, ", ".join(f"`{c}` {t}" for c, t in docs.dtypes))


def decontaminate(docs: DataFrame, benchmark: DataFrame, n: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without its benchmark passages, in the columns of ``docs``.

    ``remove``: "documents" drops every document with a hit, "spans" cuts the
    passages out of its text and keeps the rest.
    """
    given = {c: f"{c}_given" for c in ADDED if c in docs.columns}
    found = find_passages(docs.withColumnsRenamed(given), benchmark, n)
    if remove == "documents":
        found = found.where("n_hit = 0")
    elif remove == "spans":
        found = found.withColumn("text", F.coalesce("clean_text", "text"))
    else:
        raise ValueError("remove is 'documents' or 'spans'")
    return found.select(*[F.col(given.get(c, c)).alias(c) for c in docs.columns])
