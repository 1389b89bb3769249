"""Exact copies of whole texts, by polynomial fingerprints that compose.

A text is a number in a large base, modulo a prime. The parts of a text are
hashed side by side and joined by shifting the left one by the right one's
length, so a very long text costs no more a byte than a short one. Texts with equal
fingerprints are then compared piece by piece, so a collision merges nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches, written
from fxledger.operators.joins import broadcast_if_small

PRIME = 2 ** 31 - 1
#: One base for each half of the fingerprint.
BASES = (1_000_003, 1_299_709)
CHUNK = 4096
#: Bytes of a text compared at a time.
PIECE = 1 << 20
_POWERS = np.array([[pow(b, CHUNK - 1 - i, PRIME) for b in BASES] for i in range(CHUNK)], "float64")


def join_hashes(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Hashes of texts from those of their two parts; ``length``: bytes of the right part."""
    return (left * np.array([pow(b, length, PRIME) for b in BASES]) + right) % PRIME


def piece_hash(piece: bytes) -> np.ndarray:
    """Both hashes of at most 2**20 bytes: all chunks at once, then neighbours joined in pairs."""
    count = 1 << max(0, -(-len(piece) // CHUNK) - 1).bit_length()
    # Zeros in front leave the number as it is. Sums stay under 2**53, where floats are exact.
    chunks = np.frombuffer(piece.rjust(count * CHUNK, b"\0"), "uint8").reshape(count, CHUNK)
    hashes, length = (chunks @ _POWERS).astype("int64") % PRIME, CHUNK
    while len(hashes) > 1:
        hashes, length = join_hashes(hashes[::2], hashes[1::2], length), 2 * length
    return hashes[0]


def _pieces(docs: DataFrame, bits: int) -> DataFrame:
    """One row for each piece of a lower-cased text; ``row`` numbers the texts,
    and each piece carries the whole text's fingerprint, length and SHA-256."""
    names = ["row", "doc_id", "fingerprint", "n_bytes", "digest", "piece", "bytes"]

    def cut(batches):
        rows, held = [], 0
        for b in batches:
            for row, doc_id, text in zip(b["row"].to_pylist(), b["doc_id"].to_pylist(), b["text"], strict=True):
                # bytes.lower() changes A-Z only.
                data = text.as_buffer().to_pybytes().lower() if text.is_valid else b""
                parts = [data[i:i + PIECE] for i in range(0, len(data), PIECE)] or [b""]
                total = np.zeros(2, "int64")
                for p in parts:
                    total = join_hashes(total, piece_hash(p), len(p))
                mark = (int(total[0]) << 31 | int(total[1])) & ((1 << bits) - 1)
                digest = hashlib.sha256(data).digest()
                for i, p in enumerate(parts):
                    rows.append((row, doc_id, mark, len(data), digest, i, p))
                    held += len(p) + 100
                    if held > 8 * PIECE:
                        yield dict(zip(names, zip(*rows), strict=True))
                        rows, held = [], 0
        if rows:
            yield dict(zip(names, zip(*rows), strict=True))

    numbered = docs.select("row", F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(map_batches(numbered, cut, "row long, doc_id long, fingerprint long, n_bytes long, digest binary, piece int, bytes binary"), "text-pieces")


def _with_keepers(texts: DataFrame, total: int) -> DataFrame:
    """Each text with the row that stays of its group, the group's size, and a
    share: a number that deals the group's texts to tasks.

    A group of over a thousandth of all texts joins by broadcast: there are at
    most a thousand of those.
    """
    key = ["fingerprint", "n_bytes", "again"]
    groups = written(texts.groupBy(*key).agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("top")).select(
        *key, "group_size", F.col("top.doc_id").alias("keep_id"), F.col("top.row").alias("keep_row"),
        (F.col("group_size") * 1000 / total).cast("int").alias("shares")), "text-groups")
    large = F.broadcast(groups.where("shares > 0"))
    in_large = texts.join(large, key)
    others = texts.join(large.select(*key), key, "left_anti").join(groups.where("shares = 0"), key)
    return in_large.unionByName(others).withColumn("share", F.pmod("row", F.col("shares") + 1))


def _unlike_keeper(pieces: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of texts that differ from the one their group keeps, found by comparing piece after piece."""
    pieces = pieces.select("row", "piece", "bytes")
    copies = known.where("row != keep_row").select("row", "keep_row", "share")
    keepers = known.where("row = keep_row and group_size > 1").select("row", F.explode(F.sequence(F.lit(0), "shares")).alias("share"))
    kept = pieces.join(broadcast_if_small(keepers), "row").select(F.col("row").alias("keep_row"), "share", "piece", F.col("bytes").alias("kept_bytes"))
    return (pieces.join(broadcast_if_small(copies), "row").join(kept, ["keep_row", "share", "piece"])
            .where("bytes != kept_bytes").select("row").distinct())


def _copies(docs: DataFrame, bits: int) -> DataFrame:
    """``row``, doc_id, digest, keep_row, keep_id and group_size of each of ``docs`` (row, doc_id, text)."""
    pieces = _pieces(docs, bits)
    texts = pieces.where("piece = 0").drop("piece", "bytes").withColumn("again", F.lit(0))
    total = max(1, texts.count())
    while True:
        known = written(_with_keepers(texts, total), "text-copies")
        unlike = written(_unlike_keeper(pieces, known), "collisions")
        if unlike.isEmpty():
            return known
        # Equal fingerprints of different texts: those unlike their keeper form groups of their own.
        apart = broadcast_if_small(unlike.withColumn("apart", F.lit(1)))
        texts = known.select(*texts.columns).join(apart, "row", "left").withColumn("again", F.col("again") + F.coalesce("apart", F.lit(0))).drop("apart")


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")


def find_copies(docs: DataFrame, bits: int = 62) -> DataFrame:
    """For every document, which one stays of those with an equal text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The row with the largest doc_id stays (any one of those that repeat it, and a
    row without doc_id only if its group has nothing else). Returns doc_id,
    keep_id, group_size, kept and text_sha256 (of the lower-cased text in UTF-8),
    as many rows as ``docs`` has; other columns are ignored.
    ``bits`` of the fingerprint are used; fewer only mean more comparisons.
    """
    return _copies(_numbered(docs), bits).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs``, all columns as they are, without the rows that ``find_copies`` doesn't keep."""
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")
    dropped = _copies(rows.select("row", "doc.doc_id", "doc.text"), 62).where("row != keep_row").select("row")
    return rows.join(broadcast_if_small(dropped), "row", "left_anti").select("doc.*")
