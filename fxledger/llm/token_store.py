"""Token store: every document's ids, compressed one by one with a shared
zstandard dictionary, readable document by document.

A store is a folder with two Parquet tables, written by Spark so that it can
lie in any store Spark reaches:

* ``segments``: shard, segment, dictionary (its SHA-256) and ``frames``, the
  concatenated zstandard frames of consecutive documents;
* ``index``: for each document its segment, the byte offset and size of its
  frame, its number of ids, and the ids before it in the shard; ``dictionary``
  holds the dictionary itself in one row.

Ids are little-endian unsigned 32-bit integers. Documents lie in ascending
doc_id order across shards and segments.
"""

from __future__ import annotations

import hashlib

import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches
from fxledger.llm.tokens import encoder

_SEGMENT = "shard int, segment int, dictionary string, frames binary, doc_ids array<long>, ends array<long>, sizes array<long>, firsts array<long>"


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, documents: int = 400, size: int = 32_768) -> bytes:
    """A zstandard dictionary from the id arrays of ``documents`` documents,
    chosen by a hash of their ids; empty if they are too few or too short."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.substring("text", 1, 20_000).alias("text"))
    encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
    samples = [encode(r["text"]) + end for r in texts.toLocalIterator()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _coder(kind, dictionary: bytes):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else kind()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, segment_bytes: int = 4 << 20) -> None:
    """Encode every whole text, add ``end_id``, and write a store at ``path``.

    Null and empty texts hold the end id alone; rows that repeat a doc_id are
    all kept, next to each other; an empty table gives an empty store. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dictionary = train_dictionary(docs, tokenizer, end_id)
    name, end = hashlib.sha256(dictionary).hexdigest(), end_id.to_bytes(4, "little")

    def compress(batches):
        encode, pack = encoder(tokenizer).encode, _coder(zstandard.ZstdCompressor, dictionary).compress
        shard, segment, before = TaskContext.get().partitionId(), 0, 0
        frames, docs_in, ends, sizes, firsts, held = [], [], [], [], [], 0

        def row():
            return {"shard": [shard], "segment": [segment], "dictionary": [name], "frames": [b"".join(frames)],
                    "doc_ids": [docs_in], "ends": [ends], "sizes": [sizes], "firsts": [firsts]}

        for b in batches:
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
                ids = encode(text.as_py()) + end
                frames.append(pack(ids))
                held += len(frames[-1])
                for values, v in ((docs_in, doc), (ends, held), (sizes, len(ids) // 4), (firsts, before)):
                    values.append(v)
                before += len(ids) // 4
                if held >= segment_bytes:
                    yield row()
                    segment += 1
                    frames, docs_in, ends, sizes, firsts, held = [], [], [], [], [], 0
        if frames:
            yield row()

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, compress, _SEGMENT).write.option("compression", "none").parquet(f"{path}/segments")
    spark.createDataFrame([(name, dictionary)], "dictionary string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    offsets = F.arrays_zip("doc_ids", "ends", "sizes", "firsts")
    index = (spark.read.parquet(f"{path}/segments").select("shard", "segment", F.posexplode(offsets).alias("nth", "d"), "ends")
             .select(F.col("d.doc_ids").alias("doc_id"), "shard", "segment", F.col("d.sizes").alias("n_tokens"), F.col("d.firsts").alias("first"),
                     F.when(F.col("nth") > 0, F.col("ends")[F.col("nth") - 1]).otherwise(0).alias("at"), F.col("d.ends").alias("end")))
    index.write.parquet(f"{path}/index")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["dictionary"], bytes(row["content"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit)."""
    name, dictionary = _dictionary(spark, path)

    def unpack(batches):
        open_ = _coder(zstandard.ZstdDecompressor, dictionary).decompress
        for b in batches:
            for shard, made_with, frames, docs, ends, firsts in zip(*(b[k].to_pylist() for k in ("shard", "dictionary", "frames", "doc_ids", "ends", "firsts")), strict=True):
                if made_with != name:
                    raise ValueError(f"segment needs dictionary {made_with}")
                view = memoryview(frames)
                ids = [open_(view[a:z]) for a, z in zip([0, *ends], ends, strict=False)]
                yield {"shard": [shard] * len(ids), "doc_id": docs, "first": firsts, "n_tokens": [len(i) // 4 for i in ids], "ids": ids}

    # A segment is a few MB, so few rows make a batch large enough.
    rows = map_batches(spark.read.parquet(f"{path}/segments"), unpack, "shard int, doc_id long, first long, n_tokens long, ids binary")
    totals = spark.read.parquet(f"{path}/index").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    starts = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "shard").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents, cut out of their segments by the index."""
    _, dictionary = _dictionary(spark, path)
    wanted = spark.read.parquet(f"{path}/index").where(F.col("doc_id").isin(doc_ids))
    frames = spark.read.parquet(f"{path}/segments").select("shard", "segment", "frames").join(F.broadcast(wanted), ["shard", "segment"])
    cut = frames.select("doc_id", "n_tokens", F.expr("substring(frames, cast(at + 1 as int), cast(end - at as int))").alias("frame"))

    def unpack(batches):
        open_ = _coder(zstandard.ZstdDecompressor, dictionary).decompress
        for b in batches:
            yield {"doc_id": b["doc_id"], "n_tokens": b["n_tokens"], "ids": [open_(f) for f in b["frame"].to_pylist()]}

    return map_batches(cut, unpack, "doc_id long, n_tokens long, ids binary")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's stored ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

