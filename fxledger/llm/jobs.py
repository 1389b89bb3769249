"""Corpus jobs over a folder of tables: each applies one operator to its whole
table and returns one checkable row per document, piece or neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import centroids, class_lm, copies, decontamination, lines, neighbours, packing, quality, repeats, sharding, simhash, token_store
from fxledger.llm.tables import read_table
from fxledger.llm.tokens import tokenizer_file
from fxledger.session import run_dir


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and check what it reads back."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.token_checksums(token_store.read_tokens(spark, path))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings that occur elsewhere."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def deduped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that many documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.dedupe_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the class-based language model."""
    return class_lm.score_texts(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vec_id."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is worth keeping."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, read_table(spark, folder, "labels")).select("doc_id", "quality_score", "keep")


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with an equal text, for every document."""
    return copies.find_copies(read_table(spark, folder, "documents"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector after ten rounds over eight centroids."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
