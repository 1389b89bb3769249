"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what its predecessor kept, written as Parquet and read again,
so a failed run loses one stage at most. All but the last return the columns of
``documents``, further columns with whatever names unchanged.

A null text counts as empty, and rows without doc_id go through the stages like
others, except that they are never taken for a copy. Rows that repeat a doc_id
and its text become one. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import decontamination, lines, packing, quality, simhash
from fxledger.llm.tables import read_table, written
from fxledger.llm.tokens import tokenizer_file


def _aside(docs: DataFrame) -> dict[str, str]:
    """Neutral names for further columns, whose own could clash with those that the operators add."""
    own = ("doc_id", "text", "lang", "source", "n_chars")
    return {c: f"further_{i}" for i, c in enumerate(docs.columns) if c not in own}


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    aside = _aside(docs)
    scored = quality.score_quality(docs.withColumnsRenamed(aside), read_table(spark, sf_dir, "labels"))
    return scored.where("keep").select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; documents left without text go."""
    aside = _aside(docs)
    deduped = lines.dedupe_lines(docs.withColumnsRenamed(aside)).where("n_dropped = 0 or trim(text) != ''")
    return deduped.withColumn("n_chars", F.length("text").cast("long")).select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, placed in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [("quality classifier", keep_good), ("line dedup", drop_shared_lines), ("near-duplicate removal", drop_near_copies),
          ("benchmark decontamination", drop_contaminated), ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
