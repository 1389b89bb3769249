"""The corpus pipeline and jobs on small, empty and odd tables."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxledger.llm import jobs


def folder(spark, tmp_path, small, docs):
    """A folder with these documents beside the labels and benchmark of ``small``."""
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.fixture(scope="module")
def packed(spark, small):
    return {(r["doc_id"], r["piece"]) for r in corpus_pipeline.run(spark, small).collect()}


def test_further_columns_stay_as_they_are(spark, small, tmp_path, packed):
    """Columns named like those that the operators add come back unchanged, and change no result."""
    names = ["drop", "keep", "n_lines", "quality_score", "good", "fingerprint"]
    docs = spark.read.parquet(f"{small}/documents.parquet").select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    where = folder(spark, tmp_path, small, docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, where)
        assert left.columns == docs.columns
    assert left.where(" or ".join(f"{n} != concat('{n}', doc_id)" for n in names)).isEmpty() and not left.isEmpty()
    assert {(r["doc_id"], r["piece"]) for r in corpus_pipeline.run(spark, where).collect()} == packed


def test_pipeline_on_empty_and_odd_tables(spark, small, odd, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, small, docs.limit(0))).count() == 0
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_deduped_lines_and_stored_tokens(spark, small):
    """Checksums of the jobs against the texts themselves."""
    from tokenizers import Tokenizer

    from fxledger.llm.tokens import tokenizer_file
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    whole, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    stored = {r["doc_id"]: r for r in jobs.stored_tokens(spark, small).collect()}
    for i in sorted(texts):
        ids = [*whole.encode(texts[i], add_special_tokens=False).ids, 2]
        assert (stored[i]["start"], stored[i]["n_tokens"], stored[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    for r in jobs.deduped_lines(spark, small).where("n_dropped = 0").collect():
        assert r["kept_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
