"""Readers of the revenue tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger import schemas


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over the session's parallelism when a scan
    yields very few partitions (a small table stored as one row group).

    Larger inputs pass through unchanged, also where the cluster has more cores
    than they have splits: an extra shuffle of the whole feed would cost more.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(slots, 5):
        return df.repartition(slots)
    return df


def dealt_out(df: DataFrame) -> DataFrame:
    """Deal rows out evenly, over as many partitions as before or one for each core if that is more.

    For compact rows that take long to decode, such as FX messages: a few splits
    hold them all, so that a few tasks would do all the work, however large the cluster.
    """
    return df.repartition(max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism))


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction feed (all row versions, business fields as text)."""
    return read_table(spark, path, schemas.RAW_TRANSACTIONS)


def read_fx_messages(spark: SparkSession, path: str) -> DataFrame:
    """FX topic snapshot: one row per message with its JSON text."""
    return read_table(spark, path, schemas.FX_MESSAGES)


def read_rate_book(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.RATE_BOOK)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FACTS)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.ROLLUP)


class Tables:
    """Locations of the input tables under one folder (``<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def transactions(self) -> DataFrame:
        return spread(read_transactions(self.spark, self.path("txn_feed")))

    def fx_messages(self) -> DataFrame:
        return spread(read_fx_messages(self.spark, self.path("fx_feed")))

    def rate_book(self) -> DataFrame:
        return read_rate_book(self.spark, self.path("rate_book"))

    def facts(self) -> DataFrame:
        return read_facts(self.spark, self.path("fact_store"))

    def rollup(self) -> DataFrame:
        return read_rollup(self.spark, self.path("rollup_store"))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet file stream over ``path`` with a declared schema.

    A folder is watched for new files; a single file is read through its
    folder with a file-name filter, since file streams watch folders.
    """
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
