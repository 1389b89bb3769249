"""Readers and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.session import prepare, run_dir
from fxledger.sources.tables import spread


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, spread over the cluster when it has one split."""
    return spread(prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def written(df: DataFrame, name: str = "", path: str | None = None) -> DataFrame:
    """``df`` written once to the shared folder, or to ``path``, and read back.

    Cuts lineage, so that what follows neither recomputes the rows nor
    depends on the executors that made them.
    """
    spark = df.sparkSession
    path = path or run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as it ends.

    For jobs of many passes that write what they need again; otherwise the
    files stay until the JVM happens to collect the query's plan.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def join_counted(rows: DataFrame, found: DataFrame, on: list[str], total: int, shares: int = 64) -> DataFrame:
    """``rows`` joined with ``found``, whose column ``times`` says how many of ``total`` rows each key has.

    The rows of a key with over a thousandth of them are dealt to ``shares``
    groups, so that no task gets them all; there are at most a thousand of those keys.
    """
    often = F.col("times") * 1000 > total
    last = on[-1]
    frequent = F.col(last).isin([r[0] for r in found.where(often).select(last).distinct().collect()])
    dealt = rows.withColumn("share", F.when(frequent, F.pmod(F.xxhash64(*rows.columns), F.lit(shares))).otherwise(0))
    copied = found.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.when(frequent, shares - 1).otherwise(0).cast("long"))))
    return dealt.join(copied, [*on, "share"]).drop("share")


def map_batches(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``rows`` over Arrow batches given and returned as dicts of columns.

    ``rows`` gets an iterator of ``{column: pyarrow.Array}`` and yields
    ``{column: values}``; columns are matched to ``schema`` by name.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (dict(zip(b.schema.names, b.columns, strict=True)) for b in batches if b.num_rows)
        for out in rows(columns):
            yield pa.RecordBatch.from_arrays(
                [out[f.name] if isinstance(out[f.name], pa.Array) else pa.array(out[f.name], f.type) for f in kinds],
                schema=kinds)

    return df.mapInArrow(run, schema)
