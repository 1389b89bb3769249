"""Keyed tables on Parquet, partitioned by a date, maintained incrementally.

An upsert rewrites only the partitions it touches: the dates of the new
rows plus the dates that currently hold their keys (found with a semi-join),
so a key whose date changed leaves no copy behind. Partitions are replaced
with dynamic partition overwrite; a touched partition left with no rows is
overwritten with an empty file. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.operators.joins import broadcast_if_small
from fxledger.session import Reused


class PartitionedTable:
    """A Parquet table at ``path`` keyed by ``key`` and partitioned by the
    date ``partition_of`` derives from each row."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 key: Sequence[str], partition_col: str, partition_of: Column,
                 partition_type: T.DataType = T.DateType(),
                 partition_fn: Callable[[Column], Column] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.partition_col = partition_col
        self.partition_of = partition_of
        self.partition_type = partition_type
        # The partition value of a time, for pruning reads by time.
        self.partition_fn = partition_fn or F.to_date

    # reading -----------------------------------------------------------
    def exists(self) -> bool:
        try:
            self.spark.read.schema(self._stored_schema()).parquet(self.path).schema
            return True
        except AnalysisException:
            return False

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(self.partition_col, self.partition_type)])

    def read_stored(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(self.path)

    def read(self) -> DataFrame:
        """The table's rows with its declared columns (partition column dropped)."""
        return self.read_stored().select(*self.schema.fieldNames())

    def read_since(self, time_col: str, since) -> DataFrame:
        """Rows with ``time_col >= since``; the matching date bound prunes
        whole partitions before any file is opened."""
        rows = self.read_stored().where(
            (F.col(self.partition_col) >= self.partition_fn(F.lit(since))) & (F.col(time_col) >= F.lit(since)))
        return rows.select(*self.schema.fieldNames())

    # writing -----------------------------------------------------------
    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.fieldNames()).withColumn(self.partition_col, self.partition_of)

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalancing on the partition column lets adaptive execution split a
        # large date into several files and merge small ones, instead of one
        # task per date or one file per task and date.
        (df.hint("rebalance", self.partition_col).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition_col).parquet(self.path))

    def create(self, rows: DataFrame) -> "PartitionedTable":
        """Create the table from ``rows``; fails if it already exists."""
        self._write(self._partitioned(rows), "errorifexists")
        return self

    def create_if_absent(self) -> "PartitionedTable":
        if not self.exists():
            self.create(self.spark.createDataFrame([], self.schema))
        return self

    def upsert(self, new: DataFrame) -> None:
        """Replace rows whose key occurs in ``new`` and add the others."""
        # The new rows are used several times (keys, dates, merge): compute
        # them once for this upsert.
        with Reused() as reused:
            incoming = reused.keep(self._partitioned(new))
            if not self.exists():
                self.create(incoming.drop(self.partition_col))
                return
            part = self.partition_col
            stored = self.read_stored()
            keys = broadcast_if_small(incoming.select(*self.key))
            holding = stored.join(keys, self.key, "left_semi").select(part)
            # Touched dates are few: the new rows' dates plus the dates holding
            # their keys; one small job finds both kinds.
            touched = (incoming.select(part, F.lit(True).alias("_new"))
                       .union(holding.select(part, F.lit(False).alias("_new")))
                       .groupBy(part).agg(F.max("_new").alias("_new")).collect())
            dates = [r[0] for r in touched]
            new_dates = {r[0] for r in touched if r["_new"]}
            if not dates:
                return
            before = stored.where(F.col(part).isin(dates))
            after = before.join(keys, self.key, "left_anti").unionByName(incoming)
            self._replace(after, dates, new_dates)

    def replace_partitions(self, rows: DataFrame, dates: Sequence) -> None:
        """Make the partitions ``dates`` hold exactly ``rows`` (others untouched)."""
        if not self.exists():
            self.create(rows)
            return
        self._replace(self._partitioned(rows), list(dates), set())

    def _replace(self, after: DataFrame, dates: Sequence, known_present: set) -> None:
        """Overwrite the partitions present in ``after``; listed dates that end
        up without rows are overwritten with an empty file.

        Which dates keep rows is settled before the write, from the current
        files, and only for dates not already known to receive rows.
        """
        part = self.partition_col
        unsure = sorted(set(dates) - set(known_present))
        present = set(known_present)
        if unsure:
            present |= {r[0] for r in after.where(F.col(part).isin(unsure)).select(part).distinct().collect()}
        self._write(after, "overwrite")
        empty = self.spark.createDataFrame([], self.schema)
        for value in sorted(set(dates) - present):
            text = value.isoformat() if hasattr(value, "isoformat") else str(value)
            empty.write.mode("overwrite").parquet(f"{self.path}/{part}={text}")


def rollup_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Hourly rollup keyed by (hour, country, currency), partitioned by date."""
    from fxledger.schemas import ROLLUP
    return PartitionedTable(spark, path, ROLLUP, ["hour_timestamp", "country", "currency"],
                            "hour_date", F.to_date("hour_timestamp"))
