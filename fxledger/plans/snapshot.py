"""The current rate snapshot, kept with the topic position up to which it was read."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators.rates import LATEST_ORDER, latest_numeric_message, ticks_of
from fxledger.schemas import RATE
from fxledger.sources import files


def _behind(messages: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """Messages after ``offsets``, by topic partition; all of those in partitions not listed."""
    place, new = F.col("topic_partition"), ~F.col("topic_partition").isin([int(p) for p in offsets])
    return messages.where(reduce(Column.__or__, [(place == int(p)) & (F.col("msg_offset") > n) for p, n in offsets.items()], new))


class RateSnapshot:
    """Rates of the latest fully numeric FX message, for batch runs that go on
    where the last one stopped.

    Each run adds one small file to ``path``: the offset reached in each topic
    partition, the latest message's place in the order, and its rates. The newest file counts, so a
    run that stops before writing it is simply done again. One run at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _stored(self) -> tuple[int, dict]:
        names = [n for n in files.names(self.spark, self.path) if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return 0, {"offsets": {}, "at": None, "rates": {}}
        return int(names[-1].removesuffix(".json")), json.loads(files.read_text(self.spark, f"{self.path}/{names[-1]}"))

    def unread(self, messages: DataFrame) -> DataFrame:
        """The messages behind the stored position. The filter reaches the files' scan."""
        return _behind(messages, self._stored()[1]["offsets"])

    def update(self, messages: DataFrame) -> "RateSnapshot":
        """Take in the messages that arrived since the last run; only these are decoded."""
        number, state = self._stored()
        fresh = _behind(messages, state["offsets"])
        ends = {str(p): n for p, n in fresh.groupBy("topic_partition").agg(F.max("msg_offset")).collect()}  # a row for each topic partition
        if not ends:
            return self
        # What arrives between the two queries is left to the next run.
        within = reduce(Column.__or__, [(F.col("topic_partition") == int(p)) & (F.col("msg_offset") <= n) for p, n in ends.items()])
        latest = ticks_of(latest_numeric_message(fresh.where(within))).withColumn("rate_time", F.unix_micros("rate_time"))
        found = latest.select("currency", F.col("rate").cast("string"), *LATEST_ORDER).collect()  # the rates of one message
        if found and (state["at"] is None or list(found[0][2:]) > state["at"]):
            state |= {"at": list(found[0][2:]), "rates": {r["currency"]: r["rate"] for r in found}}
        state["offsets"] |= ends
        files.write_text(self.spark, f"{self.path}/{number + 1:012d}.json", json.dumps(state))
        return self

    def read(self) -> DataFrame:
        """The snapshot as (currency, rate)."""
        rows = list(self._stored()[1]["rates"].items())
        return self.spark.createDataFrame(rows, "currency string, rate string").select("currency", F.col("rate").cast(RATE).alias("rate"))
