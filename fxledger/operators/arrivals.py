"""What late, corrected and rejected transactions do to revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger import params
from fxledger.functions import as_of_literal
from fxledger.operators.conversion import convert_to_usd
from fxledger.schemas import MONEY_TOTAL


def revenue_vintages(judged: DataFrame, rate_book: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Revenue of each event day as known at the end of that and every later day.

    ``judged``: all cleaned versions with ``is_valid``. The valid version with the largest seq
    that had landed counts. Each change of a transaction is a gain for one event
    day and a loss for another, and only those sums are carried through the days.
    """
    # Rejected rows have no seq here and drop out after grouping: a filter before it would clean every row a second time.
    versions = convert_to_usd(judged, rate_book).select(
        "transaction_id", F.when(F.col("is_valid"), F.col("seq")).alias("seq"), F.to_date("created_at").alias("since"),
        F.to_date("transaction_time").alias("event_day"), "usd_amount")
    landed = versions.groupBy("transaction_id", "since").agg(
        F.max("seq").alias("seq"), F.max_by("event_day", "seq").alias("event_day"), F.max_by("usd_amount", "seq").alias("usd_amount")).where("seq is not null")
    order = Window.partitionBy("transaction_id").orderBy("since")
    newest = landed.withColumn("before", F.max("seq").over(order.rowsBetween(Window.unboundedPreceding, -1))).where("before is null or seq > before")
    states = newest.select("event_day", "usd_amount", "since", F.lead("since").over(order).alias("until"))
    moves = states.select("event_day", F.col("since").alias("day"), "usd_amount", F.lit(1).alias("n")).unionByName(
        states.where("until is not null").select("event_day", F.col("until").alias("day"), (-F.col("usd_amount")).alias("usd_amount"), F.lit(-1).alias("n")))
    daily = moves.groupBy("event_day", "day").agg(F.sum("usd_amount").alias("usd"), F.sum("n").alias("n"))
    last = F.date_sub(F.to_date(as_of_literal(as_of)), 1)
    known = daily.where(F.greatest("day", "event_day") <= last).withColumn("known_day", F.explode(F.sequence(F.greatest("day", "event_day"), last)))
    return known.groupBy("event_day", "known_day").agg(F.sum("usd").cast(MONEY_TOTAL).alias("revenue"), F.sum("n").alias("transactions")).where("transactions > 0")


def alias_candidates(judged: DataFrame, rate_book: DataFrame) -> DataFrame:
    """Unknown country and currency texts whose only fault is to be unknown, with
    what a new alias would let in. Missing entries are left out."""
    only = F.when(F.size("errors") == 1, F.col("errors")[0])
    field = F.when(only == "bad_country", "country").when(only == "bad_currency", "currency")
    rows = convert_to_usd(judged.withColumn("field", field).where("field is not null"), rate_book)
    value = F.when(F.col("field") == "country", F.col("country")).otherwise(F.col("currency"))
    return (rows.groupBy("field", value.alias("value")).agg(
        F.count("*").alias("transactions"), F.sum(F.when(F.col("field") == "country", F.col("usd_amount"))).cast(MONEY_TOTAL).alias("revenue"))
        .where("value not in ('UNKNOWN', '')").orderBy(F.desc("transactions"), "field", "value"))
