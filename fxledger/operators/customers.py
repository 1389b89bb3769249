"""Questions about customers and single transactions: histories, repeat purchases, double charges, unusual hours."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger import params
from fxledger.functions import as_of_literal
from fxledger.operators.metrics import revenue_sum, zero
from fxledger.schemas import MONEY_TOTAL

VERSIONED = ["user_id", "country", "currency", "amount", "product_category", "transaction_time", "batch_id"]
KNOWN_CUSTOMER = "user_id not in ('UNKNOWN', '')"


def transaction_history(cleaned: DataFrame) -> DataFrame:
    """What each transaction looked like from when to when.

    One row per period without changes, from the landing of the version that
    starts it to that of the next one (exclusive; null for the last). Of versions
    that landed at the same time the one with the largest seq counts.
    """
    landed = (cleaned.where("transaction_id is not null").groupBy("transaction_id", F.col("created_at").alias("valid_from"))
              .agg(F.max_by(F.struct(*VERSIONED), "seq").alias("now")))
    order = Window.partitionBy("transaction_id").orderBy("valid_from")
    starts = landed.withColumn("before", F.lag("now").over(order)).where(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select("transaction_id", F.row_number().over(order).alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "now.*")


def double_charges(converted: DataFrame, as_of: datetime = params.DEFAULT_AS_OF, minutes: int = 10) -> DataFrame:
    """Charges that follow an equal one of the same customer within ``minutes``."""
    charges = converted.where(KNOWN_CUSTOMER).where(F.col("transaction_time") < as_of_literal(as_of))
    order = Window.partitionBy("user_id", "currency", "amount").orderBy("transaction_time", "transaction_id")
    micros = F.unix_micros("transaction_time") - F.unix_micros(F.lag("transaction_time").over(order))
    return (charges.select("transaction_id", F.lag("transaction_id").over(order).alias("previous_id"), "user_id", "currency", "amount", micros.alias("micros"), "usd_amount")
            .where(F.col("micros") <= minutes * 60_000_000)
            .select("transaction_id", "previous_id", "user_id", "currency", "amount", F.expr("cast(micros * 0.000001BD as decimal(18,6))").alias("seconds"), "usd_amount"))


def customer_retention(facts: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Weekly cohorts of customers by first purchase: who comes back in the weeks after, and what they spend.

    Purchases are added up per customer and week first, so a customer with very many costs no more than others.
    """
    week = F.trunc("transaction_date", "week")
    weekly = (facts.where(KNOWN_CUSTOMER).where(F.col("transaction_date") < as_of_literal(as_of)).groupBy("user_id", week.alias("week")).agg(F.sum("usd_amount").alias("spent"))
              .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id"))))
    cells = weekly.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count("*").alias("active"), revenue_sum("spent").alias("revenue"))
    last = F.trunc(as_of_literal(as_of - timedelta(microseconds=1)), "week")
    every = cells.where("weeks_since = 0").select("cohort_week", F.col("active").alias("customers"), F.explode(
        F.sequence(F.lit(0), (F.datediff(last, "cohort_week") / 7).cast("int"))).alias("weeks_since"))
    active = F.coalesce("active", F.lit(0))
    return every.join(cells, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "customers", active.alias("active"), (active / F.col("customers")).alias("retention"),
        F.coalesce("revenue", zero()).cast(MONEY_TOTAL).alias("revenue"))


def revenue_alerts(facts: DataFrame, as_of: datetime = params.DEFAULT_AS_OF, width: float = 3) -> DataFrame:
    """Revenue of each country in each of the last 24 whole hours, against the
    same hour of the 28 days before; ``alert`` where it is more than ``width``
    standard deviations away. Hours without facts count as zero.
    """
    end = as_of.replace(minute=0, second=0, microsecond=0)
    rows = facts.where((F.col("transaction_date") >= as_of_literal(end - timedelta(days=29))) & (F.col("transaction_date") < as_of_literal(end)))
    hourly = rows.groupBy("country", F.date_trunc("hour", "transaction_date").alias("at")).agg(revenue_sum().alias("revenue"))
    ago = F.floor((F.unix_seconds(as_of_literal(end)) - F.unix_seconds("at") - 1) / 86400).cast("int")
    days = hourly.withColumn("ago", ago).withColumn("hour", F.col("at") + F.make_dt_interval(days=F.col("ago")))
    # At most 28 earlier days a country and hour.
    cells = days.groupBy("country", "hour").agg(F.sum(F.when(F.col("ago") == 0, F.col("revenue"))).alias("revenue"),
                                                F.array_sort(F.collect_list(F.when(F.col("ago") > 0, F.col("revenue").cast("double")))).alias("past"))
    hours = F.sequence(as_of_literal(end - timedelta(hours=24)), as_of_literal(end - timedelta(hours=1)), F.make_dt_interval(hours=F.lit(1)))
    every = hourly.select("country").distinct().withColumn("hour", F.explode(hours)).join(cells, ["country", "hour"], "left")
    past = F.coalesce("past", F.array().cast("array<double>"))
    mean = every.select("hour", "country", F.coalesce("revenue", zero()).cast(MONEY_TOTAL).alias("revenue"), past.alias("past")).withColumn(
        "expected", F.aggregate("past", F.lit(0.0), lambda s, x: s + x) / 28)
    squares = F.aggregate("past", F.lit(0.0), lambda s, x: s + (x - F.col("expected")) ** 2) + (28 - F.size("past")) * F.col("expected") ** 2
    away = F.col("revenue").cast("double") - F.col("expected")
    alert = F.when(away > width * F.col("spread"), "high").when(away < -width * F.col("spread"), "low")
    return mean.withColumn("spread", F.sqrt(squares / 27)).select("hour", "country", "revenue", "expected", "spread", alert.alias("alert"))


# Reference SQL (DuckDB) over ``fact_store`` with the default parameters.
CUSTOMER_RETENTION_SQL = """
WITH f AS (SELECT user_id, date_trunc('week', transaction_date AT TIME ZONE 'UTC')::DATE AS week, usd_amount FROM fact_store
           WHERE transaction_date < TIMESTAMPTZ '2025-03-31 00:00:00+00' AND user_id NOT IN ('UNKNOWN', '')),
c AS (SELECT user_id, min(week) AS cohort_week FROM f GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS customers FROM c GROUP BY 1),
g AS (SELECT cohort_week, customers, unnest(generate_series(0, (DATE '2025-03-24' - cohort_week) // 7))::INT AS weeks_since FROM s),
a AS (SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS active, sum(usd_amount) AS revenue
      FROM f JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, weeks_since, customers, coalesce(active, 0) AS active, coalesce(active, 0)::DOUBLE / customers AS retention,
       coalesce(revenue, 0)::DECIMAL(28,2) AS revenue
FROM g LEFT JOIN a USING (cohort_week, weeks_since)
"""

REVENUE_ALERTS_SQL = """
WITH f AS (SELECT country, date_trunc('hour', transaction_date AT TIME ZONE 'UTC') AS h, coalesce(sum(usd_amount), 0) AS usd FROM fact_store
           WHERE transaction_date >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AND transaction_date < TIMESTAMPTZ '2025-03-31 00:00:00+00' GROUP BY 1, 2),
g AS (SELECT x.country, x.hour, x.day, coalesce(f.usd, 0) AS usd
      FROM (SELECT c.country, t.hour, d.day FROM (SELECT DISTINCT country FROM f) c,
                   (SELECT unnest(generate_series(TIMESTAMP '2025-03-30', TIMESTAMP '2025-03-30 23:00:00', INTERVAL 1 HOUR)) AS hour) t,
                   (SELECT unnest(generate_series(0, 28)) AS day) d) x
      LEFT JOIN f ON f.country = x.country AND f.h = x.hour - to_days(x.day::INT)),
s AS (SELECT hour, country, sum(usd) FILTER (day = 0)::DECIMAL(28,2) AS revenue, avg(usd::DOUBLE) FILTER (day > 0) AS expected,
             stddev_samp(usd::DOUBLE) FILTER (day > 0) AS spread FROM g GROUP BY 1, 2)
SELECT *, CASE WHEN revenue > expected + 3 * spread THEN 'high' WHEN revenue < expected - 3 * spread THEN 'low' END AS alert FROM s
"""
