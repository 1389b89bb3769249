"""Revenue questions over stored facts: totals, breakdowns, trends, top-k.

All of them start from ``trailing_window`` (rows at or after as_of - hours,
with no upper bound) and end in partial/final aggregates, so a hot user or
country is combined map-side before any shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger import params
from fxledger.functions import as_of_literal
from fxledger.operators.cleaning import clean_category
from fxledger.operators.joins import broadcast_if_small
from fxledger.schemas import MONEY_TOTAL, RATE


def zero():
    return F.lit(0).cast(MONEY_TOTAL)


def trailing_window(facts: DataFrame, hours: int = 24, as_of: datetime = params.DEFAULT_AS_OF,
                    time_col: str = "transaction_date", until: datetime | None = None) -> DataFrame:
    """Facts with ``time_col >= as_of - hours``; later (even future) rows stay
    unless an exclusive ``until`` is given, for historical questions."""
    rows = facts.where(F.col(time_col) >= as_of_literal(as_of - timedelta(hours=hours)))
    return rows if until is None else rows.where(F.col(time_col) < as_of_literal(until))


def revenue_sum(c: str = "usd_amount") -> Column:
    """Sum of non-null USD amounts, 0 when there are none."""
    return F.coalesce(F.sum(c), zero()).cast(MONEY_TOTAL)


def total_revenue(window: DataFrame) -> DataFrame:
    return window.agg(revenue_sum().alias("total_revenue"))


def revenue_by(window: DataFrame, col: str, name: str) -> DataFrame:
    return (window.groupBy(F.col(col).alias(name)).agg(revenue_sum().alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc(name)))


def revenue_by_country(window: DataFrame) -> DataFrame:
    return revenue_by(window, "country", "country")


def revenue_by_currency(window: DataFrame) -> DataFrame:
    return revenue_by(window, "original_currency", "currency")


def hourly_trends(window: DataFrame) -> DataFrame:
    return (window.groupBy(F.date_trunc("hour", "transaction_date").alias("hour"))
            .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("transactions"))
            .orderBy(F.desc("hour")))


def revenue_metrics(window: DataFrame) -> DataFrame:
    """Total, by-country, by-currency and hourly revenue in long form, from one
    scan: the four groupings are grouping sets of a single aggregate."""
    keyed = window.withColumn("hour", F.date_trunc("hour", "transaction_date"))
    grouped = keyed.groupingSets(
        [[], [F.col("country")], [F.col("original_currency")], [F.col("hour")]],
        F.col("country"), F.col("original_currency"), F.col("hour"),
    ).agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("n"),
          F.grouping_id().alias("gid"))
    # grouping_id bits (country, currency, hour): 7 = total, 3 = country, 5 = currency, 6 = hour.
    metric = (F.when(F.col("gid") == 7, "total").when(F.col("gid") == 3, "country")
              .when(F.col("gid") == 5, "currency").otherwise("hour"))
    long = grouped.select(
        metric.alias("metric"), F.col("country"), F.col("original_currency").alias("currency"),
        F.col("hour"), F.col("revenue"),
        F.when(F.col("gid").isin(7, 6), F.col("n")).cast("bigint").alias("transactions"))
    # Without facts there is no total yet: a zero is added to it in any case.
    nothing = window.sparkSession.range(1).select(
        F.lit("total").alias("metric"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("currency"), F.lit(None).cast("timestamp").alias("hour"),
        zero().alias("revenue"), F.lit(0).cast("bigint").alias("transactions"))
    return long.unionByName(nothing).groupBy("metric", "country", "currency", "hour").agg(
        revenue_sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"))


def revenue_kpis(window: DataFrame) -> DataFrame:
    return window.agg(
        revenue_sum().alias("total_revenue"),
        F.countDistinct("country").cast("bigint").alias("active_countries"),
        F.countDistinct("original_currency").cast("bigint").alias("active_currencies"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"))


def currency_share(window: DataFrame) -> DataFrame:
    """Each currency's fraction of total revenue (null when the total is 0)."""
    by_currency = revenue_by_currency(window)
    total = F.sum("revenue").over(Window.partitionBy())  # one row per currency
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return by_currency.select("currency", "revenue", share.alias("share")).orderBy(
        F.desc("revenue"), F.asc("currency"))


def top_countries(window: DataFrame, k: int = 10) -> DataFrame:
    return revenue_by_country(window).limit(k)


def top_users(window: DataFrame, k: int = 10) -> DataFrame:
    return (window.groupBy("user_id").agg(
        F.sum("usd_amount").cast(MONEY_TOTAL).alias("total_spent"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.countDistinct("country").cast("bigint").alias("countries"))
        .orderBy(F.desc_nulls_last("total_spent"), F.asc("user_id")).limit(k))


def revenue_by_category(window: DataFrame, raw: DataFrame) -> DataFrame:
    """USD revenue and rows per product category, largest first.

    Facts hold no category: it comes from the latest delivered version of the
    same transaction in the raw feed, and is UNKNOWN where the feed has none.
    """
    wanted = broadcast_if_small(window.select("transaction_id"))
    latest = (raw.select("transaction_id", "product_category", "seq").join(wanted, "transaction_id", "left_semi")
              .groupBy("transaction_id").agg(F.max(F.struct("seq", "product_category"))["product_category"].alias("raw")))
    category = clean_category(F.col("raw"))
    return (window.join(latest, "transaction_id", "left").groupBy(category.alias("product_category"))
            .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("transactions"))
            .orderBy(F.desc("revenue"), "product_category"))


def revenue_by_filter(facts: DataFrame, as_of: datetime = params.DEFAULT_AS_OF,
                      ranges: tuple[int, ...] = (12, 24)) -> DataFrame:
    """``revenue_kpis`` for every choice of hours, country and currency; null
    stands for all countries or all currencies.

    Facts are summed once per range, country and currency; the choices are
    built from those few sums. Choosing everything gives a row even without facts.
    """
    hours = F.filter(F.array(*map(F.lit, ranges)), lambda h: F.col("transaction_date") >= as_of_literal(as_of) - F.make_dt_interval(hours=h))
    cells = (trailing_window(facts, max(ranges), as_of).select("country", "original_currency", "usd_amount", F.explode(hours).alias("hours"))
             .groupBy("hours", "country", "original_currency").agg(F.sum("usd_amount").alias("usd"), F.count(F.lit(1)).alias("n")))
    nothing = facts.sparkSession.createDataFrame([(h, None, None, None, 0) for h in ranges], cells.schema)
    either = lambda c: F.explode(F.array_distinct(F.array(F.col(c), F.lit(None))))
    choices = (cells.unionByName(nothing).withColumn("chosen_country", either("country"))
               .withColumn("currency", either("original_currency")))
    return choices.groupBy("hours", "chosen_country", "currency").agg(
        revenue_sum("usd").alias("total_revenue"), F.countDistinct("country").alias("active_countries"),
        F.countDistinct("original_currency").alias("active_currencies"), F.sum("n").alias("transactions"),
    ).withColumnRenamed("chosen_country", "country")


def revenue_growth(facts: DataFrame, as_of: datetime = params.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Revenue per currency in the last ``days`` and in as many days before, and
    the current revenue at the previous period's mean rate.

    Only converted facts count. The difference between ``revenue`` and
    ``constant_revenue`` is the growth due to exchange rates.
    """
    middle = as_of_literal(as_of - timedelta(days=days))
    rows = trailing_window(facts, 48 * days, as_of, until=as_of).where("usd_amount is not null and fx_rate is not null")
    now = F.col("transaction_date") >= middle
    sums = rows.groupBy(F.col("original_currency").alias("currency")).agg(
        F.coalesce(F.sum(F.when(now, F.col("usd_amount"))), zero()).cast(MONEY_TOTAL).alias("revenue"),
        F.coalesce(F.sum(F.when(~now, F.col("usd_amount"))), zero()).cast(MONEY_TOTAL).alias("previous_revenue"),
        F.round(F.try_divide(F.sum(F.when(~now, F.col("fx_rate"))), F.count(F.when(~now, 1)).cast("decimal(20,0)")), 6)
        .cast(RATE).alias("previous_rate"),
        F.coalesce(F.sum(F.when(now, F.col("original_amount"))), zero()).cast(MONEY_TOTAL).alias("_amount"))
    # Cents and millionths as whole numbers, so that half a cent is exact: such
    # large sums leave a decimal quotient too few places.
    whole = sums.selectExpr("*", "cast(_amount * 100 as decimal(30,0)) * 1000000BD _n", "nullif(cast(previous_rate * 1000000 as decimal(18,0)), 0) _r")
    halves = whole.selectExpr("*", "_n div _r _cents", "2 * (_n % _r) - _r _over")
    up = "case when _over > 0 or (_over = 0 and _cents % 2 = 1) then 1 else 0 end"
    return halves.selectExpr("currency", "revenue", "previous_revenue", "previous_rate",
                             f"cast((_cents + {up}) * 0.01BD as decimal(28,2)) constant_revenue")


def rollup_cutoff(as_of: datetime, hours: int = 48) -> datetime:
    return as_of.replace(minute=0, second=0, microsecond=0) - timedelta(hours=hours)


def hourly_rollup(facts: DataFrame, as_of: datetime = params.DEFAULT_AS_OF,
                  hours: int = 48) -> DataFrame:
    """Per hour, country and currency since the hour-aligned cutoff: USD sum
    (null when all null), rows, and the exact mean rate rounded half-up."""
    since = facts.where(F.col("transaction_date") >= as_of_literal(rollup_cutoff(as_of, hours)))
    return rollup_of(since, as_of)


#: Sums of facts per hour, country and currency, from which rollups and histories follow.
SUMS = T.StructType([
    T.StructField("hour_timestamp", T.TimestampType()), T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()), T.StructField("usd", MONEY_TOTAL), T.StructField("converted", T.LongType()),
    T.StructField("facts", T.LongType()), T.StructField("rate_sum", T.DecimalType(38, 6)), T.StructField("rates", T.LongType())])


def hourly_sums(facts: DataFrame, sign: int = 1) -> DataFrame:
    """Facts added up per hour, country and currency; ``sign=-1`` takes them off.
    ``converted`` and ``rates`` count the facts with an amount and with a rate."""
    return facts.groupBy(
        F.date_trunc("hour", "transaction_date").alias("hour_timestamp"), "country", F.col("original_currency").alias("currency"),
    ).agg(*(_typed(F.coalesce(c, F.lit(0)) * sign, name) for c, name in (
        (F.sum("usd_amount"), "usd"), (F.count("usd_amount"), "converted"), (F.count(F.lit(1)), "facts"),
        (F.sum("fx_rate"), "rate_sum"), (F.count("fx_rate"), "rates"))))


def added_sums(*sums: DataFrame) -> DataFrame:
    """Several tables of sums as one."""
    names = SUMS.fieldNames()
    rows = reduce(DataFrame.unionByName, [s.select(*names) for s in sums])
    return rows.groupBy(*names[:3]).agg(*(_typed(F.sum(c), c) for c in names[3:]))


def _typed(value: Column, name: str) -> Column:
    return value.cast(SUMS[name].dataType).alias(name)


def rollup_of(facts: DataFrame, created_at: datetime | Column) -> DataFrame:
    return rollup_of_sums(hourly_sums(facts), created_at)


def rollup_of_sums(sums: DataFrame, created_at: datetime | Column) -> DataFrame:
    created = created_at if isinstance(created_at, Column) else as_of_literal(created_at)
    mean = F.round(F.try_divide(F.col("rate_sum"), F.col("rates").cast("decimal(20,0)")), 6)
    return sums.select("hour_timestamp", "country", "currency", F.when(F.col("converted") > 0, F.col("usd")).alias("total_usd"),
                       F.col("facts").alias("transaction_count"), mean.cast(RATE).alias("avg_fx_rate"), created.alias("created_at"))


def metrics_history(facts: DataFrame, as_of: datetime = params.DEFAULT_AS_OF, hours: int = 24,
                    keep: int = 100) -> DataFrame:
    """Trailing-``hours`` revenue and count at each whole hour s <= as_of."""
    return history_of_sums(hourly_sums(facts), as_of, hours, keep)


def history_of_sums(sums: DataFrame, as_of: datetime = params.DEFAULT_AS_OF, hours: int = 24, keep: int = 100) -> DataFrame:
    """``metrics_history`` from hourly sums: each hour counts toward the
    ``hours`` instants after it. Instants whose window is empty don't appear;
    the latest ``keep`` are returned, newest first.
    """
    end = as_of_literal(as_of.replace(minute=0, second=0, microsecond=0))
    per_hour = sums.where(F.col("hour_timestamp") < end).groupBy("hour_timestamp").agg(F.sum("usd").alias("rev"), F.sum("facts").alias("n"))
    after = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("_h")
    sampled = (per_hour.select("*", after)
               .select((F.col("hour_timestamp") + F.make_dt_interval(hours=F.col("_h"))).alias("sampled_at"), "rev", "n")
               .where(F.col("sampled_at") <= end).groupBy("sampled_at")
               .agg(revenue_sum("rev").alias("revenue"), F.sum("n").cast("bigint").alias("transactions")))
    return sampled.orderBy(F.desc("sampled_at")).limit(keep)


def dashboard(facts: DataFrame, as_of: datetime = params.DEFAULT_AS_OF, hours: int = 24, top: int = 10, keep: int = 100) -> DataFrame:
    """Headline numbers, currency shares, top countries and the metrics history
    in long form, tagged by ``section``, from one scan of the facts.

    Facts are summed once per hour, country and currency. Those sums are added up by
    hour and by country and currency, and each of the few groups then counts
    toward every line of the dashboard that it belongs to.
    """
    inside = F.col("transaction_date") >= as_of_literal(as_of - timedelta(hours=hours))
    cells = facts.groupBy(F.date_trunc("hour", "transaction_date").alias("hour"), "country", F.col("original_currency").alias("currency"),
                          F.coalesce(inside, F.lit(False)).alias("inside")).agg(F.sum("usd_amount").alias("usd"), F.count(F.lit(1)).alias("n"))
    keys = [F.col(c) for c in ("hour", "country", "currency", "inside")]
    groups = cells.groupingSets([keys[:1], keys[1:]], *keys).agg(F.sum("usd").alias("usd"), F.sum("n").alias("n"), F.grouping("hour").alias("by_place"))
    end = as_of_literal(as_of.replace(minute=0, second=0, microsecond=0))
    line = lambda section, label=None, at=None: F.struct(
        F.lit(section).alias("section"), F.lit(label).cast("string").alias("label"), F.lit(at).cast("timestamp").alias("sampled_at"))
    after = F.filter(F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda h: F.col("hour") + F.make_dt_interval(hours=h)), lambda t: t <= end)
    lines = (F.when((F.col("by_place") == 0), F.transform(after, lambda t: line("history", at=t)))
             .when(F.col("inside"), F.array(line("headline"), line("currency_share", F.col("currency")), line("top_country", F.col("country")))))
    used = groups.select(F.explode(lines).alias("line"), "country", "currency", "usd", "n").select("line.*", "country", "currency", "usd", "n")
    nothing = facts.sparkSession.range(1).select(line("headline").alias("line")).selectExpr(
        "line.*", "cast(null as string) country", "cast(null as string) currency", "cast(null as decimal(38,2)) usd", "0L n")  # a headline in any case
    summed = used.unionByName(nothing).groupBy("section", "label", "sampled_at").agg(
        revenue_sum("usd").alias("revenue"), F.sum("n").alias("n"), F.countDistinct("country").alias("countries"), F.countDistinct("currency").alias("currencies"))
    section = Window.partitionBy("section")
    total = F.sum("revenue").over(section)
    place = F.row_number().over(section.orderBy(F.desc("sampled_at"), F.desc("revenue"), "label"))
    of = lambda *names: F.col("section").isin(*names)
    return summed.withColumns({"total": total, "place": place}).where(
        ~(of("top_country") & (F.col("place") > top)) & ~(of("history") & (F.col("place") > keep))).select(
        "section", "label", "sampled_at", "revenue",
        F.when(of("currency_share") & (F.col("total") != 0), F.col("revenue").cast("double") / F.col("total").cast("double")).alias("share"),
        F.when(of("headline", "history"), F.col("n")).alias("transactions"),
        F.when(of("headline"), F.col("countries")).alias("active_countries"), F.when(of("headline"), F.col("currencies")).alias("active_currencies"))


def revenue_forecast(facts: DataFrame, as_of: datetime, days: int = 7, ahead: int = 7) -> DataFrame:
    """Daily USD revenue expected per country for the ``ahead`` days from ``as_of`` (a midnight) on.

    It is the median of the last ``days`` days, days without revenue included: single large
    payments, which a weekly repeat carries over, don't move it. Every country seen before ``as_of`` is forecast.
    """
    day = F.to_date("transaction_date")
    recent = F.col("day") >= F.to_date(as_of_literal(as_of - timedelta(days=days)))
    daily = facts.where(F.col("transaction_date") < as_of_literal(as_of)).groupBy("country", day.alias("day")).agg(revenue_sum().alias("revenue"))
    seen = daily.groupBy("country").agg(F.collect_list(F.when(recent, F.col("revenue").cast("double"))).alias("seen"))  # a value for each of the days
    every = F.array_sort(F.concat("seen", F.array_repeat(F.lit(0.0), F.lit(days) - F.size("seen"))))
    median = (every[(days - 1) // 2] + every[days // 2]) / 2
    return seen.select("country", F.explode(F.sequence(F.lit(0), F.lit(ahead - 1))).alias("_n"), median.alias("forecast")).select(
        "country", F.date_add(F.to_date(as_of_literal(as_of)), F.col("_n")).alias("day"), "forecast")


# Reference SQL (DuckDB) for the stored-fact questions with their default
# parameters (as_of 2025-03-31 00:00 UTC, 24 hours), over ``fact_store``.
# Times are returned as UTC wall-clock timestamps.
_WINDOW_24H = "transaction_date >= TIMESTAMPTZ '2025-03-30 00:00:00+00'"

TRAILING_WINDOW_SQL = f"""
SELECT transaction_id, user_id, country, original_currency, original_amount, usd_amount, fx_rate,
       transaction_date AT TIME ZONE 'UTC' AS transaction_date,
       processed_at AT TIME ZONE 'UTC' AS processed_at
FROM fact_store WHERE {_WINDOW_24H}
"""

TOTAL_REVENUE_SQL = f"""
SELECT coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS total_revenue
FROM fact_store WHERE {_WINDOW_24H}
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS revenue
FROM fact_store WHERE {_WINDOW_24H}
GROUP BY country ORDER BY revenue DESC, country
"""

REVENUE_BY_CURRENCY_SQL = f"""
SELECT original_currency AS currency, coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS revenue
FROM fact_store WHERE {_WINDOW_24H}
GROUP BY original_currency ORDER BY revenue DESC, currency
"""

HOURLY_TRENDS_SQL = f"""
SELECT date_trunc('hour', transaction_date AT TIME ZONE 'UTC') AS hour,
       coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS transactions
FROM fact_store WHERE {_WINDOW_24H}
GROUP BY 1 ORDER BY hour DESC
"""

REVENUE_METRICS_SQL = f"""
WITH w AS (SELECT * FROM fact_store WHERE {_WINDOW_24H})
SELECT 'total' AS metric, NULL::VARCHAR AS country, NULL::VARCHAR AS currency, NULL::TIMESTAMP AS hour,
       coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS transactions FROM w
UNION ALL
SELECT 'country', country, NULL, NULL, coalesce(sum(usd_amount), 0)::DECIMAL(28,2), NULL
FROM w GROUP BY country
UNION ALL
SELECT 'currency', NULL, original_currency, NULL, coalesce(sum(usd_amount), 0)::DECIMAL(28,2), NULL
FROM w GROUP BY original_currency
UNION ALL
SELECT 'hour', NULL, NULL, date_trunc('hour', transaction_date AT TIME ZONE 'UTC'),
       coalesce(sum(usd_amount), 0)::DECIMAL(28,2), count(*)::BIGINT
FROM w GROUP BY 4
"""

REVENUE_KPIS_SQL = f"""
SELECT coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS total_revenue,
       count(DISTINCT country)::BIGINT AS active_countries,
       count(DISTINCT original_currency)::BIGINT AS active_currencies,
       count(*)::BIGINT AS transactions
FROM fact_store WHERE {_WINDOW_24H}
"""

CURRENCY_SHARE_SQL = f"""
WITH by_cur AS (
  SELECT original_currency AS currency, coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS revenue
  FROM fact_store WHERE {_WINDOW_24H} GROUP BY original_currency),
tot AS (SELECT coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS t FROM fact_store WHERE {_WINDOW_24H})
SELECT currency, revenue, CASE WHEN t = 0 THEN NULL ELSE revenue::DOUBLE / t::DOUBLE END AS share
FROM by_cur, tot ORDER BY revenue DESC, currency
"""

TOP_COUNTRIES_SQL = REVENUE_BY_COUNTRY_SQL + " LIMIT 10"

TOP_USERS_SQL = f"""
SELECT user_id, sum(usd_amount)::DECIMAL(28,2) AS total_spent, count(*)::BIGINT AS transactions,
       count(DISTINCT country)::BIGINT AS countries
FROM fact_store WHERE {_WINDOW_24H}
GROUP BY user_id ORDER BY total_spent DESC NULLS LAST, user_id LIMIT 10
"""

# The mean rate is rounded half-up to six places with integer arithmetic, so
# no binary floating point enters the comparison.
HOURLY_ROLLUP_SQL = """
WITH g AS (
  SELECT date_trunc('hour', transaction_date AT TIME ZONE 'UTC') AS hour_timestamp, country,
         original_currency AS currency, sum(usd_amount)::DECIMAL(28,2) AS total_usd,
         count(*)::BIGINT AS transaction_count,
         sum((fx_rate * 1000000)::HUGEINT) AS s, count(fx_rate) AS n
  FROM fact_store WHERE transaction_date >= TIMESTAMPTZ '2025-03-29 00:00:00+00'
  GROUP BY 1, 2, 3)
SELECT hour_timestamp, country, currency, total_usd, transaction_count,
       CASE WHEN n = 0 THEN NULL ELSE
         (((2 * s + n) // (2 * n))::DECIMAL(18,0) * 0.000001)::DECIMAL(12,6) END AS avg_fx_rate,
       TIMESTAMP '2025-03-31 00:00:00' AS created_at
FROM g
"""

METRICS_HISTORY_SQL = """
WITH f AS (
  SELECT transaction_date AT TIME ZONE 'UTC' AS t, usd_amount FROM fact_store
  WHERE transaction_date < TIMESTAMPTZ '2025-03-31 00:00:00+00'),
s AS (
  SELECT unnest(generate_series((SELECT date_trunc('hour', min(t)) FROM f),
                                TIMESTAMP '2025-03-31 00:00:00', INTERVAL 1 HOUR)) AS sampled_at)
SELECT sampled_at, coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS transactions
FROM s JOIN f ON f.t >= s.sampled_at - INTERVAL 24 HOUR AND f.t < s.sampled_at
GROUP BY sampled_at ORDER BY sampled_at DESC LIMIT 100
"""

REVENUE_BY_FILTER_SQL = """
WITH h AS (SELECT unnest([12, 24])::INT AS hours),
w AS (SELECT hours, f.* FROM h JOIN fact_store f
      ON transaction_date >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - to_hours(hours)),
g AS (SELECT hours, country, original_currency AS currency, coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS total_revenue,
             count(DISTINCT country)::BIGINT AS active_countries,
             count(DISTINCT original_currency)::BIGINT AS active_currencies, count(*)::BIGINT AS transactions
      FROM w GROUP BY GROUPING SETS ((hours), (hours, country), (hours, original_currency), (hours, country, original_currency)))
SELECT * FROM g
UNION ALL SELECT hours, NULL, NULL, 0, 0, 0, 0 FROM h WHERE hours NOT IN (SELECT hours FROM w)
"""

REVENUE_GROWTH_SQL = """
WITH f AS (
  SELECT *, transaction_date >= TIMESTAMPTZ '2025-03-24 00:00:00+00' AS is_now FROM fact_store
  WHERE usd_amount IS NOT NULL AND fx_rate IS NOT NULL
    AND transaction_date >= TIMESTAMPTZ '2025-03-17 00:00:00+00' AND transaction_date < TIMESTAMPTZ '2025-03-31 00:00:00+00'),
g AS (
  SELECT original_currency AS currency, coalesce(sum(usd_amount) FILTER (is_now), 0)::DECIMAL(28,2) AS revenue,
         coalesce(sum(usd_amount) FILTER (NOT is_now), 0)::DECIMAL(28,2) AS previous_revenue,
         sum((fx_rate * 1000000)::HUGEINT) FILTER (NOT is_now) AS s, count(*) FILTER (NOT is_now) AS n,
         coalesce(sum((original_amount * 100)::HUGEINT) FILTER (is_now), 0) * 1000000 AS a
  FROM f GROUP BY 1),
r AS (SELECT *, CASE WHEN n > 0 THEN nullif((2 * s + n) // (2 * n), 0) END AS rate FROM g)
SELECT currency, revenue, previous_revenue,
       (CASE WHEN n > 0 THEN (2 * s + n) // (2 * n) END::DECIMAL(18,0) * 0.000001)::DECIMAL(12,6) AS previous_rate,
       ((a // rate + CASE WHEN 2 * (a % rate) > rate OR (2 * (a % rate) = rate AND (a // rate) % 2 = 1) THEN 1 ELSE 0 END)
        ::DECIMAL(18,0) * 0.01)::DECIMAL(28,2) AS constant_revenue
FROM r
"""
