"""FX ticks, current rates, rate snapshots and the effective rate table.

A tick is one (currency, rate, rate_time) taken from a wide FX message.
Ordering of messages is explicit: ``(rate_time, topic_partition, msg_offset)``
for "latest", ``(received_at, topic_partition, msg_offset)`` for "first
stored", because a DataFrame has no row order of its own.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions import parse_event_time
from fxledger.schemas import RATE
from fxledger.sources.fx import accepted_fx_messages, decode_fx_messages

# Text accepted as a rate: a JSON number, or a string holding a plain number.
RATE_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def rate_from_text(v: Column) -> Column:
    """Rate text as decimal(12,6) (extra decimals round half-up); null otherwise."""
    return F.when(v.rlike(RATE_TEXT), v.try_cast(RATE))


def _rate_entries(payload: Column) -> Column:
    return F.map_filter(payload, lambda k, v: k != "timestamp")


def message_time(payload: Column, received_at: Column) -> Column:
    """The message's ``timestamp`` read as UTC, else the broker receive time."""
    return F.coalesce(parse_event_time(F.try_element_at(payload, F.lit("timestamp"))), received_at)


def all_rates_numeric(payload: Column) -> Column:
    """True when every non-timestamp value of the message is a usable rate."""
    return F.forall(F.map_values(_rate_entries(payload)),
                    lambda v: F.coalesce(rate_from_text(v).isNotNull(), F.lit(False)))


def ticks_of(accepted: DataFrame) -> DataFrame:
    """One row per accepted message and currency key (rate null when unusable)."""
    entry = F.explode(F.map_entries(_rate_entries(F.col("payload")))).alias("_e")
    exploded = accepted.select(
        "msg_offset", "topic_partition", "received_at",
        message_time(F.col("payload"), F.col("received_at")).alias("rate_time"), entry)
    return exploded.select(
        "msg_offset", "topic_partition", "received_at",
        F.col("_e.key").alias("currency"),
        rate_from_text(F.col("_e.value")).alias("rate"),
        "rate_time")


def unpivot_fx(messages: DataFrame) -> DataFrame:
    """Ticks of the accepted messages of a raw topic read."""
    return ticks_of(accepted_fx_messages(decode_fx_messages(messages)))


LATEST_ORDER = ("rate_time", "topic_partition", "msg_offset")
ARRIVAL_ORDER = ("received_at", "topic_partition", "msg_offset")


def latest_rates_merged(ticks: DataFrame) -> DataFrame:
    """Last rate per currency over all ticks, seeded with USD = 1 when USD never
    appears. Partial aggregation keeps a hot currency cheap."""
    spark = ticks.sparkSession
    seen = ticks.where(F.col("rate").isNotNull()).select("currency", "rate", F.struct(*LATEST_ORDER).alias("at"))
    # The seed comes before any tick, as nulls sort first.
    seed = spark.range(1).select(F.lit("USD").alias("currency"), F.lit(1).cast(RATE).alias("rate"),
                                 F.lit(None).cast(seen.schema["at"].dataType).alias("at"))
    latest = F.max(F.struct(F.col("at").isNotNull().alias("seen"), "at", "rate"))["rate"]
    return seen.unionByName(seed).groupBy("currency").agg(latest.alias("rate"))


def latest_rates_with_time(ticks: DataFrame) -> DataFrame:
    """Last rate and its rate_time per currency (no seed)."""
    last = F.max_by(F.struct("rate", "rate_time"), F.struct(*LATEST_ORDER))
    return (ticks.where(F.col("rate").isNotNull()).groupBy("currency")
            .agg(last.alias("_l")).select("currency", "_l.rate", "_l.rate_time"))


def latest_numeric_message(messages: DataFrame) -> DataFrame:
    """The latest accepted message whose rates are all usable, decoded; no row if there is none."""
    accepted = accepted_fx_messages(decode_fx_messages(messages)).where(all_rates_numeric(F.col("payload")))
    keyed = accepted.withColumn("rate_time", message_time(F.col("payload"), F.col("received_at")))
    # The text goes through the aggregate, and only the chosen one is decoded again.
    last = keyed.agg(F.max_by(F.struct(*messages.columns), F.struct(*LATEST_ORDER)).alias("_m"))
    return decode_fx_messages(last.where("_m is not null").select("_m.*"))


def latest_rates_snapshot(messages: DataFrame) -> DataFrame:
    """Rates of the single latest fully numeric accepted message."""
    return ticks_of(latest_numeric_message(messages)).select("currency", "rate")


def effective_rates(rate_book: DataFrame, merged: DataFrame) -> DataFrame:
    """Streamed rates overlaid on the default table; USD is pinned at 1.

    Updates are the merged rates other than USD that are above 0; each bad
    entry is dropped alone.
    """
    spark = rate_book.sparkSession
    defaults = rate_book.select("currency", F.col("units_per_usd").alias("_d")).where(
        F.col("currency") != "USD")
    updates = merged.where((F.col("currency") != "USD") & (F.col("rate") > 0)).select(
        "currency", F.col("rate").alias("_u"))
    overlaid = defaults.join(updates, "currency", "full").select(
        "currency",
        F.coalesce("_u", "_d").cast(RATE).alias("rate"),
        F.when(F.col("_u").isNotNull(), "update").otherwise("default").alias("source"))
    usd = spark.range(1).select(F.lit("USD").alias("currency"), F.lit(1).cast(RATE).alias("rate"),
                                F.lit("default").alias("source"))
    return overlaid.unionByName(usd)


def first_stored_ticks(ticks: DataFrame) -> DataFrame:
    """One tick per (currency, rate_time): the one earliest in arrival order.

    This is what an append-only history keeps when later appends of an
    existing key are skipped.
    """
    return (ticks.where(F.col("rate").isNotNull()).groupBy("currency", "rate_time")
            .agg(F.min_by("rate", F.struct(*ARRIVAL_ORDER)).alias("rate"))
            .select("currency", "rate", "rate_time"))


def lookup_rate(currencies: DataFrame, merged: DataFrame) -> DataFrame:
    """Current rate of each given currency, null when never seen."""
    return currencies.select("currency").distinct().join(merged, "currency", "left")


def with_next_time(points: DataFrame) -> DataFrame:
    """Add ``next_time``, the following rate_time of the same currency (null for
    the last), to rows that are unique in (currency, rate_time).

    Points are ordered within a day; only each day's first point is carried to
    the day before it, so no task holds a whole currency.
    """
    day = F.to_date("rate_time").alias("_day")
    dated = points.select("*", day)
    following = F.lead("first").over(Window.partitionBy("currency").orderBy("_day"))
    days = (dated.groupBy("currency", "_day").agg(F.min("rate_time").alias("first"))
            .select("currency", "_day", following.alias("_later")))
    within = F.lead("rate_time").over(Window.partitionBy("currency", "_day").orderBy("rate_time"))
    return (dated.withColumn("_next", within).join(days, ["currency", "_day"])
            .select(*points.columns, F.coalesce("_next", "_later").alias("next_time")))


def ticks_from(ticks: DataFrame, start: Column) -> DataFrame:
    """The ticks that count from ``start`` on: later ones, and of each currency
    those at its last rate_time up to there."""
    t = F.col("rate_time")
    last = ticks.where(t <= start).groupBy("currency").agg(F.max("rate_time").alias("rate_time"))
    return ticks.where(t > start).unionByName(
        ticks.join(last, ["currency", "rate_time"], "left_semi").select(*ticks.columns))


def rate_gaps(valid_ticks: DataFrame) -> DataFrame:
    """Longest interval between consecutive rate times of each currency (the
    earliest of equals; null with a single time), and its last rate time."""
    points = with_next_time(valid_ticks.select("currency", "rate_time").distinct())
    micros = F.unix_micros("next_time") - F.unix_micros("rate_time")
    gap = F.when(F.col("next_time").isNotNull(), F.struct(
        micros.alias("micros"), (-F.unix_micros("rate_time")).alias("earliest"), "rate_time", "next_time"))
    longest = points.groupBy("currency").agg(F.max(gap).alias("g"), F.max("rate_time").alias("last_tick"))
    seconds = (F.col("g.micros").cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    return longest.select("currency", seconds.alias("longest_gap_seconds"), F.col("g.rate_time").alias("gap_start"),
                          F.col("g.next_time").alias("gap_end"), "last_tick")


def rate_changes(history: DataFrame, since: Column) -> DataFrame:
    """First and last rate of each currency from ``since`` on, and the change in
    per cent. Rates are units per USD: a rise means the currency lost value."""
    point = F.struct("rate_time", "rate")
    ends = history.where(F.col("rate_time") >= since).groupBy("currency").agg(
        F.min(point).alias("a"), F.max(point).alias("z"))
    change = 100 * (F.col("z.rate") - F.col("a.rate")).cast("double") / F.col("a.rate").cast("double")
    return ends.select("currency", F.col("a.rate_time").alias("first_time"), F.col("a.rate").alias("first_rate"),
                       F.col("z.rate_time").alias("last_time"), F.col("z.rate").alias("last_rate"),
                       change.alias("change_pct"))
