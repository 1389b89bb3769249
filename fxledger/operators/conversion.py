"""Currency conversion with exact decimal arithmetic.

Rates are units of currency per USD unless stated otherwise. Every lookup
table is joined with a size-checked broadcast, so the (large) transaction
side is never shuffled for a conversion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions import bround_money, exact_divide_to_cents
from fxledger.operators.joins import broadcast_if_small
from fxledger.params import BROADCAST_BYTES
from fxledger.operators.rates import ARRIVAL_ORDER, with_next_time
from fxledger.schemas import MONEY, RATE


def one_rate():
    return F.lit(1).cast(RATE)


def _rate_table(rates: DataFrame, rate_col: str, alias: str) -> DataFrame:
    return broadcast_if_small(rates.select(F.col("currency").alias(f"{alias}_cur"),
                                           F.col(rate_col).alias(alias)))


def convert_to_usd(valid: DataFrame, rates: DataFrame, rate_col: str = "units_per_usd") -> DataFrame:
    """Add ``usd_amount`` (amount / rate, half-even to cents) and ``fx_rate``.

    USD, a currency missing from the table and a zero rate convert at 1:1.
    """
    table = _rate_table(rates, rate_col, "_rate")
    joined = valid.join(table, valid["currency"] == table["_rate_cur"], "left")
    use = (F.col("currency") != "USD") & F.col("_rate").isNotNull() & (F.col("_rate") != 0)
    return joined.select(
        *valid.columns,
        F.when(use, exact_divide_to_cents(F.col("amount"), F.col("_rate")))
        .otherwise(F.col("amount")).cast(MONEY).alias("usd_amount"),
        F.when(use, F.col("_rate")).otherwise(one_rate()).cast(RATE).alias("fx_rate"),
    )


def convert_direct_quote(valid: DataFrame, rates: DataFrame, quote_col: str = "usd_per_unit") -> DataFrame:
    """USD amount as amount * quote (USD per unit), half-even to cents; 1:1 without a quote."""
    table = _rate_table(rates.where(F.col(quote_col).isNotNull()), quote_col, "_quote")
    joined = valid.join(table, valid["currency"] == table["_quote_cur"], "left")
    has = F.col("_quote").isNotNull()
    return joined.select(
        "transaction_id", "currency", "amount",
        F.when(has, bround_money(F.col("amount") * F.col("_quote")))
        .otherwise(F.col("amount")).cast(MONEY).alias("usd_amount"),
        F.when(has, F.col("_quote")).otherwise(one_rate()).cast(RATE).alias("fx_rate"),
    )


def convert_cross(valid: DataFrame, rates: DataFrame, target: str = "JPY",
                  rate_col: str = "units_per_usd") -> DataFrame:
    """Convert into ``target`` through USD, rounding to cents at both steps.

    The reported rate is target rate / source rate, half-up to six places; an
    unknown source counts as rate 1 and an unknown target leaves USD.
    """
    usd = convert_to_usd(valid, rates, rate_col)
    source = _rate_table(rates, rate_col, "_src")
    tgt = rates.where(F.col("currency") == target).agg(F.max(rate_col)).scalar()
    joined = usd.join(source, usd["currency"] == source["_src_cur"], "left")
    src = F.coalesce(F.col("_src"), one_rate())
    u = F.col("usd_amount")
    converted = (
        F.when(F.col("currency") == target, F.col("amount"))
        .when(F.lit(target) == "USD", u)
        .when(tgt.isNull(), u)
        .otherwise(bround_money(u * tgt))
    )
    rate = (
        F.when(F.col("currency") == target, one_rate())
        .when(F.lit(target) == "USD", src)
        .when(tgt.isNull(), one_rate())
        .otherwise(F.round(F.try_divide(tgt, src), 6))
    )
    return joined.select(
        "transaction_id", "currency", "amount", F.lit(target).alias("target"),
        converted.cast(MONEY).alias("converted"), rate.cast(RATE).alias("rate"))


def _bucket_seconds(ticks: DataFrame) -> int:
    """Bucket width giving about one tick per currency and bucket."""
    stats = ticks.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("currency").alias("k"),
                      (F.unix_seconds(F.max("rate_time")) - F.unix_seconds(F.min("rate_time")))
                      .alias("span")).first()
    if not stats or not stats["n"]:
        return 0
    width = (stats["span"] or 0) * stats["k"] / stats["n"]
    return int(min(max(width, 60), 86_400))


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def convert_as_of(valid: DataFrame, ticks: DataFrame, rates: DataFrame,
                  rate_col: str = "units_per_usd", bucket_seconds: int | None = None,
                  materialize: Callable[[DataFrame], DataFrame] = _checkpointed,
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Convert each transaction at the latest tick at or before its time.

    Per currency, ticks become intervals ``[rate_time, next rate_time)``
    (ties on rate_time keep the tick latest in arrival order). Intervals are
    cut into time buckets and equi-joined to transactions on (currency,
    bucket), so each transaction meets only the one or two intervals of its
    bucket; times after a currency's last bucket take its last tick. Without
    a tick the default rate applies, else 1. ``rate_source`` tells which.

    The tick tables are computed once through ``materialize``: a checkpoint
    by default, or a caller's job-scoped persist when the result is consumed
    before the job ends.
    """
    # The tick table is small next to the transactions but feeds the bucket
    # width, the intervals and the last ticks: compute it once.
    per_time = ticks.groupBy("currency", "rate_time").agg(
        F.max_by("rate", F.struct(*ARRIVAL_ORDER)).alias("rate"))
    per_time = materialize(per_time)
    width = bucket_seconds if bucket_seconds is not None else _bucket_seconds(per_time)
    defaults = _rate_table(rates, rate_col, "_dflt")
    tx = valid.join(defaults, valid["currency"] == defaults["_dflt_cur"], "left")
    live = F.lit(None).cast(RATE)
    if width:
        micros = width * 1_000_000
        start_b = F.floor(F.unix_micros("rate_time") / micros)
        end_b = F.floor((F.unix_micros("next_time") - 1) / micros)
        intervals = (with_next_time(per_time)
                     .withColumn("_b", F.explode(F.sequence(
                         start_b, F.when(F.col("next_time").isNull(), start_b).otherwise(end_b))))
                     .select(F.col("currency").alias("_iv_cur"), F.col("_b").alias("_iv_b"),
                             F.col("rate_time").alias("_iv_from"), F.col("next_time").alias("_iv_to"),
                             F.col("rate").alias("_iv_rate")))
        intervals = materialize(intervals)
        last = (per_time.groupBy("currency")
                .agg(F.max_by(F.struct("rate", "rate_time"), F.col("rate_time")).alias("_l"))
                .select(F.col("currency").alias("_last_cur"), F.col("_l.rate").alias("_last_rate"),
                        F.col("_l.rate_time").alias("_last_time")))
        t = F.col("transaction_time")
        # USD rows never match an interval; they get negative buckets spread by
        # id, so a shuffle join (when the intervals are too many to broadcast)
        # does not send them all to one task.
        tx = tx.withColumn("_tb", F.when(F.col("currency") != "USD", F.floor(F.unix_micros(t) / micros))
                           .otherwise(-1 - F.pmod(F.xxhash64("transaction_id"), F.lit(1024))))
        iv = broadcast_if_small(intervals, broadcast_bytes)
        cond = ((tx["currency"] == iv["_iv_cur"]) & (tx["_tb"] == iv["_iv_b"])
                & (iv["_iv_from"] <= t) & (iv["_iv_to"].isNull() | (t < iv["_iv_to"])))
        tx = tx.join(iv, cond, "left")
        lt = broadcast_if_small(last)
        tx = tx.join(lt, tx["currency"] == lt["_last_cur"], "left")
        live = F.coalesce(F.col("_iv_rate"), F.when(t >= F.col("_last_time"), F.col("_last_rate")))
    dflt = F.when(F.col("_dflt") != 0, F.col("_dflt"))
    source = (F.when(F.col("currency") == "USD", "base").when(live.isNotNull(), "live")
              .when(dflt.isNotNull(), "default").otherwise("unknown"))
    rate = (F.when(F.col("currency") == "USD", one_rate()).when(live.isNotNull(), live)
            .when(dflt.isNotNull(), dflt).otherwise(one_rate())).cast(RATE)
    out = tx.select(*valid.columns, rate.alias("fx_rate"), source.alias("rate_source"))
    return out.withColumn("usd_amount", exact_divide_to_cents(F.col("amount"), F.col("fx_rate")).cast(MONEY))
