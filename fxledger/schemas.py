"""Declared schemas of every table the jobs read or write; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)
RATE = T.DecimalType(12, 6)

# Raw transaction feed: every delivered row version, business fields as text.
RAW_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("transaction_time", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

# FX topic as read: one row per message, the payload as UTF-8 JSON text.
FX_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Default rate table.
RATE_BOOK = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("units_per_usd", RATE),
    T.StructField("usd_per_unit", RATE),
])

# Revenue facts, one row per transaction id.
FACTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("original_currency", T.StringType()),
    T.StructField("original_amount", MONEY),
    T.StructField("usd_amount", MONEY),
    T.StructField("fx_rate", RATE),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])

# Hourly rollup, one row per (hour_timestamp, country, currency).
ROLLUP = T.StructType([
    T.StructField("hour_timestamp", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_usd", MONEY_TOTAL),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("avg_fx_rate", RATE),
    T.StructField("created_at", T.TimestampType()),
])

# Rate history in long form, one row per (currency, rate_time).
RATE_HISTORY = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate", RATE),
    T.StructField("rate_time", T.TimestampType()),
])
