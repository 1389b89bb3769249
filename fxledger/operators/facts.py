"""Shaping converted transactions into revenue facts, and the raw-to-facts flow."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger import params
from fxledger.functions import as_of_literal
from fxledger.operators.cleaning import clean_transactions, first_version
from fxledger.operators.conversion import convert_to_usd
from fxledger.operators.validation import judge_transactions


def revenue_facts(converted: DataFrame, processed_at: datetime | Column = params.DEFAULT_AS_OF,
                  extra: tuple[Column, ...] = ()) -> DataFrame:
    """The nine fact columns (plus ``extra``); category, batch label and
    ordering columns are dropped."""
    stamp = processed_at if isinstance(processed_at, Column) else as_of_literal(processed_at)
    return converted.select(
        "transaction_id", "user_id", "country",
        F.col("currency").alias("original_currency"),
        F.col("amount").alias("original_amount"),
        "usd_amount", "fx_rate",
        F.col("transaction_time").alias("transaction_date"),
        stamp.alias("processed_at"), *extra)


RAW_FIELDS = ["transaction_id", "user_id", "country", "currency", "amount",
              "product_category", "transaction_time", "batch_id"]


def judged_first_versions(raw: DataFrame, as_of: datetime = params.DEFAULT_AS_OF,
                          within: tuple[str, ...] = ()) -> DataFrame:
    """Clean and judge raw rows and keep the first version per id (per ``within``
    group). The raw fields of rejected rows ride along in ``raw`` for quarantining.

    Rows are judged before versions are sorted, so that those that pass go
    through the sort without their raw fields.
    """
    with_raw = raw.withColumn("raw", F.struct(*[F.col(c) for c in RAW_FIELDS]))
    judged = judge_transactions(clean_transactions(with_raw, as_of))
    return first_version(judged.withColumn("raw", F.when(~F.col("is_valid"), F.col("raw"))), within=within)


def facts_from_judged(judged: DataFrame, rate_book: DataFrame,
                      processed_at: datetime | Column) -> DataFrame:
    valid = judged.where("is_valid").select(*params.TRANSACTION_FIELDS)
    return revenue_facts(convert_to_usd(valid, rate_book), processed_at)


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Rejected rows: seq, the raw fields as delivered, and the failed rules."""
    return judged.where(~F.col("is_valid")).select("seq", "raw.*", "errors")
