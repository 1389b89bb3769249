"""Verdicts for transactions and FX ticks, and the rows that pass or fail them.

A verdict is a column, not a side list, so valid rows, rejects and reports
are all projections of one judged DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger import params
from fxledger.functions import as_of_literal
from fxledger.session import shared_dir


def _fails(predicate: Column) -> Column:
    """True unless the predicate holds; a null predicate counts as a failure."""
    return ~F.coalesce(predicate, F.lit(False))


def transaction_rules(
    fields: Sequence[str] = params.TRANSACTION_FIELDS,
    max_amount: float = params.MAX_VALID_AMOUNT,
    extra_rules: Mapping[str, Column] | None = None,
) -> list[tuple[str, Column]]:
    """(code, failed) pairs of every rule, in report order."""
    rules = [(f"missing_{f}", F.col(f).isNull()) for f in fields]
    rules += [
        ("bad_transaction_id", _fails(F.col("transaction_id").rlike(params.TRANSACTION_ID_PATTERN))),
        ("bad_country", _fails(F.col("country").rlike(params.COUNTRY_PATTERN))),
        ("bad_currency", _fails(F.col("currency").rlike(params.CURRENCY_PATTERN))),
        ("amount_not_positive", _fails(F.col("amount") > 0)),
        ("amount_too_large", F.coalesce(F.col("amount") > F.lit(max_amount), F.lit(False))),
    ]
    rules += [(code, _fails(rule)) for code, rule in (extra_rules or {}).items()]
    return rules


def transaction_errors(
    fields: Sequence[str] = params.TRANSACTION_FIELDS,
    max_amount: float = params.MAX_VALID_AMOUNT,
    extra_rules: Mapping[str, Column] | None = None,
) -> Column:
    """Array of the rule codes a cleaned transaction fails, in a fixed order.

    ``extra_rules`` maps further codes to boolean columns that must hold;
    their codes follow the built-in ones, in the mapping's order. Built from
    one-element arrays joined with ``concat``, so it stays in generated code."""
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(failed, F.array(F.lit(code))).otherwise(empty)
                      for code, failed in transaction_rules(fields, max_amount, extra_rules)])


def judge_transactions(cleaned: DataFrame, extra_rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``errors`` (codes of failed rules) and ``is_valid`` to cleaned rows.

    ``is_valid`` is the plain conjunction of the rules, so a filter on it does
    not need the error array at all."""
    rules = transaction_rules(extra_rules=extra_rules)
    valid = ~reduce(lambda a, b: a | b, [failed for _, failed in rules])
    return cleaned.withColumn("errors", transaction_errors(extra_rules=extra_rules)).withColumn(
        "is_valid", valid)


def check_transactions(cleaned: DataFrame) -> DataFrame:
    """Verdict per row: seq, transaction_id, errors, is_valid."""
    return judge_transactions(cleaned).select("seq", "transaction_id", "errors", "is_valid")


def valid_transactions(deduped: DataFrame) -> DataFrame:
    """Rows passing every rule, as the eight typed fields (no dedupe of its own)."""
    return judge_transactions(deduped).where("is_valid").select(*params.TRANSACTION_FIELDS)


def _with_total(rejected: DataFrame) -> DataFrame:
    """Rejects with their number. They are written once to the shared folder,
    so that counting them doesn't judge the whole feed again."""
    shared_dir(rejected.sparkSession)
    rejected = rejected.checkpoint()
    return rejected.withColumn("total_errors", F.lit(rejected.count()).cast("bigint"))


def transaction_error_report(deduped: DataFrame) -> DataFrame:
    """One entry per rejected row with its codes joined, and the total count."""
    rejected = judge_transactions(deduped).where(~F.col("is_valid"))
    rejected = rejected.select(
        "seq",
        F.coalesce(F.col("transaction_id"), F.lit("unknown")).alias("transaction_id"),
        F.array_join("errors", "; ").alias("error"),
    )
    return _with_total(rejected)


def fx_tick_error(
    as_of: datetime = params.DEFAULT_AS_OF,
    known: Sequence[str] = params.KNOWN_RATE_CURRENCIES,
) -> Column:
    """First failed rate check of a tick, or null when it passes."""
    return (
        F.when(_fails(F.col("currency").isin(list(known))), F.lit("unknown_currency"))
        .when(_fails(F.col("rate") > 0), F.lit("invalid_rate"))
        .when(F.col("rate_time") > as_of_literal(as_of), F.lit("future_timestamp"))
    )


def judge_fx_ticks(ticks: DataFrame, as_of: datetime = params.DEFAULT_AS_OF,
                   known: Sequence[str] = params.KNOWN_RATE_CURRENCIES) -> DataFrame:
    return ticks.withColumn("error", fx_tick_error(as_of, known))


def check_fx_rates(ticks: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Verdict per tick: msg_offset, currency, rate, rate_time, error."""
    return judge_fx_ticks(ticks, as_of).select("msg_offset", "currency", "rate", "rate_time", "error")


def valid_fx_rates(ticks: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Ticks passing the rate checks, with their message's partition and arrival time."""
    return judge_fx_ticks(ticks, as_of).where(F.col("error").isNull()).select(
        "msg_offset", "topic_partition", "received_at", "currency", "rate", "rate_time")


def fx_error_report(ticks: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Rejected ticks with their first failure and the total number rejected."""
    rejected = judge_fx_ticks(ticks, as_of).where(F.col("error").isNotNull()).select(
        "msg_offset", "currency", "error")
    return _with_total(rejected)
