"""Repairs of stored tables: facts restated at streamed rates, and rejected
transactions judged again under wider rules. Both can be run again safely."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger import params
from fxledger.functions import as_of_literal
from fxledger.operators.cleaning import clean_transactions, latest_version
from fxledger.operators.conversion import convert_as_of
from fxledger.operators.facts import facts_from_judged
from fxledger.operators.validation import judge_transactions
from fxledger.plans.batch import Quarantine
from fxledger.plans.store import PartitionedTable
from fxledger.session import Reused

#: Country names, as cleaning leaves them, that the first judgement rejects.
MORE_COUNTRIES = {
    "GERMANY": "DE", "FRANCE": "FR", "JAPAN": "JP", "CANADA": "CA",
    "AUSTRALIA": "AU", "BRAZIL": "BR", "INDIA": "IN", "CHINA": "CN",
}


def restate_facts(table: PartitionedTable, ticks: DataFrame, rate_book: DataFrame,
                  as_of: datetime = params.DEFAULT_AS_OF) -> None:
    """Convert every stored fact anew at the streamed rate of its time.

    ``processed_at`` becomes ``as_of`` where the amount or the rate changed.
    Only partitions with a changed fact are rewritten, so a second run writes
    nothing.
    """
    part = table.partition_col
    stored = table.read_stored().withColumnsRenamed({
        "original_currency": "currency", "original_amount": "amount", "transaction_date": "transaction_time",
        "usd_amount": "old_usd", "fx_rate": "old_rate"})
    converted = convert_as_of(stored, ticks, rate_book)
    changed = ~(F.col("usd_amount").eqNullSafe(F.col("old_usd")) & F.col("fx_rate").eqNullSafe(F.col("old_rate")))
    dates = [r[0] for r in converted.where(changed).select(part).distinct().collect()]
    if dates:
        restated = converted.where(F.col(part).isin(dates)).withColumn(
            "processed_at", F.when(changed, as_of_literal(as_of)).otherwise(F.col("processed_at")))
        names = {"currency": "original_currency", "amount": "original_amount", "transaction_time": "transaction_date"}
        table.replace_partitions(restated.withColumnsRenamed(names).select(*table.schema.fieldNames()), dates)


def repair_rejects(quarantine: Quarantine, table: PartitionedTable, rate_book: DataFrame,
                   aliases: Mapping[str, str] = MORE_COUNTRIES, as_of: datetime = params.DEFAULT_AS_OF) -> None:
    """Judge quarantined rows again with more country aliases and load those
    that pass; the others stay in quarantine with their current reasons.

    Facts are loaded before the quarantine shrinks: a run that stops between
    the two loads the same facts again.
    """
    rejects = quarantine.read()
    if rejects is None:
        return
    raw = F.struct(*params.TRANSACTION_FIELDS).alias("raw")
    cleaned = clean_transactions(rejects.drop("errors").select("*", raw), as_of).replace(dict(aliases), subset=["country"])
    with Reused() as reused:
        judged = reused.keep(judge_transactions(cleaned))
        batches = judged.groupBy("batch").agg(F.bool_or("is_valid").alias("repaired"), F.bool_and("is_valid").alias("emptied"))
        touched = {r["batch"]: r["emptied"] for r in batches.where("repaired").collect()}
        if touched:
            table.upsert(facts_from_judged(latest_version(judged.where("is_valid")), rate_book, as_of))
        quarantine.write(judged.where("not is_valid").select("seq", "raw.*", "errors", "batch"))
        for batch, emptied in touched.items():
            if emptied:
                quarantine.clear(batch)
