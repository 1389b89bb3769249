"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding ``txn_feed``,
``fx_feed``, ``rate_book``, ``fact_store`` and ``rollup_store`` (one Parquet
file or folder each) and returns the job's result as a DataFrame. Jobs that
write tables do so in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger import params
from fxledger.functions import as_of_literal
from fxledger.operators import arrivals, cleaning, conversion, customers, metrics, rates, validation
from fxledger.operators.facts import judged_first_versions, quarantine_rows, revenue_facts
from fxledger.plans import batch, history, repairs
from fxledger.plans.ledger import fact_table
from fxledger.plans.store import rollup_table
from fxledger.schemas import MONEY_TOTAL, RATE
from fxledger.session import prepare, run_dir
from fxledger.sources import scans, sinks
from fxledger.sources.fx import decode_fx_messages, filter_fx_messages
from fxledger.sources.landing import LandedFeed
from fxledger.sources.tables import Tables

AS_OF = params.DEFAULT_AS_OF
CLEAN_COLUMNS = ["seq", "created_at", "transaction_id", "user_id", "country", "currency",
                 "amount", "product_category", "transaction_time", "batch_id"]


def _tables(spark: SparkSession, folder: str) -> Tables:
    prepare(spark)
    return Tables(spark, folder)


# ---------------------------------------------------------------- cleaning
def _one_cleaner(spark, folder, raw_col, out_col, raw_name, fn) -> DataFrame:
    raw = _tables(spark, folder).transactions()
    return raw.select("seq", F.col(raw_col).alias(raw_name), fn(F.col(raw_col)).alias(out_col))


def run_clean_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country text standardised through the alias table."""
    return _one_cleaner(spark, folder, "country", "country", "country_raw", cleaning.clean_country)


def run_clean_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Currency text standardised through the alias table."""
    return _one_cleaner(spark, folder, "currency", "currency", "currency_raw", cleaning.clean_currency)


def run_clean_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Money text parsed to a non-negative amount in cents."""
    return _one_cleaner(spark, folder, "amount", "amount", "amount_raw", cleaning.clean_amount)


def run_clean_timestamp(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Event-time text parsed as UTC, else the evaluation time."""
    return _one_cleaner(spark, folder, "transaction_time", "transaction_time", "time_raw",
                        lambda c: cleaning.clean_timestamp(c, as_of))


def run_clean_category(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories title-cased and folded into the four known ones."""
    return _one_cleaner(spark, folder, "product_category", "product_category", "category_raw",
                        cleaning.clean_category)


def run_clean_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """User ids normalised to letters, digits, ``_`` and ``-``."""
    return _one_cleaner(spark, folder, "user_id", "user_id", "user_raw", cleaning.clean_user_id)


def cleaned(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    raw = _tables(spark, folder).transactions()
    return cleaning.clean_transactions(raw, as_of).select(*CLEAN_COLUMNS)


def run_clean_transactions(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """All six field cleaners applied to every raw row."""
    return cleaned(spark, folder, as_of)


def run_dedupe_transactions(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """First delivered version (smallest seq) of each transaction id."""
    return cleaning.dedupe_transactions(cleaned(spark, folder, as_of))


def run_clean_batch(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Cleaned first versions ordered by event time, then seq."""
    raw = _tables(spark, folder).transactions()
    return cleaning.clean_batch(raw, as_of).select(*CLEAN_COLUMNS)


def run_label_batch_hour(spark: SparkSession, folder: str, style: str = "upper",
                         as_of: datetime = AS_OF) -> DataFrame:
    """Hourly batch label derived from each cleaned event time."""
    return cleaned(spark, folder, as_of).select(
        "seq", "transaction_time",
        cleaning.label_batch_hour(F.col("transaction_time"), style).alias("batch_label"))


def source_snapshot(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return cleaning.latest_version(cleaned(spark, folder, as_of))


def run_source_snapshot(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Latest delivered version (largest seq) of each transaction, cleaned."""
    return source_snapshot(spark, folder, as_of)


# -------------------------------------------------------------- validation
def deduped(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return cleaning.dedupe_transactions(cleaned(spark, folder, as_of))


def valid(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return validation.valid_transactions(deduped(spark, folder, as_of))


def run_check_transactions(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Verdict (failed rule codes) for every cleaned row."""
    return validation.check_transactions(cleaned(spark, folder, as_of))


def run_valid_transactions(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """First versions that pass every rule, as the eight typed fields."""
    return valid(spark, folder, as_of)


def run_transaction_error_report(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rejected first versions with their reasons and the total count."""
    return validation.transaction_error_report(deduped(spark, folder, as_of))


def run_quarantine_rejects(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Write rejected first versions (raw fields and reasons) to a quarantine table."""
    raw = _tables(spark, folder).transactions()
    q = batch.Quarantine(spark, f"{run_dir(spark, 'quarantine')}/rejects")
    q.write(quarantine_rows(judged_first_versions(raw, as_of)), "full-feed")
    return q.read().select("seq", *params.TRANSACTION_FIELDS, "errors")


# -------------------------------------------------------- source summaries
def run_transaction_summary(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Count, sum and mean of raw amounts and the time span of the source."""
    snap = source_snapshot(spark, folder, as_of)
    return snap.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_transactions"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_amount"),
        F.min("transaction_time").alias("earliest"), F.max("transaction_time").alias("latest"))


def run_dataset_profile(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Distinct countries and currencies and the time span of the source."""
    snap = source_snapshot(spark, folder, as_of)
    return snap.agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.array_sort(F.collect_set("currency")).alias("currencies"),
        F.min("transaction_time").alias("earliest"), F.max("transaction_time").alias("latest"))


def run_recent_transactions(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                            hours: int = 1, n: int = 1000) -> DataFrame:
    """Newest source transactions of the last ``hours``, at most ``n``."""
    snap = source_snapshot(spark, folder, as_of)
    t = F.col("transaction_time")
    return (snap.where((t >= as_of_literal(as_of - timedelta(hours=hours))) & (t < as_of_literal(as_of)))
            .orderBy(t.desc(), F.col("seq").desc()).limit(n))


def run_top_country_currency(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                             k: int = 5) -> DataFrame:
    """Busiest (country, currency) pairs of the source with raw amount sums."""
    snap = source_snapshot(spark, folder, as_of)
    return (snap.groupBy("country", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"))
        .orderBy(F.desc("transactions"), "country", "currency").limit(k))


def _landed(spark: SparkSession, t: Tables, base: str) -> LandedFeed:
    """The raw feed, landed by arrival day in the run folder ``base``."""
    return LandedFeed(spark, f"{base}/landed", "day").land(t.transactions())


def run_scan_time_range(spark: SparkSession, folder: str,
                        start: datetime = datetime(2025, 3, 30, tzinfo=AS_OF.tzinfo),
                        end: datetime = AS_OF) -> DataFrame:
    """Raw rows whose parsed event time lies in ``[start, end)``."""
    return scans.scan_time_range(_landed(spark, _tables(spark, folder), run_dir(spark, "scan")), start, end)


def run_scan_hour(spark: SparkSession, folder: str, hour: datetime | None = None,
                  as_of: datetime = AS_OF) -> DataFrame:
    """Raw rows of one clock hour (default: the last complete hour)."""
    return scans.scan_hour(_landed(spark, _tables(spark, folder), run_dir(spark, "scan")), hour, as_of)


# -------------------------------------------------------------- conversion
def _converted(spark, folder, as_of=AS_OF) -> DataFrame:
    t = _tables(spark, folder)
    return conversion.convert_to_usd(valid(spark, folder, as_of), t.rate_book())


def run_convert_to_usd(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Valid transactions converted at the default rate table."""
    return _converted(spark, folder, as_of)


def run_convert_cross(spark: SparkSession, folder: str, target: str = "JPY",
                      as_of: datetime = AS_OF) -> DataFrame:
    """Valid transactions converted into ``target`` through USD."""
    t = _tables(spark, folder)
    return conversion.convert_cross(valid(spark, folder, as_of), t.rate_book(), target)


def run_convert_direct_quote(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Valid transactions converted with direct quotes (USD per unit)."""
    t = _tables(spark, folder)
    return conversion.convert_direct_quote(valid(spark, folder, as_of), t.rate_book())


def valid_ticks(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return validation.valid_fx_rates(rates.unpivot_fx(_tables(spark, folder).fx_messages()), as_of)


def converted_as_of(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _tables(spark, folder)
    return conversion.convert_as_of(valid(spark, folder, as_of), valid_ticks(spark, folder, as_of),
                                    t.rate_book())


def run_convert_as_of(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Valid transactions converted at the streamed rate valid at their time."""
    return converted_as_of(spark, folder, as_of).select(
        "transaction_id", "currency", "amount", "transaction_time", "fx_rate", "usd_amount",
        "rate_source")


def run_rate_source_summary(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Revenue per currency and rate source (live, default, base, unknown)."""
    return converted_as_of(spark, folder, as_of).groupBy("currency", "rate_source").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
        F.sum("usd_amount").cast(MONEY_TOTAL).alias("usd_total"))


def facts_from_feed(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return revenue_facts(_converted(spark, folder, as_of), as_of)


def run_revenue_facts(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Valid, converted transactions shaped as revenue facts."""
    return facts_from_feed(spark, folder, as_of)


def run_revenue_by_country_24h(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """USD revenue by country over the last 24 hours, straight from the raw feed."""
    window = metrics.trailing_window(facts_from_feed(spark, folder, as_of), 24, as_of)
    return metrics.revenue_by_country(window)


def run_revenue_by_country_live(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Last-24-hour revenue by country at event-time streamed rates, with the
    share of rows converted at a live rate."""
    conv = metrics.trailing_window(converted_as_of(spark, folder, as_of), 24, as_of, "transaction_time")
    return (conv.groupBy("country").agg(
        metrics.revenue_sum().alias("revenue"),
        F.avg((F.col("rate_source") == "live").cast("double")).alias("live_share"))
        .orderBy(F.desc("revenue"), "country"))


def run_lookup_rate(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Current streamed rate of each currency used by valid transactions."""
    merged = rates.latest_rates_merged(rates.unpivot_fx(_tables(spark, folder).fx_messages()))
    return rates.lookup_rate(valid(spark, folder, as_of), merged)


# ---------------------------------------------------------------------- FX
def run_fx_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every FX message with its JSON text decoded into a string map."""
    return decode_fx_messages(_tables(spark, folder).fx_messages())


def run_filter_fx_messages(spark: SparkSession, folder: str) -> DataFrame:
    """FX messages that are objects with a timestamp and at least one rate key."""
    return filter_fx_messages(_tables(spark, folder).fx_messages())


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return rates.unpivot_fx(_tables(spark, folder).fx_messages())


def run_unpivot_fx(spark: SparkSession, folder: str) -> DataFrame:
    """One tick row per accepted message and currency key."""
    return ticks(spark, folder).select("msg_offset", "topic_partition", "currency", "rate", "rate_time")


def run_check_fx_rates(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """First failed rate check of every tick."""
    return validation.check_fx_rates(ticks(spark, folder), as_of)


def run_valid_fx_rates(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Ticks that pass the rate checks."""
    return validation.valid_fx_rates(ticks(spark, folder), as_of)


def run_fx_error_report(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rejected ticks with their reason and the total rejected."""
    return validation.fx_error_report(ticks(spark, folder), as_of)


def run_latest_rates_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Last seen rate per currency over all messages, seeded with USD = 1."""
    return rates.latest_rates_merged(ticks(spark, folder))


def run_latest_rates_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of the latest fully numeric message."""
    return rates.latest_rates_snapshot(_tables(spark, folder).fx_messages())


def run_effective_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Default rates overlaid with the latest streamed ones."""
    t = _tables(spark, folder)
    return rates.effective_rates(t.rate_book(), rates.latest_rates_merged(ticks(spark, folder)))


def _load_history_twice(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    table = history.history_table(spark, f"{run_dir(spark, name)}/history")
    history.append_ticks(table, rows)
    history.append_ticks(table, rows)
    return table.read()


def run_append_fx_history(spark: SparkSession, folder: str) -> DataFrame:
    """Unvalidated ticks appended to an empty history, then replayed."""
    return _load_history_twice(spark, "fx-history", ticks(spark, folder))


def run_build_fx_history(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Validated ticks loaded into an empty history, then loaded again; the
    rejected ticks are written with their reasons beside it."""
    base = run_dir(spark, "fx-history-valid")
    all_ticks = ticks(spark, folder)
    rejects = validation.fx_error_report(all_ticks, as_of)
    rejects.write.mode("overwrite").parquet(f"{base}/rejects")
    table = history.history_table(spark, f"{base}/history")
    good = validation.valid_fx_rates(all_ticks, as_of)
    history.append_ticks(table, good)
    history.append_ticks(table, good)
    return table.read()


def run_fx_trends(spark: SparkSession, folder: str, currency: str = "EUR", hours: int = 24,
                  as_of: datetime = AS_OF) -> DataFrame:
    """Newest 100 history points of one currency in the trailing window."""
    hist = rates.first_stored_ticks(ticks(spark, folder))
    return history.fx_trends(hist, currency, as_of_literal(as_of - timedelta(hours=hours)))


def run_fx_rate_gaps(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Longest silence between valid ticks of each currency, and its last tick."""
    return rates.rate_gaps(valid_ticks(spark, folder, as_of))


def run_fx_rate_changes(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """First rate, last rate and percentage change per currency in the window."""
    hist = rates.first_stored_ticks(valid_ticks(spark, folder, as_of))
    return rates.rate_changes(hist, as_of_literal(as_of - timedelta(hours=hours)))


def run_publish_fx(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Valid ticks re-encoded as one flat JSON message per rate_time and
    written to a topic-like folder, then read back."""
    path = f"{run_dir(spark, 'fx-topic')}/messages"
    sinks.publish_fx(sinks.fx_messages_from_ticks(valid_ticks(spark, folder, as_of)), path)
    return spark.read.parquet(path).select("rate_time", "value")


# ---------------------------------------------------------- stored facts
def _window(spark, folder, hours=24, as_of=AS_OF) -> DataFrame:
    return metrics.trailing_window(_tables(spark, folder).facts(), hours, as_of)


def run_trailing_window(spark: SparkSession, folder: str, hours: int = 24,
                        as_of: datetime = AS_OF) -> DataFrame:
    """Stored facts at or after as_of - hours."""
    return _window(spark, folder, hours, as_of)


def run_total_revenue(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """Total USD revenue of the trailing window."""
    return metrics.total_revenue(_window(spark, folder, hours, as_of))


def run_revenue_by_country(spark: SparkSession, folder: str, hours: int = 24,
                           as_of: datetime = AS_OF) -> DataFrame:
    """USD revenue per country of the trailing window."""
    return metrics.revenue_by_country(_window(spark, folder, hours, as_of))


def run_revenue_by_currency(spark: SparkSession, folder: str, hours: int = 24,
                            as_of: datetime = AS_OF) -> DataFrame:
    """USD revenue per original currency of the trailing window."""
    return metrics.revenue_by_currency(_window(spark, folder, hours, as_of))


def run_hourly_trends(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """USD revenue and row count per clock hour of the trailing window."""
    return metrics.hourly_trends(_window(spark, folder, hours, as_of))


def run_revenue_metrics(spark: SparkSession, folder: str, hours: int = 24,
                        as_of: datetime = AS_OF) -> DataFrame:
    """Total, country, currency and hourly revenue in long form."""
    return metrics.revenue_metrics(_window(spark, folder, hours, as_of))


def run_hourly_rollup(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Hourly (country, currency) rollup of the last 48 hours."""
    return metrics.hourly_rollup(_tables(spark, folder).facts(), as_of)


def run_revenue_kpis(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """Headline numbers of the trailing window."""
    return metrics.revenue_kpis(_window(spark, folder, hours, as_of))


def run_currency_share(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """Each currency's share of the window's USD revenue."""
    return metrics.currency_share(_window(spark, folder, hours, as_of))


def run_top_countries(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """The ten countries with the most USD revenue in the window."""
    return metrics.top_countries(_window(spark, folder, hours, as_of))


def run_top_users(spark: SparkSession, folder: str, hours: int = 24, k: int = 10,
                  as_of: datetime = AS_OF) -> DataFrame:
    """Top spenders of the window."""
    return metrics.top_users(_window(spark, folder, hours, as_of), k)


def run_metrics_history(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """Trailing revenue and count sampled at each whole hour (latest 100)."""
    _, store = _store_copy(spark, _tables(spark, folder), "history", summed=True)
    return metrics.history_of_sums(store.hourly_sums(), as_of, hours)


def run_revenue_by_category(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """USD revenue and transactions per product category of the window."""
    return metrics.revenue_by_category(_window(spark, folder, hours, as_of), _tables(spark, folder).transactions())


def run_revenue_by_filter(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Headline numbers for every choice of time range, country and currency."""
    return metrics.revenue_by_filter(_tables(spark, folder).facts(), as_of)


def run_revenue_growth(spark: SparkSession, folder: str, days: int = 7, as_of: datetime = AS_OF) -> DataFrame:
    """Revenue per currency against the previous period, also at its exchange rate."""
    return metrics.revenue_growth(_tables(spark, folder).facts(), as_of, days)


def valid_rate_count(tick_rows: DataFrame, as_of: datetime) -> DataFrame:
    """Currencies whose current rate passes the rate checks and is not future-dated."""
    latest = rates.latest_rates_with_time(tick_rows)
    spark = tick_rows.sparkSession
    seed = spark.range(1).select(F.lit("USD").alias("currency"), F.lit(1).cast(RATE).alias("rate"),
                                 F.lit(None).cast("timestamp").alias("rate_time"))
    current = latest.unionByName(seed.join(latest, "currency", "left_anti"))
    ok = (F.col("currency").isin(params.KNOWN_RATE_CURRENCIES) & (F.col("rate") > 0)
          & (F.col("rate_time").isNull() | (F.col("rate_time") <= as_of_literal(as_of))))
    return current.where(ok)


def run_current_metrics(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """24-hour headline numbers, count of currencies with a valid rate, and time."""
    kpis = metrics.revenue_kpis(_window(spark, folder, 24, as_of))
    n_rates = valid_rate_count(ticks(spark, folder), as_of).agg(F.count(F.lit(1))).scalar()
    return kpis.select("*", n_rates.cast("bigint").alias("fx_rates_count"),
                       as_of_literal(as_of).alias("last_update"))


def run_dashboard_refresh(spark: SparkSession, folder: str, hours: int = 24,
                          as_of: datetime = AS_OF) -> DataFrame:
    """One dashboard refresh in long form: the headline row, currency shares,
    top countries and the metrics history, tagged by ``section``."""
    return metrics.dashboard(_tables(spark, folder).facts(), as_of, hours)


def run_revenue_forecast(spark: SparkSession, folder: str, as_of: datetime = AS_OF - timedelta(days=7)) -> DataFrame:
    """Each country's daily revenue expected for the week from ``as_of`` on."""
    return metrics.revenue_forecast(_tables(spark, folder).facts(), as_of)


# -------------------------------------------------------------- table jobs
def _store_copy(spark: SparkSession, t: Tables, name: str, summed: bool = False):
    """A fresh run folder holding a copy of the fact store, partitioned by date."""
    base = run_dir(spark, name)
    return base, fact_table(spark, f"{base}/facts", summed=summed).create(t.facts())


def run_upsert_revenue(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Revenue facts of the whole feed merged into a copy of the fact store."""
    t = _tables(spark, folder)
    _, store = _store_copy(spark, t, "upsert")
    store.upsert(facts_from_feed(spark, folder, as_of))
    return store.read()


def run_process_hour(spark: SparkSession, folder: str, hour: datetime | None = None,
                     as_of: datetime = AS_OF) -> DataFrame:
    """One hourly batch upserted into a copy of the fact store."""
    t = _tables(spark, folder)
    base, store = _store_copy(spark, t, "process-hour")
    q = batch.Quarantine(spark, f"{base}/quarantine")
    batch.process_hour(_landed(spark, t, base), t.rate_book(), store, hour, as_of, q)
    return store.read()


def run_backfill_hours(spark: SparkSession, folder: str, hours: int = 24, as_of: datetime = AS_OF) -> DataFrame:
    """The last ``hours`` hourly batches upserted into a copy of the fact store."""
    t = _tables(spark, folder)
    base, store = _store_copy(spark, t, "backfill")
    q = batch.Quarantine(spark, f"{base}/quarantine")
    batch.backfill_hours(_landed(spark, t, base), t.rate_book(), store, as_of, hours, q)
    return store.read()


def run_reconcile_late(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                       lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """The trailing hour re-read by event time and upserted again."""
    t = _tables(spark, folder)
    base, store = _store_copy(spark, t, "reconcile")
    q = batch.Quarantine(spark, f"{base}/quarantine")
    batch.reconcile_late(_landed(spark, t, base), t.rate_book(), store, as_of, lookback, q)
    return store.read()


def run_incremental_ingest(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The raw feed applied in daily arrival batches to a copy of the fact store."""
    t = _tables(spark, folder)
    base, store = _store_copy(spark, t, "ingest")
    log = batch.CommitLog(spark, f"{base}/commits")
    q = batch.Quarantine(spark, f"{base}/quarantine")
    batch.incremental_ingest(t.transactions(), t.rate_book(), store, log, as_of, q)
    return store.read()


def run_refresh_hourly_rollup(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The last 48 hours of a copy of the rollup store recomputed from the facts."""
    t = _tables(spark, folder)
    table = rollup_table(spark, f"{run_dir(spark, 'rollup')}/rollup").create(t.rollup())
    batch.refresh_hourly_rollup(t.facts(), table, as_of)
    return table.read()


def run_restate_facts(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """A copy of the fact store restated at event-time streamed rates."""
    t = _tables(spark, folder)
    _, store = _store_copy(spark, t, "restate")
    repairs.restate_facts(store, valid_ticks(spark, folder, as_of), t.rate_book(), as_of)
    return store.read()


def run_repair_rejects(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """A copy of the fact store with the rejects that pass under more country names."""
    t = _tables(spark, folder)
    base, store = _store_copy(spark, t, "repair")
    q = batch.Quarantine(spark, f"{base}/rejects")
    q.write(quarantine_rows(judged_first_versions(t.transactions(), as_of)), "full-feed")
    repairs.repair_rejects(q, store, t.rate_book(), as_of=as_of)
    return store.read()


def run_load_transactions_jdbc(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                               url: str | None = None) -> DataFrame:
    """Valid transactions loaded into a database table in pages, read back.

    On a single machine, an embedded Derby database in the run folder is used
    without ``url``. Only this process sees it, so a cluster needs a ``url``.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("give the url of a database that all executors reach")
        url = f"jdbc:derby:{run_dir(spark, 'jdbc')}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    return sinks.load_transactions_jdbc(valid(spark, folder, as_of), url, "TRANSACTIONS", props)


def run_export_csv(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Valid transactions written as CSV with a header and read back as text."""
    path = f"{run_dir(spark, 'csv')}/transactions"
    sinks.export_csv(valid(spark, folder, as_of), path)
    return sinks.read_csv_text(spark, path)


# ------------------------------------------------------------ data quality
def run_version_changes(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Ids with several delivered versions and what changed between them."""
    from fxledger.operators.quality import version_changes
    return version_changes(cleaned(spark, folder, as_of))


def run_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag of raw rows per event hour against the look-back windows."""
    from fxledger.operators.quality import late_arrivals
    return late_arrivals(_tables(spark, folder).transactions())


def run_rollup_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rollup groups that disagree with the stored facts."""
    from fxledger.operators.quality import rollup_drift
    t = _tables(spark, folder)
    return rollup_drift(t.facts(), t.rollup())


def run_reconcile_facts(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Stored facts that are missing, different, rejected or unknown at the source."""
    from fxledger.operators.quality import reconcile_facts
    t = _tables(spark, folder)
    return reconcile_facts(t.facts(), judged_first_versions(t.transactions(), as_of), t.rate_book())


# ---------------------------------------------------------------- customers
def run_transaction_history(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every state of every source transaction, with its period."""
    return customers.transaction_history(cleaned(spark, folder, as_of))


def run_double_charges(spark: SparkSession, folder: str, minutes: int = 10, as_of: datetime = AS_OF) -> DataFrame:
    """Valid transactions that repeat a charge of the same customer within minutes."""
    return customers.double_charges(_converted(spark, folder, as_of), as_of, minutes)


def run_customer_retention(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Weekly cohorts of customers and their purchases in later weeks."""
    return customers.customer_retention(_tables(spark, folder).facts(), as_of)


def run_revenue_alerts(spark: SparkSession, folder: str, width: float = 3, as_of: datetime = AS_OF) -> DataFrame:
    """Hourly revenue per country against what it usually is at that hour."""
    return customers.revenue_alerts(_tables(spark, folder).facts(), as_of, width)


def run_revenue_vintages(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each day's revenue as it was known at the end of every day since."""
    judged = validation.judge_transactions(cleaned(spark, folder, as_of))
    return arrivals.revenue_vintages(judged, _tables(spark, folder).rate_book(), as_of)


def run_alias_candidates(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Country and currency texts that keep otherwise valid transactions out."""
    t = _tables(spark, folder)
    return arrivals.alias_candidates(judged_first_versions(t.transactions(), as_of), t.rate_book())
