"""Invariants: results do not depend on partitioning; a one-hour backfill is
the hourly batch."""

from fxledger.operators import cleaning, conversion, metrics, validation
from fxledger.operators.facts import revenue_facts
from fxledger.plans import runs


def revenue_by_country(spark, folder, parts):
    t = runs._tables(spark, folder)
    raw = t.transactions().repartition(parts)
    valid = validation.valid_transactions(cleaning.dedupe_transactions(cleaning.clean_transactions(raw)))
    facts = revenue_facts(conversion.convert_to_usd(valid, t.rate_book()))
    return [tuple(r) for r in metrics.revenue_by_country(metrics.trailing_window(facts)).collect()]


def test_partitioning_does_not_matter(spark, odd):
    one = revenue_by_country(spark, odd, 1)
    assert one == revenue_by_country(spark, odd, 13)
    assert one == [tuple(r) for r in runs.run_revenue_by_country_24h(spark, odd).collect()]


def test_one_hour_backfill_is_the_hourly_batch(spark, small):
    hour = {tuple(r) for r in runs.run_process_hour(spark, small).drop("processed_at").collect()}
    back = {tuple(r) for r in runs.run_backfill_hours(spark, small, hours=1).drop("processed_at").collect()}
    assert hour == back
