"""Stored-fact questions against their reference SQL, plus invariants."""

import pytest
from pyspark.sql import functions as F

from fxledger.operators import metrics
from fxledger.plans import runs


def test_breakdowns_add_up(spark, small):
    total = runs.run_total_revenue(spark, small).first()[0]
    for run in (runs.run_revenue_by_country, runs.run_revenue_by_currency, runs.run_hourly_trends):
        assert sum(r["revenue"] for r in run(spark, small).collect()) == total


def test_empty_window(spark, small):
    """No rows: the total is 0, breakdowns are empty, the long form keeps one total row."""
    facts = runs._tables(spark, small).facts().where(F.lit(False))
    assert metrics.total_revenue(facts).first()[0] == 0
    assert metrics.revenue_by_country(facts).count() == 0
    long = metrics.revenue_metrics(facts).collect()
    assert [(r["metric"], r["revenue"], r["transactions"]) for r in long] == [("total", 0, 0)]
    assert metrics.metrics_history(facts).count() == 0
    share = metrics.currency_share(facts).collect()
    assert share == []


def test_all_null_amounts(spark, small):
    facts = runs._tables(spark, small).facts().withColumn("usd_amount", F.lit(None).cast("decimal(18,2)"))
    window = metrics.trailing_window(facts)
    assert all(r["revenue"] == 0 for r in metrics.revenue_by_country(window).collect())
    assert all(r["total_spent"] is None for r in metrics.top_users(window).collect())
