"""The dashboard against the single questions it is made of, and the revenue forecast."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from fxledger.operators import metrics
from fxledger.plans import runs
from sqlcheck import rows_of

AS_OF = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("as_of", [runs.AS_OF, dt.datetime(2025, 3, 20, 7, 41, tzinfo=dt.timezone.utc), dt.datetime(2035, 1, 1, tzinfo=dt.timezone.utc)])
def test_sections_equal_single_questions(spark, which, as_of, request):
    facts = runs._tables(spark, request.getfixturevalue(which)).facts()
    window = metrics.trailing_window(facts, 24, as_of)
    lines = defaultdict(list)
    for r in metrics.dashboard(facts, as_of).collect():
        lines[r["section"]].append(r)
    pick = lambda section, *names: sorted(rows_of([[r[n] for n in names] for r in lines[section]]), key=str)
    want = lambda df: sorted(rows_of(df.collect()), key=str)
    assert pick("headline", "revenue", "active_countries", "active_currencies", "transactions") == want(metrics.revenue_kpis(window))
    assert pick("currency_share", "label", "revenue", "share") == want(metrics.currency_share(window))
    assert pick("top_country", "label", "revenue") == want(metrics.top_countries(window))
    assert pick("history", "sampled_at", "revenue", "transactions") == want(metrics.metrics_history(facts, as_of))


def test_one_scan_of_the_facts(spark, small):
    facts = spark.read.parquet(f"{small}/fact_store.parquet")
    for df in (metrics.dashboard(facts), metrics.revenue_metrics(facts)):
        assert df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_forecast(spark, which, request):
    facts = runs._tables(spark, request.getfixturevalue(which)).facts()
    revenue, seen = defaultdict(float), set()
    for r in facts.select("country", F.date_format("transaction_date", "yyyy-MM-dd").alias("day"), "usd_amount").where("transaction_date is not null").collect():
        day = dt.date.fromisoformat(r["day"])
        revenue[r["country"], day] += float(r["usd_amount"] or 0)
        if day < AS_OF.date():
            seen.add(r["country"])
    got = {(r["country"], r["day"]): r["forecast"] for r in metrics.revenue_forecast(facts, AS_OF).collect()}
    ago = lambda day, n: day - dt.timedelta(days=n)
    assert set(got) == {(c, ago(AS_OF.date(), -n)) for c in seen for n in range(7)}
    for (c, _), x in got.items():
        assert x == pytest.approx(median(revenue[c, ago(AS_OF.date(), n)] for n in range(1, 8)))
    if which == "small":
        error = sum(abs(x - revenue[k]) for k, x in got.items())
        assert error <= sum(abs(revenue[c, ago(d, 7)] - revenue[c, d]) for c, d in got)
    before = facts.where(F.col("transaction_date") < F.lit(AS_OF))
    assert {(r["country"], r["day"]): r["forecast"] for r in metrics.revenue_forecast(before, AS_OF).collect()} == got
