"""Physical plans: pushed filters, pruned columns, broadcast lookups, no Python."""

import contextlib
import datetime as dt
import io

import pytest

from fxledger import schemas
from fxledger.operators import arrivals, cleaning, facts, validation
from fxledger.plans import runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

READ_ONLY = [
    "clean_transactions", "dedupe_transactions", "source_snapshot", "check_transactions",
    "valid_transactions", "transaction_error_report", "convert_to_usd", "convert_cross",
    "convert_direct_quote", "convert_as_of", "revenue_by_country_24h", "revenue_by_country_live",
    "rate_source_summary", "unpivot_fx", "latest_rates_merged", "latest_rates_snapshot",
    "effective_rates", "revenue_metrics", "metrics_history", "top_users", "current_metrics",
    "dashboard_refresh", "hourly_rollup", "transaction_summary", "dataset_profile",
]


def plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, small, name):
    text = plan(getattr(runs, f"run_{name}")(spark, small))
    assert not any(node in text for node in PYTHON_NODES), name


def test_window_filter_pushed_and_columns_pruned(spark, small):
    text = plan(runs.run_revenue_by_country(spark, small))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date," in text
    assert "ReadSchema: struct<country:string,usd_amount:decimal(18,2),transaction_date:timestamp>" in text


def test_rates_are_broadcast(spark, small):
    for name in ("convert_to_usd", "convert_as_of"):
        text = plan(getattr(runs, f"run_{name}")(spark, small))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text, name


def test_first_version_limits_before_the_shuffle(spark, small):
    text = plan(cleaning.dedupe_transactions(runs.cleaned(spark, small)))
    assert "WindowGroupLimit" in text


def test_partitioned_window_prunes_dates(spark, small, tmp_path):
    import datetime as dt

    from fxledger.plans.ledger import fact_table
    table = fact_table(spark, str(tmp_path / "facts")).create(runs._tables(spark, small).facts())
    since = dt.datetime(2025, 3, 30, tzinfo=dt.timezone.utc)
    df = table.read_since("transaction_date", since)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(txn_date" in text and "GreaterThanOrEqual(transaction_date" in text
    want = runs.run_trailing_window(spark, small).count()
    assert df.count() == want


def delivered(spark, n=40):
    """Rows made up for the test: every fourth has an unknown country."""
    at = dt.datetime(2025, 3, 5, 10, tzinfo=dt.timezone.utc)
    rows = [{"seq": i, "created_at": at, "transaction_id": f"TX-{i:010d}-0001", "user_id": "u", "country": "US" if i % 4 else "Nowhere", "currency": "USD",
             "amount": "5", "product_category": "Books", "transaction_time": "2025-03-05 09:00:00", "batch_id": "b"} for i in range(n)]
    names = schemas.RAW_TRANSACTIONS.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in names) for r in rows], schemas.RAW_TRANSACTIONS)


def test_only_rejects_carry_their_raw_fields(spark):
    judged = facts.judged_first_versions(delivered(spark)).collect()
    assert {r["is_valid"] for r in judged} == {True, False} and all((r["raw"] is None) == r["is_valid"] for r in judged)
    assert {r["raw"]["country"] for r in judged if not r["is_valid"]} == {"Nowhere"}


def test_vintages_clean_each_row_once(spark, small):
    judged = validation.judge_transactions(cleaning.clean_transactions(delivered(spark)))
    found = arrivals.revenue_vintages(judged, runs._tables(spark, small).rate_book())
    optimized = plan(found, "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("initcap(") == optimized.count("LogicalRDD") > 0
    assert {(r["revenue"], r["transactions"]) for r in found.collect()} == {(150, 30)}
