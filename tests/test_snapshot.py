"""The stored rate snapshot goes on where it stopped and equals a full read."""

import pytest
from pyspark.sql import functions as F

from fxledger.operators.rates import latest_rates_snapshot
from fxledger.plans import runs
from fxledger.plans.snapshot import RateSnapshot


def rates(df):
    return sorted((r["currency"], r["rate"]) for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_continued_reads_equal_a_full_one(spark, which, request, tmp_path):
    messages = runs._tables(spark, request.getfixturevalue(which)).fx_messages()
    assert RateSnapshot(spark, str(tmp_path / "s")).read().count() == 0
    cuts = messages.selectExpr("percentile(msg_offset, array(0.3, 0.7, 1))").first()[0]
    for cut in cuts:
        arrived = messages.where(F.col("msg_offset") <= cut)
        snapshot = RateSnapshot(spark, str(tmp_path / "s")).update(arrived)  # a new run each time
        assert rates(snapshot.read()) == rates(latest_rates_snapshot(arrived))
        assert snapshot.unread(arrived).count() == 0
    assert rates(snapshot.update(messages).read()) == rates(latest_rates_snapshot(messages))


def test_only_new_messages_are_read(spark, small, tmp_path):
    messages = runs._tables(spark, small).fx_messages()
    last = messages.agg(F.max("msg_offset")).first()[0]
    snapshot = RateSnapshot(spark, str(tmp_path / "s")).update(messages.where(F.col("msg_offset") < last))
    left = snapshot.unread(messages)
    assert [r["msg_offset"] for r in left.collect()] == [last]
    assert "GreaterThan(msg_offset" in left._jdf.queryExecution().toString()
