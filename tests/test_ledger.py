"""Tables with a commit log and a key index. All facts here are made up for the tests."""

import datetime as dt
import random

import pytest

from fxledger.operators.metrics import hourly_sums
from fxledger.plans.ledger import fact_table
from fxledger.sources import files

SCHEMA = "transaction_id string, country string, original_currency string, usd_amount decimal(18,2), fx_rate decimal(12,6), transaction_date timestamp, seq long"


def fact(i, day, seq, country="US"):
    return (f"T{i}", country, "EUR", None if i % 7 == 0 else i + seq, None if seq % 3 == 0 else 1, dt.datetime(2025, 3, day, i % 24), seq)


@pytest.fixture()
def table(spark, tmp_path):
    return fact_table(spark, str(tmp_path / "facts"), spark.createDataFrame([], SCHEMA).schema, version_col="seq", summed=True)


def frame(spark, rows):
    return spark.createDataFrame([(*r[:3], None if r[3] is None else float(r[3]), None if r[4] is None else float(r[4]), *r[5:]) for r in rows],
                                 SCHEMA.replace("decimal(18,2)", "double").replace("decimal(12,6)", "double")).selectExpr(
        "transaction_id", "country", "original_currency", "cast(usd_amount as decimal(18,2)) usd_amount", "cast(fx_rate as decimal(12,6)) fx_rate", "transaction_date", "seq")


def held(table):
    rows = table.read().collect()
    assert len(rows) == len({r["transaction_id"] for r in rows})
    return {r["transaction_id"]: (r["seq"], r["transaction_date"].day) for r in rows}


def sums(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_opens_only_partitions_that_hold_its_keys(spark, table):
    table.create(frame(spark, [fact(i, 1 + i % 10, 1) for i in range(100)]))
    before = table.version().partitions
    # T3 is on day 4 and moves to day 20, T15 stays on day 6, T500 is new on day 21.
    table.upsert(frame(spark, [fact(3, 20, 2), fact(15, 6, 2), fact(500, 21, 2)]))
    after = table.version().partitions
    changed = {n[-2:] for n in before.keys() | after.keys() if before.get(n) != after.get(n)}
    assert changed == {"04", "06", "20", "21"}
    assert held(table) == {f"T{i}": (1, 1 + i % 10) for i in range(100)} | {"T3": (2, 20), "T15": (2, 6), "T500": (2, 21)}
    opened = {f.split("txn_date=")[1][:10] for f in table.current(frame(spark, [fact(3, 1, 0), fact(600, 1, 0)])).inputFiles()}
    # Day 4 held T3 once, so the index still names it.
    assert opened == {"2025-03-04", "2025-03-20"}


def test_a_days_last_fact_moves_away(spark, table):
    table.create(frame(spark, [fact(1, 1, 1), fact(2, 2, 1)]))
    table.upsert(frame(spark, [fact(1, 2, 2)]))
    assert list(table.version().partitions) == ["txn_date=2025-03-02"] and held(table) == {"T1": (2, 2), "T2": (1, 2)}


def test_changes_count_at_once_and_merge_safely(spark, table, monkeypatch):
    """Ids move between days, older versions come late, batches repeat, and a merge stops before its commit."""
    r, newest = random.Random(1), {}
    table.merge_every = 3
    table.create(frame(spark, [fact(i, 1 + i % 3, 0) for i in range(6)]))
    newest = {f"T{i}": (0, 1 + i % 3) for i in range(6)}
    for batch in range(8):
        rows = [fact(i, r.randint(1, 9), r.randrange(100), r.choice("AB")) for i in r.sample(range(9), 4)]
        for x in rows:
            if x[6] > newest.get(x[0], (-1,))[0]:
                newest[x[0]] = (x[6], x[5].day)
        with monkeypatch.context() as stopped:
            if batch == 5:
                stopped.setattr(table, "merge", lambda: None)
            table.add(frame(spark, rows), batch, "one")
        if batch == 5:
            with monkeypatch.context() as stopped:
                stopped.setattr(files, "write_text", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    table.merge()
        table.add(frame(spark, [fact(i, 9, 1000) for i in range(9)]), batch, "one")
        assert held(table) == newest
        assert sums(table.hourly_sums()) == sums(hourly_sums(table.read()))
    table.merge()
    assert held(table) == newest and not table.version().changes
    assert sums(table.hourly_sums()) == sums(hourly_sums(table.read()))
    # Of the change files merged before, none is left.
    table.add(frame(spark, [fact(1, 1, 2000)]), 0, "another stream")
    table.merge()
    assert len(files.names(spark, f"{table.path}/changes")) <= 4
    assert held(table) == newest | {"T1": (2000, 1)}


def test_one_writer_at_a_time(spark, table):
    rows = frame(spark, [fact(1, 1, 1)])
    table.create(rows)
    stale = table.version()
    table.upsert(rows)
    with pytest.raises(FileExistsError):
        table._commit(stale)
    with pytest.raises(FileExistsError):
        table.create(rows)
