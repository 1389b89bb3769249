"""Effects of late, corrected and rejected transactions against plain versions."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import plain_rules as plain
from fxledger.plans import runs
from test_jobs import load


def test_revenue_vintages(spark, odd):
    raw, _, book = load(spark, odd)
    rows = [(r["created_at"].date(), plain.clean_row(r)) for r in raw]
    rows = sorted(((day, r) for day, r in rows if not plain.errors(r)), key=lambda x: x[0])
    want, newest, at = {}, {}, 0
    known = dt.date(2025, 3, 1)
    while known <= dt.date(2025, 3, 30):
        while at < len(rows) and rows[at][0] <= known:
            r = rows[at][1]
            if r["seq"] >= newest.get(r["transaction_id"], r)["seq"]:
                newest[r["transaction_id"]] = r
            at += 1
        days = defaultdict(lambda: [Decimal(0), 0])
        for r in newest.values():
            if r["transaction_time"].date() <= known:
                day = days[r["transaction_time"].date()]
                day[0] += plain.to_usd(r["amount"], r["currency"], book)[0]
                day[1] += 1
        want |= {(day, known): tuple(x) for day, x in days.items()}
        known += dt.timedelta(days=1)
    got = runs.run_revenue_vintages(spark, odd).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want and len(got) == len(want)


def test_alias_candidates(spark, odd):
    raw, _, book = load(spark, odd)
    want = defaultdict(lambda: [0, None])
    for r in plain.first_versions([plain.clean_row(x) for x in raw]):
        for field in ("country", "currency"):
            if plain.errors(r) == [f"bad_{field}"] and r[field] not in ("UNKNOWN", ""):
                x = want[field, r[field]]
                x[0] += 1
                if field == "country":
                    x[1] = (x[1] or 0) + plain.to_usd(r["amount"], r["currency"], book)[0]
    expected = [(*k, *v) for k, v in sorted(want.items(), key=lambda kv: (-kv[1][0], kv[0]))]
    assert [tuple(r) for r in runs.run_alias_candidates(spark, odd).collect()] == expected and expected
