"""Data-quality reports against plain-Python versions."""

import datetime as dt

import plain_rules as plain
from fxledger.plans import runs


def naive(t):
    return None if t is None else t.replace(tzinfo=None)


def test_version_changes(spark, odd):
    rows = [plain.clean_row(r.asDict()) for r in runs._tables(spark, odd).transactions().collect()]
    by_id = {}
    for r in rows:
        if r["transaction_id"] is not None:
            by_id.setdefault(r["transaction_id"], {})[r["seq"]] = r
    want = {}
    for tid, versions in by_id.items():
        if len(versions) > 1:
            first, latest = versions[min(versions)], versions[max(versions)]
            want[tid] = (len(versions), first["amount"] != latest["amount"],
                         first["transaction_time"] != latest["transaction_time"],
                         (first["country"], first["currency"]) != (latest["country"], latest["currency"]))
    got = {r["transaction_id"]: (r["versions"], r["amount_changed"], r["time_changed"], r["codes_changed"])
           for r in runs.run_version_changes(spark, odd).collect()}
    assert got == want


def test_late_arrivals(spark, small):
    want = {}
    for r in runs._tables(spark, small).transactions().collect():
        t = plain.event_time(r["transaction_time"])
        if t is None:
            continue
        lag = (naive(r["created_at"]) - t).total_seconds()
        h = t.replace(minute=0, second=0, microsecond=0)
        n, a, b, c, m = want.get(h, (0, 0, 0, 0, None))
        want[h] = (n + 1, a + (lag > 600), b + (lag > 3600), c + (lag > 86400), lag if m is None else max(m, lag))
    got = {naive(r["event_hour"]): (r["rows"], r["late_10m"], r["late_1h"], r["late_1d"], r["max_lag_seconds"])
           for r in runs.run_late_arrivals(spark, small).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:4] == v[:4] and abs(got[k][4] - v[4]) < 1e-6


def test_rollup_drift(spark, small):
    t = runs._tables(spark, small)
    stored = {(naive(r["hour_timestamp"]), r["country"], r["currency"]): (r["total_usd"], r["transaction_count"])
              for r in t.rollup().collect()}
    start = min(k[0] for k in stored)
    fresh = {}
    for r in t.facts().collect():
        d = naive(r["transaction_date"])
        if d >= start:
            k = (d.replace(minute=0, second=0, microsecond=0), r["country"], r["original_currency"])
            s, n = fresh.get(k, (None, 0))
            if r["usd_amount"] is not None:
                s = (s or 0) + r["usd_amount"]
            fresh[k] = (s, n + 1)
    want = {}
    for k in stored.keys() | fresh.keys():
        if k not in stored:
            want[k] = "missing"
        elif k not in fresh:
            want[k] = "extra"
        elif stored[k] != fresh[k]:
            want[k] = "stale"
    got = {(naive(r["hour_timestamp"]), r["country"], r["currency"]): r["status"]
           for r in runs.run_rollup_drift(spark, small).collect()}
    assert got == want
    assert isinstance(start, dt.datetime)
