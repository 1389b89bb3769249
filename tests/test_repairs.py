"""Category revenue, rate gaps and changes, reconciliation and repairs against
plain-Python versions over whole tables."""

import datetime as dt
from decimal import Decimal

import pytest

import plain_rules as plain
from fxledger import params
from fxledger.plans import repairs, runs
from fxledger.plans.ledger import fact_table

FACTS = params.FACT_COLUMNS


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def naive(t):
    return None if t is None else t.replace(tzinfo=None)


def by_id(df):
    rows = df.collect()
    out = {r["transaction_id"]: {c: naive(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in FACTS} for r in rows}
    assert len(out) == len(rows)
    return out


def feed(spark, folder):
    return [r.asDict() for r in runs._tables(spark, folder).transactions().collect()]


def book(spark, folder):
    return {r["currency"]: r["units_per_usd"] for r in runs._tables(spark, folder).rate_book().collect()}


def valid_ticks(spark, folder):
    messages = [r.asDict() for r in runs._tables(spark, folder).fx_messages().collect()]
    return [t for t in plain.fx_ticks(messages) if plain.fx_error(t) is None]


def expected_fact(row, rates):
    usd, rate = plain.to_usd(row["amount"], row["currency"], rates)
    return dict(zip(FACTS, (row["transaction_id"], row["user_id"], row["country"], row["currency"], row["amount"], usd, rate,
                            row["transaction_time"], plain.AS_OF), strict=True))


def test_revenue_by_category(spark, folder):
    latest = {}
    for r in feed(spark, folder):
        if r["transaction_id"] not in latest or r["seq"] > latest[r["transaction_id"]]["seq"]:
            latest[r["transaction_id"]] = r
    want = {}
    for r in runs.run_trailing_window(spark, folder).collect():
        source = latest.get(r["transaction_id"])
        c = plain.category(source["product_category"]) if source else "UNKNOWN"
        usd, n = want.get(c, (Decimal(0), 0))
        want[c] = (usd + (r["usd_amount"] or 0), n + 1)
    rows = [tuple(r) for r in runs.run_revenue_by_category(spark, folder).collect()]
    assert rows == sorted(((c, *v) for c, v in want.items()), key=lambda r: (-r[1], r[0]))


def test_rate_gaps(spark, folder):
    times = {}
    for t in valid_ticks(spark, folder):
        times.setdefault(t["currency"], set()).add(t["rate_time"])
    want = {}
    for c, found in times.items():
        found = sorted(found)
        gaps = [((b - a) // dt.timedelta(microseconds=1), a, b) for a, b in zip(found, found[1:], strict=False)]
        micros, a, b = max(gaps, key=lambda g: (g[0], -g[1].timestamp()), default=(None, None, None))
        want[c] = (None if micros is None else Decimal(micros) / 1_000_000, a, b, found[-1])
    got = {r[0]: (r[1], naive(r[2]), naive(r[3]), naive(r[4])) for r in runs.run_fx_rate_gaps(spark, folder).collect()}
    assert got == want


def test_rate_changes(spark, folder):
    since, want = plain.AS_OF - dt.timedelta(hours=24), {}
    for (c, t), rate in sorted(plain.first_stored(valid_ticks(spark, folder)).items()):
        if t >= since:
            want[c] = (*want.get(c, (t, rate))[:2], t, rate)
    got = {r["currency"]: r for r in runs.run_fx_rate_changes(spark, folder).collect()}
    assert {c: (naive(r[1]), r[2], naive(r[3]), r[4]) for c, r in got.items()} == want
    for c, (_, first, _, last) in want.items():
        assert abs(got[c]["change_pct"] - float(100 * (last - first) / first)) < 1e-9


def test_reconcile_facts(spark, folder):
    rates, rows = book(spark, folder), [plain.clean_row(r) for r in feed(spark, folder)]
    known = {r["transaction_id"] for r in rows}
    expected = {r["transaction_id"]: expected_fact(r, rates) for r in plain.first_versions(rows) if not plain.errors(r)}
    stored, want = by_id(runs._tables(spark, folder).facts()), {}
    for i in stored.keys() | expected.keys():
        s, e = stored.get(i), expected.get(i)
        unequal = [c for c in FACTS[1:-1] if s[c] != e[c]] if s and e else []
        status = "different" if unequal else None if s and e else "missing" if e else "rejected" if i in known else "unsourced"
        if status:
            want[i] = (status, unequal, s and s["usd_amount"], e and e["usd_amount"])
    rows = runs.run_reconcile_facts(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_restate_facts(spark, folder, tmp_path):
    t, rates, ticks = runs._tables(spark, folder), book(spark, folder), {}
    arrival = ("received_at", "topic_partition", "msg_offset")
    for k in sorted(valid_ticks(spark, folder), key=lambda k: (k["rate_time"], *(k[a] for a in arrival))):
        ticks.setdefault(k["currency"], []).append(k)
    want = by_id(t.facts())
    for r in want.values():
        c = r["original_currency"]
        live = [k["rate"] for k in ticks.get(c, ()) if k["rate_time"] <= r["transaction_date"]]
        usd, rate = plain.to_usd(r["original_amount"], c, {c: live[-1]} if live else rates)
        if (usd, rate) != (r["usd_amount"], r["fx_rate"]):
            r.update(usd_amount=usd, fx_rate=rate, processed_at=plain.AS_OF)
    table = fact_table(spark, str(tmp_path / "facts")).create(t.facts())
    for later in (0, 1):
        repairs.restate_facts(table, runs.valid_ticks(spark, folder), t.rate_book(), params.DEFAULT_AS_OF + dt.timedelta(days=later))
        assert by_id(table.read()) == want
