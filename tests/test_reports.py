"""Reports built on tested operators, checked against plain aggregation."""

import datetime as dt
from decimal import Decimal

import plain_rules as plain
from fxledger.plans import runs

AS_OF = plain.AS_OF


def naive(t):
    return None if t is None else t.replace(tzinfo=None)


def fx_ticks(spark, folder):
    return plain.fx_ticks([r.asDict() for r in runs._tables(spark, folder).fx_messages().collect()])


def test_current_metrics_and_lookup(spark, small):
    ticks = fx_ticks(spark, small)
    latest = plain.latest_by_currency(ticks)
    count = sum(1 for c, (rate, t) in latest.items()
                if c in plain.KNOWN_RATES and rate > 0 and t <= AS_OF)
    if "USD" not in latest:
        count += 1
    row = runs.run_current_metrics(spark, small).first()
    kpis = runs.run_revenue_kpis(spark, small).first()
    assert row["fx_rates_count"] == count
    assert (row["total_revenue"], row["transactions"]) == (kpis["total_revenue"], kpis["transactions"])
    assert naive(row["last_update"]) == AS_OF
    merged = {c: v[0] for c, v in latest.items()}
    merged.setdefault("USD", Decimal(1))
    currencies = {r["currency"] for r in runs.run_valid_transactions(spark, small).collect()}
    got = {r["currency"]: r["rate"] for r in runs.run_lookup_rate(spark, small).collect()}
    assert got == {c: merged.get(c) for c in currencies}


def test_as_of_reports(spark, small):
    conv = runs.run_convert_as_of(spark, small).collect()
    valid = {r["transaction_id"]: r for r in runs.run_valid_transactions(spark, small).collect()}
    summary = {}
    for r in conv:
        k = (r["currency"], r["rate_source"])
        n, a, u = summary.get(k, (0, Decimal(0), Decimal(0)))
        summary[k] = (n + 1, a + r["amount"], u + r["usd_amount"])
    got = {(r["currency"], r["rate_source"]): (r["transactions"], r["amount_total"], r["usd_total"])
           for r in runs.run_rate_source_summary(spark, small).collect()}
    assert got == summary
    by_country = {}
    for r in conv:
        if naive(r["transaction_time"]) >= AS_OF - dt.timedelta(hours=24):
            c = valid[r["transaction_id"]]["country"]
            rev, n, live = by_country.get(c, (Decimal(0), 0, 0))
            by_country[c] = (rev + r["usd_amount"], n + 1, live + (r["rate_source"] == "live"))
    want = sorted(((c, v[0], v[2] / v[1]) for c, v in by_country.items()), key=lambda x: (-x[1], x[0]))
    got = [(r["country"], r["revenue"], r["live_share"]) for r in runs.run_revenue_by_country_live(spark, small).collect()]
    assert [(c, r) for c, r, _ in got] == [(c, r) for c, r, _ in want]
    assert all(abs(a[2] - b[2]) < 1e-12 for a, b in zip(got, want))


def test_fx_trends(spark, small):
    first = plain.first_stored(fx_ticks(spark, small))
    since = AS_OF - dt.timedelta(hours=720)
    pts = sorted(((t, r) for (c, t), r in first.items() if c == "EUR" and t >= since), reverse=True)[:100]
    got = [(naive(r["rate_time"]), r["rate"]) for r in runs.run_fx_trends(spark, small, hours=720).collect()]
    assert got == pts and len(got) == 100


def test_clean_batch_order_and_labels(spark, small):
    rows = runs.run_clean_batch(spark, small).collect()
    keys = [(r["transaction_time"], r["seq"]) for r in rows]
    assert keys == sorted(keys)
    assert {r["seq"] for r in rows} == {r["seq"] for r in runs.run_dedupe_transactions(spark, small).collect()}
    for style, fmt in (("upper", "BATCH-%Y%m%d-%H"), ("lower", "batch_%Y%m%d_%H")):
        for r in runs.run_label_batch_hour(spark, small, style).limit(500).collect():
            assert r["batch_label"] == naive(r["transaction_time"]).strftime(fmt)


def test_dashboard_refresh_sections(spark, small):
    rows = runs.run_dashboard_refresh(spark, small).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r["section"], []).append(r)
    kpis = runs.run_revenue_kpis(spark, small).first()
    head = sections["headline"][0]
    assert (head["revenue"], head["transactions"], head["active_countries"]) == (
        kpis["total_revenue"], kpis["transactions"], kpis["active_countries"])
    assert [r["label"] for r in sections["top_country"]] == [
        r["country"] for r in runs.run_top_countries(spark, small).collect()]
    assert len(sections["history"]) == runs.run_metrics_history(spark, small).count()
    shares = [r["share"] for r in sections["currency_share"] if r["share"] is not None]
    assert abs(sum(shares) - 1) < 1e-9
