"""Table jobs and source summaries against plain-Python expectations."""

import datetime as dt
from decimal import Decimal

import pytest

import plain_rules as plain
from fxledger.plans import runs

AS_OF = plain.AS_OF
H = dt.timedelta(hours=1)


def naive(t):
    return None if t is None else t.replace(tzinfo=None)


def load(spark, folder):
    t = runs._tables(spark, folder)
    raw = [r.asDict() for r in t.transactions().collect()]
    store = {r["transaction_id"]: r.asDict() for r in t.facts().collect()}
    book = {r["currency"]: r["units_per_usd"] for r in t.rate_book().collect()}
    return raw, store, book


def fact_of(r, book):
    usd, rate = plain.to_usd(r["amount"], r["currency"], book)
    return {"transaction_id": r["transaction_id"], "user_id": r["user_id"], "country": r["country"],
            "original_currency": r["currency"], "original_amount": r["amount"], "usd_amount": usd,
            "fx_rate": rate, "transaction_date": r["transaction_time"], "processed_at": AS_OF}


def key_rows(rows):
    return {r["transaction_id"]: (r["user_id"], r["country"], r["original_currency"], r["original_amount"],
                                  r["usd_amount"], r["fx_rate"], naive(r["transaction_date"]))
            for r in rows}


def got_rows(df, with_processed=False):
    rows = [r.asDict() for r in df.collect()]
    ids = [r["transaction_id"] for r in rows]
    assert len(ids) == len(set(ids)), "one row per transaction id"
    return key_rows(rows)


def merged(store, facts):
    out = dict(store)
    for f in facts:
        out[f["transaction_id"]] = f
    return key_rows(out.values())


def valid_facts(rows, book):
    firsts = plain.first_versions([plain.clean_row(r) for r in rows])
    return [fact_of(r, book) for r in firsts if not plain.errors(r)]


@pytest.fixture(scope="module")
def feed(spark, small):
    return load(spark, small)


def test_upsert_revenue(spark, small, feed):
    raw, store, book = feed
    assert got_rows(runs.run_upsert_revenue(spark, small)) == merged(store, valid_facts(raw, book))


def in_window(rows, start, end):
    out = []
    for r in rows:
        t = plain.event_time(r["transaction_time"])
        if t is not None and start <= t < end:
            out.append(r)
    return out


def test_process_hour_and_reconcile(spark, small, feed):
    raw, store, book = feed
    h = AS_OF - H
    want = merged(store, valid_facts(in_window(raw, h, AS_OF), book))
    assert got_rows(runs.run_process_hour(spark, small)) == want
    assert got_rows(runs.run_reconcile_late(spark, small)) == want


def test_backfill(spark, small, feed):
    raw, store, book = feed
    facts = {}
    for k in range(24, 0, -1):
        h = AS_OF - k * H
        for f in valid_facts(in_window(raw, h, h + H), book):
            facts[f["transaction_id"]] = f
    assert got_rows(runs.run_backfill_hours(spark, small)) == merged(store, facts.values())


def test_incremental_ingest(spark, small, feed):
    raw, store, book = feed
    facts = {}
    for day in sorted({r["created_at"].date() for r in raw}):
        for f in valid_facts([r for r in raw if r["created_at"].date() == day], book):
            facts[f["transaction_id"]] = f
    assert got_rows(runs.run_incremental_ingest(spark, small)) == merged(store, facts.values())


def test_refresh_hourly_rollup(spark, small):
    t = runs._tables(spark, small)
    cutoff = dt.datetime(2025, 3, 29)
    kept = {(naive(r["hour_timestamp"]), r["country"], r["currency"]): (r["total_usd"], r["transaction_count"])
            for r in t.rollup().collect() if naive(r["hour_timestamp"]) < cutoff}
    groups = {}
    for r in t.facts().collect():
        d = naive(r["transaction_date"])
        if d >= cutoff:
            k = (d.replace(minute=0, second=0, microsecond=0), r["country"], r["original_currency"])
            s, n = groups.get(k, (None, 0))
            if r["usd_amount"] is not None:
                s = (s or 0) + r["usd_amount"]
            groups[k] = (s, n + 1)
    want = {**kept, **groups}
    got = {(naive(r["hour_timestamp"]), r["country"], r["currency"]): (r["total_usd"], r["transaction_count"])
           for r in runs.run_refresh_hourly_rollup(spark, small).collect()}
    assert got == want


def test_quarantine_and_sinks(spark, small, feed):
    raw, _, _ = feed
    by_seq = {r["seq"]: r for r in raw}
    firsts = plain.first_versions([plain.clean_row(r) for r in raw])
    rejected = {r["seq"]: plain.errors(r) for r in firsts if plain.errors(r)}
    q = runs.run_quarantine_rejects(spark, small).collect()
    assert {r["seq"]: list(r["errors"]) for r in q} == rejected
    for r in q:
        assert r["amount"] == by_seq[r["seq"]]["amount"] and r["country"] == by_seq[r["seq"]]["country"]
    valid = {r["transaction_id"]: r for r in runs.run_valid_transactions(spark, small).collect()}
    loaded = runs.run_load_transactions_jdbc(spark, small).collect()
    assert len(loaded) == len(valid)
    for r in loaded:
        assert tuple(r) == tuple(valid[r["transaction_id"]])
    csv = runs.run_export_csv(spark, small).collect()
    assert len(csv) == len(valid)
    for r in csv:
        v = valid[r["transaction_id"]]
        assert r["amount"] == f"{v['amount']:.2f}" and r["batch_id"] == v["batch_id"]
        assert r["product_category"] == v["product_category"]
        assert r["transaction_time"] == naive(v["transaction_time"]).strftime("%Y-%m-%d %H:%M:%S.%f")


def snapshot(raw):
    latest = {}
    for r in (plain.clean_row(x) for x in raw):
        k = r["transaction_id"] if r["transaction_id"] is not None else ("null", r["seq"])
        if k not in latest or r["seq"] > latest[k]["seq"]:
            latest[k] = r
    return list(latest.values())


def test_source_summaries(spark, small, feed):
    raw, _, _ = feed
    snap = snapshot(raw)
    s = runs.run_transaction_summary(spark, small).first()
    assert s["total_transactions"] == len(snap)
    assert s["total_amount"] == sum(r["amount"] for r in snap)
    assert naive(s["latest"]) == max(r["transaction_time"] for r in snap)
    p = runs.run_dataset_profile(spark, small).first()
    assert list(p["countries"]) == sorted({r["country"] for r in snap})
    pairs = {}
    for r in snap:
        n, a = pairs.get((r["country"], r["currency"]), (0, Decimal(0)))
        pairs[(r["country"], r["currency"])] = (n + 1, a + r["amount"])
    top = sorted(pairs.items(), key=lambda kv: (-kv[1][0], kv[0][0], kv[0][1]))[:5]
    got = [((r["country"], r["currency"]), (r["transactions"], r["amount_total"]))
           for r in runs.run_top_country_currency(spark, small).collect()]
    assert got == top
    recent = sorted((r for r in snap if AS_OF - H <= r["transaction_time"] < AS_OF),
                    key=lambda r: (r["transaction_time"], r["seq"]), reverse=True)[:1000]
    assert [r["seq"] for r in runs.run_recent_transactions(spark, small).collect()] == [r["seq"] for r in recent]
    scanned = [r["seq"] for r in runs.run_scan_hour(spark, small).collect()]
    want = sorted(in_window(raw, AS_OF - H, AS_OF), key=lambda r: (plain.event_time(r["transaction_time"]), r["seq"]))
    assert scanned == [r["seq"] for r in want]


def test_revenue_by_country_24h(spark, small, feed):
    raw, _, book = feed
    totals = {}
    for f in valid_facts(raw, book):
        if f["transaction_date"] >= AS_OF - 24 * H:
            totals[f["country"]] = totals.get(f["country"], Decimal(0)) + f["usd_amount"]
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r["country"], r["revenue"]) for r in runs.run_revenue_by_country_24h(spark, small).collect()] == want


def test_rerun_changes_nothing(spark, small):
    from fxledger.plans.ledger import fact_table
    from fxledger.session import run_dir
    t = runs._tables(spark, small)
    table = fact_table(spark, f"{run_dir(spark, 'rerun')}/facts").create(t.facts())
    new = runs.facts_from_feed(spark, small)
    table.upsert(new)
    once = got_rows(table.read())
    table.upsert(new)
    assert got_rows(table.read()) == once
    table.upsert(new.limit(0))
    assert got_rows(table.read()) == once


@pytest.mark.parametrize("granularity", ["day", "hour"])
def test_moved_key_leaves_no_copy(spark, tmp_path, granularity):
    """A correction that moves a date's only key empties that date's partition."""
    from fxledger import schemas
    from fxledger.plans.ledger import fact_table
    def day(d):
        return dt.datetime(2025, 3, d, 12, tzinfo=dt.timezone.utc)

    def row(tid, d, amt):
        # Made-up facts for the test.
        return (tid, "u", "US", "USD", Decimal(amt), Decimal(amt), Decimal(1), day(d), day(d))

    table = fact_table(spark, str(tmp_path / "facts"), granularity=granularity).create(
        spark.createDataFrame([row("a", 1, "1.00"), row("b", 2, "2.00"), row("c", 2, "3.00")], schemas.FACTS))
    table.upsert(spark.createDataFrame([row("a", 3, "9.00"), row("b", 4, "8.00")], schemas.FACTS))
    got = {r["transaction_id"]: (r["original_amount"], r["transaction_date"].day) for r in table.read().collect()}
    assert got == {"a": (Decimal("9.00"), 3), "b": (Decimal("8.00"), 4), "c": (Decimal("3.00"), 2)}
    part = table.partition_col
    per_part = {str(r[part]): r["n"] for r in table.read_stored().groupBy(part).count()
                .withColumnRenamed("count", "n").collect()}
    assert sorted(per_part.values()) == [1, 1, 1] and len(per_part) == 3
    since = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    assert {r["transaction_id"] for r in table.read_since("transaction_date", since).collect()} == {"a", "b"}


@pytest.mark.parametrize("run", [runs.run_upsert_revenue, runs.run_incremental_ingest])
def test_jobs_on_odd_rows(spark, odd, run):
    raw, store, book = load(spark, odd)
    got = got_rows(run(spark, odd))
    if run is runs.run_upsert_revenue:
        assert got == merged(store, valid_facts(raw, book))
    elif run is runs.run_incremental_ingest:
        facts = {}
        for day in sorted({r["created_at"].date() for r in raw}):
            for f in valid_facts([r for r in raw if r["created_at"].date() == day], book):
                facts[f["transaction_id"]] = f
        assert got == merged(store, facts.values())
    else:
        best = {}
        for r in (plain.clean_row(x) for x in raw):
            if not plain.errors(r) and (r["transaction_id"] not in best
                                        or r["seq"] > best[r["transaction_id"]]["seq"]):
                best[r["transaction_id"]] = r
        assert got == merged(store, [fact_of(r, book) for r in best.values()])


def made_up_raw(spark, rows):
    from fxledger import schemas
    return spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS)
