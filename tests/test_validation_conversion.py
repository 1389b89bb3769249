"""Dedupe, verdicts and conversions against plain-Python versions over whole feeds."""

import bisect
import contextlib
import io
import datetime as dt
import json
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

import plain_rules as plain
from fxledger.plans import runs

FOLDERS = ["small", "odd"]


def raw_rows(spark, folder):
    return [r.asDict() for r in runs._tables(spark, folder).transactions().collect()]


def cleaned_rows(spark, folder):
    return [plain.clean_row(r) for r in raw_rows(spark, folder)]


def naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


@pytest.mark.parametrize("which", FOLDERS)
def test_dedupe_and_snapshot(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = cleaned_rows(spark, folder)
    first = {r["seq"] for r in plain.first_versions(rows)}
    got = [r["seq"] for r in runs.run_dedupe_transactions(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == first
    latest = {}
    for r in rows:
        k = r["transaction_id"] if r["transaction_id"] is not None else ("null", r["seq"])
        if k not in latest or r["seq"] > latest[k]["seq"]:
            latest[k] = r
    got = [r["seq"] for r in runs.run_source_snapshot(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == {r["seq"] for r in latest.values()}


@pytest.mark.parametrize("which", FOLDERS)
def test_verdicts(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = cleaned_rows(spark, folder)
    want = {}
    for r in rows:
        want.setdefault(r["seq"], plain.errors(r))
    got = runs.run_check_transactions(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        assert list(r["errors"]) == want[r["seq"]], r
        assert r["is_valid"] == (not want[r["seq"]])
    firsts = plain.first_versions(rows)
    valid_ids = {r["transaction_id"] for r in firsts if not plain.errors(r)}
    got_valid = [r["transaction_id"] for r in runs.run_valid_transactions(spark, folder).collect()]
    assert sorted(got_valid) == sorted(valid_ids)
    report = runs.run_transaction_error_report(spark, folder).collect()
    rejected = [r for r in firsts if plain.errors(r)]
    assert len(report) == len(rejected)
    assert all(r["total_errors"] == len(rejected) for r in report)
    by_seq = {r["seq"]: r for r in rejected}
    for r in report:
        assert r["error"] == "; ".join(plain.errors(by_seq[r["seq"]]))
        assert r["transaction_id"] == (by_seq[r["seq"]]["transaction_id"] or "unknown")


def rate_book(spark, folder):
    return {r["currency"]: (r["units_per_usd"], r["usd_per_unit"])
            for r in runs._tables(spark, folder).rate_book().collect()}


def valid_plain(spark, folder):
    return [r for r in plain.first_versions(cleaned_rows(spark, folder)) if not plain.errors(r)]


@pytest.mark.parametrize("which", FOLDERS)
def test_convert_to_usd_direct_and_cross(spark, which, request):
    folder = request.getfixturevalue(which)
    book = rate_book(spark, folder)
    units = {k: v[0] for k, v in book.items()}
    valid = {r["transaction_id"]: r for r in valid_plain(spark, folder)}
    got = runs.run_convert_to_usd(spark, folder).collect()
    assert len(got) == len(valid)
    for r in got:
        usd, rate = plain.to_usd(valid[r["transaction_id"]]["amount"], r["currency"], units)
        assert (r["usd_amount"], r["fx_rate"]) == (usd, rate), r
    for r in runs.run_convert_direct_quote(spark, folder).collect():
        q = book.get(r["currency"], (None, None))[1]
        want = (r["amount"] * q).quantize(Decimal("0.01"), ROUND_HALF_EVEN) if q is not None else r["amount"]
        assert r["usd_amount"] == want and r["fx_rate"] == (q if q is not None else 1), r
    tgt = units["JPY"]
    for r in runs.run_convert_cross(spark, folder, "JPY").collect():
        src = units.get(r["currency"]) or Decimal(1)
        u, _ = plain.to_usd(r["amount"], r["currency"], units)
        if r["currency"] == "JPY":
            want = (r["amount"], Decimal(1))
        else:
            want = ((u * tgt).quantize(Decimal("0.01"), ROUND_HALF_EVEN), plain.half_up(tgt / src, 6))
        assert (r["converted"], r["rate"]) == want, r


def test_convert_examples(spark):
    """Worked examples: ties go to even; two roundings in a cross conversion."""
    from fxledger.operators import conversion
    from fxledger.session import prepare
    prepare(spark)
    book = spark.createDataFrame(
        [("EUR", Decimal("0.85"), None), ("MXN", Decimal("20"), None), ("JPY", Decimal("110"), None),
         ("IDR", Decimal("14500"), None), ("USD", Decimal("1"), None), ("XTS", Decimal("4"), None)],
        "currency string, units_per_usd decimal(12,6), usd_per_unit decimal(12,6)")
    rows = [("a", "EUR", "100.00"), ("b", "EUR", "100.50"), ("c", "MXN", "10.50"), ("d", "MXN", "0.30"),
            ("e", "IDR", "29000.00"), ("f", "AED", "50.00"), ("g", "XTS", "10.02"), ("h", "XTS", "10.06")]
    tx = spark.createDataFrame(rows, "transaction_id string, currency string, amount string").selectExpr(
        "transaction_id", "currency", "cast(amount as decimal(18,2)) amount")
    got = {r["transaction_id"]: (str(r["usd_amount"]), str(r["fx_rate"]))
           for r in conversion.convert_to_usd(tx, book).collect()}
    assert got["a"] == ("117.65", "0.850000") and got["b"] == ("118.24", "0.850000")
    assert got["c"][0] == "0.52" and got["d"][0] == "0.02" and got["e"][0] == "2.00"
    assert got["f"] == ("50.00", "1.000000")
    assert got["g"][0] == "2.50" and got["h"][0] == "2.52"
    cross = {r["transaction_id"]: (str(r["converted"]), str(r["rate"]))
             for r in conversion.convert_cross(tx, book, "JPY").collect()}
    assert cross["a"] == ("12941.50", "129.411765")
    to_aed = {r["transaction_id"]: (str(r["converted"]), str(r["rate"]))
              for r in conversion.convert_cross(tx, book, "AED").collect()}
    assert to_aed["a"] == ("117.65", "1.000000")


def plain_ticks(spark, folder, as_of=plain.AS_OF):
    """Valid ticks decoded with the json module."""
    known = {"USD", "EUR", "GBP", "JPY", "AUD", "CAD", "CHF", "CNY", "INR"}
    out = []
    for m in runs._tables(spark, folder).fx_messages().collect():
        try:
            obj = json.loads(m["value"]) if m["value"] else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or "timestamp" not in obj or len(obj) < 2:
            continue
        t = plain.event_time(obj["timestamp"]) if isinstance(obj["timestamp"], str) else None
        t = t or naive(m["received_at"])
        for k, v in obj.items():
            if k == "timestamp" or isinstance(v, bool) or not isinstance(v, (int, float, str)):
                continue
            try:
                rate = plain.half_up(Decimal(str(v)), 6)
            except Exception:
                continue
            if isinstance(v, str) and not plain.regex.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v):
                continue
            if abs(rate) >= Decimal("1000000"):
                continue
            if k in known and rate > 0 and t <= as_of:
                out.append((k, t, (naive(m["received_at"]), m["topic_partition"], m["msg_offset"]), rate))
    return out


@pytest.mark.parametrize("which", FOLDERS)
def test_convert_as_of(spark, which, request):
    folder = request.getfixturevalue(which)
    units = {k: v[0] for k, v in rate_book(spark, folder).items()}
    per_cur = {}
    for cur, t, order, rate in plain_ticks(spark, folder):
        per_cur.setdefault(cur, {})
        best = per_cur[cur].get(t)
        if best is None or order > best[0]:
            per_cur[cur][t] = (order, rate)
    series = {c: sorted((t, v[1]) for t, v in d.items()) for c, d in per_cur.items()}
    valid = {r["transaction_id"]: r for r in valid_plain(spark, folder)}
    got = runs.run_convert_as_of(spark, folder).collect()
    assert len(got) == len(valid)
    for r in got:
        cur, t = r["currency"], naive(r["transaction_time"])
        if cur == "USD":
            want = (Decimal(1), "base")
        else:
            s = series.get(cur, [])
            i = bisect.bisect_right([x[0] for x in s], t)
            if i:
                want = (s[i - 1][1], "live")
            elif units.get(cur):
                want = (units[cur], "default")
            else:
                want = (Decimal(1), "unknown")
        assert (r["fx_rate"], r["rate_source"]) == want, (r, want)
        assert r["usd_amount"] == (r["amount"] / want[0]).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def test_as_of_without_ticks_equals_fixed_rates(spark, small):
    from fxledger.operators import conversion
    t = runs._tables(spark, small)
    v = runs.valid(spark, small)
    no_ticks = runs.valid_ticks(spark, small).limit(0)
    a = {r["transaction_id"]: (r["usd_amount"], r["fx_rate"])
         for r in conversion.convert_as_of(v, no_ticks, t.rate_book()).collect()}
    b = {r["transaction_id"]: (r["usd_amount"], r["fx_rate"])
         for r in conversion.convert_to_usd(v, t.rate_book()).collect()}
    assert a == b


def test_as_of_shuffle_path_equals_broadcast_path(spark, small):
    """With too many intervals to broadcast, the shuffle join gives the same result."""
    from fxledger.operators import conversion
    t = runs._tables(spark, small)
    v = runs.valid(spark, small)
    ticks = runs.valid_ticks(spark, small)
    wide = {tuple(r) for r in conversion.convert_as_of(v, ticks, t.rate_book()).collect()}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = conversion.convert_as_of(v, ticks, t.rate_book(), broadcast_bytes=10)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        assert "SortMergeJoin" in buf.getvalue()
        assert {tuple(r) for r in df.collect()} == wide
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
