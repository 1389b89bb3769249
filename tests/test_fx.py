"""FX decoding, ticks, verdicts, current rates and history against plain Python."""

import json
from decimal import Decimal

import pytest

import plain_rules as plain
from fxledger.plans import runs

FOLDERS = ["small", "odd"]


def messages(spark, folder):
    return [r.asDict() for r in runs._tables(spark, folder).fx_messages().collect()]


def naive(t):
    return None if t is None else t.replace(tzinfo=None)


@pytest.mark.parametrize("which", FOLDERS)
def test_ticks_and_verdicts(spark, which, request):
    folder = request.getfixturevalue(which)
    want = {(t["msg_offset"], t["currency"]): t for t in plain.fx_ticks(messages(spark, folder))}
    got = runs.run_unpivot_fx(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r["msg_offset"], r["currency"])]
        assert (r["rate"], naive(r["rate_time"])) == (w["rate"], w["rate_time"]), (r, w)
    for r in runs.run_check_fx_rates(spark, folder).collect():
        assert r["error"] == plain.fx_error(want[(r["msg_offset"], r["currency"])]), r
    valid = runs.run_valid_fx_rates(spark, folder).collect()
    assert len(valid) == sum(1 for t in want.values() if plain.fx_error(t) is None)
    report = runs.run_fx_error_report(spark, folder).collect()
    assert len(report) + len(valid) == len(want)
    assert all(r["total_errors"] == len(report) for r in report)


@pytest.mark.parametrize("which", FOLDERS)
def test_fx_source_payload(spark, which, request):
    folder = request.getfixturevalue(which)
    for r in runs.run_fx_source(spark, folder).collect():
        try:
            obj = json.loads(r["value"]) if r["value"] else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert r["payload"] is None, r
            continue
        assert set(r["payload"].keys()) == set(obj.keys())
        for k, v in obj.items():
            text = r["payload"][k]
            if v is None:
                assert text is None
            elif isinstance(v, str):
                assert text == v
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                assert Decimal(text) == Decimal(str(v)) or float(text) == float(v)
            else:
                assert json.loads(text) == v


@pytest.mark.parametrize("which", FOLDERS)
def test_current_rates(spark, which, request):
    folder = request.getfixturevalue(which)
    ticks = plain.fx_ticks(messages(spark, folder))
    latest = plain.latest_by_currency(ticks)
    want = {c: v[0] for c, v in latest.items()}
    want.setdefault("USD", Decimal(1))
    got = {r["currency"]: r["rate"] for r in runs.run_latest_rates_merged(spark, folder).collect()}
    assert got == want
    book = {r["currency"]: r["units_per_usd"] for r in runs._tables(spark, folder).rate_book().collect()}
    eff = {r["currency"]: (r["rate"], r["source"]) for r in runs.run_effective_rates(spark, folder).collect()}
    for c in set(book) | set(want):
        upd = want.get(c) if c != "USD" and want.get(c) is not None and want.get(c) > 0 else None
        if c == "USD":
            assert eff[c] == (Decimal(1), "default")
        elif upd is not None:
            assert eff[c] == (upd, "update")
        elif c in book:
            assert eff[c] == (book[c], "default")
        else:
            assert c not in eff
    numeric = [t for t in ticks if t["numeric_message"]]
    if numeric:
        last = max(numeric, key=lambda t: (t["rate_time"], t["topic_partition"], t["msg_offset"]))
        snap = {t["currency"]: t["rate"] for t in numeric
                if (t["topic_partition"], t["msg_offset"]) == (last["topic_partition"], last["msg_offset"])}
        got = {r["currency"]: r["rate"] for r in runs.run_latest_rates_snapshot(spark, folder).collect()}
        assert got == snap


def as_rows(df):
    return {(r["currency"], naive(r["rate_time"])): r["rate"] for r in df.collect()}


def test_publish_round_trip(spark, small):
    ticks = [t for t in plain.fx_ticks(messages(spark, small)) if plain.fx_error(t) is None]
    first = plain.first_stored(ticks)
    got = runs.run_publish_fx(spark, small).collect()
    decoded = {}
    for r in got:
        obj = json.loads(r["value"])
        stamp = obj.pop("timestamp")
        assert stamp == naive(r["rate_time"]).strftime("%Y-%m-%dT%H:%M:%S.%f")
        for c, v in obj.items():
            assert isinstance(v, (int, float))
            decoded[(c, naive(r["rate_time"]))] = Decimal(str(v)).quantize(Decimal("0.000001"))
    assert decoded == first
