"""The revenue rules written as plain, row-at-a-time Python.

Deliberately naive: every test compares the Spark operators with these
functions row by row. Decimal arithmetic keeps money exact.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, InvalidOperation

import regex

# Unicode White_Space characters.
WS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")

COUNTRY = {"USA": "US", "United States": "US", "America": "US", "UK": "GB", "United Kingdom": "GB",
           "Britain": "GB", "Germany": "DE", "Deutschland": "DE", "France": "FR", "Francia": "FR",
           "Japan": "JP", "Japon": "JP"}
CURRENCY = {"USD": "USD", "US Dollar": "USD", "$": "USD", "EUR": "EUR", "Euro": "EUR", "€": "EUR",
            "GBP": "GBP", "British Pound": "GBP", "£": "GBP", "JPY": "JPY", "Japanese Yen": "JPY",
            "¥": "JPY"}
CATEGORIES = [("Electronics", ["Electronic", "Electron", "Tech"]),
              ("Clothing", ["Clothes", "Apparel", "Fashion"]),
              ("Food", ["Grocery", "Groceries", "Foods"]),
              ("Books", ["Book", "Reading", "Literature"])]
AS_OF = dt.datetime(2025, 3, 31)


def strip(s: str) -> str:
    return s.strip(WS)


def code(raw, table):
    if raw is None or raw == "":
        return "UNKNOWN"
    s = strip(raw)
    return table.get(s.upper()) or table.get(s) or s.upper()


def amount(raw) -> Decimal:
    if raw is None:
        return Decimal("0.00")
    text = raw.replace(",", "").strip("$€£¥")
    m = regex.fullmatch(r"[" + WS + r"]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[" + WS + "]*", text)
    if not m:
        return Decimal("0.00")
    try:
        v = abs(Decimal(m.group(1)))
    except InvalidOperation:
        return Decimal("0.00")
    if v > 100_000_000:
        v = v / 100
    if v >= Decimal("1e16"):
        return Decimal("0.00")  # too large to store as decimal(18,2)
    return v.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


TS = regex.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?")


def event_time(raw):
    """Parsed UTC time (naive) or None."""
    if raw is None:
        return None
    m = TS.fullmatch(raw)
    if not m:
        return None
    y, mo, d, h, mi, s, f = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((f or "0").ljust(6, "0")))
    except ValueError:
        return None


def timestamp(raw, as_of=AS_OF):
    t = event_time(raw)
    return as_of if t is None else t


def _title_run(p: str) -> str:
    # The rest is lower-cased in context (a final sigma stays final).
    return p[0].title() + p.lower()[len(p[0].lower()):]


def title(s: str) -> str:
    """First letter of each letter run in title case (so ß gives Ss), the rest lower."""
    return "".join(_title_run(p) if regex.match(r"\p{L}", p) else p
                   for p in regex.findall(r"\p{L}+|\P{L}+", s))


def category(raw):
    if raw is None or raw == "":
        return "UNKNOWN"
    t = title(strip(raw))
    for name, words in CATEGORIES:
        if t in words or name in t:
            return name
    return t


def user_id(raw):
    if raw is None or raw == "":
        return "UNKNOWN"
    s = strip(raw).replace(" ", "_")
    return regex.sub(r"[^\p{L}\p{N}_-]", "", s)


def clean_row(r: dict, as_of=AS_OF) -> dict:
    out = dict(r)
    out.update(user_id=user_id(r["user_id"]), country=code(r["country"], COUNTRY),
               currency=code(r["currency"], CURRENCY), amount=amount(r["amount"]),
               product_category=category(r["product_category"]),
               transaction_time=timestamp(r["transaction_time"], as_of))
    return out


FIELDS = ["transaction_id", "user_id", "country", "currency", "amount", "product_category",
          "transaction_time", "batch_id"]


def errors(r: dict) -> list[str]:
    out = [f"missing_{f}" for f in FIELDS if r[f] is None]
    tid = r["transaction_id"]
    if tid is None or not regex.fullmatch(r"TX-[0-9]{10,}-[0-9]{4}", tid):
        out.append("bad_transaction_id")
    if r["country"] is None or not regex.fullmatch(r"[A-Z]{2,3}", r["country"]):
        out.append("bad_country")
    if r["currency"] is None or not regex.fullmatch(r"[A-Z]{3}", r["currency"]):
        out.append("bad_currency")
    if r["amount"] is None or not r["amount"] > 0:
        out.append("amount_not_positive")
    if r["amount"] is not None and r["amount"] > 1_000_000:
        out.append("amount_too_large")
    return out


def first_versions(rows: list[dict]) -> list[dict]:
    best: dict = {}
    for r in rows:
        k = r["transaction_id"]
        if k not in best or r["seq"] < best[k]["seq"]:
            best[k] = r
    return list(best.values())


def to_usd(amount_: Decimal, currency: str, rates: dict) -> tuple[Decimal, Decimal]:
    rate = rates.get(currency)
    if currency == "USD" or rate is None or rate == 0:
        return amount_, Decimal(1)
    return (amount_ / rate).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN), rate


def half_up(v: Decimal, places: int) -> Decimal:
    return v.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


KNOWN_RATES = {"USD", "EUR", "GBP", "JPY", "AUD", "CAD", "CHF", "CNY", "INR"}
RATE_TEXT = regex.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def rate_of(v):
    """A JSON value as a decimal(12,6) rate, or None."""
    import json as _json
    if isinstance(v, bool) or v is None or not isinstance(v, (int, float, str)):
        return None
    text = v if isinstance(v, str) else _json.dumps(v)
    if not RATE_TEXT.fullmatch(text):
        return None
    r = half_up(Decimal(text), 6)
    return None if abs(r) >= Decimal("1000000") else r


def fx_ticks(messages: list[dict]) -> list[dict]:
    """All ticks of accepted messages: one per message and non-timestamp key."""
    import json as _json
    out = []
    for m in messages:
        try:
            obj = _json.loads(m["value"]) if m["value"] else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or "timestamp" not in obj or len(obj) < 2:
            continue
        ts = obj["timestamp"]
        t = event_time(ts) if isinstance(ts, str) else None
        received = m["received_at"].replace(tzinfo=None)
        t = t or received
        numeric = all(rate_of(v) is not None for k, v in obj.items() if k != "timestamp")
        for k, v in obj.items():
            if k == "timestamp":
                continue
            out.append({"msg_offset": m["msg_offset"], "topic_partition": m["topic_partition"],
                        "received_at": received, "currency": k, "rate": rate_of(v), "rate_time": t,
                        "numeric_message": numeric})
    return out


def fx_error(t: dict, as_of=AS_OF):
    if t["currency"] not in KNOWN_RATES:
        return "unknown_currency"
    if t["rate"] is None or not t["rate"] > 0:
        return "invalid_rate"
    if t["rate_time"] > as_of:
        return "future_timestamp"
    return None


def first_stored(ticks: list[dict]) -> dict:
    """(currency, rate_time) -> rate of the tick earliest in arrival order."""
    best = {}
    for t in ticks:
        if t["rate"] is None:
            continue
        k = (t["currency"], t["rate_time"])
        o = (t["received_at"], t["topic_partition"], t["msg_offset"])
        if k not in best or o < best[k][0]:
            best[k] = (o, t["rate"])
    return {k: v[1] for k, v in best.items()}


def latest_by_currency(ticks: list[dict]) -> dict:
    """currency -> (rate, rate_time) of its last tick in (rate_time, partition, offset) order."""
    best = {}
    for t in ticks:
        if t["rate"] is None:
            continue
        o = (t["rate_time"], t["topic_partition"], t["msg_offset"])
        if t["currency"] not in best or o > best[t["currency"]][0]:
            best[t["currency"]] = (o, t["rate"], t["rate_time"])
    return {c: (v[1], v[2]) for c, v in best.items()}
