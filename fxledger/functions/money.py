"""Exact decimal money expressions (no binary floating point anywhere)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxledger.functions.text import WS_CLASS
from fxledger.params import AMOUNT_RESCALE_ABOVE, AMOUNT_SYMBOLS

# A plain decimal number with optional surrounding white space, sign and
# exponent; ASCII digits only.  Group 1 is the number itself.
_NUMBER_TEXT = (
    rf"^[{WS_CLASS}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[{WS_CLASS}]*\z"
)
# Wide enough for any amount that can still be stored after rescaling.
_PARSE_TYPE = "decimal(38,18)"


def bround_money(c: Column, scale: int = 2, type_: str = "decimal(18,2)") -> Column:
    """Round half to even to ``scale`` places and fix the result type."""
    return F.bround(c, scale).try_cast(type_)


def amount_magnitude(raw: Column) -> Column:
    """Absolute value of formatted money text, or null when it is not a number.

    Commas are deleted and currency symbols stripped from both ends; the rest
    must be a plain number (optional white space, sign and exponent)."""
    text = F.btrim(F.replace(raw, F.lit(","), F.lit("")), F.lit(AMOUNT_SYMBOLS))
    core = F.regexp_extract(text, _NUMBER_TEXT, 1)
    return F.abs(F.when(core != "", core.try_cast(_PARSE_TYPE)))


def finish_amount(magnitude: Column) -> Column:
    """Divide values above 100 million by 100 once, round half to even to
    cents; unparseable (null) or unstorable values give 0."""
    value = F.when(magnitude > F.lit(AMOUNT_RESCALE_ABOVE), magnitude / F.lit(100)).otherwise(magnitude)
    return F.coalesce(bround_money(value), F.lit(0).cast("decimal(18,2)"))


def parse_amount_text(raw: Column) -> Column:
    """Formatted money text to a non-negative decimal(18,2); 0 when unparseable."""
    return finish_amount(amount_magnitude(raw))


def exact_divide_to_cents(amount: Column, rate: Column) -> Column:
    """``amount / rate`` rounded half to even to cents.

    decimal(18,2) / decimal(12,6) is computed at scale 15, far finer than the
    closest a non-tie quotient can come to a half cent, so the rounding is exact.
    """
    return bround_money(F.try_divide(amount, rate))
