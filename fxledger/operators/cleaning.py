"""Field cleaners and version selection for raw transactions.

Each cleaner is a column expression; ``clean_transactions`` applies the six
of them in one projection, so they fuse into the scan's codegen stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger import params
from fxledger.functions import (
    as_of_literal, keep_id_chars, lookup_alias, parse_amount_text, parse_event_time,
    strip_ws, title_case,
)
from fxledger.functions.money import amount_magnitude, finish_amount

UNKNOWN = "UNKNOWN"


def _blank(raw: Column) -> Column:
    return raw.isNull() | (raw == "")


def clean_country(raw: Column, aliases: Mapping[str, str] = params.COUNTRY_ALIASES) -> Column:
    """Country text to a code via the alias table, else upper-cased."""
    return lookup_alias(raw, aliases, UNKNOWN)


def clean_currency(raw: Column, aliases: Mapping[str, str] = params.CURRENCY_ALIASES) -> Column:
    """Currency code, name or symbol to a code via the alias table, else upper-cased."""
    return lookup_alias(raw, aliases, UNKNOWN)


def clean_amount(raw: Column) -> Column:
    """Formatted money text to a non-negative amount in cents; 0 when unparseable."""
    return parse_amount_text(raw)


def clean_timestamp(raw: Column, as_of: datetime = params.DEFAULT_AS_OF,
                    fallback: bool = True) -> Column:
    """Event-time text in the accepted layouts as UTC, else ``as_of``.

    With ``fallback=False`` unparseable times stay null, so validation
    rejects the row instead of counting it as current revenue."""
    parsed = parse_event_time(raw)
    return F.coalesce(parsed, as_of_literal(as_of)) if fallback else parsed


def clean_category(
    raw: Column, synonyms: Sequence[tuple[str, Sequence[str]]] = params.CATEGORY_SYNONYMS,
    titled: Column | None = None,
) -> Column:
    """Title-case a category, then fold synonyms (first matching category wins).

    ``titled`` may pass the already stripped, title-cased text."""
    titled = title_case(strip_ws(raw)) if titled is None else titled
    out = F.when(_blank(raw), F.lit(UNKNOWN))
    for name, words in synonyms:
        out = out.when(titled.isin(list(words)) | titled.contains(name), F.lit(name))
    return out.otherwise(titled)


def clean_user_id(raw: Column) -> Column:
    """Strip, spaces to ``_``, keep only letters, digits, ``_`` and ``-``."""
    cleaned = keep_id_chars(F.replace(strip_ws(raw), F.lit(" "), F.lit("_")))
    return F.when(_blank(raw), F.lit(UNKNOWN)).otherwise(cleaned)


def clean_transactions(
    df: DataFrame, as_of: datetime = params.DEFAULT_AS_OF,
    country_aliases: Mapping[str, str] = params.COUNTRY_ALIASES,
    currency_aliases: Mapping[str, str] = params.CURRENCY_ALIASES,
    category_synonyms: Sequence[tuple[str, Sequence[str]]] = params.CATEGORY_SYNONYMS,
    time_fallback: bool = True,
) -> DataFrame:
    """Apply the six field cleaners to whichever of their columns exist.

    Other columns (ids, batch labels, ordering columns) pass through unchanged.
    Intermediate texts that the rules test several times (stripped codes, the
    parsed amount, the title-cased category) are computed once in a first
    projection; the optimizer keeps it separate rather than repeat the regexes.
    """
    present = set(df.columns)
    helpers = {
        "_country_s": ("country", lambda c: strip_ws(c)),
        "_currency_s": ("currency", lambda c: strip_ws(c)),
        "_amount_m": ("amount", amount_magnitude),
        "_category_t": ("product_category", lambda c: title_case(strip_ws(c))),
    }
    staged = df.withColumns({h: fn(F.col(src)) for h, (src, fn) in helpers.items() if src in present})
    cleaners = {
        "user_id": lambda: clean_user_id(F.col("user_id")),
        "country": lambda: lookup_alias(F.col("country"), country_aliases, UNKNOWN,
                                        F.col("_country_s")),
        "currency": lambda: lookup_alias(F.col("currency"), currency_aliases, UNKNOWN,
                                         F.col("_currency_s")),
        "amount": lambda: finish_amount(F.col("_amount_m")),
        "product_category": lambda: clean_category(F.col("product_category"), category_synonyms,
                                                   titled=F.col("_category_t")),
        "transaction_time": lambda: clean_timestamp(F.col("transaction_time"), as_of, time_fallback),
    }
    cleaned = staged.withColumns({name: fn() for name, fn in cleaners.items() if name in present})
    return cleaned.drop(*[h for h, (src, _) in helpers.items() if src in present])


def first_version(df: DataFrame, key: str = "transaction_id", order: str = "seq",
                  within: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the smallest ``order`` per key (nulls form one group).

    ``row_number() == 1`` plans as a window group limit: each map task keeps
    only its first row per key before the shuffle, so a hot key (or the null
    key) never reaches one task in full.
    """
    w = Window.partitionBy(*within, key).orderBy(F.col(order).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_version(df: DataFrame, key: str = "transaction_id", order: str = "seq") -> DataFrame:
    """Keep the row with the largest ``order`` per key; null keys are not merged,
    each distinct ``order`` among them stays as its own row."""
    k = F.col(key)
    w = Window.partitionBy(k, F.when(k.isNull(), F.col(order))).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_transactions(cleaned: DataFrame) -> DataFrame:
    """First delivered version of each transaction id."""
    return first_version(cleaned)


def clean_batch(raw: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Clean, keep the first version per id, and order by event time then seq."""
    out = dedupe_transactions(clean_transactions(raw, as_of))
    if "transaction_time" in out.columns:
        out = out.orderBy("transaction_time", "seq")
    return out


def label_batch_hour(t: Column, style: str = "upper") -> Column:
    """Hourly batch label of an event time: ``BATCH-yyyyMMdd-HH`` or ``batch_yyyyMMdd_HH``."""
    return F.date_format(t, params.BATCH_LABEL_FORMATS[style])
