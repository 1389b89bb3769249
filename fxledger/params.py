"""Fixed parameters of the revenue rules: alias tables, code lists, patterns.

These values define what the cleaning, validation and conversion rules
accept; every operator takes them as overridable arguments.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Evaluation instant used when a caller gives none.
DEFAULT_AS_OF = datetime(2025, 3, 31, 0, 0, 0, tzinfo=timezone.utc)

# Country aliases: text as written -> country code.
COUNTRY_ALIASES = {
    "USA": "US", "United States": "US", "America": "US",
    "UK": "GB", "United Kingdom": "GB", "Britain": "GB",
    "Germany": "DE", "Deutschland": "DE",
    "France": "FR", "Francia": "FR",
    "Japan": "JP", "Japon": "JP",
}

# Currency aliases: code, name or symbol as written -> currency code.
CURRENCY_ALIASES = {
    "USD": "USD", "US Dollar": "USD", "$": "USD",
    "EUR": "EUR", "Euro": "EUR", "€": "EUR",
    "GBP": "GBP", "British Pound": "GBP", "£": "GBP",
    "JPY": "JPY", "Japanese Yen": "JPY", "¥": "JPY",
}

# Product categories in match order, each with the synonyms folded into it.
CATEGORY_SYNONYMS = [
    ("Electronics", ["Electronic", "Electron", "Tech"]),
    ("Clothing", ["Clothes", "Apparel", "Fashion"]),
    ("Food", ["Grocery", "Groceries", "Foods"]),
    ("Books", ["Book", "Reading", "Literature"]),
]

# Currency symbols stripped from both ends of an amount text.
AMOUNT_SYMBOLS = "$€£¥"

# Currencies whose FX rates are accepted.
KNOWN_RATE_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "AUD", "CAD", "CHF", "CNY", "INR"]

# Amount bounds of a valid transaction, in the original currency.
MAX_VALID_AMOUNT = 1_000_000
# Cleaned amounts above this are assumed to have a misplaced decimal point.
AMOUNT_RESCALE_ABOVE = 100_000_000

# Shape rules of a valid transaction.
TRANSACTION_ID_PATTERN = r"^TX-[0-9]{10,}-[0-9]{4}\z"
COUNTRY_PATTERN = r"^[A-Z]{2,3}\z"
CURRENCY_PATTERN = r"^[A-Z]{3}\z"

# Event-time text accepted as a UTC timestamp: date, space or T, time with
# seconds, optional 1-6 fraction digits, nothing else.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?\z"
)

# Batch label styles derived from the event hour.
BATCH_LABEL_FORMATS = {
    "upper": "'BATCH-'yyyyMMdd'-'HH",
    "lower": "'batch_'yyyyMMdd'_'HH",
}

# The eight typed fields of a transaction, in validation order.
TRANSACTION_FIELDS = [
    "transaction_id", "user_id", "country", "currency", "amount",
    "product_category", "transaction_time", "batch_id",
]

# The nine columns of a revenue fact.
FACT_COLUMNS = [
    "transaction_id", "user_id", "country", "original_currency", "original_amount",
    "usd_amount", "fx_rate", "transaction_date", "processed_at",
]

# Largest lookup table, in bytes, to be broadcast to every task.
BROADCAST_BYTES = 128 << 20
