"""Column expressions shared by the operators; all run inside the JVM."""

from fxledger.functions.money import bround_money, exact_divide_to_cents, parse_amount_text
from fxledger.functions.text import keep_id_chars, lookup_alias, strip_ws, title_case
from fxledger.functions.time import as_of_literal, parse_event_time

__all__ = [
    "as_of_literal", "bround_money", "exact_divide_to_cents", "keep_id_chars",
    "lookup_alias", "parse_amount_text", "parse_event_time", "strip_ws", "title_case",
]
