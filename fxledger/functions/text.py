"""String expressions: Unicode-aware strip, title case, alias lookup."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a regex class body: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WS_CLASS = r"\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# The same characters as plain text, for trimming without a regex.
WS_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")
# Word-start mark for title casing: NUL and a space.
_MARK = "\u0000 "
# Anything that is not a Unicode letter, a Unicode digit, underscore or hyphen.
_NOT_ID_CHAR = r"[^\p{L}\p{N}_-]"


def strip_ws(c: Column) -> Column:
    """Remove all leading and trailing Unicode white space (plain trim keeps tabs)."""
    return F.btrim(c, F.lit(WS_CHARS))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``initcap`` starts words only after a space, so every non-letter is first
    followed by a NUL-and-space mark, ``initcap`` runs, and the marks are
    removed again. Unlike a per-run lambda this stays inside generated code.
    Text is assumed to hold no NUL followed by a space of its own.
    """
    marked = F.regexp_replace(c, r"(\P{L})", "$1" + _MARK)
    return F.regexp_replace(F.initcap(marked), _MARK, "")


def keep_id_chars(c: Column) -> Column:
    """Delete every character other than letters, digits, ``_`` and ``-``."""
    return F.regexp_replace(c, _NOT_ID_CHAR, "")


def map_literal(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup_alias(raw: Column, aliases: Mapping[str, str], unknown: str = "UNKNOWN",
                 stripped: Column | None = None) -> Column:
    """Standardise a code: null or empty gives ``unknown``; otherwise strip, look up
    the upper-cased text, then the text as written, else return it upper-cased.

    ``stripped`` may pass the already stripped text (computed once upstream)."""
    stripped = strip_ws(raw) if stripped is None else stripped
    upper = F.upper(stripped)
    table = map_literal(aliases)
    found = F.coalesce(F.try_element_at(table, upper), F.try_element_at(table, stripped), upper)
    return F.when(raw.isNull() | (raw == ""), F.lit(unknown)).otherwise(found)
