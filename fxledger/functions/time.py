"""Event-time parsing and evaluation-time literals (UTC session required)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxledger.params import EVENT_TIME_PATTERN


def as_of_literal(as_of: datetime | Column) -> Column:
    """A timestamp literal for an evaluation instant; naive values mean UTC. A
    column passes through, for rows that each have their own."""
    if isinstance(as_of, Column):
        return as_of
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of).cast("timestamp")


def parse_event_time(raw: Column) -> Column:
    """Event-time text in the accepted layouts as a UTC timestamp, else null.

    Only ``yyyy-M-d[ T]H:m:s[.f{1,6}]`` with nothing around it is accepted; the
    cast then rejects impossible dates and times.
    """
    return F.when(raw.rlike(EVENT_TIME_PATTERN), raw.try_cast("timestamp"))
