"""Join helpers: broadcast a lookup side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.params import BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when the rows of ``df`` take at most ``limit`` bytes:
    eight for each row and column, and the length of texts.

    Larger sides are returned unhinted, so the planner falls back to a
    shuffle join (with adaptive skew splitting) instead of shipping an
    unbounded table to every task.
    """
    size = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for name, kind in df.dtypes:
        if kind == "string":
            size += F.coalesce(F.octet_length(name), F.lit(0))
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df
