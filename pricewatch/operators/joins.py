"""Joining a large table to a side whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor. Watchlist rows are a URL and
# a layout name, a few hundred bytes, so this stays well under 100 MB.
MAX_BROADCAST_ROWS = 250_000


def join_checked(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is proven small.

    The row count of ``small`` is measured (one job over the small side). Up to
    ``max_rows`` it is broadcast, so ``big`` is never shuffled and a key that
    holds a third of ``big`` costs nothing extra. Beyond that the join
    shuffles both sides, and adaptive execution splits skewed partitions of
    ``big`` (``spark.sql.adaptive.skewJoin.enabled``).
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_aggregate(big: DataFrame, aggregate: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to an aggregate computed from large input.

    Counting such a side first would compute the aggregate twice. Adaptive
    execution measures it instead: once its shuffle stage has run, a side
    under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast, and
    otherwise the join stays a shuffle join whose skewed partitions are split.
    """
    return big.join(aggregate, on, how)
