"""Join helpers.

Spark's adaptive execution already turns a sort-merge join into a broadcast
join when a shuffled side turns out small at run time. ``join_small`` is for
sides that are small by construction (dictionaries, one-row statistics): it
counts the side first and broadcasts it only under a row bound, falling back
to an ordinary shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def join_small(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Join ``right`` onto ``left``, broadcasting ``right`` only when it holds
    at most ``max_rows`` rows. ``known_rows`` is an upper bound on its size
    that is already known, which saves counting it."""
    rows = right.count() if known_rows is None else known_rows
    if rows <= max_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)
