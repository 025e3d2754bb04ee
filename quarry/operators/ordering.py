"""Global orderings and first rows that are repeatable.

A global sort range-partitions the rows (sampled bounds) and sorts each range,
so no single task holds everything; adding a unique tie-breaker makes the
order, and therefore any first-n cut, the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(keys: Sequence[str | Column], descending: Sequence[str] = ()) -> list[Column]:
    out = []
    for k in keys:
        if isinstance(k, str):
            out.append(F.col(k).desc() if k in descending else F.col(k).asc())
        else:
            out.append(k)  # a column expression carries its own direction
    return out


def sort_rows(df: DataFrame, keys: Sequence[str | Column], tie_breaker: Sequence[str],
              descending: Sequence[str] = ()) -> DataFrame:
    """All rows ordered by ``keys`` (names in ``descending`` go high to low), then
    by ``tie_breaker`` columns that together are unique."""
    return df.orderBy(*_order(keys, descending), *[F.col(c).asc() for c in tie_breaker])


def first_rows(df: DataFrame, n: int, keys: Sequence[str | Column], tie_breaker: Sequence[str],
               descending: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows of :func:`sort_rows` (a top-k: each task keeps only ``n``)."""
    return sort_rows(df, keys, tie_breaker, descending).limit(n)
