"""Numeric helpers: wide sums, half-up rounding and truncating division."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def balanced_sum(terms: Sequence[str], empty: str = "0.0D") -> Column:
    """Sum of SQL ``terms`` (column names or expressions) as a balanced tree of ``+``.

    A left fold of a few hundred terms nests expressions deeply enough to
    overflow the analyzer's stack; a balanced tree keeps the depth logarithmic.
    Spark parses the sum as one text, which takes a millisecond where building
    it column by column takes half a second. No terms give ``empty``.
    """
    parts = list(terms) or [empty]
    while len(parts) > 1:
        parts = [f"({' + '.join(parts[i:i + 2])})" for i in range(0, len(parts), 2)]
    return F.expr(parts[0])


def round_half_up(col: Column, scale: int = 1) -> Column:
    """Decimal rounding with ties away from zero (``round``, never banker's ``bround``)."""
    return F.round(col, scale)


def truncated_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient truncated toward zero, exact for any 64-bit operands.

    This is SQL's ``a div b`` on BIGINT: no quotient is ever rounded on the way.
    """
    return F.call_function("div", numerator.cast("bigint"), denominator.cast("bigint"))
