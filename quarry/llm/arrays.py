"""Array expressions whose work grows in proportion to the array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values in a row that one running total copies; it bounds the work per value.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` (sum, maximum or minimum, from zero) over all values before each one.

    Totals run within blocks and then over the blocks, because an array that
    grows value by value is copied each time.
    """
    def within(block: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(block, start, lambda done, x: F.struct(
            combine(done["total"], x).alias("total"), F.concat(done["before"], F.array(done["total"])).alias("before")))

    def over_blocks(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, within(F.transform(blocks, lambda b: b["total"]))["before"],
                                    lambda block, before: F.transform(block["before"], lambda x: combine(x, before))))

    def in_blocks(known: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(known), F.lit(1)), F.lit(BLOCK))
        return let(F.transform(starts, lambda i: within(F.slice(known, i, F.lit(BLOCK)))), over_blocks)

    return let(values, in_blocks)
