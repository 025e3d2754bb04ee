"""Ordered reductions per key: concatenating a message's pieces in sequence order.

Concatenation is not commutative, so order is part of the job. The reduction
runs in two levels. Level one groups by (key, sequence block): a hot key is
spread over many tasks, identical repeated rows collapse there, and each
block's pieces are reduced in order. Level two merges the block results of a
key in block order. Only the final value of a key (one output cell) sits in
one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows per sequence block aimed at in level one.
BLOCK_ROWS = 4096

#: Items that a caller's reduce folds into one buffer. It may copy the buffer per
#: item (string concatenation does), so long blocks get several buffers.
FOLD_ROWS = 256


def block_width(df: DataFrame, order: str, rows: int) -> int:
    """Sequence width that holds about ``rows`` rows, from one pass over ``order``.

    Sequence numbers may be sparse (gaps allowed). The width follows the density
    of the middle half, so a few extreme numbers get blocks of their own
    instead of stretching everyone's.
    """
    quartiles, n = df.agg(F.percentile_approx(order, [0.25, 0.75], 1000), F.count(order)).first()
    if not n:
        return 1
    return max(1, int((quartiles[1] - quartiles[0] + 1) * 2 * rows // n))


def _blocked(df: DataFrame, key: str, order: str, value: str, block: int) -> DataFrame:
    # Distinct (order, value) items per (key, block), sorted by order; collect_set
    # removes identical repeated rows in the same pass.
    return (df.withColumn("__block", F.floor(F.col(order) / F.lit(block)))
            .groupBy(key, "__block")
            .agg(F.array_sort(F.collect_set(F.struct(F.col(order).alias("o"),
                                                     F.col(value).alias("v"))))
                 .alias("__items")))


def concat_by_key(df: DataFrame, key: str = "msg_key", order: str = "seq",
                  value: str = "piece", block: int | None = None, name: str = "message",
                  count_name: str = "pieces") -> DataFrame:
    """Per key: non-null values joined in ascending ``order`` with no separator.

    Identical repeated rows count once. A key whose values are all null gets
    ''. ``count_name`` holds the number of values joined. ``block`` is the
    sequence width of a level-one group (sized from the data when None).
    """
    block = block or block_width(df, order, BLOCK_ROWS)
    blocks = _blocked(df, key, order, value, block).select(
        key, "__block",
        F.array_join(F.transform("__items", lambda s: s["v"]), "").alias("__text"),
        F.size(F.filter("__items", lambda s: s["v"].isNotNull())).alias("__n"))
    merged = blocks.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("__block", "__text"))).alias("__parts"),
        F.sum("__n").alias(count_name))
    return merged.select(key, F.array_join(F.transform("__parts", lambda s: s["__text"]), "")
                         .alias(name), F.col(count_name).cast("bigint").alias(count_name))


@dataclass(frozen=True)
class ColumnAggregator:
    """A caller-supplied aggregate written with column expressions.

    * ``zero``: the empty buffer (a Column).
    * ``reduce(buffer, item)``: fold one item (a struct with fields ``o`` for
      the order value and ``v`` for the value) into a buffer.
    * ``merge(buffers)``: join an array of partial buffers, which are in the order
      of the values they cover. It sees all of them at once, so joining long
      texts copies each only once.
    * ``finish(buffer)``: the output value(s); a struct is expanded to columns.

    Everything stays in the JVM (higher-order functions over arrays).
    """
    zero: Column
    reduce: Callable[[Column, Column], Column]
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column]


def aggregate_in_order(df: DataFrame, agg: ColumnAggregator, key: str = "msg_key",
                       order: str = "seq", value: str = "piece", block: int | None = None
                       ) -> DataFrame:
    """Run ``agg`` per key with partial results, merged in order.

    A buffer covers at most ``FOLD_ROWS`` items, however many a sequence block
    holds: numbers that come in distant clusters crowd into few blocks.
    """
    block = block or block_width(df, order, BLOCK_ROWS)
    starts = F.sequence(F.lit(1), F.size("__items"), F.lit(FOLD_ROWS))
    partial = _blocked(df, key, order, value, block).select(key, "__block", F.transform(starts, lambda i: F.aggregate(
        F.slice("__items", i, F.lit(FOLD_ROWS)), agg.zero, agg.reduce)).alias("__bufs"))
    merged = partial.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("__block", "__bufs"))).alias("__parts"))
    out = merged.select(key, agg.finish(agg.merge(F.flatten(F.transform("__parts", lambda p: p["__bufs"])))).alias("__out"))
    return out.select(key, "__out.*") if isinstance(
        out.schema["__out"].dataType, T.StructType) else out.withColumnRenamed("__out", "value")


def concat_aggregator(name: str = "message", count_name: str = "pieces") -> ColumnAggregator:
    """Concatenation as a :class:`ColumnAggregator`: buffer (text, count)."""
    zero = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("n"))
    return ColumnAggregator(
        zero=zero,
        reduce=lambda b, item: F.when(item["v"].isNull(), b).otherwise(
            F.struct(F.concat(b["text"], item["v"]).alias("text"), (b["n"] + 1).alias("n"))),
        merge=lambda parts: F.struct(
            F.array_join(F.transform(parts, lambda b: b["text"]), "").alias("text"),
            F.aggregate(parts, F.lit(0).cast("bigint"), lambda n, b: n + b["n"]).alias("n")),
        finish=lambda b: F.struct(b["text"].alias(name), b["n"].alias(count_name)),
    )


def _ship_self() -> None:
    import sys
    from quarry.config import ship_by_value
    ship_by_value(sys.modules[__name__])


def map_groups(df: DataFrame, key: str, func, schema: T.StructType | str) -> DataFrame:
    """Apply ``func(pandas.DataFrame) -> pandas.DataFrame`` to every whole group of ``key``.

    Each group reaches ``func`` as one Arrow batch in arbitrary row order. A
    group's rows must fit one Python worker; for very large groups prefer
    :func:`aggregate_in_order`, which has partial results.
    """
    _ship_self()
    return df.groupBy(key).applyInPandas(func, schema)


def concat_group(pdf):
    """A group function for :func:`map_groups`: one row with the ordered concatenation."""
    import pandas as pd
    rows = pdf.drop_duplicates().sort_values("seq", kind="stable")
    kept = rows["piece"].dropna()
    return pd.DataFrame({"msg_key": [int(pdf["msg_key"].iloc[0])],
                         "message": ["".join(kept.tolist())],
                         "pieces": [int(len(kept))]})
