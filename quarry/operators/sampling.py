"""Repeatable sampling that does not depend on partitioning or row order.

Each row gets a pseudo-random rank from a hash of the seed and the row's
identity, so the same seed always draws the same rows. Fixed-size draws keep
the ``n`` lowest ranks: per group through a window whose ``row_number <= n``
filter Spark turns into a per-task group limit before the shuffle, and
globally through a top-k (``orderBy().limit()``), which also keeps only k
rows per task. Neither gathers a whole group anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import checkpointed

RANK = "__draw"


def draw_rank(seed: int, identity: Sequence[str]) -> Column:
    """A 64-bit pseudo-random rank of the row, fixed by ``seed`` and ``identity``."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) for c in identity])


def draw_unit(seed: int, identity: Sequence[Column]) -> Column:
    """A pseudo-random number in [0, 1) fixed by ``seed`` and ``identity``."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *identity)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


class SampleTooSmall(ValueError):
    """A group holds fewer rows than the requested sample size."""


def check_group_sizes(df: DataFrame, group: str, n: int) -> None:
    """Fail when a group present in ``df`` has fewer than ``n`` rows."""
    small = (df.groupBy(group).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") < n)
             .agg(F.count("*").alias("groups"), F.min(F.struct(group, "rows")).alias("first")).first())
    if small["groups"]:
        first, rows = small["first"]
        raise SampleTooSmall(f"{small['groups']} groups have fewer than {n} rows, the first is {first} with {rows}")


def sample_per_group(df: DataFrame, group: str, n: int, seed: int = 42,
                     identity: Sequence[str] = ("id",), check: bool = True) -> DataFrame:
    """Exactly ``n`` rows from every group present, without replacement.

    Raises :class:`SampleTooSmall` (before any row is returned) when a group
    is smaller than ``n``. ``identity`` must be unique per row.

    With ``check``, the draw (at most ``n`` rows per group) is checkpointed and
    the group sizes are checked on it: a group that yields fewer than ``n``
    rows is too small, so one pass over the input does both.
    """
    w = Window.partitionBy(group).orderBy(RANK, *identity)
    drawn = (df.withColumn(RANK, draw_rank(seed, identity))
             .withColumn("__rn", F.row_number().over(w))
             .where(F.col("__rn") <= n)
             .drop("__rn", RANK))
    if not check:
        return drawn
    drawn = checkpointed(drawn)
    check_group_sizes(drawn, group, n)
    return drawn


def sample_fixed_size(df: DataFrame, k: int, seed: int = 42,
                      identity: Sequence[str] = ("id",)) -> DataFrame:
    """``k`` rows without replacement (all rows when fewer), as a top-k by rank."""
    return (df.withColumn(RANK, draw_rank(seed, identity))
            .orderBy(RANK, *identity).limit(k).drop(RANK))


def sample_fraction_of_copies(df: DataFrame, key: str, fraction: float, seed: int = 42
                              ) -> DataFrame:
    """Bernoulli sample where each stored row is kept with probability ``fraction``.

    Rows equal in ``key`` must be identical copies. Copies are counted per key
    (a partial aggregate), each copy draws independently from a hash of the
    seed, the key and its copy number, and kept copies are expanded back, so
    the draw does not depend on partitioning or on the order rows arrive in.
    """
    others = [c for c in df.columns if c != key]
    grouped = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("__copies"))
    copy_no = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__copies") - 1))
    expanded = grouped.select(key, *others, copy_no.alias("__copy"))
    keep = draw_unit(seed, [F.col(key), F.col("__copy")]) < fraction
    return expanded.where(keep).select(*df.columns)


def number_ranges(df: DataFrame, column: str, ranges: int = 10, name: str = "range_no") -> DataFrame:
    """``df`` with the range (0 to ``ranges`` - 1) of ``column`` that each row belongs to.

    Ranges hold equal numbers of distinct values, so equal values stay together
    and no range is empty while there are enough values. Distinct values are
    numbered in one task: meant for columns with few of them.
    """
    values = df.select(column).distinct().select(
        column, (F.ntile(ranges).over(Window.orderBy(column)) - 1).alias(name))
    return df.join(values, column)
