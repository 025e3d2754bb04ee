"""Grouped statistics: truncated means, exact medians, dominant categories, sketches.

Every exact statistic aggregates partially on each map task before its
shuffle, so a task ships at most one row (or one value-to-count map) per group
it holds, and a group's state is bounded by its distinct values rather than
its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import truncated_div


def _weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1).cast("bigint")


def truncated_mean_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                          weight: str | None = None, count_name: str = "points",
                          prefix: str = "mean_") -> DataFrame:
    """Per group: the row count (or summed ``weight``) and each column's integer mean.

    Means are ``sum div count``, truncated toward zero, computed exactly.
    """
    w = _weight(weight)
    aggs = [F.sum(w).alias(count_name)]
    aggs += [F.sum(F.col(c) * w).alias(f"__sum_{c}") for c in columns]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, count_name,
                      *[truncated_div(F.col(f"__sum_{c}"), F.col(count_name)).alias(prefix + c)
                        for c in columns])


def exact_median_by_key(df: DataFrame, keys: Sequence[str], value: str,
                        weight: str | None = None, name: str = "median",
                        count_name: str = "n") -> DataFrame:
    """Exact integer median per group, never approximated.

    Odd count: the middle value. Even count: the two middle values summed and
    divided by 2, truncated toward zero. Uses Spark's exact ``percentile``
    (weights as integral frequencies): each map task folds its rows into
    value-to-count maps, so a group's buffer grows with its distinct values,
    not its rows. Exact for integer values within ±2^52.
    """
    w = _weight(weight)
    pct = (F.percentile(F.col(value), F.lit(0.5), F.col(weight)) if weight
           else F.percentile(F.col(value), F.lit(0.5)))
    agg = df.groupBy(*keys).agg(F.sum(w).alias(count_name), pct.alias("__median"))
    # The midpoint of two integers is exact in a double; the cast truncates toward zero.
    return agg.select(*keys, F.col(count_name).cast("bigint").alias(count_name),
                      F.col("__median").cast("bigint").alias(name))


def dominant_by_key(df: DataFrame, keys: Sequence[str], category: str,
                    weight: str | None = None) -> DataFrame:
    """Per group: ``size``, the most frequent ``category`` (lowest on a tie) and its count.

    Also ``percent_exact`` = 100 × count / size and ``percent`` = 100 when the
    group holds only that category, else 0 (whole-number division first).
    """
    counts = df.groupBy(*keys, category).agg(F.sum(_weight(weight)).alias("__c"))
    best = F.min(F.struct((-F.col("__c")).alias("neg"), F.col(category).alias("cat")))
    agg = counts.groupBy(*keys).agg(F.sum("__c").alias("size"), best.alias("__best"))
    dom = -F.col("__best.neg")
    return agg.select(
        *keys, "size",
        F.col("__best.cat").alias(category),
        dom.alias("dominant_count"),
        (F.lit(100.0) * dom / F.col("size")).alias("percent_exact"),
        F.when(dom == F.col("size"), F.lit(100.0)).otherwise(F.lit(0.0)).alias("percent"),
    )


def approx_distinct_by_key(df: DataFrame, keys: Sequence[str], column: str,
                           rsd: float = 0.005, name: str = "approx_ids") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group.

    ``rsd`` 0.005 keeps a 2% error bound four standard errors away, with a
    fixed sketch of about 64 KB per group merged map-side before the shuffle.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles_by_key(df: DataFrame, keys: Sequence[str], value: str,
                            quantiles: Sequence[float], names: Sequence[str],
                            accuracy: int = 10_000, count_name: str = "n") -> DataFrame:
    """Greenwald–Khanna quantile sketches per group (rank error about n / accuracy)."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), q.alias("__q"))
    return agg.select(*keys, count_name,
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
