"""Answers from sketches: distinct threads over sliding days, and the most frequent threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the hashes that a day's sketch keeps: 0.4% standard error, 512 KiB.
LOG_HASHES = 16
#: Keys that the frequent-items sketch tracks. It is off by at most 3.5 / TRACKED of all rows.
TRACKED = 65_536
DAY_MICROS = 86_400_000_000


def daily_sketches(rows: DataFrame, key: str, time: str) -> DataFrame:
    """``day`` (UTC) and ``sketch``: the set of keys seen on each day."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / DAY_MICROS).cast("int"))
    return rows.groupBy(day.alias("day")).agg(F.theta_sketch_agg(key, LOG_HASHES).alias("sketch"))


def active_in_week(daily: DataFrame, days: int = 7) -> DataFrame:
    """For each day of ``daily``: keys seen that day, within ``days`` up to it, and that day as well as before.

    Columns: ``day``, ``threads_day``, ``threads_week``, ``returning``. Each
    stored sketch joins the windows of the days after it, so no row is counted again.
    """
    later = daily.select("day", "sketch", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"))
    today = F.when(F.col("later") == 0, F.col("sketch"))
    windows = later.groupBy(F.date_add("day", F.col("later")).alias("day")).agg(
        F.max(today).alias("today"), F.theta_union_agg("sketch", LOG_HASHES).alias("week"),
        F.count_if(F.col("later") > 0).alias("days_before"),
        F.theta_union_agg(F.when(F.col("later") > 0, F.col("sketch")), LOG_HASHES).alias("before"))
    both = F.when(F.col("days_before") > 0, F.theta_sketch_estimate(F.theta_intersection("today", "before")))
    return windows.where("today IS NOT NULL").select(
        "day", F.theta_sketch_estimate("today").alias("threads_day"), F.theta_sketch_estimate("week").alias("threads_week"),
        F.coalesce(both, F.lit(0).cast("bigint")).alias("returning"))


def frequent_keys(rows: DataFrame, key: str, count: str, share: float = 0.001) -> DataFrame:
    """Keys that make up at least ``share`` of all rows, with their estimated number of rows (``count``).

    No such key is missed, and none below half the share is reported: the line
    is drawn between the two, further from both than the sketch can be wrong.
    Memory is bounded by ``TRACKED`` keys a task, however many there are.
    """
    if 3.5 / TRACKED > share / 8:
        raise ValueError(f"shares below {28 / TRACKED:.5f} need a larger sketch")
    most = int(2 / share)
    found = rows.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(`{key}`, {most}, {TRACKED})").alias("top"))
    return (found.select("rows", F.inline("top")).where(F.col("count") >= F.col("rows") * (0.75 * share))
            .select(F.col("item").alias(key), F.col("count").alias(count)))
