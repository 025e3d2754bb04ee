"""Audits of the feed's delivery: copies, missing offsets, late and republished records.

Ordered questions ("the previous offset", "the latest time so far") are
answered in two levels so no feed partition ever lands in one task: offsets
are cut into fixed-width blocks, the ordered work runs per (partition, block)
in parallel, and a small per-block summary (one row per block) carries what
each block needs from the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import tasks_for
from quarry.sources.feed import FEED_KEY

#: Offsets per block of the two-level ordered scans.
OFFSET_BLOCK = 1 << 16


def duplicate_records(feed: DataFrame) -> DataFrame:
    """(feed_partition, feed_offset) delivered more than once, with the number of copies."""
    return (feed.groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _blocked_distinct(df: DataFrame, block: int) -> DataFrame:
    # Hash-partition by (partition, block) once: that placement serves both
    # dropping copies and the ordered scan of each block, so one shuffle does.
    # Its width follows the number of rows, so that tasks stay small.
    with_block = df.withColumn(
        "__block", F.floor(F.col("feed_offset") / F.lit(block)).cast("bigint"))
    return with_block.repartition(tasks_for(df), "feed_partition", "__block").distinct()


def offset_gaps(feed: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of missing offsets between each partition's lowest and highest offset."""
    offsets = _blocked_distinct(feed.select(*FEED_KEY), block)
    # Inside a block: each offset and the next present one.
    w_in = Window.partitionBy("feed_partition", "__block").orderBy("feed_offset")
    inner = (offsets.withColumn("__next", F.lead("feed_offset").over(w_in))
             .where(F.col("__next").isNotNull())
             .select("feed_partition", F.col("feed_offset").alias("__prev"), "__next"))
    # Across blocks: a block's highest offset and the next block's lowest.
    bounds = offsets.groupBy("feed_partition", "__block").agg(
        F.min("feed_offset").alias("__lo"), F.max("feed_offset").alias("__hi"))
    w_b = Window.partitionBy("feed_partition").orderBy("__block")
    across = (bounds.withColumn("__next", F.lead("__lo").over(w_b))
              .where(F.col("__next").isNotNull())
              .select("feed_partition", F.col("__hi").alias("__prev"), "__next"))
    steps = inner.unionByName(across)
    return (steps.where(F.col("__next") - F.col("__prev") > 1)
            .select("feed_partition", (F.col("__prev") + 1).alias("gap_start"),
                    (F.col("__next") - 1).alias("gap_end"),
                    (F.col("__next") - F.col("__prev") - 1).alias("missing")))


def late_records(feed: DataFrame, tolerance_seconds: int = 3600,
                 block: int = OFFSET_BLOCK) -> DataFrame:
    """Records published more than ``tolerance_seconds`` before the latest earlier record.

    "Earlier" means a lower offset in the same partition; copies count once.
    ``lateness_seconds`` is that latest time minus the record's, rounded down.
    """
    recs = _blocked_distinct(feed.select(*FEED_KEY, "published_at"), block)
    w_in = (Window.partitionBy("feed_partition", "__block").orderBy("feed_offset")
            .rowsBetween(Window.unboundedPreceding, -1))
    inner = recs.withColumn("__prior_in", F.max("published_at").over(w_in))
    block_max = recs.groupBy("feed_partition", "__block").agg(
        F.max("published_at").alias("__bmax"))
    w_b = (Window.partitionBy("feed_partition").orderBy("__block")
           .rowsBetween(Window.unboundedPreceding, -1))
    carry = block_max.select("feed_partition", "__block",
                             F.max("__bmax").over(w_b).alias("__prior_blocks"))
    prior = F.greatest(F.col("__prior_in"), F.col("__prior_blocks"))
    micros = F.unix_micros(prior) - F.unix_micros(F.col("published_at"))
    joined = inner.join(carry, ["feed_partition", "__block"], "left")
    return (joined.withColumn("__late_us", micros)
            .where(F.col("__late_us") > F.lit(tolerance_seconds * 1_000_000))
            .select(*FEED_KEY, "published_at",
                    F.floor(F.col("__late_us") / F.lit(1_000_000)).cast("bigint")
                    .alias("lateness_seconds")))


def republished_posts(postings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Posts on more than one line: ``lines`` and distinct content ``variants``.

    Copies of a record (equal rows) count once. Content is (accepted_answer,
    parent_id, score, tags) with nulls equal. One shuffle by post serves all
    three aggregations; ``tasks`` is its width, from the number of rows when None.
    """
    content = ["accepted_answer", "parent_id", "score", "tags"]
    by_post = postings.repartition(tasks or tasks_for(postings), "posting_type", "id")
    per_variant = by_post.distinct().groupBy("posting_type", "id", *content).agg(
        F.count(F.lit(1)).alias("__lines"))
    return (per_variant.groupBy("posting_type", "id")
            .agg(F.sum("__lines").alias("lines"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("lines") > 1))


def delivery_difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records whose number of copies differs between two deliveries of the same columns.

    Returns the columns with ``copies_first`` and ``copies_second`` (0 where a
    record is absent). Values compare exactly, and nulls equal each other. Both
    deliveries are counted in one aggregation, so copies are added up before the shuffle.
    """
    both = first.withColumn("__second", F.lit(False)).unionByName(second.withColumn("__second", F.lit(True)))
    counted = both.groupBy(*[F.col(f"`{c}`") for c in first.columns]).agg(
        F.count_if(~F.col("__second")).alias("copies_first"), F.count_if(F.col("__second")).alias("copies_second"))
    return counted.where(F.col("copies_first") != F.col("copies_second"))
