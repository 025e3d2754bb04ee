"""Delivery audits of the posting feed: copies, offset gaps, late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import feed_audit
from quarry.sources import catalog
from quarry.sources.feed import FEED_KEY


def duplicate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records delivered more than once, with their number of copies."""
    return feed_audit.duplicate_records(catalog.load(spark, data_dir, "post_feed", FEED_KEY))


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets in each feed partition."""
    return feed_audit.offset_gaps(catalog.load(spark, data_dir, "post_feed", FEED_KEY))


def late_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records published more than an hour before an earlier-offset record of their partition."""
    recs = catalog.load(spark, data_dir, "post_feed", [*FEED_KEY, "published_at"])
    return feed_audit.late_records(recs, 3600)
