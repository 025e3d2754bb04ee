"""Streaming jobs run to completion over a data folder, each in a fresh work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.config import fresh_dir
from quarry.sources.catalog import table_path
from quarry.streaming import feed as feed_streams
from quarry.streaming import survey as survey_streams
from quarry.streaming import threads as thread_streams


def ingest_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the postings table (once per record) and return it."""
    job = feed_streams.ingest_post_feed(spark, table_path(data_dir, "post_feed"),
                                        fresh_dir(spark, "ingest_post_feed"))
    return job.postings(spark)


def stream_best_answer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best answer score per question, maintained as the feed streams in."""
    return feed_streams.stream_best_answer_scores(
        spark, table_path(data_dir, "post_feed"), fresh_dir(spark, "best_answer_scores"))


def feed_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly record counts by posting type, late records included."""
    return feed_streams.feed_volume_by_hour(
        spark, table_path(data_dir, "post_feed"), fresh_dir(spark, "feed_volume_by_hour"))


def feed_volume_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts by posting type closed one hour after the newest time seen."""
    return feed_streams.feed_volume_watermarked(
        spark, table_path(data_dir, "post_feed"), fresh_dir(spark, "feed_volume_watermarked"))


def stream_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of question lines per language."""
    return feed_streams.stream_language_counts(
        spark, table_path(data_dir, "post_feed"), fresh_dir(spark, "language_counts"))


def stream_cohort_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded cohort averages maintained as survey files arrive."""
    return survey_streams.stream_cohort_averages(
        spark, table_path(data_dir, "activity_summary"), fresh_dir(spark, "cohort_averages"))


def stream_overdue_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions without an answer in their first 24 hours, maintained as the feed streams in."""
    return feed_streams.stream_overdue_questions(
        spark, table_path(data_dir, "post_feed"), fresh_dir(spark, "overdue_questions"))


def stream_answer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of answers per thread, each ended by half an hour of silence."""
    return thread_streams.stream_answer_bursts(
        spark, table_path(data_dir, "post_feed"), fresh_dir(spark, "answer_bursts"))


def stream_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions matched with their accepted answers as both stream in."""
    return thread_streams.stream_accepted_answers(
        spark, table_path(data_dir, "post_feed"), fresh_dir(spark, "accepted_answers"))
