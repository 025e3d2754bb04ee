"""Forum jobs over time: how postings changed, what held together, how fast and where answers came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.categories import category_index, category_label
from quarry.operators import kmeans, sketches, threads, versions
from quarry.plans.forum import ETA, MAX_ITERATIONS, as_points, feed_records, grid_centroids
from quarry.sources import tables
from quarry.sources.feed import FEED_KEY, distinct_records, parse_records, postings

def _timed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed postings with their publication time, redelivered copies still present."""
    return postings(parse_records(feed_records(spark, data_dir, with_time=True), keep=(*FEED_KEY, "published_at")))


def _versions(spark: SparkSession, data_dir: str, posting_type: int | None = None) -> DataFrame:
    lines = _timed_postings(spark, data_dir)
    return versions.posting_versions(distinct_records(lines if posting_type is None else lines.where(F.col("posting_type") == posting_type)))


def posting_history(spark: SparkSession, data_dir: str, table: str = "posting_history") -> DataFrame:
    """Every content that a posting has had and the time span in which it held, written to ``table``."""
    return tables.replace_table(_versions(spark, data_dir), table)


def question_at_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer beside the question as it stood when the answer was published."""
    keyed = distinct_records(threads.keyed_postings(_timed_postings(spark, data_dir), ("published_at",)))
    return versions.question_at_answer(_versions(spark, data_dir, threads.QUESTION), threads.split_postings(keyed)[1])


def concurrent_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question version beside each answer version that held at the same time."""
    return versions.concurrent_versions(_versions(spark, data_dir))


def _thread_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question and answer rows of threads, with their time; answers without a parent are left out."""
    keyed = threads.keyed_postings(_timed_postings(spark, data_dir), ("parent_id", "published_at"))
    return keyed.where((F.col("role") == "question") | F.col("parent_id").isNotNull())


def approx_active_threads(spark: SparkSession, data_dir: str, table: str = "threads_by_day") -> DataFrame:
    """Threads active each day, in the week up to it, and returning, from one stored sketch per day."""
    daily = sketches.daily_sketches(_thread_rows(spark, data_dir), "qid", "published_at")
    return sketches.active_in_week(tables.replace_table(daily, table))


def frequent_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threads that draw at least a thousandth of all answers, and about how many."""
    answers = _thread_rows(spark, data_dir).where(F.col("role") == "answer")
    return sketches.frequent_keys(distinct_records(answers.select(*FEED_KEY, "qid")), "qid", "answers")


def first_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: median seconds to the first answer and the share of questions answered within an hour."""
    keyed = threads.keyed_postings(_timed_postings(spark, data_dir), ("published_at",))
    questions = threads.answer_delays(keyed).withColumn("lang_index", category_index(F.col("tags")))
    per_language = questions.groupBy("lang_index").agg(
        F.count("*").alias("questions"), F.count("delay").alias("answered"),
        F.percentile("delay", F.lit(0.5)).cast("bigint").alias("median_seconds"),
        F.count_if(F.col("delay") <= 3600).alias("fast"))
    return per_language.select("lang_index", category_label(F.col("lang_index")).alias("language"), "questions",
                               "answered", "median_seconds", (F.col("fast") / F.col("questions")).alias("hour_share"))


def open_question_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and day: unanswered questions at the start, asked, answered, and left at the end."""
    keyed = threads.keyed_postings(_timed_postings(spark, data_dir), ("published_at",))
    balance = threads.open_balance(keyed, category_index).withColumnRenamed("group", "lang_index")
    return balance.select("day", "lang_index", category_label(F.col("lang_index")).alias("language"),
                          "opening", "asked", "answered", "closing")


def cluster_drift(spark: SparkSession, data_dir: str, since: str = "2026-03-16 00:00:00+00:00",
                  table: str = "question_clusters") -> DataFrame:
    """How well clusters of the questions asked before ``since`` still describe the newer ones.

    The centroids fitted on the older questions are saved as ``table``; all
    questions are then held against the saved ones.
    """
    times = threads.thread_times(threads.keyed_postings(_timed_postings(spark, data_dir), ("published_at",)))
    old = F.col("asked") < F.unix_micros(F.lit(since).cast("timestamp"))
    points = kmeans.counted_by_age(as_points(times.where("rep IS NOT NULL AND best IS NOT NULL").select(
        F.col("qid").alias("id"), category_index(F.col("rep.tags")).alias("lang_index"),
        threads.floored_best(F.col("best")).alias("high_score"), old.alias("old")), keep=("old",)))
    fit = kmeans.kmeans_fit(points.where("old > 0"), grid_centroids(), ETA, MAX_ITERATIONS, weight="old")
    return kmeans.drift(points, tables.replace_table(kmeans.centroid_frame(spark, fit.centroids), table))
