"""Posting versions over time, on small made-up feeds with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.feed_audit import delivery_difference
from quarry.operators.threads import keyed_postings, split_postings
from quarry.operators.versions import concurrent_versions, posting_versions, question_at_answer

SCHEMA = ("feed_partition int, feed_offset long, published_at timestamp, posting_type int, id long, "
          "accepted_answer long, parent_id long, score long, tags string")


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 0, minute)


def lines(spark):
    """Question 1 changes its score at minutes 10 and 20, and twice at 30; answer 50 is edited at 25."""
    question = [(0, 10), (5, 10), (10, 11), (20, 12), (30, 13), (30, 14)]
    rows = [(0, i, at(m), 1, 1, None, None, score, "Java") for i, (m, score) in enumerate(question)]
    answers = [(100, 0, 49), (101, 10, 50), (102, 25, 50), (103, 30, 51), (104, 5, 52)]
    rows += [(0, i, at(m), 2, n, None, 1 if n < 52 else 2, i, None) for i, m, n in answers]
    return spark.createDataFrame([*rows, (1, 1, at(3), 1, 3, None, None, 1, None), (1, 2, at(1), 2, 60, None, 3, 1, None)], SCHEMA)


def test_answers_see_the_question_of_their_time(spark):
    rows = lines(spark)
    answers = split_postings(keyed_postings(rows, ("published_at",)))[1]
    got = question_at_answer(posting_versions(rows), answers).select("a_offset", "question_version", "question_score")
    assert sorted(map(tuple, got.collect())) == [(2, None, None), (100, 1, 10), (101, 2, 11), (102, 3, 12), (103, 5, 14)]


def test_versions_pair_only_while_both_held(spark):
    got = concurrent_versions(posting_versions(lines(spark))).where("answer_id = 50").select(
        "question_version", "answer_version", F.minute("held_from"), F.minute("held_to"))
    assert sorted(map(tuple, got.collect())) == [(2, 1, 10, 20), (3, 1, 20, 25), (3, 2, 25, 30), (5, 2, 30, None)]


def test_busy_threads_are_split(spark):
    """The answers of a thread with most of the rows run in more than one task of the join."""
    versions = posting_versions(lines(spark))
    busy = spark.range(400_000).select(
        F.lit(0).alias("feed_partition"), F.col("id").alias("feed_offset"), F.sha2(F.col("id").cast("string"), 256).alias("pad"), "id",
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("qid"), F.lit(at(15)).alias("published_at"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = question_at_answer(versions, busy)
        assert len(joined.collect()) == 360_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_delivery_difference_counts_copies(spark):
    schema = "part int, line string"
    first = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (3, "same")], schema)
    second = spark.createDataFrame([(3, "same"), (1, "a"), (1, "B"), (2, None), (2, None)], schema)
    got = {tuple(r) for r in delivery_difference(first, second).collect()}
    assert got == {(1, "a", 2, 1), (1, "b", 1, 0), (1, "B", 0, 1), (2, None, 1, 2)}
    assert delivery_difference(first, first.repartition(3)).count() == 0
