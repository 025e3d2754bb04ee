"""Sketch-based results lie within their stated bounds of the exact ones."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import sketches
from quarry.plans import timelines
from quarry.sources.feed import distinct_records


def exact_rows(spark, data_dir):
    rows = distinct_records(timelines._thread_rows(spark, data_dir))
    return rows.select("role", "qid", F.date_format("published_at", "yyyy-MM-dd").alias("day")).collect()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_active_and_frequent_threads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows, days = exact_rows(spark, data_dir), defaultdict(set)
    for r in rows:
        days[r.day].add(r.qid)
    got = timelines.approx_active_threads(spark, data_dir).withColumn("before", F.transform(
        F.sequence(F.lit(1), F.lit(6)), lambda i: F.date_sub("day", i).cast("string"))).collect()
    assert {str(r.day) for r in got} == set(days)
    for r in got:
        today, before = days[str(r.day)], set().union(*(days.get(d, set()) for d in r.before))
        week = len(today | before)
        assert abs(r.threads_day - len(today)) <= 0.02 * len(today) and abs(r.threads_week - week) <= 0.02 * week
        assert abs(r.returning - len(today & before)) <= 0.02 * week
    answers = Counter(r.qid for r in rows if r.role == "answer")
    n, found = sum(answers.values()), {r.qid: r.answers for r in timelines.frequent_threads(spark, data_dir).collect()}
    assert {q for q, k in answers.items() if k >= n / 1000} <= set(found)
    assert all(answers[q] >= n / 2000 and abs(k - answers[q]) <= n / 2000 for q, k in found.items())


def test_sketches_of_many_keys(spark):
    """A million keys, far more than a sketch holds, with two frequent ones."""
    rows = spark.range(1_000_000).select(F.when(F.col("id") % 100 == 0, F.lit(-1)).when(F.col("id") % 700 == 1, F.lit(-2))
                                         .otherwise(F.col("id")).alias("k"), F.timestamp_seconds(F.col("id") % 2 * 86_400).alias("t"))
    found = {r.k: r.n for r in sketches.frequent_keys(rows, "k", "n").collect()}
    assert set(found) == {-1, -2} and abs(found[-1] - 10_000) <= 500 and abs(found[-2] - 1_429) <= 500
    last = sketches.active_in_week(sketches.daily_sketches(rows, "k", "t")).orderBy(F.desc("day")).first()
    exact = rows.select("k").distinct().count()
    assert abs(last.threads_week - exact) <= 0.02 * exact
    with pytest.raises(ValueError):
        sketches.frequent_keys(rows, "k", "n", share=1e-5)
