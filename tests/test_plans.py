"""Physical plans: no Python in the main jobs, pruned scans, partial aggregates."""

from __future__ import annotations


from pyspark.sql import functions as F

from quarry.operators import kmeans as km
from quarry.config import session_conf
from quarry.plans import forum, survey


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_scoring_and_cohorts(spark, sf001):
    for df in (forum.best_answer_score(spark, sf001), forum.question_points(spark, sf001),
               survey.cohort_averages(spark, sf001), forum.cluster_summary(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(forum.best_answer_score(spark, sf001))
    assert "published_at" not in plan
    labels = _plan(survey.label_respondents(spark, sf001))
    assert "t010101" not in labels


def test_scoring_skips_redelivery_shuffle(spark, sf001):
    # Only the two per-thread aggregates shuffle; no exchange on the feed key.
    plan = _plan(forum.best_answer_score(spark, sf001))
    assert "hashpartitioning(feed_partition" not in plan


def test_assignment_does_not_shuffle(spark, sf001):
    pts = forum.question_points(spark, sf001)
    base = _plan(pts).count("Exchange")
    assigned = _plan(km.assign_clusters(pts, km.grid_centroids()))
    assert assigned.count("Exchange") == base


def test_kmeans_step_aggregates_partially(spark, sf001):
    pts = km.weighted_points(forum.question_points(spark, sf001))
    plan = _plan(km.kmeans_step(pts, km.grid_centroids(), "weight"))
    assert "partial_sum" in plan


def _final_plan(df) -> str:
    # Run the query, then read the adaptive plan as executed (reused
    # exchanges show up as such only there).
    df.collect()
    text = _plan(df)
    return text.split("== Initial Plan ==")[0]


def test_per_thread_results_scan_the_feed_once(spark, sf001):
    for df in (forum.best_answer_score(spark, sf001), forum.group_threads(spark, sf001),
               forum.language_support_summary(spark, sf001)):
        assert _final_plan(df).count("FileScan parquet") == 1


def test_sampling_limits_groups_before_the_shuffle(spark, sf001):
    from quarry.operators.sampling import sample_per_group
    pts = forum.question_points(spark, sf001).withColumn("lang_index", F.col("x") / 50_000)
    plan = _plan(sample_per_group(pts, "lang_index", 3, check=False))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_spark_splits_the_busiest_thread(spark, sf001):
    """With thresholds low enough for small tables both joins on the thread id run as skew joins."""
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    with session_conf(spark, low):
        for job in (forum.join_questions_answers, forum.orphan_answers):
            df = job(spark, sf001)
            df.write.format("noop").mode("overwrite").save()
            assert "skew=true" in _final_plan(df), job.__name__

