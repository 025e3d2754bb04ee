"""Every job with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import (accounts, accounts_sql, feed, forum, forum_sql, messages, messages_sql,
                          streams, survey, survey_sql, timelines)
from tests.oracle import assert_same_rows

CASES = [
    (forum.parse_post_lines, forum_sql.PARSE_POST_LINES),
    (forum.malformed_post_lines, forum_sql.MALFORMED_POST_LINES),
    (feed.duplicate_feed_records, forum_sql.DUPLICATE_FEED_RECORDS),
    (feed.feed_offset_gaps, forum_sql.FEED_OFFSET_GAPS),
    (feed.late_feed_records, forum_sql.LATE_FEED_RECORDS),
    (forum.republished_posts, forum_sql.REPUBLISHED_POSTS),
    (forum.keyed_postings, forum_sql.KEYED_POSTINGS),
    (forum.join_questions_answers, forum_sql.JOIN_QUESTIONS_ANSWERS),
    (forum.group_threads, forum_sql.GROUP_THREADS),
    (forum.best_answer_score, forum_sql.BEST_ANSWER_SCORE),
    (forum.count_scored, forum_sql.COUNT_SCORED),
    (forum.filter_threads, forum_sql.FILTER_THREADS),
    (forum.lookup_thread, forum_sql.LOOKUP_THREAD),
    (forum.orphan_answers, forum_sql.ORPHAN_ANSWERS),
    (forum.thread_answer_counts, forum_sql.THREAD_ANSWER_COUNTS),
    (forum.encode_language, forum_sql.ENCODE_LANGUAGE),
    (forum.vectorize_questions, forum_sql.VECTORIZE_QUESTIONS),
    (forum.accepted_answer_coverage, forum_sql.ACCEPTED_ANSWER_COVERAGE),
    (forum.top_questions_by_score, forum_sql.TOP_QUESTIONS_BY_SCORE),
    (forum.language_support_summary, forum_sql.LANGUAGE_SUPPORT_SUMMARY),
    (forum.unanswered_by_language, forum_sql.UNANSWERED_BY_LANGUAGE),
    (forum.median_score_by_language, forum_sql.MEDIAN_SCORE_BY_LANGUAGE),
    (forum.dominant_language_by_score, forum_sql.DOMINANT_LANGUAGE_BY_SCORE),
    (forum.mean_point_by_language, forum_sql.MEAN_POINT_BY_LANGUAGE),
    (forum.centroid_distances, forum_sql.CENTROID_DISTANCES),
    (forum.assign_clusters, forum_sql.ASSIGN_CLUSTERS),
    (forum.kmeans_step, forum_sql.KMEANS_STEP),
    (forum.cluster_summary, forum_sql.CLUSTER_SUMMARY),
    (forum.kmeans_fit, forum_sql.KMEANS_FIT),
    (forum.kmeans_trace, forum_sql.KMEANS_TRACE),
    (forum.kmeans_small_spread, forum_sql.KMEANS_SMALL_SPREAD),
    (forum.format_cluster_report, forum_sql.FORMAT_CLUSTER_REPORT),
    (survey.respondent_summary, survey_sql.RESPONDENT_SUMMARY),
    (survey.cohort_averages, survey_sql.COHORT_AVERAGES),
    (survey.cohort_averages_sql, survey_sql.COHORT_MEANS),
    (survey.cohort_averages_typed, survey_sql.COHORT_AVERAGES),
    (survey.udf_round_cohorts, survey_sql.COHORT_AVERAGES),
    (survey.classify_activity_columns, survey_sql.CLASSIFY_ACTIVITY_COLUMNS),
    (survey.unpivot_activities, survey_sql.UNPIVOT_ACTIVITIES),
    (survey.label_respondents, survey_sql.LABEL_RESPONDENTS),
    (survey.survey_null_audit, survey_sql.SURVEY_NULL_AUDIT),
    (survey.quarantined_respondents, survey_sql.QUARANTINED_RESPONDENTS),
    (survey.duplicate_respondents, survey_sql.DUPLICATE_RESPONDENTS),
    (survey.reconcile_cohort_variants, survey_sql.RECONCILE_COHORT_VARIANTS),
    (survey.join_cohorts_using, survey_sql.JOIN_COHORTS_USING),
    (survey.weighted_cohort_averages, survey_sql.WEIGHTED_COHORT_AVERAGES),
    (survey.cohort_activity_means, survey_sql.COHORT_ACTIVITY_MEANS),
    (messages.concat_by_key, messages_sql.CONCAT_BY_KEY),
    (messages.map_groups_concat, messages_sql.CONCAT_BY_KEY),
    (messages.custom_concat_aggregate, messages_sql.CONCAT_BY_KEY),
    (accounts.flatten_subscriptions, accounts_sql.FLATTEN_SUBSCRIPTIONS),
    (accounts.join_subscription_locations, accounts_sql.JOIN_SUBSCRIPTION_LOCATIONS),
    (accounts.subscriptions_without_location, accounts_sql.SUBSCRIPTIONS_WITHOUT_LOCATION),
    (streams.ingest_post_feed, forum_sql.INGEST_POST_FEED),
    (streams.stream_best_answer_scores, forum_sql.BEST_ANSWER_SCORE),
    (streams.feed_volume_by_hour, forum_sql.FEED_VOLUME_BY_HOUR),
    (streams.stream_language_counts, forum_sql.STREAM_LANGUAGE_COUNTS),
    (streams.stream_cohort_averages, survey_sql.COHORT_AVERAGES),
    (streams.stream_overdue_questions, forum_sql.OVERDUE_QUESTIONS),
    (timelines.posting_history, forum_sql.POSTING_HISTORY),
    (timelines.question_at_answer, forum_sql.QUESTION_AT_ANSWER),
    (timelines.concurrent_versions, forum_sql.CONCURRENT_VERSIONS),
    (streams.stream_answer_bursts, forum_sql.ANSWER_BURSTS),
    (streams.stream_accepted_answers, forum_sql.ACCEPTED_ANSWERS),
    (survey.cohort_subtotals, survey_sql.COHORT_SUBTOTALS),
    (timelines.first_answer_times, forum_sql.FIRST_ANSWER_TIMES),
    (timelines.open_question_balance, forum_sql.OPEN_QUESTION_BALANCE),
    (timelines.cluster_drift, forum_sql.CLUSTER_DRIFT),
    (survey.activity_pairs, survey_sql.ACTIVITY_PAIRS),
    (forum.range_partition_points, forum_sql.RANGE_PARTITION_POINTS),
    (accounts.nest_subscriptions, accounts_sql.NEST_SUBSCRIPTIONS),
    (accounts.town_travel_matrix, accounts_sql.TOWN_TRAVEL_MATRIX),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
