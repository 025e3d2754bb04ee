"""Questions, answers and threads of the forum postings.

Input is postings as parsed from the feed (``feed_partition``, ``feed_offset``,
``posting_type``, ``id``, ``accepted_answer``, ``parent_id``, ``score``, ``tags``).
A thread is keyed by ``qid``: a question's own id, an answer's parent id, or 0
for an answer without a parent.

Scale notes: per-thread results come from one aggregation by ``qid`` over
questions and answers together (:func:`thread_summary`): one scan, one
shuffle, no join, and a thread with millions of answers becomes one row,
partially aggregated on every map task first. The one row-level join
(:func:`join_questions_answers`) is split by adaptive execution where a thread is hot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.feed import FEED_KEY

QUESTION = 1
ANSWER = 2


def keyed_postings(postings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Questions and answers keyed by thread; other posting types are left out.

    ``extra`` names further posting columns to carry along (e.g. ``parent_id``).
    """
    ptype = F.col("posting_type")
    return (postings
            .where(ptype.isin(QUESTION, ANSWER))
            .select(*FEED_KEY,
                    F.when(ptype == QUESTION, F.lit("question")).otherwise(F.lit("answer"))
                    .alias("role"),
                    F.when(ptype == QUESTION, F.col("id"))
                    .otherwise(F.coalesce(F.col("parent_id"), F.lit(0).cast("bigint")))
                    .alias("qid"),
                    "id", "score", "tags", *extra))


def split_postings(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(question rows, answer rows) of keyed postings."""
    return (keyed.where(F.col("role") == "question"),
            keyed.where(F.col("role") == "answer"))


def thread_summary(keyed: DataFrame, answer_ids: bool = False,
                   min_score: int | None = None, representative: bool = True,
                   answer_predicate: Column | None = None) -> DataFrame:
    """One row per thread id from a single aggregation over questions and answers.

    Columns: ``qid``; ``rep`` (struct ``score, has_tag, tags`` of the
    representative question line, null when the thread has no question line);
    ``best`` (largest answer score, null without answers); ``answer_count``;
    with ``answer_ids`` the answer ids in ascending order; with ``min_score``
    the number of answers scoring at least that (``matching``).

    The representative question line is the one with the lowest score, then a
    null tag, then the lowest tag by code point. Both sides are folded in the
    same pass, so the feed is scanned once and a thread of any size becomes
    one row before anything else happens; ``rep`` and ``best`` are idempotent,
    so copies of records do not change them (counts and ids need distinct
    records). ``has_question`` is always present; without ``representative``
    the ``rep`` struct is left out, which keeps the aggregation hash-based.
    """
    is_q = F.col("role") == "question"
    aggs = [
        F.bool_or(is_q).alias("has_question"),
        F.max(F.when(~is_q, F.col("score"))).alias("best"),
        F.count_if(~is_q).alias("answer_count"),
    ]
    if representative:
        aggs.append(F.min(F.when(is_q, F.struct(
            F.col("score"), F.col("tags").isNotNull().alias("has_tag"), F.col("tags"))))
            .alias("rep"))
    if answer_ids:
        aggs.append(F.sort_array(F.collect_list(F.when(~is_q, F.col("id")))).alias("answer_ids"))
    if answer_predicate is None and min_score is not None:
        answer_predicate = F.col("score") >= min_score
    if answer_predicate is not None:
        aggs.append(F.count_if(~is_q & answer_predicate).alias("matching"))
    return keyed.groupBy("qid").agg(*aggs)


def floored_best(best: Column) -> Column:
    """The best answer score, never below 0 (null stays null)."""
    return F.when(best.isNotNull(), F.greatest(best, F.lit(0).cast("bigint")))


def question_representatives(keyed: DataFrame) -> DataFrame:
    """One row per question id: ``qid``, ``question_score``, ``tags``."""
    return (thread_summary(keyed).where(F.col("rep").isNotNull())
            .select("qid", F.col("rep.score").alias("question_score"),
                    F.col("rep.tags").alias("tags")))


def question_scores(keyed: DataFrame) -> DataFrame:
    """One row per question id: ``qid``, ``tags`` and ``high_score`` (null when unanswered)."""
    return (thread_summary(keyed).where(F.col("rep").isNotNull())
            .select("qid", F.col("rep.tags").alias("tags"),
                    floored_best(F.col("best")).alias("high_score")))


def thread_times(keyed: DataFrame) -> DataFrame:
    """One row per thread id with its times in microseconds, from one aggregation.

    ``keyed`` must carry ``published_at``. Columns: ``qid``, ``rep`` and ``best``
    as in :func:`thread_summary`, ``asked`` and ``answered`` (first question and
    answer row), ``last`` (newest row of either). Copies change nothing.
    """
    is_q, time = F.col("role") == "question", F.unix_micros("published_at")
    return keyed.groupBy("qid").agg(
        F.min(F.when(is_q, F.struct("score", F.col("tags").isNotNull().alias("has_tag"), "tags"))).alias("rep"),
        F.max(F.when(~is_q, F.col("score"))).alias("best"),
        F.min(F.when(is_q, time)).alias("asked"), F.min(F.when(~is_q, time)).alias("answered"), F.max(time).alias("last"))


def answer_delays(keyed: DataFrame) -> DataFrame:
    """One row per question id: ``qid``, ``tags`` and whole seconds from question to first answer (``delay``).

    ``keyed`` must carry ``published_at``. An answer published before its
    question has delay 0; unanswered questions have none. Copies change nothing.
    """
    return thread_times(keyed).where("rep IS NOT NULL").selectExpr(
        "qid", "rep.tags AS tags", "IF(answered < asked, 0L, (answered - asked) DIV 1000000) AS delay")


def open_balance(keyed: DataFrame, group: Callable[[Column], Column]) -> DataFrame:
    """Per ``group`` (an expression over ``tags``) and UTC day: questions open at the start, asked, answered, open at the end.

    ``keyed`` must carry ``published_at``. A question closes with its first
    answer, at the earliest when it opens. Every group has a row for every day
    between the first and last row of ``keyed``. Copies change nothing.
    """
    times = thread_times(keyed).select("*", F.when(F.col("rep").isNotNull(), group(F.col("rep.tags"))).alias("group"))
    # Threads without a question have no group and no events, but their days count for the calendar.
    events = times.selectExpr("`group`", "least(asked, answered) AS first", "last", """inline(array(
        struct(asked AS time, 1 AS asked, 0 AS answered),
        struct(IF(answered IS NULL, NULL, greatest(asked, answered)) AS time, 0 AS asked, 1 AS answered)))""")
    daily = (events.groupBy("group", F.expr("IF(`group` IS NULL, NULL, time) DIV 86400000000").alias("event_day"))
             .agg(F.sum("asked").alias("asked"), F.sum("answered").alias("answered"),
                  F.expr("min(first) DIV 86400000000").alias("first"), F.expr("max(last) DIV 86400000000").alias("last")))
    whole, ahead = Window.partitionBy(), Window.partitionBy("group").orderBy("event_day")  # one row per group and day
    known = (daily.select("group", "event_day", "asked", "answered", F.min("first").over(whole).alias("begin"),
                          F.max("last").over(whole).alias("end"))
             .where("event_day IS NOT NULL")
             .select("*", F.lag("event_day").over(ahead).alias("previous"), F.lead("event_day").over(ahead).alias("next")))
    # Each row also stands for the quiet days up to the next one, the first row for those before it too.
    filled = known.select("*", F.expr("explode(sequence(IF(previous IS NULL, begin, event_day), coalesce(next - 1, end)))").alias("day"))
    counts = filled.selectExpr("`group`", "day", *[f"IF(day = event_day, {c}, 0L) AS {c}" for c in ("asked", "answered")])
    closing = F.sum(F.col("asked") - F.col("answered")).over(Window.partitionBy("group").orderBy("day"))
    return counts.withColumn("closing", closing).selectExpr(
        "date_from_unix_date(CAST(day AS INT)) AS day", "`group`", "closing - asked + answered AS opening",
        "asked", "answered", "closing")


def best_answer_score(keyed: DataFrame) -> DataFrame:
    """One row per answered question: ``id``, ``tags``, ``high_score``.

    Only max and min are used, so the input may still hold redelivered copies.
    """
    return (thread_summary(keyed)
            .where(F.col("rep").isNotNull() & F.col("best").isNotNull())
            .select(F.col("qid").alias("id"), F.col("rep.tags").alias("tags"),
                    floored_best(F.col("best")).alias("high_score")))


def group_threads(keyed: DataFrame) -> DataFrame:
    """One row per answered question with its answers' ids in ascending order.

    Expects distinct records. The answer lists are built partially on each
    map task and merged per thread; only the final array of a thread sits in
    one task, because it is one output value.
    """
    summary = thread_summary(keyed, answer_ids=True)
    return (summary.where(F.col("rep").isNotNull() & (F.col("answer_count") > 0))
            .select("qid", F.col("rep.score").alias("question_score"),
                    F.col("rep.tags").alias("tags"), "answer_count", "answer_ids"))


def join_questions_answers(keyed: DataFrame) -> DataFrame:
    """Every (question row, answer row) pair of a thread (inner join on ``qid``).

    Expects distinct records. The busiest threads need no care of their own:
    adaptive execution splits their rows over several tasks.
    """
    questions, answers = split_postings(keyed)
    q = questions.select("qid", F.col("feed_partition").alias("q_partition"),
                         F.col("feed_offset").alias("q_offset"),
                         F.col("score").alias("question_score"), "tags")
    a = answers.select("qid", F.col("feed_partition").alias("a_partition"),
                       F.col("feed_offset").alias("a_offset"),
                       F.col("id").alias("answer_id"), F.col("score").alias("answer_score"))
    return a.join(q, "qid").select("qid", "q_partition", "q_offset", "question_score", "tags",
                        "a_partition", "a_offset", "answer_id", "answer_score")


def lookup_thread(keyed: DataFrame, qid: int) -> DataFrame:
    """All question-answer pairs of one thread; the filter runs before the join."""
    one = keyed.where(F.col("qid") == F.lit(qid).cast("bigint"))
    return join_questions_answers(one)


def filter_threads(keyed: DataFrame, min_score: int = 10,
                   answer_predicate: Column | None = None) -> DataFrame:
    """Threads with a question and at least one answer matching a predicate.

    The predicate is a column expression over answer rows (``id``, ``score``,
    ``tags``); by default ``score >= min_score``. Expects distinct records.
    Returns ``qid``, ``answer_count`` (all answer rows) and ``matching``.
    """
    summary = thread_summary(keyed, min_score=min_score, representative=False,
                             answer_predicate=answer_predicate)
    return (summary.where(F.col("has_question") & (F.col("matching") > 0))
            .select("qid", "answer_count", "matching"))


def orphan_answers(keyed: DataFrame) -> DataFrame:
    """Answer rows whose thread has no question row.

    ``keyed`` must carry ``parent_id`` (``keyed_postings(p, extra=("parent_id",))``).
    Question ids may repeat on the right side of the join: without a ``distinct``
    there Spark can split the busiest thread's rows.
    """
    questions, answers = split_postings(keyed)
    orphans = answers.join(questions.select("qid"), "qid", "left_anti")
    return orphans.select(*FEED_KEY, "id", "parent_id")


def thread_answer_counts(keyed: DataFrame) -> DataFrame:
    """Distribution of question ids by their number of answer rows (0 included).

    Expects distinct records.
    """
    summary = thread_summary(keyed, representative=False).where(F.col("has_question"))
    return summary.groupBy("answer_count").agg(F.count(F.lit(1)).alias("questions"))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """A one-row table with the number of rows of ``df`` (no collect)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def accepted_answer_coverage(keyed: DataFrame) -> DataFrame:
    """Per question id that names an accepted answer: its ``tags`` and whether that answer is in the thread (``found``).

    ``keyed`` must carry ``accepted_answer``. A question published on several
    lines may name several ids; ``found`` is true when any of them is the id
    of an answer line of the thread. Copies of records change nothing. The feed
    is read once, and a busy thread is spread over its answer ids first.
    """
    is_q = F.col("role") == "question"
    per_answer = keyed.groupBy("qid", F.when(is_q, F.col("accepted_answer")).otherwise(F.col("id")).alias("aid")).agg(
        F.bool_or(is_q & F.col("accepted_answer").isNotNull()).alias("named"), F.bool_or(~is_q).alias("present"),
        F.min(F.when(is_q, F.struct("score", F.col("tags").isNotNull().alias("has_tag"), "tags"))).alias("rep"))
    threads = per_answer.groupBy("qid").agg(
        F.bool_or("named").alias("naming"), F.bool_or(F.col("named") & F.col("present")).alias("found"), F.min("rep").alias("rep"))
    return threads.where("naming").select("qid", F.col("rep.tags").alias("tags"), "found")
