"""Versions of postings over time, and what held at a moment or together.

A posting's lines in order of publication make versions: neighbouring lines with
the same content are one version, which holds from its first line until the next
version begins. Spans of one posting never overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.threads import ANSWER, QUESTION
from quarry.sources.feed import FEED_KEY

CONTENT = ["accepted_answer", "parent_id", "score", "tags"]


def posting_versions(lines: DataFrame) -> DataFrame:
    """One row per version of every posting, with the time span in which it held.

    ``lines`` are distinct postings with ``published_at``. Content that comes
    back later starts a new version; the newest version has no end.
    """
    posting = ["posting_type", "id"]
    in_time = Window.partitionBy(*posting).orderBy("published_at", *FEED_KEY)
    content = F.struct(*CONTENT)
    marked = lines.withColumn("changed", (~content.eqNullSafe(F.lag(content).over(in_time))).cast("int"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = (marked.withColumn("version", F.sum("changed").over(so_far).cast("int"))
                .groupBy(*posting, "version", *CONTENT)
                .agg(F.count("*").alias("lines"), F.min("published_at").alias("valid_from")))
    next_start = F.lead("valid_from").over(Window.partitionBy(*posting).orderBy("version"))
    return versions.withColumn("valid_to", next_start)


def question_at_answer(versions: DataFrame, answers: DataFrame) -> DataFrame:
    """Every answer row beside the question version that held when the answer was published.

    ``answers`` are keyed answer rows with ``published_at``. Answers older than
    the first version get nulls; answers without a question give no row. The
    first version is joined to all earlier answers as well, which keeps this an
    inner join on the thread: Spark can split the answers of a busy one.
    """
    questions = versions.where(F.col("posting_type") == QUESTION).select(
        F.col("id").alias("qid"), "version", F.col("score").alias("question_score"), F.col("tags").alias("question_tags"),
        "accepted_answer", "valid_from", "valid_to")
    rows = answers.select(F.col("feed_partition").alias("a_partition"), F.col("feed_offset").alias("a_offset"),
                          F.col("id").alias("answer_id"), "qid", F.col("published_at").alias("answered_at"))
    held = F.col("answered_at") >= F.col("valid_from")
    joined = rows.join(questions, "qid").where(
        (held | (F.col("version") == 1)) & (F.col("valid_to").isNull() | (F.col("answered_at") < F.col("valid_to"))))
    return joined.select("a_partition", "a_offset", "answer_id", "qid", "answered_at", F.when(held, F.col("version")).alias("question_version"),
                         *[F.when(held, F.col(c)).alias(c) for c in ("question_score", "question_tags", "accepted_answer")])


def concurrent_versions(versions: DataFrame) -> DataFrame:
    """Every question version beside each version of its answers that held at the same time.

    Spans that only touch don't pair, and versions that held for no time never
    do. The last version of a posting holds for good, so most pairs of a thread
    do overlap; they are found by a plain join on the thread, each pair once.
    """
    ever = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    q = ever.where(F.col("posting_type") == QUESTION).select(
        F.col("id").alias("qid"), F.col("version").alias("question_version"), F.col("score").alias("question_score"),
        F.col("valid_from").alias("q_from"), F.col("valid_to").alias("q_to"))
    a = ever.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("qid"), F.col("id").alias("answer_id"), F.col("version").alias("answer_version"),
        F.col("score").alias("answer_score"), F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"))
    overlap = ((F.col("a_to").isNull() | (F.col("q_from") < F.col("a_to"))) & (F.col("q_to").isNull() | (F.col("a_from") < F.col("q_to"))))
    return a.join(q, "qid").where(overlap).select(
        "qid", "question_version", "question_score", "answer_id", "answer_version", "answer_score",
        F.greatest("q_from", "a_from").alias("held_from"), F.least("q_to", "a_to").alias("held_to"))
