"""Streaming jobs over threads: bursts of answers, and accepted answers matched as both sides arrive."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from quarry.config import ship_by_value
from quarry.operators.threads import ANSWER, keyed_postings
from quarry.sources.feed import FEED_KEY, parse_records
from quarry.streaming.feed import counting_batch, read_feed_stream, run_stream
from quarry.streaming.ledger import read_batches

#: Silence that ends a burst, in microseconds.
SILENCE = 30 * 60 * 1_000_000
#: Groups of answer ids in which questions wait for their accepted answers, and answers for their questions.
GROUPS = 1024
#: What is kept of a waiting record, as whole numbers; ``answer_id`` is a question's accepted answer or an answer's own id.
RECORD = ["new", "question", "partition", "offset", "qid", "answer_id", "micros"]
NEW, QUESTIONS, PARTITION, OFFSET, QID, ANSWER_ID, MICROS = range(len(RECORD))
#: Stands for a missing partition or offset, since whole numbers of a matrix have no null.
MISSING = -(1 << 63)
PAIR = ["q_partition", "q_offset", "a_partition", "a_offset", "qid", "answer_id", "asked_at", "answered_at"]


def _slots(parsed: DataFrame) -> DataFrame:
    """Answers of one thread within one half hour: they surely belong to one burst.

    A thread has at most one row per half hour, however many answers it draws.
    """
    answers = parsed.where(F.col("reason").isNull() & (F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull())
    slot = F.floor(F.unix_micros("published_at") / SILENCE)
    return answers.groupBy(F.col("parent_id").alias("qid"), slot.alias("slot")).agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last"), F.count("*").alias("answers"))


def merged_bursts(slots: DataFrame) -> DataFrame:
    """One row per burst from the half-hour rows of all batches so far."""
    whole = slots.groupBy("qid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("answers").alias("answers"))
    in_time = Window.partitionBy("qid").orderBy("slot")
    silent = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time)) > SILENCE
    numbered = whole.withColumn("begins", F.coalesce(silent, F.lit(True)).cast("int")).withColumn(
        "burst", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("qid", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("answers").alias("answers")).drop("burst")


def stream_answer_bursts(spark: SparkSession, feed_path: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Bursts of answers per thread, each ended by half an hour of silence.

    Each batch adds its half-hour rows once; the table merges them when read.
    An answer may be late by any time: it extends, joins or merges bursts, and
    the result does not depend on how the feed was cut into batches.
    """
    stream = read_feed_stream(spark, feed_path, files_per_batch)
    run_stream(stream, out, counting_batch(out, _slots), None).awaitTermination()
    return merged_bursts(read_batches(spark, f"{out}/counts", "qid bigint, slot bigint, first timestamp, last timestamp, answers bigint"))


def _matches(questions: np.ndarray, answers: np.ndarray, apart: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of questions and of their accepted answers, side by side, in pieces of about a million candidates."""
    answers = answers[np.argsort(answers[:, ANSWER_ID], kind="stable")]
    first = np.searchsorted(answers[:, ANSWER_ID], questions[:, ANSWER_ID])
    counts = np.searchsorted(answers[:, ANSWER_ID], questions[:, ANSWER_ID], "right") - first
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // 1_000_000)) + 1
    for piece in np.split(np.arange(len(questions)), cuts):
        n = counts[piece]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q, a = questions[np.repeat(piece, n)], answers[np.repeat(first[piece], n) + nth]
        fits = (q[:, QID] == a[:, QID]) & (abs(q[:, MICROS] - a[:, MICROS]) <= apart) & ((q[:, NEW] | a[:, NEW]) == 1)
        yield q[fits], a[fits]


def _match_group(apart: int, late: int) -> Callable[..., Iterator[pd.DataFrame]]:
    """Matches the new records of a group with each other and with those remembered, and forgets the old ones."""
    def match(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = np.frombuffer(bytes(state.get[0]), np.int64).reshape(-1, len(RECORD)).copy() if state.exists else np.empty((0, len(RECORD)), np.int64)
        known[:, NEW] = 0
        rows = np.concatenate([known, *(batch[RECORD].to_numpy(np.int64) for batch in batches)])
        # Of a record's copies the first stays: the remembered one, if there is one.
        rows = rows[np.lexsort((rows[:, NEW], rows[:, OFFSET], rows[:, PARTITION], rows[:, QUESTIONS]))]
        key = rows[:, [QUESTIONS, PARTITION, OFFSET]]
        rows = np.concatenate([rows[:1], rows[1:][(key[1:] != key[:-1]).any(axis=1)]])
        asked = rows[:, QUESTIONS] == 1
        for q, a in _matches(rows[asked], rows[~asked], apart):
            yield pd.DataFrame(np.column_stack([q[:, [PARTITION, OFFSET]], a[:, [PARTITION, OFFSET]], q[:, [QID, ANSWER_ID, MICROS]], a[:, [MICROS]]]),
                               columns=PAIR)
        # From the next batch on, Spark drops what is older than the newest record by more than ``late``.
        newest = rows[:, MICROS].max(initial=0)
        closed = max(state.getCurrentWatermarkMs() * 1000, newest // 1000 * 1000 - late)
        rows = rows[rows[:, MICROS] + apart >= closed]
        if len(rows):
            state.update((rows.tobytes(),))
            state.setTimeoutTimestamp(int(rows[:, MICROS].max() + apart) // 1000 + 1)
        elif state.exists:
            state.remove()
    return match


def stream_accepted_answers(spark: SparkSession, feed_path: str, out: str, files_per_batch: int | None = None,
                            apart: str = "7 days", late: str = "7 days") -> DataFrame:
    """Questions matched with their accepted answers as both stream in, whichever comes first.

    Both must be published within ``apart``. Records are kept only until no
    partner can come any more: those older by more than ``late`` than the
    newest one seen are dropped. The state has one row per group of answer ids,
    not per record, so keeping a record costs a few bytes. The file sink and
    the checkpoint keep every pair once, also over restarts.
    """
    ship_by_value(sys.modules[__name__])
    length = lambda interval: F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {interval}"))
    apart_micros, late_micros = spark.range(1).select(length(apart), length(late)).first()
    parsed = parse_records(read_feed_stream(spark, feed_path, files_per_batch), keep=(*FEED_KEY, "published_at"))
    keyed = keyed_postings(parsed.where("reason IS NULL AND published_at IS NOT NULL"), ("accepted_answer", "published_at"))
    asked = F.col("role") == "question"
    records = keyed.withColumn("answer_id", F.when(asked, F.col("accepted_answer")).otherwise(F.col("id"))).where("answer_id IS NOT NULL")
    place = [F.coalesce(F.col(k).cast("bigint"), F.lit(MISSING)) for k in FEED_KEY]
    columns = [F.lit(1), asked.cast("bigint"), *place, F.col("qid"), F.col("answer_id"), F.unix_micros("published_at")]
    grouped = records.withWatermark("published_at", late).select(
        F.pmod(F.xxhash64("answer_id"), F.lit(GROUPS)).alias("answers"), "published_at",
        *[c.cast("bigint").alias(name) for c, name in zip(columns, RECORD, strict=True)])
    pairs = grouped.groupBy("answers").applyInPandasWithState(
        _match_group(apart_micros, late_micros), ", ".join(f"{c} bigint" for c in PAIR), "records binary", "append", "EventTimeTimeout")
    there = lambda c: F.nullif(F.col(c), F.lit(MISSING))
    pairs = pairs.withColumns({c: there(c).cast("int") for c in ("q_partition", "a_partition")} | {c: there(c) for c in ("q_offset", "a_offset")}
                              | {c: F.timestamp_micros(c) for c in ("asked_at", "answered_at")})
    (pairs.writeStream.outputMode("append").format("parquet").option("path", f"{out}/pairs")
     .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return read_batches(spark, f"{out}/pairs", "q_partition int, q_offset bigint, a_partition int, a_offset bigint, qid bigint, "
                        "answer_id bigint, asked_at timestamp, answered_at timestamp").select(*PAIR)
