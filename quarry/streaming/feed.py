"""Streaming jobs over the posting feed.

The feed is read with the file stream source (a Kafka source plugs in the same
way: any stream with the feed columns works). Each job runs until the
available input is consumed (``availableNow``) or, with another trigger,
continuously; its progress lives in ``<out>/checkpoint``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.categories import category_index, category_label
from quarry.operators import threads
from quarry.sources.catalog import stream_path
from quarry.sources.feed import FEED_KEY, FEED_SCHEMA, parse_records
from quarry.streaming.ledger import feed_ledger, read_batches, write_batch

POSTINGS_SCHEMA = ("feed_partition int, feed_offset bigint, posting_type int, id bigint, "
                   "accepted_answer bigint, parent_id bigint, score bigint, tags string, "
                   "published_at timestamp")
QUARANTINE_SCHEMA = ("feed_partition int, feed_offset bigint, value string, reason string, "
                     "published_at timestamp")


#: Bytes of feed files that one micro-batch takes unless the caller gives a number of files.
BATCH_BYTES = 64 << 30


def read_feed_stream(spark: SparkSession, feed_path: str, files_per_batch: int | None = None
                     ) -> DataFrame:
    """The feed at ``feed_path`` (a file, folder or glob) as a streaming DataFrame.

    Batches are bounded, so a long backlog is worked off piece by piece.
    """
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(FEED_SCHEMA).option(*bound).parquet(stream_path(feed_path))


def run_stream(stream: DataFrame, out: str, batch_fn, trigger: dict | None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(batch_fn)
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


@dataclass
class FeedIngest:
    """Folders of the ingest job: postings, quarantine, key ledger and checkpoint."""
    out: str

    @property
    def postings_path(self) -> str:
        return f"{self.out}/postings"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out}/quarantine"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Parse one micro-batch, drop already-written records, write both tables."""
        ledger = feed_ledger(f"{self.out}/ledger")
        fresh = ledger.new_rows(batch, batch_id)
        parsed = parse_records(fresh, keep=(*FEED_KEY, "published_at", "value"))
        # Only malformed lines are kept as they came; of the others the parsed columns stay.
        parsed = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        try:
            good = parsed.where(F.col("reason").isNull()).select(
                *FEED_KEY, "posting_type", "id", "accepted_answer", "parent_id", "score",
                "tags", "published_at")
            bad = parsed.where(F.col("reason").isNotNull()).select(
                *FEED_KEY, "value", "reason", "published_at")
            write_batch(good, self.postings_path, batch_id)
            write_batch(bad, self.quarantine_path, batch_id)
            ledger.record(parsed, batch_id)
        finally:
            parsed.unpersist()

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return run_stream(stream, self.out, self.process_batch, trigger)

    def postings(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.postings_path, POSTINGS_SCHEMA).drop("batch_id")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.quarantine_path, QUARANTINE_SCHEMA).drop("batch_id")


def ingest_post_feed(spark: SparkSession, feed_path: str, out: str,
                     files_per_batch: int | None = None, trigger: dict | None = None
                     ) -> FeedIngest:
    """Stream the feed into a postings table and a quarantine table, once per record."""
    job = FeedIngest(out)
    q = job.start(read_feed_stream(spark, feed_path, files_per_batch), trigger)
    if trigger is None:
        q.awaitTermination()
    return job


# ------------------------------------------------------------------ counts per batch

def counting_batch(out: str, count_fn):
    """A foreachBatch function: new records only, parsed once, and ``count_fn`` of them written per batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        ledger = feed_ledger(f"{out}/ledger")
        parsed = parse_records(ledger.new_rows(batch, batch_id), keep=(*FEED_KEY, "published_at")).persist()
        try:
            write_batch(count_fn(parsed), f"{out}/counts", batch_id)
            ledger.record(parsed, batch_id)
        finally:
            parsed.unpersist()
    return process


HOUR_MICROS = 3_600_000_000


def utc_hour(ts):
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def _hourly_counts(parsed: DataFrame) -> DataFrame:
    ptype = F.when(F.col("reason").isNull(), F.col("posting_type"))
    return (parsed.select(utc_hour(F.col("published_at")).alias("window_start"),
                          ptype.alias("posting_type"))
            .groupBy("window_start", "posting_type").agg(F.count(F.lit(1)).alias("records")))


def feed_volume_by_hour(spark: SparkSession, feed_path: str, out: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Hourly record counts by posting type; late records count in their own hour."""
    stream = read_feed_stream(spark, feed_path, files_per_batch)
    run_stream(stream, out, counting_batch(out, _hourly_counts), None).awaitTermination()
    counts = read_batches(spark, f"{out}/counts",
                          "window_start timestamp, posting_type int, records bigint")
    return (counts.groupBy("window_start", "posting_type")
            .agg(F.sum("records").cast("bigint").alias("records")))


def _language_counts(parsed: DataFrame) -> DataFrame:
    questions = parsed.where(F.col("reason").isNull() & (F.col("posting_type") == 1))
    return (questions.select(category_index(F.col("tags")).alias("lang_index"))
            .groupBy("lang_index").agg(F.count(F.lit(1)).alias("question_lines")))


def stream_language_counts(spark: SparkSession, feed_path: str, out: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Running count of question lines per language index."""
    stream = read_feed_stream(spark, feed_path, files_per_batch)
    run_stream(stream, out, counting_batch(out, _language_counts), None).awaitTermination()
    counts = read_batches(spark, f"{out}/counts", "lang_index int, question_lines bigint")
    agg = counts.groupBy("lang_index").agg(F.sum("question_lines").cast("bigint")
                                           .alias("question_lines"))
    return agg.select("lang_index", category_label(F.col("lang_index")).alias("language"),
                      "question_lines")


def feed_volume_watermarked(spark: SparkSession, feed_path: str, out: str,
                            files_per_batch: int | None = None, delay: str = "1 hour"
                            ) -> DataFrame:
    """Hourly counts by posting type, each hour closed ``delay`` after the newest time seen.

    Copies are dropped while their hour is open; records arriving after their
    hour closed are dropped. Results are appended once per closed hour by the
    file sink, which is exactly-once with the checkpoint.
    """
    stream = read_feed_stream(spark, feed_path, files_per_batch)
    parsed = parse_records(stream, keep=(*FEED_KEY, "published_at"))
    ptype = F.when(F.col("reason").isNull(), F.col("posting_type"))
    counts = (parsed.withWatermark("published_at", delay)
              .dropDuplicatesWithinWatermark(FEED_KEY)
              .groupBy(F.window("published_at", "1 hour"), ptype.alias("posting_type"))
              .agg(F.count(F.lit(1)).alias("records"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "posting_type", "records"))
    q = (counts.writeStream.outputMode("append").format("parquet")
         .option("path", f"{out}/hours").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_batches(spark, f"{out}/hours",
                        "window_start timestamp, window_end timestamp, posting_type int, "
                        "records bigint").select("window_start", "window_end", "posting_type",
                                                 "records")


# ------------------------------------------------------------------ per-question state

def best_answer_state(records: DataFrame) -> DataFrame:
    """Streaming aggregate per thread: representative question and best answer score.

    Only min and max are kept, so redelivered copies change nothing and an
    answer that arrives before its question is counted once it does.
    """
    parsed = parse_records(records)
    keyed = threads.keyed_postings(parsed.where(F.col("reason").isNull()).drop("reason"))
    is_q = F.col("role") == "question"
    rep = F.min(F.when(is_q, F.struct(F.col("score"), F.col("tags").isNotNull().alias("has_tag"),
                                      F.col("tags"))))
    best = F.max(F.when(~is_q, F.col("score")))
    return keyed.groupBy("qid").agg(rep.alias("rep"), best.alias("best"))


def stream_best_answer_scores(spark: SparkSession, feed_path: str, out: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Keep each question's best answer score current; emit changed rows per batch."""
    state = best_answer_state(read_feed_stream(spark, feed_path, files_per_batch))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("qid", F.col("rep.tags").alias("tags"),
                                 F.col("rep").isNotNull().alias("has_question"), "best"),
                    f"{out}/changes", batch_id)

    q = (state.writeStream.outputMode("update").foreachBatch(process)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return current_best_scores(spark, out)


def current_best_scores(spark: SparkSession, out: str) -> DataFrame:
    """Latest emitted row per question, answered questions only."""
    changes = read_batches(spark, f"{out}/changes",
                           "qid bigint, tags string, has_question boolean, best bigint")
    latest = changes.groupBy("qid").agg(
        F.max_by(F.struct("tags", "has_question", "best"), "batch_id").alias("s"))
    return (latest.where(F.col("s.has_question") & F.col("s.best").isNotNull())
            .select(F.col("qid").alias("id"), F.col("s.tags").alias("tags"),
                    F.greatest(F.col("s.best"), F.lit(0).cast("bigint")).alias("high_score")))


def stream_overdue_questions(spark: SparkSession, feed_path: str, out: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Questions that got no answer within 24 hours, by the newest publication time seen.

    The state holds three times per thread, all minima or maxima, so copies
    change nothing, and an answer may arrive before its question or late.
    Records outside any thread count, under a null ``qid``, towards the newest time.
    """
    parsed = parse_records(read_feed_stream(spark, feed_path, files_per_batch), keep=("published_at",))
    kind = F.when(F.col("reason").isNull(), F.col("posting_type"))
    qid = (F.when(kind == threads.QUESTION, F.col("id"))
           .when(kind == threads.ANSWER, F.coalesce("parent_id", F.lit(0).cast("bigint"))))
    state = parsed.groupBy(qid.alias("qid")).agg(
        F.min(F.when(kind == threads.QUESTION, F.col("published_at"))).alias("asked_at"),
        F.min(F.when(kind == threads.ANSWER, F.col("published_at"))).alias("first_answer_at"),
        F.max("published_at").alias("newest"))
    q = (state.writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out}/changes", batch_id))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    changes = read_batches(spark, f"{out}/changes",
                           "qid bigint, asked_at timestamp, first_answer_at timestamp, newest timestamp")
    latest = changes.groupBy("qid").agg(F.max_by(F.struct("asked_at", "first_answer_at"), "batch_id").alias("s"))
    newest = changes.agg(F.unix_micros(F.max("newest"))).first()[0]
    due = F.col("s.asked_at") + F.expr("INTERVAL 24 HOURS")
    return (latest.where((due <= F.timestamp_micros(F.lit(newest).cast("bigint")))
                         & (F.col("s.first_answer_at").isNull() | (F.col("s.first_answer_at") > due)))
            .select(F.col("qid").alias("id"), "s.asked_at", "s.first_answer_at"))
