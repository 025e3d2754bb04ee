"""Streaming jobs: several batches, redeliveries across batches, stops and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from quarry.sources.feed import FEED_KEY, distinct_records, malformed_lines, parse_post_lines
from quarry.streaming import feed as feed_streams
from quarry.streaming import survey as survey_streams
from quarry.streaming import threads as thread_streams
from quarry.operators import cohorts, threads


def _write_parts(rows_by_file, folder):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("feed_partition", pa.int32()), ("feed_offset", pa.int64()),
                        ("published_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    for i, rows in enumerate(rows_by_file):
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
        pq.write_table(table, f"{folder}/part-{i:03d}.parquet")


def _feed_files(spark, sf001):
    # The small feed cut into three files by offset, with copies of some records
    # repeated in later files (redeliveries that cross batch boundaries).
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/post_feed.parquet")
            .orderBy("feed_partition", "feed_offset").collect()]
    thirds = [rows[i::3] for i in range(3)]
    thirds[2] = thirds[2] + thirds[0][:50]
    thirds[1] = thirds[1] + thirds[0][50:80]
    return rows, thirds


def test_ingest_once_across_batches_and_restart(spark, sf001, scratch):
    rows, thirds = _feed_files(spark, sf001)
    src = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    out = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    _write_parts(thirds[:2], src)
    feed_streams.ingest_post_feed(spark, src, out, files_per_batch=1)
    _write_parts(thirds, src)  # a third file arrives after a stop
    job = feed_streams.ingest_post_feed(spark, src, out, files_per_batch=1)
    # Replaying the last batch (a retry after a crash) must not add rows.
    last = spark.read.parquet(f"{src}/part-002.parquet")
    batches = sorted(int(p.split("=")[1]) for p in os.listdir(job.postings_path))
    job.process_batch(last, batches[-1])
    everything = spark.read.parquet(f"{sf001}/post_feed.parquet")
    want = parse_post_lines(distinct_records(everything))
    got = job.postings(spark).drop("published_at")
    assert got.count() == want.count()
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0
    bad = job.quarantine(spark)
    assert bad.count() == malformed_lines(distinct_records(everything)).count()
    assert bad.groupBy(*FEED_KEY).count().where("count > 1").count() == 0


def test_best_scores_stream_matches_batch(spark, sf001, scratch):
    _, thirds = _feed_files(spark, sf001)
    src = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    out = tempfile.mkdtemp(prefix="best-", dir=scratch)
    _write_parts(thirds, src)
    got = feed_streams.stream_best_answer_scores(spark, src, out, files_per_batch=1)
    everything = spark.read.parquet(f"{sf001}/post_feed.parquet")
    want = threads.best_answer_score(threads.keyed_postings(parse_post_lines(everything)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_counts_streams_match_batch(spark, sf001, scratch):
    _, thirds = _feed_files(spark, sf001)
    src = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    _write_parts(thirds, src)
    hours = feed_streams.feed_volume_by_hour(spark, src, tempfile.mkdtemp(dir=scratch), 1)
    everything = distinct_records(spark.read.parquet(f"{sf001}/post_feed.parquet"))
    assert hours.agg(F.sum("records")).first()[0] == everything.count()
    langs = feed_streams.stream_language_counts(spark, src, tempfile.mkdtemp(dir=scratch), 1)
    questions = parse_post_lines(everything).where("posting_type = 1").count()
    assert langs.agg(F.sum("question_lines")).first()[0] == questions


def test_cohort_stream_matches_batch(spark, sf001, scratch):
    src = tempfile.mkdtemp(prefix="survey-", dir=scratch)
    survey = spark.read.parquet(f"{sf001}/activity_summary.parquet")
    table = survey.toPandas()
    # Three arriving files; the last repeats some respondents of the first.
    parts = [table.iloc[0::3], table.iloc[1::3], table.iloc[2::3]]
    parts[2] = parts[2]._append(parts[0].head(20))
    for i, p in enumerate(parts):
        p.to_parquet(f"{src}/part-{i}.parquet", index=False)
    got = survey_streams.stream_cohort_averages(spark, src, tempfile.mkdtemp(dir=scratch), 1)
    want = cohorts.cohort_averages(cohorts.respondent_summary(survey))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_hours_are_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from quarry.config import session_conf
    from quarry.streaming.feed import utc_hour
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 10, 47, 5),)], "t timestamp")
    with session_conf(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        got = df.select(F.unix_micros(utc_hour(F.col("t"))).alias("h")).first()["h"]
    base = df.select(F.unix_micros("t").alias("m")).first()["m"]
    assert got == base - base % 3_600_000_000


def test_watermarked_hours_close_one_hour_after_newest(spark, sf001, scratch):
    from quarry.sources.feed import parse_records
    from quarry.streaming.feed import utc_hour
    src = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    _write_parts([[tuple(r) for r in spark.read.parquet(f"{sf001}/post_feed.parquet").collect()]],
                 src)
    got = feed_streams.feed_volume_watermarked(spark, src, tempfile.mkdtemp(dir=scratch))
    recs = distinct_records(spark.read.parquet(f"{sf001}/post_feed.parquet"))
    newest = recs.agg(F.max("published_at")).first()[0]
    parsed = parse_records(recs, keep=("published_at",))
    want = (parsed.select(utc_hour(F.col("published_at")).alias("window_start"),
                          F.when(F.col("reason").isNull(), F.col("posting_type")).alias("pt"))
            .groupBy("window_start", "pt").count()
            .where(F.col("window_start") + F.expr("INTERVAL 2 HOURS") <= F.lit(newest)))
    def key(t):
        return (t[0], -1 if t[1] is None else t[1])
    assert sorted(((r[0], r[2], r[3]) for r in got.collect()), key=key) == sorted(
        (tuple(r) for r in want.collect()), key=key)


def test_stop_between_postings_and_ledger(spark, sf001, scratch, monkeypatch):
    """A batch that was written but not recorded is done again after the restart, without doubled rows."""
    import pytest

    from quarry.streaming.ledger import KeyLedger
    _, thirds = _feed_files(spark, sf001)
    src, out = (tempfile.mkdtemp(dir=scratch) for _ in range(2))
    _write_parts(thirds, src)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(KeyLedger, "record", stop)
        feed_streams.ingest_post_feed(spark, src, out, files_per_batch=1)
    got = feed_streams.ingest_post_feed(spark, src, out, files_per_batch=1).postings(spark)
    want = parse_post_lines(distinct_records(spark.read.parquet(f"{sf001}/post_feed.parquet")))
    assert got.count() == want.count() == got.select(*FEED_KEY).distinct().count()


def test_late_record_is_dropped_once_its_hour_is_closed(spark, scratch):
    """Made-up records: hour 0 closes when 03:00 has been seen, so the last one comes too late for it."""
    import datetime as dt

    def at(hour, minute, offset):
        return (0, offset, dt.datetime(2026, 3, 1, hour, minute, tzinfo=dt.timezone.utc), f"1,{offset},,,5,Java")

    src = tempfile.mkdtemp(prefix="late-", dir=scratch)
    _write_parts([[at(0, 5, 1), at(0, 50, 2)], [at(3, 0, 3)], [at(3, 10, 4)], [at(0, 10, 5), at(6, 0, 6)]], src)
    for i in range(4):  # the stream takes files in the order of their times
        os.utime(f"{src}/part-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    got = feed_streams.feed_volume_watermarked(spark, src, tempfile.mkdtemp(dir=scratch), files_per_batch=1)
    counts = {r["h"]: r["records"] for r in got.selectExpr("hour(window_start) AS h", "records").collect()}
    assert counts == {0: 2, 3: 2}


def test_overdue_questions_over_several_batches(spark, sf001, scratch):
    from quarry.plans import forum_sql
    from tests.oracle import assert_same_rows
    _, thirds = _feed_files(spark, sf001)
    src = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    _write_parts(thirds, src)
    got = feed_streams.stream_overdue_questions(spark, src, tempfile.mkdtemp(dir=scratch), 1)
    assert_same_rows(got, forum_sql.OVERDUE_QUESTIONS, sf001)


def test_local_work_folders_are_refused_on_a_cluster():
    from quarry.config import shared_storage
    assert shared_storage("file:/tmp/w", "local[8]") and shared_storage("hdfs://name/w", "yarn")
    assert not shared_storage("file:/tmp/w", "yarn") and not shared_storage("/tmp/w", "spark://host:7077")


def _at(minutes):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_bursts_do_not_depend_on_the_cut(spark, scratch):
    """Answers 40 minutes apart make two bursts until one between them arrives, batches later."""
    times = {10: 0, 11: 40, 12: 70, 13: 200, 14: 20, 15: 101, 16: 230}
    rows = [(0, offset, _at(minute), f"2,{offset},,7,1") for offset, minute in times.items()]
    rows += [(0, 30, _at(5), "2,30,,,1"), (0, 31, _at(5), "1,7,,,1")]
    want = {(7, _at(0), _at(70), 4), (7, _at(101), _at(101), 1), (7, _at(200), _at(230), 2)}
    for cut in ([rows], [rows[:2], rows[2:4] + rows[:1], rows[4:]], [[r] for r in reversed(rows)]):
        src = tempfile.mkdtemp(prefix="feed-", dir=scratch)
        _write_parts(cut, src)
        got = thread_streams.stream_answer_bursts(spark, src, tempfile.mkdtemp(dir=scratch), files_per_batch=1)
        cols = ["qid", F.unix_micros("burst_start"), F.unix_micros("burst_end"), "answers"]
        micros = lambda t: round(t.timestamp() * 1_000_000)
        assert {tuple(r) for r in got.select(*cols).collect()} == {(q, micros(a), micros(b), n) for q, a, b, n in want}


def test_accepted_answers_match_in_either_order_across_batches_and_restart(spark, scratch):
    day = 24 * 60
    question, answer = (0, 1, _at(0), "1,7,70,,1,Java"), (0, 2, _at(3 * day), "2,70,,7,5")
    early_answer, its_question = (0, 3, _at(4 * day), "2,80,,8,5"), (0, 4, _at(5 * day), "1,8,80,,1,Java")
    others = [(0, 5, _at(5 * day), "2,71,,7,5"), (0, 6, _at(9 * day), "2,70,,7,5"), (0, 7, _at(9 * day), "2,80,,9,5")]
    src, out = tempfile.mkdtemp(prefix="feed-", dir=scratch), tempfile.mkdtemp(dir=scratch)
    parts = [[question, early_answer], [answer, its_question], [answer, *others], [question, its_question]]
    _write_parts(parts[:2], src)
    thread_streams.stream_accepted_answers(spark, src, out, files_per_batch=1)
    _write_parts(parts, src)  # copies and new answers arrive after a stop
    got = thread_streams.stream_accepted_answers(spark, src, out, files_per_batch=1)
    assert sorted((r.q_offset, r.a_offset, r.qid, r.answer_id) for r in got.collect()) == [(1, 2, 7, 70), (4, 3, 8, 80)]


def test_old_records_leave_the_state_of_the_join(spark, scratch):
    """Two months of questions and answers that never match: the state keeps the weeks that still could."""
    src, out = tempfile.mkdtemp(prefix="feed-", dir=scratch), tempfile.mkdtemp(dir=scratch)
    _write_parts([[(0, d * 10 + i, _at(d * 1440 + i), f"{1 + i % 2},{d * 10 + i},5000,{i % 2 or ''},1,Java") for i in range(10)]
                  for d in range(60)], src)
    kept = []

    class Rows(StreamingQueryListener):
        def onQueryStarted(self, event): pass
        def onQueryTerminated(self, event): pass
        def onQueryProgress(self, event): kept.append(max(s.numRowsTotal for s in event.progress.stateOperators))

    listener = Rows()
    spark.streams.addListener(listener)
    try:
        thread_streams.stream_accepted_answers(spark, src, out, files_per_batch=6)
    finally:
        time.sleep(1)
        spark.streams.removeListener(listener)
    assert kept and max(kept) <= 10 * 25 < 10 * 60  # both sides, a week each way and a batch


def test_state_of_accepted_answers_has_no_row_per_record(spark, scratch):
    """Made-up answers and questions of one day: all could still match, and the state groups them."""
    src, out = tempfile.mkdtemp(prefix="feed-", dir=scratch), tempfile.mkdtemp(dir=scratch)
    n = 3 * thread_streams.GROUPS
    answers = [(0, i, _at(i % 1440), f"2,{n + i},,{i},5") for i in range(n)]
    questions = [(1, i, _at(i % 1440), f"1,{i},{n + i},,1,Java") for i in range(n)]
    _write_parts([answers, questions], src)
    rows = []

    class Rows(StreamingQueryListener):
        def onQueryStarted(self, event): pass
        def onQueryTerminated(self, event): pass
        def onQueryProgress(self, event): rows.append(max(s.numRowsTotal for s in event.progress.stateOperators))

    listener = Rows()
    spark.streams.addListener(listener)
    try:
        got = thread_streams.stream_accepted_answers(spark, src, out, files_per_batch=1)
    finally:
        time.sleep(1)
        spark.streams.removeListener(listener)
    assert got.where("a_offset = q_offset AND answer_id = qid + %d" % n).count() == got.count() == n
    assert rows and max(rows) <= thread_streams.GROUPS
