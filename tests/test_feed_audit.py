"""Two-level ordered scans of the feed equal a one-pass brute force."""

from __future__ import annotations

import datetime as dt
import random

from quarry import config
from quarry.operators import feed_audit


def _feed(spark, seed=5, n=600):
    rnd = random.Random(seed)
    rows, t = [], dt.datetime(2026, 3, 1)
    for p in range(3):
        off = rnd.randint(0, 50)
        for _ in range(n):
            off += rnd.choice([1, 1, 1, 2, 5])
            t += dt.timedelta(minutes=rnd.randint(0, 30))
            late = dt.timedelta(hours=rnd.choice([0] * 20 + [2, 30]))
            rows.append((p, off, t - late))
            if rnd.random() < 0.05:
                rows.append((p, off, t - late))  # a redelivered copy
    return rows


def _brute(rows):
    gaps, late = set(), set()
    for p in {r[0] for r in rows}:
        recs = sorted({(r[1], r[2]) for r in rows if r[0] == p})
        offs = [o for o, _ in recs]
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                gaps.add((p, a + 1, b - 1, b - a - 1))
        best = None
        for o, t in recs:
            if best is not None and (best - t).total_seconds() > 3600:
                late.add((p, o, t, int((best - t).total_seconds() // 1)))
            best = t if best is None or t > best else best
    return gaps, late


def test_gaps_and_late_records(spark):
    rows = _feed(spark)
    df = spark.createDataFrame(rows, "feed_partition int, feed_offset bigint, published_at timestamp")
    want_gaps, want_late = _brute(rows)
    for block in (7, 64, 1 << 16):
        gaps = {tuple(r) for r in feed_audit.offset_gaps(df, block).collect()}
        late = {tuple(r) for r in feed_audit.late_records(df, 3600, block).collect()}
        assert gaps == want_gaps
        assert late == want_late


def test_duplicates(spark):
    rows = [(0, 1, "a"), (0, 1, "a"), (0, 2, "b"), (1, 1, "c"), (1, 1, "c"), (1, 1, "c")]
    df = spark.createDataFrame(rows, "feed_partition int, feed_offset bigint, value string")
    assert sorted(tuple(r) for r in feed_audit.duplicate_records(df).collect()) == [
        (0, 1, 2), (1, 1, 3)]


def test_ordered_scans_get_more_tasks_with_more_rows(spark, monkeypatch):
    monkeypatch.setattr(config, "ROWS_PER_TASK", 100)
    feed = spark.range(5_000).selectExpr("CAST(id % 2 AS int) AS feed_partition", "id AS feed_offset", "timestamp_seconds(id) AS published_at")
    assert feed_audit._blocked_distinct(feed, 10).rdd.getNumPartitions() == 50


def test_republished_posts_ignore_copies_and_get_more_tasks_with_more_rows(spark, monkeypatch):
    monkeypatch.setattr(config, "ROWS_PER_TASK", 100)
    line = "0 AS feed_partition, id AS feed_offset, 2 AS posting_type, id div 2 AS id, 0L AS accepted_answer, 1L AS parent_id, id % 2 AS score, 'a' AS tags"
    postings = spark.range(2_000).selectExpr(*line.split(", "))
    found = feed_audit.republished_posts(postings.union(postings))
    assert found.rdd.getNumPartitions() == 40
    assert {tuple(r)[2:] for r in found.collect()} == {(2, 2)} and found.count() == 1_000
