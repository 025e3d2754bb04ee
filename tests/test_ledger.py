"""The ledger of written keys: what it reads and how it records."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import DataFrameWriter

from quarry.streaming.ledger import feed_ledger

SCHEMA = "feed_partition int, feed_offset long"


def test_untouched_blocks_are_not_read(spark, scratch):
    """Files of later blocks are spoilt on purpose: a batch that needs only the first block still works."""
    path = tempfile.mkdtemp(prefix="ledger-", dir=scratch)
    ledger = feed_ledger(path, block=100)
    ledger.record(spark.createDataFrame([(0, n) for n in range(0, 500, 10)], SCHEMA), 0)
    spoilt = [f for b in range(1, 5) for f in glob.glob(f"{path}/ledger_partition=0/ledger_block={b}/*.parquet")]
    assert len(spoilt) == 4
    for file in spoilt:
        with open(file, "wb") as out:
            out.write(b"made-up corruption for this test")
    batch = spark.createDataFrame([(0, n) for n in range(0, 100, 5)], SCHEMA)
    assert sorted(r.feed_offset for r in ledger.new_rows(batch, 1).collect()) == list(range(5, 100, 10))


def test_keys_are_recorded_with_one_shuffle(spark, scratch, monkeypatch):
    """Straight to the tasks that write their blocks, without another search for copies."""
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    feed_ledger(tempfile.mkdtemp(prefix="ledger-", dir=scratch)).record(spark.createDataFrame([(0, 1)], SCHEMA), 0)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_odd_keys(spark, scratch):
    """Two different records under one key both stay, and no later batch adds the key again; null keys always count as new."""
    ledger = feed_ledger(tempfile.mkdtemp(prefix="ledger-", dir=scratch))
    schema = f"{SCHEMA}, value string"
    first = ledger.new_rows(spark.createDataFrame([(0, 1, "a"), (0, 1, "a"), (0, 1, "b"), (None, 2, "c")], schema), 0)
    assert sorted(r.value for r in first.collect()) == ["a", "b", "c"]
    ledger.record(first, 0)
    later = ledger.new_rows(spark.createDataFrame([(0, 1, "a"), (0, 1, "d"), (None, 2, "c"), (0, 3, "e")], schema), 1)
    assert sorted(r.value for r in later.collect()) == ["c", "e"]
    ledger.record(later.limit(0), 1)
    assert ledger.new_rows(spark.createDataFrame([(0, 3, "e")], schema), 2).count() == 1
