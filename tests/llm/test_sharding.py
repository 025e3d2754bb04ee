"""K-d tree shards: complete, gapless and near-equal in bytes, also with hot values."""

from __future__ import annotations

import zlib
from collections import defaultdict

from quarry.llm.sharding import kd_shards

SCHEMA = "doc_id long, text string, source string, shard string, size double"


def check(rows, got, shards):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id]))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(got) == len(rows) and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return [sizes[s] for s in range(shards)]


def test_hot_source_and_copies_still_give_equal_bytes(spark):
    rows = [(i, "same text" if i % 3 == 0 else "word " * (i % 200), "hot" if i % 2 else f"s{i % 9}", "x", 1.0)
            for i in range(6_000)]
    sizes = check(rows, kd_shards(spark.createDataFrame(rows, SCHEMA), shards=7).collect(), 7)
    assert max(sizes) - min(sizes) < 6 * 1_016  # a row's size at most for each cut


def test_target_bytes_decides_the_number_of_shards(spark):
    rows = [(i, "x" * 84, None, None, None) for i in range(100)]
    sizes = check(rows, kd_shards(spark.createDataFrame(rows, SCHEMA), target_bytes=2_500).collect(), 4)
    assert sizes == [2_500] * 4


def test_nulls_few_rows_and_one_long_text(spark):
    rows = [(1, None, None, None, None), (2, "", "a", None, float("nan")), (3, "y" * 300_000, "a", None, 0.0)]
    check(rows, kd_shards(spark.createDataFrame(rows, SCHEMA), shards=5, dimensions=("doc_id", "source", "size")).collect(), 5)


def test_empty_table(spark):
    assert kd_shards(spark.createDataFrame([], SCHEMA), shards=4).count() == 0
