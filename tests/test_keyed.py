"""Ordered concatenation: three ways agree, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import keyed

SCHEMA = "msg_key bigint, seq bigint, piece string"


def _pieces(spark):
    # Made-up message pieces: a repeated row, a null, an empty string, spaces,
    # non-Latin text, and sequence numbers spread over several blocks.
    rows = [(1, 5, "b"), (1, 1, "a"), (1, 9000, "d"), (1, 5, "b"), (1, 7, None),
            (1, 4100, " c "), (2, 3, None), (3, 2, ""), (3, 1, "光"), (3, 10**12, "🙂")]
    return spark.createDataFrame(rows, SCHEMA)


EXPECTED = {1: ("ab c d", 4), 2: ("", 0), 3: ("光🙂", 3)}  # the empty piece counts


def _as_dict(df):
    return {r["msg_key"]: (r["message"], r["pieces"]) for r in df.collect()}


def test_three_ways_agree(spark):
    df = _pieces(spark)
    assert _as_dict(keyed.concat_by_key(df)) == EXPECTED
    assert _as_dict(keyed.aggregate_in_order(df, keyed.concat_aggregator())) == EXPECTED
    assert _as_dict(keyed.map_groups(df, "msg_key", keyed.concat_group,
                                     "msg_key bigint, message string, pieces bigint")) == EXPECTED


def test_result_does_not_depend_on_partitioning(spark):
    df = _pieces(spark)
    for n in (1, 3, 7):
        shuffled = df.repartition(n, F.rand(n))
        assert _as_dict(keyed.concat_by_key(shuffled, block=2)) == EXPECTED
        assert _as_dict(keyed.aggregate_in_order(shuffled, keyed.concat_aggregator(),
                                                 block=3)) == EXPECTED


def test_one_extreme_number_does_not_stretch_the_blocks(spark):
    rows = spark.range(100_000).selectExpr("1L AS msg_key", "id * 3 AS seq", "'a' AS piece")
    extreme = spark.createDataFrame([(1, 10**15, "z")], SCHEMA)
    width = keyed.block_width(rows.union(extreme), "seq", 1_000)
    assert 2_500 <= width <= 3_500
    for concat in (keyed.concat_by_key, lambda df: keyed.aggregate_in_order(df, keyed.concat_aggregator())):
        assert _as_dict(concat(rows.union(extreme))) == {1: ("a" * 100_000 + "z", 100_001)}


def test_a_buffer_folds_few_items_when_numbers_come_in_distant_clusters(spark):
    rows = spark.range(20_000).selectExpr("1L AS msg_key", "id % 5000 + (id div 5000) * 1000000000000 AS seq", "'a' AS piece")
    longest_fold = keyed.ColumnAggregator(zero=F.lit(0), reduce=lambda n, item: n + 1, merge=F.array_max, finish=lambda n: n)
    assert keyed.aggregate_in_order(rows, longest_fold).first()["value"] <= keyed.FOLD_ROWS
    assert _as_dict(keyed.aggregate_in_order(rows, keyed.concat_aggregator())) == {1: ("a" * 20_000, 20_000)}
