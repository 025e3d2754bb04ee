"""Repeatable sampling: exact sizes, failures on small groups, partition independence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import sampling


def _points(spark, n_groups=4, per_group=50):
    rows = [(g * 1000 + i, g, i) for g in range(n_groups) for i in range(per_group)]
    return spark.createDataFrame(rows, "id bigint, g int, v bigint")


def test_per_group_exact_and_repeatable(spark):
    df = _points(spark)
    a = sampling.sample_per_group(df, "g", 3, seed=7)
    b = sampling.sample_per_group(df.repartition(5, F.rand(1)), "g", 3, seed=7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    counts = {}
    for _, g, _ in rows_a:
        counts[g] = counts.get(g, 0) + 1
    assert counts == {0: 3, 1: 3, 2: 3, 3: 3}
    c = sampling.sample_per_group(df, "g", 3, seed=8)
    assert sorted(tuple(r) for r in c.collect()) != rows_a


def test_per_group_too_small(spark):
    df = _points(spark, per_group=2)
    with pytest.raises(sampling.SampleTooSmall):
        sampling.sample_per_group(df, "g", 3)


def test_every_point_can_be_drawn(spark):
    df = _points(spark, n_groups=1, per_group=20)
    seen = set()
    for seed in range(60):
        seen |= {r["id"] for r in sampling.sample_fixed_size(df, 3, seed).collect()}
    assert seen == set(range(20))


def test_fixed_size(spark):
    df = _points(spark)
    got = sampling.sample_fixed_size(df, 45, 42).collect()
    assert len({r["id"] for r in got}) == 45
    assert len(sampling.sample_fixed_size(df.limit(10), 45, 42).collect()) == 10


def test_fraction_of_copies(spark):
    rows = [(f"r{i}", float(i % 5)) for i in range(4000)] + [("r1", 1.0), ("r2", 2.0)]
    df = spark.createDataFrame(rows, "tucaseid string, telfs double")
    a = sampling.sample_fraction_of_copies(df, "tucaseid", 0.2, 3)
    b = sampling.sample_fraction_of_copies(df.repartition(7), "tucaseid", 0.2, 3)
    ra, rb = sorted(tuple(r) for r in a.collect()), sorted(tuple(r) for r in b.collect())
    assert ra == rb
    n = len(rows)
    assert abs(len(ra) - 0.2 * n) <= 5 * math.sqrt(0.16 * n) + 1
    assert set(ra) <= set(rows)
