"""Hard negatives against a comparison of every anchor with every row, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as module
from quarry.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, windows int"


def by_hand(rows):
    usable = {r[0]: (r[2], [math.floor(256 * float(np.float32(x))) for x in r[1]]) for r in rows
              if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])}
    product = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = set()
    for anchor in (i for i in usable if i % 10 == 0):
        scored = sorted((-product(anchor, i), i) for i in usable if i != anchor)
        own = [(s, i) for s, i in scored if usable[i][0] == usable[anchor][0]][:5]
        for p, positive in own:
            near = [(s, i) for s, i in scored if usable[i][0] != usable[anchor][0] and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("leaf, block, scale", [(256, 8_192, 1), (4, 8_192, 1), (8, 30, 1), (8, 8_192, 2e5)])
def test_negatives_equal_brute_force(spark, monkeypatch, leaf, block, scale):
    """Clusters, equal vectors, ties and unusable rows; leaves, anchor blocks and components of several sizes."""
    monkeypatch.setattr(module, "LEAF_ROWS", leaf)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    vectors = [(centres[i % 6] + draw.normal(size=8) * 0.3) * scale for i in range(500)]
    vectors += [centres[0] * scale] * 250 + [np.round(draw.normal(size=8)) * scale for _ in range(150)]
    rows = [(i, v.astype(np.float32).tolist(), int(draw.integers(4)), "x", 0) for i, v in enumerate(vectors)]
    rows += [(2_000, None, 1, "x", 0), (2_010, [1.0, None], 1, "x", 0), (2_020, [float("nan")], 1, "x", 0),
             (2_030, [float("inf"), 1.0], 1, "x", 0), (2_040, [1.0], None, "x", 0), (None, [1.0], 1, "x", 0),
             (2_050, [], 1, "x", 0), (2_060, [0.5 * scale, 2.0 * scale], 2, "x", 0), (2_070, [1.0 * scale] * 8, 99, "x", 0)]
    table = spark.createDataFrame([*rows, rows[7], rows[10]], SCHEMA)
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows) and len(got) > 500


def test_tables_without_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 0, "x", 0)], SCHEMA)
    assert hard_negatives(table, F.col("vec_id") == 2).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(True)).count() == 0
