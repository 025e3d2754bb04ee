"""Sketch-based jobs stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.plans import forum


def test_distinct_posts_within_two_percent(spark, sf01):
    approx = {r["posting_type"]: r["approx_ids"]
              for r in forum.approx_distinct_posts(spark, sf01).collect()}
    exact = {r["posting_type"]: r["n"] for r in forum.all_postings(spark, sf01)
             .groupBy("posting_type").agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for t, n in exact.items():
        assert abs(approx[t] - n) <= 0.02 * n


def test_quantiles_within_rank_bound(spark, sf01):
    got = {r["lang_index"]: r for r in forum.approx_score_quantiles(spark, sf01).collect()}
    scores = {}
    for r in forum.scored_questions(spark, sf01).select("lang_index", "high_score").collect():
        scores.setdefault(r["lang_index"], []).append(r["high_score"])
    for lang, vals in scores.items():
        vals.sort()
        n = len(vals)
        assert got[lang]["questions"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[lang][name]
            exact_rank = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= exact_rank <= hi + slack
