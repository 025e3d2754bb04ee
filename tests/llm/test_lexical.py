"""Ranked lexical search against a plain scoring of every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm.lexical import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(docs, queries, top):
    found = {i: Counter(TERM.findall((text or "").translate(UPPER))) for i, text, _ in docs if i is not None}
    n, total = sum(map(bool, found.values())), sum(sum(c.values()) for c in found.values())
    held = Counter(t for c in found.values() for t in c)
    rows = set()
    for query, text in queries:
        scores = {}
        for i, counts in found.items():
            m = 25 + 75 * sum(counts.values()) * n // max(1, total)
            scores[i] = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in TERM.findall((text or "").translate(UPPER)) if t in counts)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        rows |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("max_terms, stages", [(500_000, 4), (60, 1), (500_000, 3)])
def test_ranking_equals_plain_scoring(spark, max_terms, stages):
    draw = random.Random(6)
    words = ["the", "of", *(f"w{i}" for i in range(60)), "É", "日本", "x_y", "Don't"]
    text = lambda n: " ".join(draw.choices(words, [40, 30, *[1] * 64], k=n))
    docs = [(i, text(draw.randint(0, 30)), 0) for i in range(600)]
    docs += [(1_000 + i, "the same copy of w1 w2", 0) for i in range(300)]
    docs += [(2_000, None, 0), (2_001, "", 0), (None, "w1 w1", 0), (2_002, "w3 " * 100_000, 0)]
    queries = [(i, text(8)) for i in range(12)] + [(90, None), (91, "unknown"), (92, "w1 w1 W2"), (92, "w1 w1 W2"), (None, "w5")]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string, score int"),
                         spark.createDataFrame(queries, "item_id int, text string"), stages=stages, max_terms=max_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_hand(docs, queries, 10)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0
