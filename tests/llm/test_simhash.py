"""Fingerprints against a plain restatement, and links inside large groups of near copies."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.simhash import blocks_of_crowded_leaves, drop_near_duplicates, fingerprint_links, near_duplicates


def plain_fingerprint(text: str) -> str:
    """Bit by bit: set where over half of the shingle hashes have it set."""
    words = re.findall("[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return f"{sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)):016x}"


def test_fingerprints_equal_a_plain_restatement(spark):
    draw = random.Random(4)
    texts = ["", None, " \n", "One", "one TWO", "É é x y z", "a b c a b c a b c", "word " * 30_000]
    texts += ["".join(draw.choices("abAB É\t\n\x0b ", k=draw.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in near_duplicates(docs).collect()}
    assert got == {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}


def test_a_crowded_leaf_is_compared_in_blocks(spark):
    """2,000 fingerprints that share one half and differ in a few bits of the other: no vantage point parts them."""
    draw = random.Random(5)
    values = {0x1234_5678 << 32 | sum(1 << b for b in draw.sample(range(32), 5)) for _ in range(2_000)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = connected_components(fingerprint_links(table, len(values), 3, block_size=150)).collect()

    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    ordered = sorted(values)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if (a ^ b).bit_count() <= 3 and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    sizes = Counter(map(root, values))
    assert {r.node: r.component for r in roots} == {v: root(v) for v in values if sizes[root(v)] > 1}


def test_blocks_are_bounded_and_let_all_rows_meet(spark):
    dealt = spark.range(1_000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("leaf"), F.col("id").alias("fingerprint"))
    leaves: dict[int, set[int]] = {}
    for r in blocks_of_crowded_leaves(dealt, 100).collect():
        leaves.setdefault(r.leaf, set()).add(r.fingerprint)
    assert max(map(len, leaves.values())) < 300
    met = {(a, b) for rows in leaves.values() for a in rows for b in rows}
    assert all((a, b) in met for a in range(0, 900, 7) for b in range(900)) and (900, 900) in met


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, leaf int")
    assert near_duplicates(docs).count() == drop_near_duplicates(docs).count() == 0
