"""Exact de-duplication against groups built by hand from small tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from quarry.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, text_sha256 string, id int"
ROWS = [(1, "Same text", "x", 0), (2, "sAME TEXT", "y", 0), (3, "other", None, 1), (4, None, None, None), (5, "", "", 2),
        (6, "É", "z", 3), (7, "é", "z", 3), (8, "long " * 40_000, "z", 3), (9, "LONG " * 40_000, "z", 3)]


def by_hand(rows):
    groups = defaultdict(list)
    for row in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1] or "")
        groups[hashlib.sha256(text.encode()).hexdigest()].append(row[0])
    return {(i, max(ids), len(ids), i == max(ids), sha) for sha, ids in groups.items() for i in ids}


def test_groups_nulls_case_and_long_texts(spark):
    got = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in got.collect()} == by_hand(ROWS)


@pytest.mark.parametrize("bits", [32_768, 2**22])
def test_every_filter_size_gives_the_same_groups(spark, bits):
    """A filter too small for its rows only sends more of them through the shuffle."""
    rows = [(i, f"text {i % 7_000 if i % 3 else 'hot'}") for i in range(30_000)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), max_filter_bits=bits)
    assert {tuple(r) for r in got.collect()} == by_hand(rows)


def test_repeated_rows_and_missing_ids_keep_one_row(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(docs).where("kept").collect()]
    assert sorted(kept, key=str) == [(1, 1, 3), (None, None, 2)]
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str) == [(1, "a"), (None, "b")]


def test_dropping_keeps_the_rows_and_columns_of_the_documents(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    wanted = {i for i, _, _, keep, _ in by_hand(ROWS) if keep}
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in ROWS if r[0] in wanted)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
