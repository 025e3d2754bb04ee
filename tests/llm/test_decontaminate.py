"""Benchmark overlaps against a word-by-word comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random

from quarry.llm.decontaminate import benchmark_overlaps, drop_contaminated

SCHEMA = "doc_id long, text string, id int, item_id int, words int"


def plain(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]


def overlaps(doc: list[str], item: list[str]) -> bool:
    """Whether 13 words or more (or the whole item) stand in both in the same order, 80% of them equal."""
    least = min(13, len(item))
    for shift in range(-len(item), len(doc)):
        same = [doc[i + shift] == w if 0 <= i + shift < len(doc) else None for i, w in enumerate(item)]
        for a in range(len(same)):
            for b in range(a + least, len(same) + 1):
                part = same[a:b]
                if None not in part and 5 * sum(part) >= 4 * len(part):
                    return True
    return False


def test_copied_passages_with_replaced_words_are_found(spark):
    """Passages of 13 to 40 words with up to a fifth of the words replaced at random, between words of their own."""
    draw = random.Random(3)
    items, docs, cases = [], [], [(13, 1), (13, 2), (20, 3), (20, 4), (40, 8)]
    for number in range(200):
        length, replaced = cases[number % 5]
        passage = plain(length, number)
        items.append((number, " ".join(passage)))
        for i in draw.sample(range(length), replaced):
            passage[i] = f"new{i}"
        docs.append((number, " ".join([*plain(draw.randint(0, 30), -number), *passage, *plain(draw.randint(0, 30), 5_000 + number)]), 1, 1, 1))
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert found <= {(i, i) for i in range(200)}
    for k, case in enumerate(cases):
        assert sum((i, i) in found for i in range(k, 200, 5)) >= 36, case


def test_overlaps_equal_comparison_of_all_pairs(spark):
    """Texts spliced from few passages, so that many pairs share stretches just short of an overlap."""
    draw = random.Random(8)
    passages = [plain(24, 900 + i) for i in range(6)]
    cut = lambda: (lambda p, a: p[a:a + draw.randint(4, 20)])(draw.choice(passages), draw.randint(0, 12))
    texts = [sum((cut() for _ in range(draw.randint(1, 4))), []) for _ in range(60)]
    items = [sum((cut() for _ in range(draw.randint(2, 3))), []) for _ in range(12)]  # at least eight words each
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(
        spark.createDataFrame([(i, " ".join(t), 1, 1, 1) for i, t in enumerate(texts)], SCHEMA),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")).collect()}
    assert set(found) == {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if overlaps(t, item)}
    for (i, j), r in found.items():
        both = list(zip(texts[i][r.doc_word:r.doc_word + r.words], items[j][r.item_word:r.item_word + r.words], strict=True))
        assert len(both) == r.words and sum(a == b for a, b in both) == r.equal_words >= 0.8 * r.words


def test_empty_tables_and_missing_texts(spark):
    docs = spark.createDataFrame([(1, None, 1, 1, 1), (2, "", 1, 1, 1), (None, " ".join(plain(20, 1)), 1, 1, 1)], SCHEMA)
    items = spark.createDataFrame([(1, " ".join(plain(20, 1))), (2, None)], "item_id int, text string")
    for d, i in ((docs, items), (docs.limit(0), items), (docs, items.limit(0))):
        assert benchmark_overlaps(d, i).count() == 0
        assert drop_contaminated(d, i).count() == d.count()
