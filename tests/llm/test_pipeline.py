"""The corpus pipeline on a small made-up folder: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghijklm") for _ in range(draw.randint(2, 8))) for _ in range(n)) + "."
    good = {i: prose(120) for i in range(200)}
    bad = {1_000 + i: " ".join(f"{w}*** $$$" for w in prose(60).split()) for i in range(100)}
    passage = prose(40)
    extra = {2_000: good[7], 2_001: good[8].replace(good[8].split()[50], "changed", 1), 2_002: f"{prose(60)} {passage} {prose(60)}"}
    rows = [(i, t, "en", "x", 0) for i, t in (good | bad | extra).items()] + [(3_000, None, "en", "x", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 1_000), 0) for i in good | bad], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not kept.keys() & (bad.keys() | {7, 2_002})  # junk, the copy with the smaller id, the benchmark passage
    assert {i for i in good if i not in (7, 8)} <= kept.keys() and 2_000 in kept
    assert all(kept[i].text == good[i] and kept[i].n_tokens == len(kept[i].token_ids) > 0 for i in good.keys() & kept.keys())
