"""Line-first quality rules against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re

from quarry.llm.line_rules import apply_line_rules, judge, keep_clean_texts

SCHEMA = "doc_id long, text string, kept int, cleaned string, n_words int"
PROSE = "\n".join(f"Line{i} has word{i * 7}, text{i}, and it{i} ends{i} well{i}." for i in range(9))


def by_hand(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_plain_counting():
    draw = random.Random(4)
    texts = ["", " \n\x0b", "a b c a b c a", "é|é x\n\n y\r\né|é x", PROSE]
    texts += ["".join(draw.choice("ab  \n#é　") for _ in range(draw.randint(0, 250))) for _ in range(300)]
    for text in texts:
        j = judge(text)
        assert (j["n_words"], j["word_chars"], j["n_symbols"], j["n_dup_lines"], j["n_repeat_words"], j["base_failed"]) == by_hand(text)


def test_failed_lines_go_before_the_text_is_judged(spark):
    menu = " | ".join(f"Page{i}" for i in range(12)) + " |"
    notice = "This site uses cookies. All rights reserved."
    loud = " ".join(f"WORD{chr(65 + i)}!!" for i in range(20))
    rows = [(1, f"{menu}\n{PROSE}\n{notice}", 0, "x", 0), (2, "\n".join(f"{menu} {i}" for i in range(20)), 0, "x", 0),
            (3, "\n".join([loud] * 2 + [f"{loud} {w}" for w in "abcdef"]), 0, "x", 0), (4, None, 0, "x", 0), (5, "", 0, "x", 0),
            (None, PROSE, 0, "x", 0), (6, PROSE, 0, "x", 0), (6, PROSE, 0, "x", 0),
            (7, " ".join(f"word{i}," for i in range(200_000)), 0, "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = apply_line_rules(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == {1, None, 6, 7}
    assert next((r.cleaned, r.n_removed_lines) for r in got if r.doc_id == 1) == (PROSE, 2)
    kept = keep_clean_texts(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text == PROSE, r.kept) for r in kept.collect()) == [(0, True, 0), (1, True, 0), (6, True, 0), (6, True, 0), (7, False, 0)]
    assert apply_line_rules(docs.limit(0)).count() == 0
