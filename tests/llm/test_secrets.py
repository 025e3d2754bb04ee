"""Secret scanning against plain regular expressions. All secrets are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from quarry.llm import secrets
from quarry.llm.jobs import documents_secrets

SCHEMA = "doc_id long, text string, id int, strings string, hex int"
PLAIN = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
         "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def by_hand(text: str) -> dict[str, list[tuple[int, int]]]:
    return {kind: [m.span() for m in re.finditer(pattern, text) if len(m[group]) >= least]
            for kind, (pattern, group, least) in PLAIN.items()}


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(9)
    pieces = ["token", "API_key", "Secret", "password", " ", "=", ":", '"', "'", "  ", "é", "\n", "abc.def", "x" * 20,
              "0123456789abcdef" * 2, "AKIA" + "Z9" * 9, "AKIAX", "-/+", "plain", "deadbeef"]
    return ["".join(draw.choices(pieces, k=draw.randint(0, 25))) for _ in range(n)]


def test_base_spans_equal_plain_patterns(spark):
    texts = ["", *made_up_texts(1_500)]
    docs = spark.createDataFrame([(i, t, 1, "x", 0) for i, t in enumerate(texts)] + [(-1, None, 1, "x", 0), (None, "token=abcdefg", 1, "x", 0)], SCHEMA)
    got = secrets.find_secrets(docs, min_ratio=float("-inf")).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "token=abcdefg" if r.doc_id is None else texts[r.doc_id] if r.doc_id >= 0 else ""
        base = by_hand(text)
        assert {k: [(s.start, s.end) for s in r[k]] for k in PLAIN} == base
        free = [m.span() for m in re.finditer(r"[A-Za-z0-9+/_=-]{16,}", text)
                if not any(a < m.end() and m.start() < b for spans in base.values() for a, b in spans)]
        assert [(s.start, s.end) for s in r.random] == free
        assert all(text[s.start:s.end].endswith(s.secret) for k in (*PLAIN, "random") for s in r[k])
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_random_strings_outside_the_patterns(spark):
    """The models learn from assigned secrets what random strings look like, and from names what ordinary ones do."""
    draw = random.Random(2)
    key = lambda: "".join(draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(32))
    name = lambda: "_".join(draw.choice(["customer", "address", "lookup", "table", "total", "value", "order"]) for _ in range(4))
    rows = [(i, f"{name()} api_key={key()} {name()}", 1, "x", 0) for i in range(400)]
    rows += [(1_000 + i, f"see {key()} and {name()}", 1, "x", 0) for i in range(100)]
    got = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum([s.start for s in got[1_000 + i].random] == [4] for i in range(100)) >= 98
    assert not any(got[i].random for i in range(400))


def test_time_grows_with_the_text(spark):
    """A text of 100,000 long words takes about twice as long as one of half that length."""
    word = lambda i: f"{i:06d}" + "qwertyuiopas"
    def seconds(n: int) -> float:
        docs = spark.createDataFrame([(1, " ".join(map(word, range(n))), 1, "x", 0)], SCHEMA)
        began = time.monotonic()
        secrets.find_secrets(docs).write.format("noop").mode("overwrite").save()
        return time.monotonic() - began
    seconds(1_000)
    assert seconds(100_000) < 3 * seconds(50_000) + 2


def test_result_columns_of_the_job(spark, tmp_path):
    texts = [t for t in made_up_texts(200)]
    spark.createDataFrame([(i, t, 1, "x", 0) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for r in documents_secrets(spark, str(tmp_path)).collect():
        base = by_hand(texts[r.doc_id])
        spans = sorted((a, order, f"{k}:{a}:{b}") for order, (k, found) in enumerate(base.items()) for a, b in found)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, base.values()))
        assert r.base_sha256 == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest()
        assert {s for _, _, s in spans} <= set(r.spans.split(",")) or not spans
