"""Operators over texts against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import pytest

from quarry.llm import pii, quality, repeats, toxicity
from quarry.llm.decontaminate import benchmark_overlaps, drop_contaminated
from quarry.llm.sentencepiece import Vocabulary, round_trip, token_ids, token_text
from quarry.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, id int, kind string, words int"
#: Null, empty, blank and repeated texts, with columns whose names the operators use themselves.
ODD = [(1, None, 1, "x", 0), (2, "", 1, "x", 0), (3, "  \n ", 1, "x", 0), (None, "no id", 1, "x", 0),
       (5, "same row", 1, "x", 0), (5, "same row", 1, "x", 0), (6, "long " * 60_000, 1, "x", 0)]


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnoprstuvwz") for _ in range(draw.randint(3, 8))) for _ in range(n)]


def test_near_duplicates_equal_brute_force(spark):
    rows = [r[:2] for r in ODD]
    for i in range(150):
        text = words(i % 100, 400)
        text[i % 400] = "changed"
        rows.append((100 + i, " ".join(text)))
    prints = {(i, t): fingerprint(t or "") for i, t in rows}
    reach = {k: {j for j in prints if ((prints[j] ^ prints[k]) & (1 << 64) - 1).bit_count() <= 3} for k in prints}
    for _ in range(5):
        reach = {k: set().union(*(reach[j] for j in v)) for k, v in reach.items()}
    docs = spark.createDataFrame([(*r, 1, "x", 0) for r in rows], SCHEMA)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    smallest = {k[0]: min((j[0] for j in v if j[0] is not None), default=None) for k, v in reach.items()}
    assert {r.doc_id: r.component_id for r in got} == smallest
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {i for i, root in smallest.items() if i is None or i == root}


def test_overlaps_survive_replaced_words(spark):
    item = words(1, 40)
    changed = [w if i % 5 != 4 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame([*ODD, (10, " ".join(words(2, 30) + item + words(3, 30)), 0, "", 0),
                                  (11, " ".join(changed).upper(), 0, "", 0), (12, " ".join(item[:8]), 0, "", 0),
                                  (13, " ".join(item[:15] + words(4, 15) + item[30:]), 0, "", 0)], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id int, text string")
    for broadcast in (1_000_000, 10):  # one pass, and several over parts of the seeds
        found = {(r.doc_id, r.item_id): (r.doc_word, r.words) for r in
                 benchmark_overlaps(docs, benchmark, max_broadcast_seeds=broadcast).collect()}
        assert set(found) == {(10, 1), (11, 1), (13, 1)}
        assert found[10, 1] == (30, 40) and found[13, 1] == (0, 15)
    assert drop_contaminated(docs, benchmark).count() == len(ODD) + 1


@pytest.mark.parametrize("most", [repeats.MAX_STRINGS, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MAX_STRINGS", most)
    shared, period = " ".join(words(5, 60)), "ab " * 150
    rows = [*ODD[:6], (10, shared + " x " + words(6, 1)[0], 1, "x", 0), (11, "y" + shared[50:] + "é" * 90, 1, "x", 0),
            (12, period, 1, "x", 0), (13, " ".join(words(7, 80)), 1, "x", 0)]
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    windows = [t[i:i + 200] for _, t in data for i in range(len(t) - 199)]
    often = {w for w in windows if windows.count(w) > 1}
    for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect():
        text = next(t for i, t in data if i == r.doc_id)
        covered = {j for i in range(len(text) - 199) if text[i:i + 200] in often for j in range(i, i + 200)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in covered)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(covered), sum(i - 1 not in covered for i in covered))


def test_no_task_holds_all_places_of_a_passage(spark, monkeypatch):
    """Sixty texts share a passage between words of their own; a task compares at most five of their strings."""
    too_large = spark.sparkContext.accumulator(0)
    largest, compare = 5, repeats.repeated_windows

    def watched(group):
        too_large.add(int(len(group) > largest))
        return compare(group)

    monkeypatch.setattr(repeats, "MAX_STRINGS", largest)
    monkeypatch.setattr(repeats, "repeated_windows", watched)
    passage = " ".join(words(8, 100))
    rows = [(i, " ".join([*words(100 + i, 40), passage, *words(200 + i, 40)]), 1, "x", 0) for i in range(60)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(len(passage) <= r.n_removed <= len(passage) + 8 and r.n_spans == 1 for r in got) and len(got) == 60
    assert too_large.value == 0


def test_merge_of_front_coded_runs():
    draw = random.Random(3)
    runs = [sorted(bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 9))) for _ in range(n)) for n in (40, 0, 17, 5, 33)]
    got = list(repeats.merged([repeats.front_coded(r) for r in runs]))
    assert [s for s, _, _ in got] == sorted(s for r in runs for s in r)
    assert all(shared == repeats.common_prefix(a, b) for (a, _, _), (b, shared, _) in zip(got, got[1:]))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The fixed patterns as plain regular expressions, with their conditions."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, holds) in patterns.items() for m in re.finditer(pattern, text) if holds(m)]


def test_personal_data_patterns():
    """Against the plain regular expressions; all data is made up."""
    draw = random.Random(0)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.25", "256", ".", "+1 (555) 010-9999", "+", "12", " ", "-", "a@b.co", "@", "é", "x", "1.2.3.4.5", "0", ")"]
    for i in range(20_000):
        text = "".join(draw.choices("a.@1-+ 5(é" if i % 2 else pieces, k=draw.randint(0, 40 if i % 2 else 7)))
        assert pii.base_spans(text) == plain_spans(text), text


def test_strings_of_a_text():
    """Numbers in groups are one string, in made-up texts; without any, the text is only split at white space."""
    draw = random.Random(3)
    pieces = ["12", "5", "(", ")", "+", ".", "-", ",", "x", "é", "@", " ", " ", "  ", "\n", "\xa0", "\x1c", "\u2003", "İ"]
    for _ in range(50_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 12)))
        assert pii._strings(text) == pii._STRING.findall(text), repr(text)
    assert pii._strings("tel 020 7946 0958, or 5") == ["tel", "020 7946 0958", ",", "or", "5"]


def test_plain_words_need_no_search_for_numbers(monkeypatch):
    """A text without digits or @ is read without any of the patterns for numbers and addresses."""
    for pattern in ("_STRING", "_DOMAIN", "_IP", "_CARD", "_PHONE"):
        monkeypatch.setattr(pii, pattern, None)
    nothing = pii.Contexts(bytes(pii.FILTER_BITS // 8))
    for text in ("", " \n ", "only plain words, and marks."):
        assert pii.seed_contexts(text) == [] and pii.mentions(text, nothing) == {"base": [], "strings": []}


def test_long_numbers_are_no_cards(spark):
    """Made-up grouped numbers: cards of 16 digits where cards usually stand, and one of 28 digits."""
    draw = random.Random(1)
    rows = []
    while len(rows) < 60:
        number = " ".join(f"{draw.randrange(10_000):04d}" for _ in range(4))
        if pii.passes_luhn(number.replace(" ", "")):
            rows.append((len(rows) + 100, f"{words(len(rows), 1)[0]} {number} {words(-len(rows), 1)[0]}", 1, "x", 0))
    rows.append((999, f"serial {' '.join(['1234'] * 7)} printed", 1, "x", 0))
    got = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got[100].base) == 1 and not got[999].base and not got[999].learned
    assert pii.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_learned_identifiers(spark):
    """A made-up address with a part too large for the fixed pattern, where addresses usually stand."""
    rows = [(i, f"host 10.0.{i}.7 is up", 1, "x", 0) for i in range(100, 140)]
    rows.append((999, "host 10.0.999.7 is up", 1, "x", 0))
    got = {r.doc_id: (len(r.base), len(r.learned)) for r in pii.find_personal_data(spark.createDataFrame(rows + ODD, SCHEMA)).collect()}
    assert got[3] == (0, 0) and got[139] == (1, 0) and got[999] == (0, 1)


def test_identifiers_of_new_shapes(spark):
    """Made-up numbers and a name where phone numbers usually stand; none has the shape of a seed."""
    rows = [(i, f"word{chr(97 + i % 26)} tel +44 20 7946 0{i} {words(i, 1)[0]}", 1, "x", 0) for i in range(100, 160)]
    new = {900: "0207-946-0958", 901: "0207 946 0958", 902: "ext.reception"}
    rows += [(i, f"call tel {number} today", 1, "x", 0) for i, number in new.items()]
    got = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows + ODD, SCHEMA)).collect()}
    assert {i: [tuple(s) for s in got[i].learned] for i in new} == {i: [("phone", 9, 9 + len(n))] for i, n in new.items()}
    assert not got[100].learned and len(got[100].base) == 1 and not got[6].learned


def test_rare_contexts_count_among_many_others(spark):
    """Made-up addresses: 12,000 texts between the same words do not hide a context that five seeds have."""
    many = spark.range(12_000).selectExpr("concat_ws(' ', 'at', repeat('mail a@b.co now ', 10)) AS text")
    few = spark.createDataFrame([("zone 10.0.0.7 ends",)] * 5, "text string")
    trusted = {r.pattern for r in pii.trusted_contexts(many.union(few)).collect()}
    assert {"zone _", "_ ends", "zone _ ends", "mail _", "_ now", "mail _ now"} == trusted


def test_usual_words_ask_the_filter_once(spark, monkeypatch):
    """Made-up words: every pattern in a text is found, and a repeated word costs no further question."""
    patterns = ["call _", "_ now", "ring _ today"]
    contexts = pii.contexts_filter(spark.createDataFrame([(p,) for p in patterns], "pattern string"))
    words = "call me now ring him today ring her call".split() + ["the", "cat"] * 1000
    want = {i: known for i in range(len(words)) if (known := [p for p in pii._around(words, i) if p in patterns])}
    asked, knows = [], pii.Contexts.knows
    monkeypatch.setattr(pii.Contexts, "knows", lambda self, text: asked.append(text) or knows(self, text))
    assert contexts.within(words) == want and len(want) == 3
    assert len(asked) < 50


@pytest.mark.parametrize("fit, score", [(quality.fit, quality.probability), (toxicity.fit, toxicity.probability)])
def test_classifiers_on_unseen_texts(spark, fit, score):
    """Label 1 marks made-up texts with one of two telling words in them, a tenth of the words."""
    rows = []
    for i in range(400):
        text = words(i, 40)
        if i % 2:
            text[::10] = ["blockhead", "nitwit!!", "blockhead", "nitwit!!"]
        rows.append((i, " ".join(text), 1, "x", i % 2))
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    labels = docs.where("doc_id < 300 AND text LIKE '% % %'").selectExpr("doc_id", "words AS label")
    model = fit(docs, labels, "label")
    got = {r.doc_id: r.p for r in docs.select("doc_id", score(model).alias("p")).collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 95
    assert all(0 <= p <= 1 for p in got.values())
    assert fit(docs.limit(0), labels.limit(0), "label") is not None


def test_every_toxic_word_counts(spark):
    """Made-up texts; each insult, short or long, saves enough in a window by itself."""
    insults = ["scum", "trash", "idiot", "moron", "clown", "loser", "stupid", "pathetic", "worthless", "disgusting"]
    rows = [(i, " ".join([*words(i, 30), *(f"{w} {insults[(i + k) % 10]}" for k, w in enumerate(words(-i, 5)) if i % 2)]),
             1, "x", i % 2) for i in range(1, 301)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "words AS label"), "label")
    saved = dict(zip(insults, model.savings()(" ".join(insults)), strict=True))
    assert {w: s for w, s in saved.items() if s < model.least_saving} == {}
    for hidden in ("/".join(["a" * 41, *insults]), "x" * 60 + "worthlessdisgustingpathetic", "é" * 100_000 + " scum/idiot trash"):
        plain = "".join("e" if c.isalpha() else c for c in hidden)
        assert model.probability(model.savings()(hidden)) > 0.5 > model.probability(model.savings()(plain)), hidden[:80]


def test_token_ids_equal_the_library():
    """Ids and round trip against the public library, odd characters and very long words included."""
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), Vocabulary(path)
    draw = random.Random(1)
    texts = ["", " ", "  a\n\nb  ", "\x00a", "x" * 3_000, " " * 50 + "y", "日本語 😀", "<s> <0x0A>"]
    texts += ["".join(draw.choice("aeiou tn\n éß日😀THE") for _ in range(60)) for _ in range(200)]
    ids = list(own.encode_batch(texts, {}))
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert list(map(own.decode, ids)) == texts


def test_token_table_gives_every_text_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame(ODD, SCHEMA)
    decoded = docs.select("text", token_text(Vocabulary(path), token_ids(Vocabulary(path), docs["text"])).alias("again"))
    assert all(r.again == (r.text or "") for r in decoded.collect())
    got = round_trip(docs, Vocabulary(path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((r[0] or 0, r[1] or "") for r in ODD)
    assert all(bool(r.token_ids) == bool(r.text) for r in got)
    assert round_trip(docs.limit(0), Vocabulary(path)).count() == 0
