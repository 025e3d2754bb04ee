"""Secrets in texts: fixed patterns, and random-looking strings found by character Markov models.

Two first-order models give the probability of a character after another: one
for random strings, trained on the secrets that the fixed patterns find, and one
for ordinary identifiers, trained on the other long words. A string whose mean
log-likelihood ratio favours the random model is reported as well. Both models
count the character pairs of all texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import let, running
from quarry.llm.staging import staged, text_or_empty

#: Kinds by name: pattern, the group that holds the secret, and its least length.
BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
LONG_STRING = r"[A-Za-z0-9+/_=-]{16,}"
#: Mean log-likelihood ratio per character pair from which a string counts as random.
MIN_RATIO = 0.5
_CODES = 128
_SPAN = "array<struct<start:int,end:int,secret:string>>"


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Start, end (code points, end exclusive) and secret of every match, leftmost first.

    The text between the matches gives their places: each start is the length
    of all gaps and matches before it.
    """
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.transform(F.arrays_zip(whole.alias("whole"), secrets.alias("secret"), gaps.alias("gap")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"), m["secret"].alias("secret")))

    def placed(matches: Column) -> Column:
        before = running(F.transform(matches, lambda m: m["gap"] + m["size"]), lambda a, b: a + b)
        return F.zip_with(matches, before, lambda m, at: F.struct(
            (at + m["gap"]).alias("start"), (at + m["gap"] + m["size"]).alias("end"), m["secret"].alias("secret")))

    spans = let(F.filter(found, lambda m: m["size"].isNotNull()), placed)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def _at_least(spans: Column, length: int) -> Column:
    return F.filter(spans, lambda m: F.length(m["secret"]) >= length)


def _untouched(strings: Column, base: Column) -> Column:
    """The ``strings`` that no span of ``base`` overlaps.

    In order of their starts, a string is free if all base spans before it have
    ended and the next span begins behind it.
    """
    def marked(spans: Column, is_base: bool) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(not is_base).alias("string"),
                                                     m["end"].alias("end"), m["secret"].alias("secret")))

    def free(spans: Column) -> Column:
        ended = running(F.transform(spans, lambda m: F.when(m["string"], 0).otherwise(m["end"])), F.greatest)
        both = F.transform(F.arrays_zip(spans.alias("span"), ended.alias("ended")), lambda m, i: F.struct(
            m["span"].alias("span"), (m["span"]["string"] & (m["ended"] <= m["span"]["start"]) & F.coalesce(
                F.get(spans, i + 1)["start"] >= m["span"]["end"], F.lit(True))).alias("free")))
        return F.transform(F.filter(both, lambda m: m["free"]), lambda m: F.struct(
            m["span"]["start"].alias("start"), m["span"]["end"].alias("end"), m["span"]["secret"].alias("secret")))

    ordered = F.array_sort(F.concat(marked(strings, False), marked(base, True)))
    return F.when((F.size(strings) == 0) | (F.size(base) == 0), strings).otherwise(let(ordered, free))


def _spans(rows: DataFrame) -> DataFrame:
    """``id``, a column of spans per base kind, and ``strings``: long strings that none of them touches."""
    found = rows.select("id", *[_at_least(_matches(F.col("text"), pattern, group), least).alias(kind)
                                for kind, (pattern, group, least) in BASE.items()],
                        _matches(F.col("text"), LONG_STRING, 0).alias("strings"))
    return found.withColumn("strings", _untouched(F.col("strings"), F.concat(*BASE)))


def _pairs(string: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` applied to all neighbouring characters of a string."""
    return let(F.split(string, ""), lambda c: F.zip_with(
        F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), use))


def random_string_ratios(rows: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of character codes: random strings over ordinary identifiers.

    ``rows`` has the columns of the base kinds and ``strings``. Without an
    example of either class all ratios are zero, and no string looks random.
    """
    labelled = rows.select(F.explode(F.concat(
        F.transform(F.concat(*BASE), lambda m: F.struct(m["secret"].alias("string"), F.lit(1).alias("label"))),
        F.transform("strings", lambda m: F.struct(m["secret"].alias("string"), F.lit(0).alias("label"))))).alias("s")).select("s.*")
    pairs = labelled.where("length(string) > 1").select("label", F.explode(_pairs(F.col("string"), lambda a, b: F.concat(a, b))).alias("pair"))
    counts = {(r.label, r.pair): r["count"] for r in pairs.groupBy("label", "pair").count().collect()}
    ratios = [0.0] * _CODES**2
    if {label for label, _ in counts} == {0, 1}:
        characters = sorted({c for _, pair in counts for c in pair})
        models = [_transitions({pair: n for (k, pair), n in counts.items() if k == label}, characters) for label in (0, 1)]
        for a, b in product(characters, repeat=2):
            ratios[ord(a) * _CODES + ord(b)] = round(math.log(models[1][a + b] / models[0][a + b]), 3)
    return ratios


def _transitions(counts: dict[str, int], characters: list[str]) -> dict[str, float]:
    """The probability of each pair's second character after its first.

    Where the first one is rarer than usual, the second's own frequency weighs
    in. A few secrets among the ordinary strings thus don't make their rare
    characters look ordinary.
    """
    first, second = defaultdict(int), defaultdict(int)
    for pair, n in counts.items():
        first[pair[0]] += n
        second[pair[1]] += n
    total = sum(counts.values())
    usual = total / len(characters)
    alone = {c: (second[c] + 0.5) / (total + 0.5 * len(characters)) for c in characters}
    return {a + b: (counts.get(a + b, 0) + usual * alone[b]) / (first[a] + usual) for a, b in product(characters, repeat=2)}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """The secrets of every text: ``id_col`` and an array of spans (start, end, secret) per kind.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; places are code
    points, the end exclusive. Null and empty texts give empty arrays, repeated
    rows one result each, an empty table an empty result. Other columns are not
    read. The work grows in proportion to a text's length.
    """
    rows = staged(_spans(docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))), "secret_spans")
    table = F.split(F.lit(",".join(map(str, random_string_ratios(rows)))), ",").cast("array<double>")

    def ratio(string: Column) -> Column:
        ratios = _pairs(string, lambda a, b: F.get(table, F.ascii(a) * _CODES + F.ascii(b)))
        return F.aggregate(ratios, F.lit(0.0), lambda total, x: total + x) / (F.length(string) - 1)

    return rows.select(F.col("id").alias(id_col), *BASE, F.filter("strings", lambda s: ratio(s["secret"]) >= min_ratio).alias(RANDOM))


def span_list(kinds: list[str]) -> Column:
    """All spans of ``kinds`` as ``kind:start:end``, by start and then kind, joined by commas."""
    def named(kind: str, order: int) -> Column:
        return F.transform(kind, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"),
            F.concat_ws(":", F.lit(kind), m["start"].cast("string"), m["end"].cast("string")).alias("span")))

    spans = F.concat(*[named(kind, order) for order, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")
