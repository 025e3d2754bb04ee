"""Personal data in texts: fixed patterns, and identifiers learned from the contexts that those appear in.

The fixed patterns give the seeds. A seed's shape, and the words before and after
it whatever its shape, make lexical patterns; patterns and the strings they pick
out form a graph. Scores pass back and forth over it: a pattern is as
trustworthy as the strings it picks, a string as its best pattern. Strings that
only trusted patterns pick are reported as further identifiers.
"""

from __future__ import annotations

import hashlib
import re
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.config import ship_by_value
from quarry.llm.staging import staged, text_or_empty

KINDS = ("email", "ip", "card", "phone")
#: Seeds that a pattern needs, and the score from which it discovers identifiers.
MIN_SEEDS, MIN_SCORE = 5, 0.8
#: Words around seeds make a pattern if at least this share of what stands there are seeds.
SEED_SHARE = 0.5
#: Size in bits of the filter by which tasks know likely patterns, whatever their number; a multiple of 32,768.
FILTER_BITS = 1 << 24
#: Words whose answers a task keeps, so that it asks the filter once for each of the usual ones.
WORDS_KEPT = 500_000
ROUNDS = 3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Every run of digits, so that none is tried twice; an address if the group is there.
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word, or numbers that follow each other: they are one identifier, such as a phone number in groups.
_STRING = re.compile(r"[^\s+(0-9]\S*+|[+(]*[0-9][0-9().+-]*(?: [(]?[0-9][0-9().-]*)+(?![^\s.,;:!?])|\S+")
#: Only texts with this can have numbers that follow each other.
_GROUPED = re.compile(r"[0-9][().+-]*+ [(]?[0-9]").search
_PLAIN = re.compile(r"[^0-9@]*+\Z").match
_MARKS = ".,;:!?\"'()*#%&$"
_SPAN = "array<struct<kind:string,start:int,end:int>>"


def _strings(text: str) -> list[str]:
    """What ``_STRING`` finds; without numbers that follow each other, that is what stands between white space."""
    return _STRING.findall(text) if _GROUPED(text) else text.split()


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, addresses, cards and phone numbers: leftmost, not overlapping within a kind, by kind and start."""
    if _PLAIN(text):
        return []
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in _CARD.finditer(text)
              if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def _shape(string: str) -> str:
    """Letters as a, digits as 9; long shapes as their digest."""
    return _short(re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", string)))


def _short(text: str) -> str:
    """``text``, or a digest that stands for it if it is long."""
    return text if len(text) <= 64 else hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def _around(words: list[str], i: int) -> list[str]:
    """The patterns of a word's neighbours: the one before, the one after, and both."""
    before, after = words[i - 1] if i else "", words[i + 1] if i + 1 < len(words) else ""
    return [p for p, there in ((f"{before} _", before), (f"_ {after}", after), (f"{before} _ {after}", before and after)) if there]


class Contexts(dict):
    """A filter of fixed size for patterns of neighbouring words, and for the words that show where one may stand.

    It knows all of its patterns and takes few others for them: callers drop
    those by a join. The answers for recent words are kept.
    """

    def __init__(self, bits: bytes):
        super().__init__()
        self.bits = bits

    def knows(self, text: str) -> int:
        place = zlib.crc32(text.encode("utf-8", "surrogatepass")) % FILTER_BITS
        return self.bits[place >> 3] >> (place & 7) & 1

    def __missing__(self, word: str) -> int:
        """0 if no pattern needs the word, or a sum: 1 if one needs it before, 2 if after, 4 if before and another one after."""
        if len(self) >= WORDS_KEPT:
            self.clear()
        known = self.knows(word) and self.knows(f"{word} _") + 2 * self.knows(f"_ {word}") + 4 * self.knows(f"{word} _ ")
        if len(word) <= 64:
            self[word] = known
        return known

    def within(self, words: list[str]) -> dict[int, list[str]]:
        """The places in a text that patterns pick, with these patterns."""
        picked: dict[int, list[str]] = {}
        last = len(words) - 1
        for i, known in enumerate(map(self.__getitem__, words)):
            if not known:
                continue
            word = words[i]
            if known & 1 and i < last:
                picked.setdefault(i + 1, []).append(f"{word} _")
            if known & 2 and i:
                picked.setdefault(i - 1, []).append(f"_ {word}")
            if known & 4 and i + 1 < last and self.knows(both := f"{word} _ {words[i + 2]}"):
                picked.setdefault(i + 1, []).append(both)
        return picked


def contexts_filter(patterns: DataFrame) -> Contexts:
    """The filter for ``patterns`` (``pattern``); Spark sets its bits, 4 KB a row."""
    first = F.substring_index("pattern", " _ ", 1)
    known = patterns.select(F.explode(F.array("pattern", F.regexp_replace(first, "^_ | _$", ""), F.concat(first, F.lit(" _ ")))).alias("text"))
    rows = known.select((F.crc32("text") % FILTER_BITS + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    parts = {r.part: bytes(r.bits) for r in rows}
    return Contexts(b"".join(parts.get(i + 1, bytes(4096)) for i in range(FILTER_BITS // 32768)))


def _kinds(base: list[tuple[str, int, int]], places: list[tuple[int, int]]) -> list[str | None]:
    """The kind of the first base span that each place overlaps."""
    by_start, kinds, i = sorted((start, end, kind) for kind, start, end in base), [], 0
    for start, end in places:
        while i < len(by_start) and by_start[i][1] <= start:
            i += 1
        kinds.append(by_start[i][2] if i < len(by_start) and by_start[i][0] < end else None)
    return kinds


def seed_contexts(text: str) -> list[str]:
    """The patterns of the words around every base span."""
    base = base_spans(text)
    if not base:
        return []
    words = _strings(text.lower())
    kinds = _kinds(base, [m.span() for m in _STRING.finditer(text)])
    return [p for i, kind in enumerate(kinds) if kind for p in _around(words, i)]


def mentions(text: str, contexts: Contexts) -> dict:
    """The base spans of a text, and the nodes of the pattern graph: strings with a digit or @, or within ``contexts``."""
    base, strings, nodes = base_spans(text), [], []
    words = _strings(text.lower())
    picked = contexts.within(words)
    marked = set() if _PLAIN(text) else {i for i, w in enumerate(words) if not (w.isalpha() or _PLAIN(w))}
    wanted = sorted(picked.keys() | marked)
    places = [m.span() for m in _STRING.finditer(text)] if wanted else []
    for i in wanted:
        start, end = places[i]
        end = start + len(text[start:end].rstrip(_MARKS))
        if end > start:
            nodes.append((start, end, words[i - 1] if i else "", picked.get(i, [])))
    for (start, end, before, known), kind in zip(nodes, _kinds(base, [n[:2] for n in nodes]), strict=True):
        patterns = []
        if not _PLAIN(text[start:end]):
            shape = _shape(text[start:end])
            patterns = [shape, f"{before} {shape}"]
        if patterns or known:
            strings.append({"start": start, "end": end, "kind": kind, "string": _short(text[start:end]),
                            "patterns": patterns, "contexts": known})
    return {"base": [{"kind": k, "start": s, "end": e} for k, s, e in base], "strings": strings}


def trusted_contexts(texts: DataFrame) -> DataFrame:
    """Patterns (``pattern``) of neighbouring words in ``texts`` (``text``) between which mostly seeds stand."""
    ship_by_value(sys.modules[__name__])

    def counted(patterns: Callable[[str], Iterable[str]]) -> DataFrame:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                counts = Counter(p for t in batch["text"] for p in patterns(t))
                yield pd.DataFrame(list(counts.items()), columns=["pattern", "n"])
        return texts.mapInPandas(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))

    seeded = staged(counted(seed_contexts).where(F.col("n") >= MIN_SEEDS).withColumnRenamed("n", "seeds"), "seed_contexts")
    likely = contexts_filter(seeded)
    everywhere = counted(lambda text: (p for known in likely.within(_strings(text.lower())).values() for p in known))
    return staged(seeded.join(everywhere, "pattern", "left").where(
        F.col("seeds") >= SEED_SHARE * F.coalesce("n", "seeds")).select("pattern"), "trusted_contexts")


def trusted_patterns(strings: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                     min_score: float = MIN_SCORE) -> DataFrame:
    """Patterns (``pattern``, ``found``: the kind they stand for) that discover identifiers.

    ``strings`` has ``string``, ``kind`` (null unless it is a seed) and a ``pattern`` that picks it.
    """
    edges = staged(strings.groupBy("pattern", "string").agg(F.max("kind").alias("kind")), "pattern_graph")
    trust = F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)
    scored = edges.withColumn("trust", trust)
    for _ in range(rounds):
        patterns = staged(scored.groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("score"), F.count("kind").alias("seeds"),
            F.mode("kind", True).alias("found")), "pattern_scores")
        best = staged(edges.join(patterns, "pattern").groupBy("string").agg(F.max("score").alias("best")), "string_scores")
        scored = edges.join(best, "string").withColumn("trust", F.greatest(trust, F.col("best") * F.col("best")))
    return patterns.where((F.col("seeds") >= min_seeds) & (F.col("score") >= min_score)).select("pattern", "found")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every text: ``id_col``, ``base`` and ``learned`` spans (kind, start, end).

    Places are code points, the end exclusive. Null and empty texts give empty
    arrays; repeated rows give one result each. Other columns are not read.
    """
    ship_by_value(sys.modules[__name__])
    schema = (f"base {_SPAN}, strings array<struct<start:int,end:int,"
              "kind:string,string:string,patterns:array<string>,contexts:array<string>>>")
    trusted_near = trusted_contexts(docs.select(text_or_empty(text_col).alias("text")))
    contexts = contexts_filter(trusted_near)

    @F.pandas_udf(schema)
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([mentions(t, contexts) for t in texts], columns=["base", "strings"])

    rows = staged(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                              read(text_or_empty(text_col)).alias("m")).select("id", "row", "m.*"), "personal_data")
    strings = rows.select("row", F.inline("strings"))
    picked = lambda by: strings.select("row", "start", "end", "kind", "string", F.explode(by).alias("pattern"))
    picks = picked("patterns").unionByName(picked("contexts").join(trusted_near, "pattern", "left_semi"))
    trusted = trusted_patterns(picks)
    learned = (picks.where("kind IS NULL")
               .join(trusted, "pattern").groupBy("row", "start", "end").agg(F.min("found").alias("kind"))
               .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("learned")))
    none = F.array().cast(_SPAN)
    return rows.join(learned, "row", "left").select(
        F.col("id").alias(id_col), "base", F.coalesce("learned", none).alias("learned"))


def span_list(spans: Column) -> Column:
    """``spans`` as ``kind:start:end``, by kind as listed and then start, joined by commas."""
    order = F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"), s["start"].alias("start"),
        F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")).alias("span")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: s["span"]), ",")
