"""Quality rules that clean a text line by line before they judge it.

Every line is held against rules for punctuation, navigation and boilerplate.
Lines that fail are removed, and a text that loses too many of its words with
them is rejected, as are short texts and texts that repeat themselves.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.config import ship_by_value
from quarry.llm.staging import text_or_empty

#: Fewest words of a text, and the most of them in percent that may lie in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Share of its words that a text may lose with its removed lines.
MAX_LOST = 0.5
#: Share of a line's words that may hold one of ``SYMBOLS``, or be set in capitals.
MAX_SYMBOL_WORDS, MAX_CAPITALS = 0.3, 0.6
#: Words from which a line needs a sentence mark somewhere; shorter ones are headings or list items.
LONG_LINE = 12

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]".encode()).search
#: Marks that end or part sentences, of several scripts.
_SENTENCE = re.compile("[.!?:;,…。！？；：，、؟।]")
#: Marks that part the entries of a menu or a breadcrumb trail.
_MENU = re.compile(r"\s[|»›•·>/](?=\s|$)")
#: What pages say around their text, not in it.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "cookie settings", "use cookies", "uses cookies", "accept cookies",
    "privacy policy", "terms of service", "terms of use", "enable javascript", "is licensed under",
    "sign up for our newsletter", "click here to", "back to top", "skip to content", "lorem ipsum")


def failed_rule(line: str, words: list[bytes]) -> str | None:
    """The first rule that a line with these words fails: ``boilerplate``, ``navigation`` or ``punctuation``."""
    if any(map(line.lower().__contains__, BOILERPLATE)):
        return "boilerplate"
    if len(_MENU.findall(line)) >= max(2, len(words) // 8):
        return "navigation"
    if any(map(line.__contains__, SYMBOLS)) and sum(map(bool, map(_SYMBOL, words))) > MAX_SYMBOL_WORDS * len(words):
        return "punctuation"
    if len(words) >= LONG_LINE and (not _SENTENCE.search(line) or sum(map(bytes.isupper, words)) > MAX_CAPITALS * len(words)):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = np.unique(codes[:-2] * len(numbers) + codes[1:-1], return_inverse=True)[1]
    _, window, times = np.unique(pairs * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    often = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(often)] |= often
    return int(covered.sum())


def judge(text: str) -> dict:
    """The counts of a text, the text without its failed lines, and whether it stays."""
    lines = text.split("\n")
    words_of = [line.split() for line in text.encode("utf-8", "surrogatepass").split(b"\n")]
    words = list(chain.from_iterable(words_of))
    repeated = repeated_words(words)
    different = {line: own for line, own in zip(lines, words_of, strict=True) if own}
    failed = {line for line, own in different.items() if failed_rule(line, own)}
    removed = [len(own) for line, own in zip(lines, words_of, strict=True) if line in failed]
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED * len(words)
    return {
        "n_words": len(words), "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": sum(map(bool, words_of)) - len(different),
        "n_repeat_words": repeated, "n_removed_lines": len(removed), "n_lost_words": sum(removed),
        "base_failed": base_failed, "kept": not base_failed and sum(removed) <= MAX_LOST * len(words),
        "cleaned": "\n".join(line for line in lines if line not in failed) if failed else text}


_RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_removed_lines long, n_lost_words long, base_failed boolean, kept boolean, cleaned string")


def apply_line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text judged: ``id_col``, its counts, ``base_failed``, ``kept`` and ``cleaned``.

    Words are runs without ASCII white space. ``word_chars`` counts their code
    points, ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines`` the lines
    with a word that equal an earlier one, and ``n_repeat_words`` the words in
    repeated three-word windows. ``cleaned`` is the text without the lines that
    fail a rule; ``n_removed_lines`` and ``n_lost_words`` say how much went.

    Null and empty texts have no words and are rejected. Repeated rows give one
    result each, rows without an id a result without one, and an empty table an
    empty result. Other columns are not read.
    """
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf(_RESULT)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=[c.split()[0] for c in _RESULT.split(", ")])

    return (docs.select(F.col(id_col).alias("id"), judged(text_or_empty(text_col)).alias("j"))
            .select(F.col("id").alias(id_col), "j.*"))


def keep_clean_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with ``text_col`` cleaned of its failed lines and their other columns as they are."""
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([j["cleaned"] if j["kept"] else None for j in map(judge, texts)], dtype=object)

    others = [F.col(f"doc.`{c}`") if c != text_col else F.col("cleaned").alias(text_col) for c in docs.columns]
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(whole.alias("doc"), cleaned(text_or_empty(text_col)).alias("cleaned")).where("cleaned IS NOT NULL").select(*others)
