"""Toxic texts by compression distance: which of two zstandard dictionaries shortens a text's windows more.

One dictionary holds the words that labelled toxic texts use and ordinary ones
don't, the other the usual words of ordinary text. Each word of a text is a
window, and windows slide over strings too long for a word; one that the toxic
dictionary compresses clearly better speaks toxic. How much better it must be,
and what the sum over a text means, is calibrated on the labelled texts.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.config import ship_by_value
from quarry.llm.staging import text_or_empty

#: Labelled documents that the dictionaries are trained on at most, in order of a hash of their id.
MAX_TRAINING_ROWS = 4_000
#: Usual words in the ordinary dictionary, and bytes of the longest word.
USUAL_WORDS, WORD_BYTES = 100, 40
#: Bytes of the windows that slide over longer strings, such as text without spaces.
SLIDING = (8, 16)
#: Shorter words are held to this length, so that a few common letters say little.
MIN_LETTERS = 4
#: Every ASCII character but letters and digits parts words.
_PARTED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Words whose saving a task remembers.
REMEMBERED_WORDS = 500_000
#: Thresholds tried, spread over the savings seen in the labelled texts.
THRESHOLDS = 12
#: A toxic word (or beginning of words) follows at least this share as many different words as there are
#: toxic texts, and fifty times the share in ordinary ones. Copies of one text add nothing.
WORD_SHARE, WORD_RATIO = 0.02, 50


#: Follows the last word of a dictionary, whose last bytes zstandard does not search.
PADDING = bytes(16)


def _window(letters: bytes) -> bytes:
    """Eight bytes for each beginning of a word, up to the word with its end.

    Words match only as far as they begin alike, and the bytes that a match saves
    always outweigh what zstandard needs to write it down.
    """
    ended = letters + b"\0"
    return b"".join([xxhash.xxh3_64_digest(ended[:n]) for n in range(1, len(ended) + 1)])


def _dictionary(words: list[bytes]) -> bytes:
    return b"".join(map(_window, words)) + PADDING


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(_PARTED).split()


def _sliding(word: bytes) -> list[bytes]:
    """Windows from each character of a string that is too long for a word."""
    starts = [i for i, b in enumerate(word) if b & 0xC0 != 0x80]
    return [word[i:i + size] for i in starts for size in SLIDING]


def _contexts(texts: list[list[bytes]]) -> dict[bytes, int]:
    """How many different words each word follows."""
    before = defaultdict(set)
    for words in texts:
        for left, word in zip([b"", *words], words, strict=False):
            before[word[:WORD_BYTES]].add(left)
    return {w: len(s) for w, s in before.items()}


def _beginnings(contexts: dict[bytes, int]) -> dict[bytes, int]:
    """The contexts of all words with the same beginning, added up: of four bytes or more, or a whole shorter word."""
    total = defaultdict(int)
    for word, n in contexts.items():
        for end in range(min(4, len(word)), min(len(word), 24) + 1):
            total[word[:end]] += n
    return total


def toxic_words(toxic_texts: list[list[bytes]], ordinary_texts: list[list[bytes]]) -> list[bytes]:
    """Words that tell toxic texts from ordinary ones, by themselves or by how they begin; rarest first."""
    toxic, ordinary = _beginnings(_contexts(toxic_texts)), _beginnings(_contexts(ordinary_texts))
    scale = len(toxic_texts) / max(1, len(ordinary_texts))
    telling = {w: n for w, n in toxic.items() if n >= max(3, WORD_SHARE * len(toxic_texts))
               and n >= WORD_RATIO * scale * (ordinary.get(w, 0) + 0.5)}
    used = _contexts(ordinary_texts)
    found = {w: n for w, n in _contexts(toxic_texts).items()
             if w not in used and any(w[:end] in telling for end in range(4, len(w) + 1))
             or w in telling}
    return sorted(found, key=lambda w: (found[w], w))


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries, the least saving that counts, and the line to log odds."""

    ordinary: bytes
    toxic: bytes
    least_saving: float = 1.0
    slope: float = 0.0
    offset: float = 0.0

    def savings(self):
        """A function from a text to the share of each of its windows that only the toxic dictionary saves."""
        def compressor(content: bytes):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            options = zstandard.ZstdCompressionParameters(
                compression_level=1, window_log=22, hash_log=17, chain_log=14, min_match=6,
                strategy=zstandard.STRATEGY_FAST, target_length=1, write_content_size=False, write_checksum=False)
            return zstandard.ZstdCompressor(dict_data=held, compression_params=options).compress

        ordinary, toxic = compressor(self.ordinary), compressor(self.toxic)
        known: dict[bytes, float] = {}

        def saved(text: str) -> np.ndarray:
            words = [part for word in _words(text) for part in (_sliding(word) if len(word) > WORD_BYTES else (word,))]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in set(words).difference(known):
                window = _window(word)
                known[word] = (len(ordinary(window)) - len(toxic(window))) / max(8 * (MIN_LETTERS + 1), len(window))
            return np.fromiter(map(known.__getitem__, words), float, len(words))

        return saved

    def evidence(self, saved: np.ndarray) -> float:
        return float(np.log1p((saved[saved >= self.least_saving] ** 2).sum()))

    def probability(self, saved: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.evidence(saved) + self.offset))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Slope, offset and loss of the logistic curve through (x, y)."""
    inputs, line = np.stack((x, np.ones_like(x))), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(line @ inputs, -30, 30)))
        hessian = (inputs * (p * (1 - p) + 1e-6)) @ inputs.T + 0.01 * np.eye(2)
        line = line - np.linalg.solve(hessian, inputs @ (p - y) + 0.01 * line)
    p = np.clip(1 / (1 + np.exp(-np.clip(line @ inputs, -30, 30))), 1e-9, 1 - 1e-9)
    return float(line[0]), float(line[1]), float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = MAX_TRAINING_ROWS) -> CompressionModel:
    """Train both dictionaries and the thresholds on at most ``max_rows`` labelled documents.

    Labels other than 0 and 1 are passed over. Without any toxic words to learn
    every text gets the share of toxic labels as its score.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").collect())
    rows.sort(key=lambda r: (r.id, r.label, r.text))
    texts, y = [_words(r.text) for r in rows], np.array([r.label for r in rows], float)
    by_label = [[t for t, label in zip(texts, y, strict=True) if label == k] for k in (0, 1)]
    words = toxic_words(by_label[1], by_label[0])
    usual = Counter(w for t in by_label[0] for w in set(t) if len(w) <= WORD_BYTES)
    common = [w for w, _ in usual.most_common(USUAL_WORDS)]
    model = CompressionModel(_dictionary(common), _dictionary(words))
    savings = model.savings()
    saved = [savings(r.text) for r in rows]
    # No threshold lies above what a word of the toxic dictionary saves, so each of them counts.
    own = savings(b" ".join(words).decode("utf-8", "replace"))
    seen = np.unique(np.concatenate([*saved, own]))
    seen = seen[(seen > 0) & (seen <= own.min(initial=1.0))]
    best = (np.inf, model)
    for least in np.unique(np.quantile(seen, np.linspace(0, 1, THRESHOLDS), method="nearest")).tolist() if len(seen) else [1.0]:
        trial = CompressionModel(model.ordinary, model.toxic, least)
        slope, offset, loss = _logistic(np.array([trial.evidence(s) for s in saved]), y) if rows else (0.0, 0.0, 0.0)
        if loss < best[0]:
            best = (loss, CompressionModel(model.ordinary, model.toxic, least, max(slope, 0.0), offset))
    return best[1]


def probability(model: CompressionModel, text_col: str = "text") -> Column:
    """The probability that a text is toxic, from all of its windows; null counts as empty."""
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        savings = model.savings()
        return pd.Series([model.probability(savings(t)) for t in texts], dtype="float64")

    return scored(text_or_empty(text_col))
