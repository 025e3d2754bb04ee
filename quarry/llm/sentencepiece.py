"""Token ids of a SentencePiece BPE model, found by suffix-array matching, and back to text.

The distinct words of a batch are laid end to end and their suffixes sorted.
Each piece of the vocabulary is then looked up once, by binary search, which
gives all the places where it occurs. These occurrences are the edges of a
graph over text positions; sorted by position they say, for any two neighbouring
symbols, whether they may join. Edges are relaxed best score first, which is the
order in which a BPE model merges, so the ids are those of the model itself.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quarry.config import ship_by_value
from quarry.llm.staging import text_or_empty

#: Text indexed at a time, texts given back at a time, and words whose ids a task remembers.
PART_BYTES = 1 << 19
BATCH_ROWS = 1_000
REMEMBERED_WORDS = 500_000
#: Longer words are relaxed one by one: all words of a round wait for the longest.
LONG_WORD = 256
_SPACE = "▁"
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_BPE = 2
#: The rank of symbols that no piece joins.
_NO_EDGE = 1 << 30
#: A word with the spaces before it. No piece has a space after another character.
_WORD = re.compile(rb" +[^ ]*|[^ ]+")


def sorted_suffixes(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text``, cut at ``width`` bytes (8 or more), in order, and where they start.

    They are sorted by their first eight bytes, then those that tie by the places of the
    suffixes that follow, which doubles the sorted length each time.
    """
    padded = np.concatenate((text, np.full(width, 0xFF, np.uint8)))
    first = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(text)].copy().view(">u8").ravel().astype(np.uint64)
    order, length = np.argsort(first), 8
    fresh = np.diff(first[order], prepend=~first[order[:1]]) != 0  # differs from the suffix before it
    while length < width and not fresh.all():
        place = np.full(len(text) + length, len(text) + 1)
        place[order] = np.cumsum(fresh)
        tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        start = order[tied]
        key = place[start] << 32 | place[start + length]
        by_key = np.argsort(key)
        order[tied] = start[by_key]
        fresh[tied] |= np.diff(key[by_key], prepend=-1) != 0
        length *= 2
    return np.lib.stride_tricks.sliding_window_view(padded, width)[order].view(f"S{width}").ravel(), order


class Vocabulary:
    """The pieces of a SentencePiece BPE model file, best score first."""

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        normal = model.normalizer_spec
        if model.trainer_spec.model_type != _BPE or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
            raise ValueError(f"{model_path} is not a BPE model over unchanged text")
        pieces = [(i, p.piece.replace(_SPACE, " ").encode(), p.score, p.type) for i, p in enumerate(model.pieces)]
        if any(b" " in p.lstrip(b" ") for _, p, _, kind in pieces if kind == _NORMAL):
            raise ValueError(f"{model_path} has pieces that go on after the end of a word")
        ranked = sorted((-score, i, p) for i, p, score, kind in pieces if kind in (_NORMAL, _USER_DEFINED))
        self.prefix = b" " if normal.add_dummy_prefix else b""
        self.ids = np.array([i for _, i, _ in ranked], np.int32)
        self.pieces = [p for _, _, p in ranked]
        self.lengths = np.array(list(map(len, self.pieces)))
        self.longest = int(self.lengths.max())
        unknown = next(i for i, _, _, kind in pieces if kind == _UNKNOWN)
        self.byte_ids = [unknown] * 256
        self.texts = [b""] * len(pieces)
        for i, piece, _, kind in pieces:
            if kind == _BYTE:
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif kind in (_NORMAL, _USER_DEFINED):
                self.texts[i] = piece
        self.byte_ids = np.array(self.byte_ids, np.int32)
        self.texts[unknown] = " ⁇ ".encode()

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of pieces in ``text``, by position (start * 128 + length), and their ranks."""
        width = max(8, self.longest + 1)
        suffixes, order = sorted_suffixes(text, width)
        first = np.searchsorted(suffixes, np.array(self.pieces, f"S{width}"), "left")
        last = np.searchsorted(suffixes, np.array([p.ljust(width, b"\xff") for p in self.pieces], f"S{width}"), "right")
        times = last - first
        rank = np.repeat(np.arange(len(self.pieces)), times)
        start = order[np.arange(len(rank)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]
        key = start << 7 | self.lengths[rank]
        by_start = np.argsort(key)
        return key[by_start], rank[by_start]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers."""
        text = np.frombuffer(b"\xff".join(words) + b"\xff", np.uint8)
        keys, ranks = self.edges(text)
        cuts = np.flatnonzero((text & 0xC0) != 0x80)  # where characters begin, the ends of words included
        kept = np.ones(len(cuts), bool)
        ends = np.searchsorted(cuts, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1))
        sizes = np.diff(ends, prepend=0)

        def rank_of(left, right):
            key = left << 7 | np.minimum(right - left, 127)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            return np.where(keys[at] == key, ranks[at], _NO_EDGE) if len(keys) else np.full(len(key), _NO_EDGE)

        for w in np.flatnonzero(sizes > LONG_WORD).tolist():
            word = slice(ends[w] - sizes[w], ends[w])
            kept[word] = self._relax_long(cuts[word], rank_of)
        self._relax_together(cuts, np.flatnonzero(np.repeat(sizes <= LONG_WORD, sizes)), kept, text, rank_of)

        start = cuts[kept]
        is_end = text[start] == 0xFF
        stop = np.append(start[1:], len(text))
        rank = rank_of(start, stop)
        times = np.where(is_end, 0, np.where(rank == _NO_EDGE, stop - start, 1))  # a byte each if there is no piece
        first = np.repeat(np.cumsum(times) - times, times)
        where = np.repeat(start, times) + np.arange(len(first)) - first
        piece = np.repeat(rank, times)
        ids = np.where(piece == _NO_EDGE, self.byte_ids[text[where]], self.ids[np.minimum(piece, len(self.ids) - 1)])
        upto = (np.cumsum(times)[is_end] * 4).tolist()
        packed = ids.astype(np.int32).tobytes()
        return [packed[a:b] for a, b in zip([0, *upto], upto, strict=False)]

    @staticmethod
    def _relax_together(cuts, live, kept, text, rank_of) -> None:
        """Relax the best edge of every word in each round, until no edge spans two symbols of a word.

        ``live`` numbers the cuts of unfinished words; ``kept`` loses those that were joined over.
        """
        at = cuts[live]
        ends = text[at] == 0xFF

        def joined(i):
            """The rank of the edge over the symbols at ``i`` and after it."""
            last = len(at) - 1
            inside = (i + 2 <= last) & ~ends[i] & ~ends[np.minimum(i + 1, last)]
            return np.where(inside, rank_of(at[i], at[np.minimum(i + 2, last)]), _NO_EDGE)

        rank = joined(np.arange(len(at)))
        while len(at):
            starts = np.concatenate(([0], np.flatnonzero(ends)[:-1] + 1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(at)), starts)
            going = best >> 32 != _NO_EDGE
            chosen = best[going] & 0xFFFFFFFF
            stay = np.repeat(going, np.diff(starts, append=len(at)))
            stay[chosen + 1] = False
            kept[live[chosen + 1]] = False
            place = np.cumsum(stay) - 1
            at, live, ends, rank = at[stay], live[stay], ends[stay], rank[stay]
            chosen = place[chosen]
            before = chosen[(chosen > 0) & ~ends[chosen - 1]] - 1
            for i in (chosen, before):
                rank[i] = joined(i)

    @staticmethod
    def _relax_long(cuts: np.ndarray, rank_of) -> np.ndarray:
        """Which cuts of one long word stay, joining the best edge first from a queue."""
        last = len(cuts) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        kept = np.ones(last + 1, bool)
        first = rank_of(cuts[:-2], cuts[2:]).tolist()
        queue = [(rank, i, i + 2) for i, rank in enumerate(first) if rank != _NO_EDGE]
        heapify(queue)
        while queue:
            _, i, end = heappop(queue)
            middle = after[i]
            if not kept[i] or middle >= last or after[middle] != end:
                continue  # one of the two has joined another symbol since
            kept[middle], after[i], before[end] = False, end, i
            pairs = [(a, b) for a, b in ((before[i], end), (i, after[end])) if a >= 0 and b <= last]
            if pairs:
                left, right = np.array(pairs).T
                for rank, (a, b) in zip(rank_of(cuts[left], cuts[right]).tolist(), pairs, strict=True):
                    if rank != _NO_EDGE:
                        heappush(queue, (rank, a, b))
        return kept

    def _bytes(self, text: str) -> bytes:
        data = text.replace(_SPACE, " ").encode("utf-8", "replace")
        return data and self.prefix + data

    def _parts(self, text: str) -> Iterator[list[bytes]]:
        """The words of a text, ``PART_BYTES`` or a little more at a time."""
        data, at = self._bytes(text), 0
        while at < len(data):
            cut = data.find(b" ", at + PART_BYTES)
            while cut > 0 and data[cut - 1] == 32:  # not between spaces
                cut = data.find(b" ", cut + 1)
            part = data[at:] if cut < 0 else data[at:cut]
            yield _WORD.findall(part)
            at += len(part)

    def learn(self, words: Iterable[bytes], known: dict[bytes, bytes]) -> None:
        """Add the ids of new words to ``known``."""
        new = list(set(words).difference(known))
        if new:
            known.update(zip(new, self.encode_words(new), strict=True))

    def encode_batch(self, texts: list[str], known: dict[bytes, bytes]) -> Iterator[np.ndarray]:
        """The ids of each text; the new words of neighbouring texts are indexed together."""
        group, size = [], 0
        for text in chain(texts, (None,)):
            if text is None or size + len(text) > PART_BYTES:
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                yield from self._encode_group(group, known)
                group, size = [], 0
            if text is not None:
                group.append(text)
                size += len(text)

    def _encode_group(self, texts: list[str], known: dict[bytes, bytes]) -> Iterator[np.ndarray]:
        if sum(map(len, texts)) > PART_BYTES:  # a very long text, alone in its group
            for text in texts:
                yield np.concatenate([self._ids([words], known)[0] for words in self._parts(text)])
        else:
            yield from self._ids([_WORD.findall(self._bytes(t)) for t in texts], known)

    def _ids(self, rows: list[list[bytes]], known: dict[bytes, bytes]) -> list[np.ndarray]:
        """The ids of rows of words."""
        self.learn(chain.from_iterable(rows), known)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in rows]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become the replacement character."""
        data = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return data.removeprefix(self.prefix).decode("utf-8", "replace")


def token_ids(vocabulary: Vocabulary, text: Column) -> Column:
    """The token ids of a text, the whole of it; an empty array for null and empty texts."""
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, bytes] = {}
        for texts in batches:
            yield pd.Series(list(vocabulary.encode_batch(texts.tolist(), known)), dtype=object)

    return encoded(F.coalesce(text.cast("string"), F.lit("")))


def token_text(vocabulary: Vocabulary, ids: Column) -> Column:
    """The text of an array of token ids; null for null."""
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else vocabulary.decode(ids) for ids in arrays], dtype=object)

    return decoded(ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``token_ids`` of every text and the ``text`` they decode to, beside ``id_col``, in one pass.

    Null and empty texts give an empty array and an empty text; repeated rows
    give one result each. Other columns are not read.
    """
    ship_by_value(sys.modules[__name__])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for rows in (batch.slice(at, BATCH_ROWS) for at in range(0, batch.num_rows, BATCH_ROWS)):
                ids = list(vocabulary.encode_batch(rows.column(1).to_pylist(), known))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array(map(vocabulary.decode, ids), pa.string())], ["id", "token_ids", "text"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = StructType([rows.schema["id"], StructField("token_ids", ArrayType(IntegerType())), rows.schema["text"]])
    return rows.mapInArrow(both, schema).withColumnRenamed("id", id_col)
