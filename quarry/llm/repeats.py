"""Removal of long passages that occur more than once, by a distributed merge sort of suffixes.

Only stretches that may repeat are sorted. Every window of 200 bytes has an
anchor, the 100-byte string in it with the smallest hash; equal windows have
equal anchors, so a window whose anchor is unique is unique itself. Stretches
with repeated anchors are cut into suffixes of some hundred windows each. Equal
suffixes are counted by their digest, and one copy of each goes on. Tasks sort
these into runs and send them front-coded: each suffix without the prefix it
shares with the one before. A loser tree merges the runs of a partition; it keeps
the known common prefixes and only ever compares the bytes behind them. Where very
many different suffixes share an anchor, as around a passage that many texts
hold, their windows are counted one by one, spread over all tasks.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.config import ship_by_value, shuffle_partitions
from quarry.llm.staging import staged, text_or_empty

#: Bytes of a repeated string, and of the anchors inside it.
LENGTH, ANCHOR = 200, 100
PART_BYTES = 1 << 20
#: Different strings with one anchor that a single task compares; windows of more are counted by Spark.
MAX_STRINGS = 2_000
_BASE = 0x9E3779B97F4A7C15
_POWERS = {"base": _BASE, "inverse": pow(_BASE, -1, 1 << 64)}


def _slide(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = choose(values[:-size], values[size:]), size * 2
    rest = width - size
    return choose(values[:len(values) - rest], values[rest:])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every 100-byte string of ``data``, and for every window that of its anchor."""
    n = len(data)
    up, down = (np.cumprod(np.full(n, _POWERS[k], np.uint64)) for k in ("base", "inverse"))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)))
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n - ANCHOR + 1]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes, _slide(hashes, LENGTH - ANCHOR + 1, np.minimum)


def _parts(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Starts and bytes of overlapping parts that hold every window once."""
    for start in range(0, len(text) - LENGTH + 1, PART_BYTES):
        yield start, np.frombuffer(text, np.uint8)[start:start + PART_BYTES + LENGTH - 1]


def anchor_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a text and how often each occurs in it."""
    found = []
    for _, data in _parts(text):
        hashes, smallest = anchors(data)
        edge = np.zeros(LENGTH - ANCHOR, np.uint64)
        found.append(hashes[_slide(np.concatenate((edge, smallest, edge)), LENGTH - ANCHOR + 1, np.maximum) == hashes])
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64),) * 2


def suffixes(text: bytes, repeated: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """Stretches of windows that share a repeated anchor, led by its hash, and where they start."""
    repeated = np.sort(repeated)
    for start, data in _parts(text):
        _, smallest = anchors(data)
        known = repeated[np.minimum(np.searchsorted(repeated, smallest), len(repeated) - 1)] == smallest
        change = np.flatnonzero(np.diff(smallest)) + 1
        for first, last in zip([0, *change.tolist()], [*change.tolist(), len(smallest)], strict=True):
            if known[first]:
                for at in range(first, last, ANCHOR):
                    stop = min(last, at + ANCHOR) + LENGTH - 1
                    yield int(smallest[first]).to_bytes(8, "big") + text[start + at:start + stop], start + at


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix of two strings that agree in their first ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_coded(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each string of a sorted run the prefix shared with the one before, and the rest."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(ordered, ordered[1:], strict=False))]
    return shared, [s[n:] for s, n in zip(ordered, shared, strict=False)]


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[bytes, int, int]]:
    """All strings of front-coded sorted runs in order, with their common prefix with the one before and their run.

    Each waiting string keeps its common prefix with the last string given out.
    The longer prefix comes first; only on a tie are the bytes behind it compared.
    """
    size = max(1, len(runs))
    at, heads, shared = [0] * size, [None] * size, [0] * size

    def advance(run: int) -> None:
        prefixes, rests = runs[run]
        if at[run] < len(rests):
            shared[run] = prefixes[at[run]]
            heads[run] = (heads[run] or b"")[:shared[run]] + rests[at[run]]
            at[run] += 1
        else:
            heads[run] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix becomes the one it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(heads[a], heads[b], shared[a])
        winner, loser = (a, b) if heads[a][n:n + 1] <= heads[b][n:n + 1] else (b, a)
        shared[loser] = n
        return winner, loser

    for run in range(len(runs)):
        advance(run)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if size > 1 else 0
    while runs and heads[top] is not None:
        yield heads[top], shared[top], top
        advance(top)
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_windows(group: list[tuple[bytes, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Which windows of the strings of one anchor repeat: number of the string, first and last window.

    ``group`` has distinct strings, how often each occurs, and its number.
    """
    times = defaultdict(int)
    digests = []
    for string, n, _ in group:
        own = [xxhash.xxh3_128_digest(string[i:i + LENGTH]) for i in range(8, len(string) - LENGTH + 1)]
        digests.append(own)
        for digest in own:
            times[digest] += n
    for (_, _, number), own in zip(group, digests, strict=True):
        on = np.flatnonzero(np.diff([0, *(times[d] > 1 for d in own), 0]))
        yield from ((number, int(a), int(b) - 1) for a, b in zip(on[::2], on[1::2], strict=True))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Stretches (``key``, ``start``, ``stop`` in bytes) of repeated strings in ``texts`` (``key``, ``text``)."""
    ship_by_value(sys.modules[__name__])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                values, times = anchor_counts(text)
                if len(values):
                    yield pa.RecordBatch.from_arrays([pa.array([key] * len(values), pa.binary()), pa.array(values.view(np.int64)),
                                                      pa.array(times.astype(np.int64))], ["key", "anchor", "times"])

    found = staged(texts.mapInArrow(count, "key binary, anchor long, times long"), "text_anchors")
    repeated = staged(found.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor"),
                      "repeated_anchors")
    wanted = staged(found.join(repeated, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors")),
                    "texts_with_repeats")
    partitions = 4 * shuffle_partitions(texts.sparkSession)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = [(xxhash.xxh3_128_digest(s), int.from_bytes(s[:8], "big", signed=True), key, start, len(s) - 8)
                        for s, start in suffixes(text, np.array(known, np.int64).view(np.uint64))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.int32()), strict=True)],
                        ["string", "anchor", "key", "start", "size"])

    places = staged(texts.join(wanted, "key").select("key", "text", "anchors")
                    .mapInArrow(place, "string binary, anchor long, key binary, start long, size int"), "suffix_places")
    distinct = staged(places.groupBy("string", "anchor", "size").agg(
        F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("times")), "distinct_suffixes")
    crowded = staged(distinct.groupBy("anchor").count().where(F.col("count") > MAX_STRINGS).select("anchor"), "crowded_anchors")

    def copies(chosen: DataFrame) -> DataFrame:
        """The text of every string's first place, with what to cut out of it."""
        cuts = chosen.groupBy("first.key").agg(F.collect_list(F.struct("string", "anchor", "first.start", "size", "times")).alias("cuts"))
        return texts.join(cuts, "key").select("text", "cuts")

    def cut(batch: pa.RecordBatch) -> set[tuple[bytes, bytes, int]]:
        """Strings led by their anchor, their digests and how often they occur; repeated rows give them once."""
        return {(c["anchor"].to_bytes(8, "big", signed=True) + text[c["start"]:c["start"] + c["size"]], c["string"], c["times"])
                for text, cuts in zip(*(c.to_pylist() for c in batch.columns), strict=True) for c in cuts}

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = defaultdict(list)
            for row in cut(batch):
                runs[int.from_bytes(row[0][4:8], "big") % partitions].append(row)
            for part, run in runs.items():
                run.sort()
                shared, rests = front_coded([s for s, _, _ in run])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "shared": pa.array([shared], pa.list_(pa.int32())),
                    "rests": pa.array([rests], pa.list_(pa.binary())), "strings": pa.array([[d for _, d, _ in run]], pa.list_(pa.binary())),
                    "times": pa.array([[n for _, _, n in run]], pa.list_(pa.int64()))})

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        out, group, digests, used = [], [], [], [0] * len(runs)

        def finish() -> None:
            out.extend((digests[number], first, last) for number, first, last in repeated_windows(group))
            group.clear()
            digests.clear()

        for string, shared, run in merged([(s.tolist(), list(r)) for s, r in zip(runs["shared"], runs["rests"], strict=True)]):
            if shared < 8:
                finish()
            group.append((string, int(runs["times"].iat[run][used[run]]), len(group)))
            digests.append(runs["strings"].iat[run][used[run]])
            used[run] += 1
        finish()
        return pd.DataFrame(out, columns=["string", "first", "last"])

    stretches = (copies(distinct.join(crowded, "anchor", "left_anti"))
                 .mapInArrow(sort, "part int, shared array<int>, rests array<binary>, strings array<binary>, times array<long>")
                 .groupBy("part").applyInPandas(merge, "string binary, first int, last int"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for string, digest, times in cut(batch):
                own = [xxhash.xxh3_128_digest(string[i:i + LENGTH]) for i in range(8, len(string) - LENGTH + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array([digest] * len(own), pa.binary()),
                                                  pa.array(np.arange(len(own), dtype=np.int32)),
                                                  pa.array(np.full(len(own), times, np.int64))], ["window", "string", "at", "times"])

    if not crowded.isEmpty():
        windows = staged(copies(distinct.join(crowded, "anchor", "left_semi"))
                         .mapInArrow(split, "window binary, string binary, at int, times long"), "crowded_windows")
        often = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
        stretches = stretches.unionByName(
            windows.join(often, "window").groupBy("string").agg(F.array_sort(F.collect_set("at")).alias("ats"))
            .select("string", F.inline(F.arrays_zip(
                F.filter("ats", lambda i: ~F.array_contains("ats", i - 1)).alias("first"),
                F.filter("ats", lambda i: ~F.array_contains("ats", i + 1)).alias("last")))).toDF("string", "first", "last"))
    return (places.join(staged(stretches, "repeated_windows"), "string")
            .select("key", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("stop")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes that a repeated 200-byte string covers.

    Columns: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (the remaining bytes). Repeats count within a text and between
    texts, never across their borders; overlaps count. Null counts as empty, and
    repeated rows are repeats of each other. Other columns are not read.
    """
    ship_by_value(sys.modules[__name__])
    text = text_or_empty(text_col)
    key = F.unhex(F.md5(F.concat_ws(":", F.col(id_col).cast("string"), F.sha2(text, 256))))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.encode(text, "UTF-8").alias("text"))
    stretches = staged(repeated_stretches(rows.select("key", "text")), "repeated_stretches")
    per_text = staged(stretches.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("cuts")), "text_cuts")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        out = []
        for data, spans in zip(texts, cuts, strict=True):
            kept, end, runs = [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
                if start > end or not runs:
                    kept.append(data[end:start])
                    runs += 1
                end = max(end, stop)
            rest = b"".join([*kept, data[end:]])
            out.append((len(data) - len(rest), runs, rest))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    return (rows.join(per_text, "key", "left")
            .select(F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "cuts").alias("c"))
            .select(id_col, "n_bytes", "c.*"))
