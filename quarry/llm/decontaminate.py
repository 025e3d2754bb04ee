"""Benchmark passages inside documents, found by spaced-seed hashing.

A seed hashes five words picked by a fixed mask and ignores the words between
them, so a passage is still found when some of its words were replaced. Seeds
of the benchmark are joined with the seeds at every position of every document;
the words around the hits are then compared one by one.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import let, running
from quarry.llm.staging import staged, text_or_empty

#: Word offsets that each mask looks at. Each leaves out one in five places, so even
#: a passage with every fifth word replaced keeps seeds.
MASKS = ((0, 1, 2, 5, 6), (0, 1, 3, 5, 8))
SPANS = tuple(mask[-1] + 1 for mask in MASKS)
#: Shortest overlap in words (or the whole item, if that is shorter).
MIN_WORDS = 13
#: Benchmark seeds sent to every executor at a time, some 50 MB; more seeds take more passes.
MAX_BROADCAST_SEEDS = 1_000_000

_MARKS = ".,;:!?\"'()[]|*#%&$\t\n\x0b\x0c\r"


def word_hashes(text_col: str) -> Column:
    """A hash for every word, in lower case; punctuation and white space part words."""
    plain = F.translate(F.lower(text_or_empty(text_col)), _MARKS, " " * len(_MARKS))
    return F.transform(F.filter(F.split(plain, " +"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: Column, number: int) -> Column:
    """The seed at each word position under one mask."""
    last = F.size(words) - SPANS[number]
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.lit(number), *[F.get(words, i + o) for o in MASKS[number]]))
    ).otherwise(F.array().cast("array<bigint>"))


def _seed_rows(rows: DataFrame, keys: list[str], position: str) -> DataFrame:
    """One row per seed of ``words``: ``keys``, ``seed`` and its word position."""
    both = F.arrays_zip(_seeds(F.col("words"), 0).alias("first"), _seeds(F.col("words"), 1).alias("second"))
    return (rows.select(*keys, F.posexplode(both).alias(position, "pair"))
            .select(*keys, position, F.explode(F.array("pair.first", "pair.second")).alias("seed"))
            .where("seed IS NOT NULL"))


def _densest_stretch(same: Column, least_words: Column, min_percent: int) -> Column:
    """``first`` and ``stop`` of the stretch of ``same`` that has most equal words beyond ``min_percent``.

    It has ``least_words`` or more, and may take in words that differ to get
    there. An equal word adds to a stretch what ``min_percent`` lacks to 100,
    another word takes ``min_percent`` away. Null if every stretch has too few
    equal words.
    """
    def best(sums: Column) -> Column:
        """From the sums before each place: the largest rise between two places ``least_words`` apart or more."""
        def rise(lowest: Column) -> Column:
            stops = F.filter(F.sequence(F.lit(0), F.size(same)), lambda i: i >= least_words)
            highest = F.array_max(F.transform(stops, lambda i: F.struct(
                (F.get(sums, i) - F.get(lowest, i - least_words + 1)).alias("rise"), (-i).alias("stop"))))
            return let(highest, lambda h: F.when(h["rise"] >= 0, F.struct(
                (F.array_position(sums, F.get(lowest, -h["stop"] - least_words + 1)) - 1).cast("int").alias("first"),
                (-h["stop"]).alias("stop"))))

        return let(running(sums, F.least), rise)

    weights = F.concat(F.transform(same, lambda x: F.when(x, 100 - min_percent).otherwise(-min_percent)), F.array(F.lit(0)))
    return let(running(weights, lambda a, b: a + b), best)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", min_similarity: float = 0.8,
                       min_words: int = MIN_WORDS, max_broadcast_seeds: int = MAX_BROADCAST_SEEDS) -> DataFrame:
    """Every overlap of a document with a benchmark item.

    Columns: ``id_col``, ``item_id``, ``doc_word`` and ``item_word`` (where the
    overlap starts, from 0), ``words``, ``equal_words`` and ``similarity``
    (their ratio). Where both texts share a seed, they are compared word by word
    to both sides. The overlap is the stretch with the most equal words beyond
    ``min_similarity``, and counts at least ``min_words`` words (or the whole item).

    Texts of fewer than seven words, null and empty ones included, hold no seed
    and overlap with nothing. Rows without an id are passed over; rows that
    share an id count as one document with several texts. Equal items are each
    reported. Other columns are not read.
    """
    items = staged(benchmark.select(F.col(item_id_col).alias("item_id"), word_hashes(item_text_col).alias("item_words")),
                   "benchmark_words")
    seeds = staged(_seed_rows(items.withColumnRenamed("item_words", "words"), ["item_id"], "item_at").distinct(),
                   "benchmark_seeds")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), word_hashes(text_col).alias("words"))
    at = _seed_rows(texts, ["id"], "doc_at")
    parts = max(1, math.ceil(seeds.count() / max_broadcast_seeds))
    hits = reduce(DataFrame.unionByName, [
        at.join(F.broadcast(seeds.where(F.pmod("seed", F.lit(parts)) == part)), "seed") for part in range(parts)])
    runs = staged(hits.select("id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct(), "seed_runs")
    found = runs.join(texts.withColumnRenamed("words", "doc_words"), "id").join(items, "item_id")
    doc_from, item_from = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.size("doc_words") - doc_from, F.size("item_words") - item_from)
    same = F.zip_with(F.slice("doc_words", doc_from + 1, length), F.slice("item_words", item_from + 1, length), lambda a, b: a == b)
    least_words = F.least(F.lit(min_words), F.size("item_words"))
    return (found.select("id", "item_id", doc_from.alias("doc_from"), item_from.alias("item_from"), same.alias("same"),
                         least_words.alias("least_words"))
            .withColumn("stretch", _densest_stretch(F.col("same"), F.col("least_words"), round(100 * min_similarity)))
            .where("stretch IS NOT NULL")
            .select(F.col("id").alias(id_col), "item_id", (F.col("doc_from") + F.col("stretch.first")).alias("doc_word"),
                    (F.col("item_from") + F.col("stretch.first")).alias("item_word"),
                    (F.col("stretch.stop") - F.col("stretch.first")).alias("words"),
                    F.size(F.filter(F.slice("same", F.col("stretch.first") + 1, F.col("stretch.stop") - F.col("stretch.first")),
                                    lambda x: x)).alias("equal_words"))
            .withColumn("similarity", F.col("equal_words") / F.col("words")).distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that overlap with a benchmark item; rows without an id stay."""
    leaked = staged(benchmark_overlaps(docs, benchmark, id_col, text_col, **options).select(id_col).distinct(),
                    "contaminated_documents")
    return docs.join(leaked, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
