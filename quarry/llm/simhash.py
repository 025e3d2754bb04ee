"""Near-duplicate documents by SimHash fingerprints searched with vantage-point trees.

Fingerprints that differ in at most three of 64 bits differ in at most one bit
of one of their 32-bit halves. For each half a vantage-point tree deals the
distinct fingerprints into leaf shards: a node compares the half with its
vantage point and splits at a Hamming distance near the median. Two halves one
bit apart have distances to any vantage point at most one apart (the triangle
bound), so a fingerprint visits a second branch only when it lies exactly at
the boundary, and every link meets in some leaf. Leaves then compare whole
fingerprints exactly. A leaf crowded by a large group of near copies, which no
vantage point tells apart, is compared block against block in tasks of its own.

Vantage points are derived from the node's number, so the tree needs no sample,
no fitting and no copy of itself on the executors, and grows by a level
whenever the fingerprints nearly double.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.config import ship_by_value
from quarry.llm.components import connected_components
from quarry.llm.staging import staged, text_or_empty

HASH_SEED = 42
#: Distance at which a node splits. Of random 32-bit halves 43% lie at 15 or less
#: and 14% at 16; those visit both branches, so each branch gets 57%.
SPLIT_DISTANCE = 15
BRANCH_SHARE = 0.57
#: Fingerprints that a leaf shard holds on average.
LEAF_SIZE = 256
#: Fingerprints above which a leaf is compared in blocks of this size.
BLOCK_SIZE = 16_384
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(text_or_empty(text_col)).alias("fingerprint"))


def _vantage_points(nodes: np.ndarray) -> np.ndarray:
    """A well-mixed 32-bit pattern for each node number."""
    x = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) >> np.uint64(32)


def leaf_shards(values: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``values`` and the leaf shards they belong to, over both trees."""
    where, leaves = [], []
    for tree in (0, 1):
        half = (values >> np.uint64(32 * tree)) & np.uint64(0xFFFFFFFF)
        at, node = np.arange(len(values)), np.full(len(values), 2 + tree, np.uint64)
        for _ in range(depth):
            distance = np.bitwise_count(half[at] ^ _vantage_points(node))
            near, far = distance <= SPLIT_DISTANCE + 1, distance > SPLIT_DISTANCE
            at = np.concatenate((at[near], at[far]))
            node = np.concatenate((node[near] * np.uint64(2), node[far] * np.uint64(2) + np.uint64(1)))
        where.append(at)
        leaves.append(node)
    return np.concatenate(where), np.concatenate(leaves)


def link_leaf(values: np.ndarray, max_bits: int, tile_rows: int = 512) -> np.ndarray:
    """For each fingerprint of a leaf the smallest one that it reaches over links in the leaf.

    Distances are taken tile by tile, so memory grows with the leaf, not its square.
    """
    values = np.sort(values)
    labels, changed = np.arange(len(values)), True
    while changed:
        changed = False
        for start in range(0, len(values), tile_rows):
            tile = slice(start, start + tile_rows)
            near = np.bitwise_count(values[tile, None] ^ values[None, :]) <= max_bits
            if near.sum() == len(near):  # only itself
                continue
            rows, others = np.nonzero(near)
            before = labels.copy()
            np.minimum.at(labels, rows + start, before[others])
            np.minimum.at(labels, others, labels[rows + start])
            changed |= bool((labels != before).any())
    return np.stack((values, values[labels]))


def blocks_of_crowded_leaves(dealt: DataFrame, block_size: int) -> DataFrame:
    """``dealt`` (``leaf``, ``fingerprint``) with every leaf above ``block_size`` rows replaced by pairs of its blocks.

    Each pair of blocks becomes a leaf of about two blocks, so any two
    fingerprints still meet and no task holds a crowded leaf whole.
    """
    crowded = staged(dealt.groupBy("leaf").count().where(F.col("count") > block_size)
                     .select("leaf", F.ceil(F.col("count") / block_size).alias("blocks")), "crowded_leaves")
    if crowded.isEmpty():
        return dealt
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    paired = (dealt.join(crowded, "leaf")
              .select("leaf", "fingerprint", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select(F.xxhash64("leaf", F.least("block", "other"), F.greatest("block", "other")).alias("leaf"), "fingerprint"))
    return dealt.join(crowded, "leaf", "left_anti").union(paired)


def fingerprint_links(distinct: DataFrame, count: int, max_bits: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Links (``src``, ``dst``) that connect all of ``distinct`` fingerprints within ``max_bits``.

    Each leaf gives one link per fingerprint towards the smallest it reaches,
    so a group of near copies costs its size in rows, not its square.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two half-width trees find fingerprints up to 3 bits apart")
    ship_by_value(sys.modules[__name__])
    depth = max(0, math.ceil(math.log(max(1, count) / LEAF_SIZE) / -math.log(BRANCH_SHARE)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            at, leaf = leaf_shards(values, depth)
            yield pa.RecordBatch.from_arrays([pa.array(leaf.view(np.int64)), pa.array(values[at].view(np.int64))],
                                             ["leaf", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(leaves, values):
            cuts = np.flatnonzero(np.diff(leaves)) + 1
            pairs = [link_leaf(v, max_bits) for v in np.split(values, cuts) if len(v) > 1]
            src, dst = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.uint64)
            linked = src != dst
            return pa.RecordBatch.from_arrays([pa.array(src[linked].view(np.int64)), pa.array(dst[linked].view(np.int64))],
                                              ["src", "dst"])

        leaves, values = np.empty(0, np.int64), np.empty(0, np.uint64)  # the leaf that the next batch may continue
        for batch in batches:
            leaves = np.concatenate((leaves, batch.column(0).to_numpy(zero_copy_only=False)))
            values = np.concatenate((values, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            if len(leaves) and leaves[0] != leaves[-1]:
                whole = np.searchsorted(leaves, leaves[-1])
                yield found(leaves[:whole], values[:whole])
                leaves, values = leaves[whole:], values[whole:]
        yield found(leaves, values)

    dealt = staged(distinct.select("fingerprint").mapInArrow(deal, "leaf long, fingerprint long"), "leaf_shards")
    return (blocks_of_crowded_leaves(dealt, block_size).repartition("leaf").sortWithinPartitions("leaf")
            .mapInArrow(link, "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every row: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Words are runs of non-white-space after lower-casing A-Z. Fingerprints link
    at ``max_bits`` or fewer differing bits, and ``component_id`` is the
    smallest id reachable over links. A text of fewer words than a shingle is
    one shingle; texts without words, null included, have fingerprint zero and
    link like any other. Rows without an id take part but never name a group
    (it is null if no row of it has an id). An empty table gives an empty result.
    """
    rows = staged(fingerprints(docs, id_col, text_col, shingle_words), "simhashes")
    distinct = staged(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")),
                      "distinct_simhashes")
    roots = connected_components(fingerprint_links(distinct, distinct.count(), max_bits))
    linked = distinct.join(roots, distinct["fingerprint"] == roots["node"])
    smallest = staged(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "component_ids")
    named = (linked.join(smallest, "component").select("fingerprint", "component_id")
             .union(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left_anti")
                    .where("copies > 1").select("fingerprint", "first_id")))
    groups = staged(named.withColumn("grouped", F.lit(True)), "fingerprint_groups")
    return rows.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id stay. Ids are expected to be unique; rows that share the
    id that stays all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = staged(groups.where(F.col(id_col) != F.col("component_id")).select(id_col), "near_copies")
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
