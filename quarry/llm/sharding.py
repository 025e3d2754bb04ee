"""Shards of near-equal bytes by k-d tree partitioning over document metadata.

The tree starts with all rows in one node. Each level cuts every node that
still holds more than one shard at a weighted median along its widest metadata
dimension. Medians come from histograms that Spark sums over all rows, sixteen
bits at a time, so no node's rows are ever sorted or gathered in one place.
Only the cuts (one per node) reach the session that runs the job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.llm.staging import staged, text_or_empty

#: Bytes that a row takes besides its text.
ROW_OVERHEAD = 16
#: A row's place along a dimension: 16 bits of its value, then 32 bits that order ties.
DIGIT_BITS, DIGITS = 16, 3
#: Rows numbered by one task at a time within a shard.
SLOT_BLOCK_ROWS = 1_000


def _unit_interval(rows: DataFrame, column: str, low, high) -> Column:
    """``column`` scaled to 0..1; texts take a fixed place by hash; null is 0."""
    if isinstance(rows.schema[column].dataType, NumericType):
        span = float(high - low) if high is not None else 0.0
        if not 0 < span < math.inf:
            return F.lit(0.0)
        scaled = (F.col(column).cast("double") - F.lit(float(low))) / F.lit(span)
    else:
        scaled = F.when(F.col(column).isNotNull(), F.pmod(F.xxhash64(column), F.lit(1 << 20)) / F.lit(1 << 20))
    return F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled)), F.lit(0.0))


def _values(df: DataFrame, rows: Sequence[tuple], names: str) -> DataFrame:
    """A small table of whole numbers: one row per tree node."""
    return df.sparkSession.sql(
        f"SELECT * FROM VALUES {', '.join('(' + ', '.join(f'{v}L' for v in r) + ')' for r in rows)} AS t({names})")


def _weighted_cuts(rows: DataFrame, goals: dict[int, tuple[int, int]]) -> dict[int, int]:
    """For each node the key up to which its left part reaches.

    ``rows`` has ``node``, ``key`` and ``size``; ``goals`` gives per node the
    dimension and the bytes wanted on the left.
    """
    found = {node: (0, goal) for node, (_, goal) in goals.items()}  # key digits so far, bytes still wanted
    for digit in range(DIGITS):
        low_bits = DIGIT_BITS * (DIGITS - 1 - digit)
        prefix = _values(rows, [(n, p, g) for n, (p, g) in found.items()], "node, prefix, goal")
        bins = (rows.join(F.broadcast(prefix), "node")
                .where(F.shiftright("key", low_bits + DIGIT_BITS) == F.col("prefix"))
                .groupBy("node", "prefix", "goal", F.shiftright("key", low_bits).alias("digits"))
                .agg(F.sum("size").alias("bytes")))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("digits"))
        crossing = (bins.withColumn("upto", upto).where("upto >= goal").groupBy("node", "goal")
                    .agg(F.min(F.struct("digits", "upto", "bytes")).alias("at")).collect())
        last = digit == DIGITS - 1
        for r in crossing:
            before = r.at.upto - r.at.bytes
            left_out = last and r.goal - before < r.at.upto - r.goal
            found[r.node] = (r.at.digits - left_out, r.goal - before)
    return {node: key for node, (key, _) in found.items()}


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              id_col: str = "doc_id", text_col: str = "text",
              dimensions: Sequence[str] = ("doc_id", "lang", "source")) -> DataFrame:
    """The shard of every row, with all shards near the same number of bytes.

    Give the number of ``shards``, or ``target_bytes`` to split until leaves
    reach that size. A row's size is the UTF-8 length of its text (0 for null)
    plus 16. Dimensions missing from ``docs`` are left out; the size itself is
    always one. Columns: ``id_col``, ``size``, ``text_crc32`` (unsigned, of the
    UTF-8 text), ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows that tie along a dimension, a hot source or repeated rows included,
    are told apart by a hash of the row, so cuts can pass through them. An empty
    table gives an empty result; with fewer rows than shards some stay empty.
    """
    text = text_or_empty(text_col)
    named = [c for c in dimensions if c in docs.columns]
    metadata = [F.col(f"`{c}`").alias(f"m{i}") for i, c in enumerate(named)]
    rows = staged(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
                              *metadata), "document_sizes")
    axes = ["size", *(f"m{i}" for i in range(len(named)))]
    numeric = [c for c in axes if isinstance(rows.schema[c].dataType, NumericType)]
    whole = rows.agg(F.count("*").alias("n"), F.sum("size").alias("bytes"),
                     *[f(c).alias(f"{f.__name__}_{c}") for c in numeric for f in (F.min, F.max)]).first()
    leaves = shards or max(1, math.ceil((whole.bytes or 0) / target_bytes))

    ends = whole.asDict()
    tie = F.xxhash64("id", "row", "text_crc32").bitwiseAND(F.lit(0xFFFFFFFF))
    placed = staged(rows.select("id", "size", "text_crc32", "row", tie.alias("tie"), F.lit(0).cast("long").alias("node"),
                         F.array(*[_unit_interval(rows, c, ends.get(f"min_{c}"), ends.get(f"max_{c}"))
                                   for c in axes]).alias("at")), "tree_level")
    open_nodes = {0: leaves} if whole.n and leaves > 1 else {}  # first shard of a node: its number of shards
    while open_nodes:
        widths = [(F.max(F.col("at")[i]) - F.min(F.col("at")[i])).alias(f"w{i}") for i in range(len(axes))]
        nodes = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *widths).collect()
        goals = {r.node: (max(range(len(axes)), key=lambda i: r[f"w{i}"]),
                          round(r.bytes * (open_nodes[r.node] // 2) / open_nodes[r.node]))
                 for r in nodes if r.node in open_nodes}
        axis = _values(placed, [(n, d) for n, (d, _) in goals.items()], "node, axis")
        value = F.floor(F.element_at("at", (F.col("axis") + 1).cast("int")) * ((1 << DIGIT_BITS) - 1))
        keyed = (placed.join(F.broadcast(axis), "node", "left")
                 .withColumn("key", F.shiftleft(value, 32).bitwiseOR(F.col("tie"))))
        cuts = _weighted_cuts(keyed.where("axis IS NOT NULL").select("node", "key", "size"), goals)
        cut = _values(placed, [(n, key, n + open_nodes[n] // 2) for n, key in cuts.items()], "node, cut, right_node")
        side = F.when(F.col("key") > F.col("cut"), F.col("right_node")).otherwise(F.col("node"))
        placed = staged(keyed.join(F.broadcast(cut), "node", "left").withColumn("node", side).select(*placed.columns),
                        "tree_level")
        halves = {k: v for n, size in open_nodes.items() if n in goals
                  for k, v in ((n, size // 2), (n + size // 2, size - size // 2))}
        open_nodes = {n: size for n, size in halves.items() if size > 1}
    assigned = placed.withColumn("shard", F.col("node").cast("int"))
    return _with_slots(assigned, max(1, math.ceil(whole.n / leaves / SLOT_BLOCK_ROWS))).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def _with_slots(assigned: DataFrame, blocks: int) -> DataFrame:
    """``assigned`` with ``slot``, its number in the shard, counted block by block."""
    rows = assigned.withColumn("block", F.col("tie") % blocks)
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")
    offsets = rows.groupBy("shard", "block").count().select("shard", "block", before.alias("before"))
    nth = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "row")) - 1
    return rows.withColumn("nth", nth).join(offsets, ["shard", "block"]).withColumn("slot", F.col("before") + F.col("nth"))
