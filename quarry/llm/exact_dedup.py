"""Exact de-duplication of texts by two passes over a Bloom filter.

The first pass marks, in a blocked Bloom filter, every bit that two or more
text hashes set. In the second pass each row tests its own bits: a row with an
unmarked bit has no equal anywhere and passes straight through. Only the rows
left over (true repeats and a few false alarms) are shuffled and grouped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import lower_ascii, staged, text_or_empty

#: Bits of one filter block: what ``bitmap_construct_agg`` holds in one row of 4 KiB.
BLOCK_BITS = 32_768
#: Filter bits spent per row until the filter reaches its largest size.
BITS_PER_ROW = 32
#: Largest filter, 128 MiB: the proven bound of what is sent to every executor.
#: Past about 10^8 rows more false alarms take the shuffle; results stay the same.
MAX_FILTER_BITS = 2**30


def text_hash(text_col: str) -> Column:
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(text_or_empty(text_col)), 256)


def _filter_blocks(rows: int, max_bits: int) -> int:
    wanted = max(1, min(max_bits, rows * BITS_PER_ROW) // BLOCK_BITS)
    return 2 ** math.floor(math.log2(wanted))


def _probes(text_sha: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The filter block of a hash and its two bit positions inside the block."""
    h = F.xxhash64(text_sha)
    return (h.bitwiseAND(F.lit(blocks - 1)),
            [F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(BLOCK_BITS - 1)) for shift in (20, 40)])


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def repeat_filter(hashes: DataFrame, blocks: int) -> DataFrame:
    """Filter blocks (``block``, ``bits``) of the bits set by at least two rows of ``text_sha256``."""
    block, positions = _probes(F.col("text_sha256"), blocks)
    return (hashes.select(block.alias("block"), F.explode(F.array(*positions)).alias("bit"))
            .groupBy("block", "bit").count().where("count > 1")
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")))


def flag_possible_repeats(rows: DataFrame, repeats: DataFrame, blocks: int, flag: str) -> DataFrame:
    """``rows`` with boolean ``flag``: false only where no other row has the same ``text_sha256``."""
    block, positions = _probes(rows["text_sha256"], blocks)
    small = F.broadcast(repeats.toDF("__block", "__bits"))
    hit = _is_set(F.col("__bits"), positions[0]) & _is_set(F.col("__bits"), positions[1])
    return (rows.join(small, block == F.col("__block"), "left")
            .withColumn(flag, F.coalesce(hit, F.lit(False))).drop("__block", "__bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The group of equal texts that every row belongs to.

    Columns: ``id_col``, ``keep_id`` (the id of the row that stays: the largest
    of the group), ``group_size``, ``kept`` and ``text_sha256``.

    A null text equals the empty text; a null id sorts below every other, so
    such a row stays only if no row of its group has an id. Of several rows
    with the same text and id one is marked kept. An empty table gives an empty
    result, and other columns of ``docs`` are not read.
    """
    hashes = staged(docs.select(F.col(id_col).alias("id"), text_hash(text_col).alias("text_sha256"),
                                F.monotonically_increasing_id().alias("row")), "text_hashes")
    blocks = _filter_blocks(hashes.count(), max_filter_bits)
    repeats = staged(repeat_filter(hashes, blocks), "repeat_filter")
    flagged = flag_possible_repeats(hashes, repeats, blocks, "maybe_repeated")
    candidates = flagged.where("maybe_repeated")
    groups = staged(candidates.groupBy("text_sha256")
                    .agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")),
                    "text_groups")
    alone = flagged.where("NOT maybe_repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    # Both inputs are plain tables, so Spark can split a hot text over many tasks.
    grouped = candidates.join(groups, "text_sha256").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped).withColumnRenamed("id", id_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns: one per group of equal texts.

    The rules are those of :func:`exact_duplicates`. Rows that repeat no text
    are never shuffled; the others meet only the row that stays in their group.
    """
    columns = [F.col(f"doc.`{c}`") for c in docs.columns]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.col(id_col).alias("id"), text_hash(text_col).alias("text_sha256"))
    hashes = staged(keyed.select("id", "text_sha256"), "text_hashes")
    blocks = _filter_blocks(hashes.count(), max_filter_bits)
    repeats = staged(repeat_filter(hashes, blocks), "repeat_filter")
    keepers = staged(flag_possible_repeats(hashes, repeats, blocks, "maybe_repeated")
                     .where("maybe_repeated").groupBy("text_sha256").agg(F.max("id").alias("keep_id")),
                     "kept_texts")
    flagged = flag_possible_repeats(keyed, repeats, blocks, "maybe_repeated")
    repeated = flagged.where("maybe_repeated")
    kept = (repeated.join(keepers, (repeated["text_sha256"] == keepers["text_sha256"])
                          & repeated["id"].eqNullSafe(keepers["keep_id"]), "left_semi")
            .dropDuplicates(["text_sha256", "id"]))
    return flagged.where("NOT maybe_repeated").select(*columns).union(kept.select(*columns))
