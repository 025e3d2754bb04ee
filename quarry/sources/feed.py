"""The posting feed: raw comma-separated lines with their feed position.

Each record carries ``feed_partition``, ``feed_offset``, ``published_at`` and
``value`` (one posting line). A record may be delivered more than once; copies
share partition and offset. Parsing is a narrow projection (no shuffle); only
jobs that count records need :func:`distinct_records`, which shuffles on the
feed key. Aggregates that are idempotent (max, min, existence) give the same
answer with or without copies and skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import parse_integer, split_fields

FEED_KEY = ["feed_partition", "feed_offset"]

FEED_SCHEMA = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

POSTING_COLUMNS = ["posting_type", "id", "accepted_answer", "parent_id", "score", "tags"]

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` line per row (local, HDFS or object store).

    Only ``\n`` ends a line, so a carriage return stays part of its line.
    """
    return spark.read.option("lineSep", "\n").text(path)


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per (feed_partition, feed_offset): redelivered copies dropped.

    Copies of a record are identical rows, so dropping duplicate rows is the
    same as keeping one row per feed key, and it plans as a hash aggregate on
    the row itself (no sort, partial aggregation before the shuffle).
    """
    return feed.distinct()


def parse_records(records: DataFrame, keep: tuple[str, ...] = ("feed_partition", "feed_offset")
                  ) -> DataFrame:
    """Parse every line: typed posting fields plus ``reason`` (null when well formed).

    Splits on every comma with no quoting or trimming and drops trailing empty
    fields. Well formed: five or more fields, fields 0, 1 and 4 integers (field
    0 within 32 bits, the others within 64), fields 2 and 3 empty or integers.
    Field 5 is the tag exactly as written; later fields are ignored.

    Each line is split once and each field converted once. The result passes
    through a one-row generator (``inline`` of a one-element array): filters
    on the parsed columns cannot be pushed below a generator, so they test the
    computed columns instead of re-parsing the line inside the filter.
    """
    split = records.select(*keep, split_fields(F.col("value")).alias("__f"))
    f = [F.get(F.col("__f"), i) for i in range(6)]
    fields = split.select(
        *keep, F.size("__f").alias("__n"),
        parse_integer(f[0], "int").alias("posting_type"),
        parse_integer(f[1]).alias("id"),
        f[2].alias("__f2"), parse_integer(f[2]).alias("accepted_answer"),
        f[3].alias("__f3"), parse_integer(f[3]).alias("parent_id"),
        parse_integer(f[4]).alias("score"),
        F.nullif(f[5], F.lit("")).alias("tags"))
    numbers_ok = (F.col("posting_type").isNotNull() & F.col("id").isNotNull()
                  & F.col("score").isNotNull()
                  & ((F.col("__f2") == "") | F.col("accepted_answer").isNotNull())
                  & ((F.col("__f3") == "") | F.col("parent_id").isNotNull()))
    reason = (F.when(F.col("__n") < 5, F.lit(TOO_FEW_FIELDS))
              .when(~numbers_ok, F.lit(BAD_NUMBER)))
    judged = F.struct(*keep, *POSTING_COLUMNS, reason.alias("reason"))
    return fields.select(F.inline(F.array(judged)))


def postings(parsed: DataFrame) -> DataFrame:
    """Well-formed rows of :func:`parse_records`, without the reason column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def parse_post_lines(records: DataFrame) -> DataFrame:
    """Typed postings of the well-formed lines; keeps the feed key."""
    return postings(parse_records(records))


def malformed_lines(records: DataFrame) -> DataFrame:
    """Lines that fail the posting schema: feed key, the line unchanged and the reason."""
    return (parse_records(records, keep=(*FEED_KEY, "value"))
            .where(F.col("reason").isNotNull())
            .select(*FEED_KEY, "value", "reason"))
