"""A ledger of keys already written by a streaming job, for insert-if-absent sinks.

The ledger is a Parquet table partitioned by coarse key blocks and tagged with
the micro-batch that wrote each key. A batch keeps only rows whose key is not
in the ledger from *earlier* batches (a left anti join over the folders of the
blocks that the batch touches), writes its output, then records its keys. A
replayed batch sees the same earlier ledger, so it recomputes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed only because no batch has written any row yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class KeyLedger:
    """Keys written so far, stored at ``path`` and partitioned by ``blocks(df)`` columns."""

    def __init__(self, path: str, keys: Sequence[str],
                 blocks: Callable[[DataFrame], dict[str, Column]],
                 identical_copies: bool = True):
        self.path = path
        self.keys = list(keys)
        self.blocks = blocks
        # Rows sharing a key are identical copies: dropping duplicate rows is a
        # hash aggregate on the row, cheaper than keeping first() per key.
        self.identical_copies = identical_copies

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.blocks(df))

    def _earlier(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        spark = batch.sparkSession
        try:
            ledger = spark.read.parquet(self.path)
        except AnalysisException as error:
            if not nothing_written(error):
                raise
            return None
        blocks = self.blocks(batch)
        # Values in the filter let Spark leave out whole folders when it plans; a join with the batch wouldn't.
        # They are few: a block spans a million offsets or a month of keys.
        touched = batch.agg(*[F.collect_set(block).alias(name) for name, block in blocks.items()]).first()
        for name in blocks:
            ledger = ledger.where(F.col(name).isin(touched[name]))
        return ledger.where(F.col("batch_id") < batch_id).select(*blocks, *self.keys)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose key no earlier batch recorded, one per key."""
        once = batch.distinct() if self.identical_copies else batch.dropDuplicates(self.keys)
        df = self._with_blocks(once)
        names = list(self.blocks(df).keys())
        earlier = self._earlier(batch, batch_id)
        if earlier is not None:
            df = df.join(earlier, [*names, *self.keys], "left_anti")
        return df.drop(*names)

    def record(self, keys_df: DataFrame, batch_id: int) -> None:
        """Append the keys written by batch ``batch_id``.

        ``keys_df`` has been through :meth:`new_rows`, so its keys are stored as they come.
        A key that is there twice does no harm: batches only ask whether it is there.
        """
        out = self._with_blocks(keys_df.select(*self.keys))
        names = list(self.blocks(out).keys())
        # One writer per ledger partition, so a batch adds one file per block.
        (out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .repartition(*names)
         .write.mode("append").partitionBy(*names).parquet(self.path))


def feed_ledger(path: str, block: int = 1 << 20) -> KeyLedger:
    """Ledger of feed records by (feed_partition, feed_offset), blocked by offset range.

    Feeds arrive roughly in offset order, so a batch touches few blocks and a
    redelivered copy always lands in its original's block.
    """
    return KeyLedger(path, ["feed_partition", "feed_offset"], lambda df: {
        "ledger_partition": F.col("feed_partition"),
        "ledger_block": F.floor(F.col("feed_offset") / F.lit(block)).cast("bigint"),
    })


def period_ledger(path: str, key: str, digits: int = 6) -> KeyLedger:
    """Ledger of one text key that begins with its period, such as year and month.

    New keys belong to recent periods, so a batch touches few blocks.
    """
    return KeyLedger(path, [key], lambda df: {"ledger_period": F.concat(F.lit("p"), F.substring(F.col(key), 1, digits))})


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output to ``root/batch_id=N``, replacing a replay's output."""
    df.write.mode("overwrite").format(fmt).save(f"{root}/batch_id={batch_id}")


def read_batches(spark, root: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs under ``root`` (with their ``batch_id``)."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if schema is None or not nothing_written(error):
            raise
        return spark.createDataFrame([], schema + ", batch_id bigint")
