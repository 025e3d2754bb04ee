"""Streaming cohort averages over survey files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import round_half_up
from quarry.operators.cohorts import COHORT_KEYS, GROUPS, ID, null_count, respondent_columns
from quarry.sources.catalog import stream_path
from quarry.streaming.feed import BATCH_BYTES
from quarry.streaming.ledger import period_ledger, read_batches, write_batch


def read_survey_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                       ) -> DataFrame:
    """Survey Parquet files arriving at ``path`` as a stream of bounded batches (schema from the files)."""
    schema = spark.read.parquet(path).schema
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*bound).parquet(stream_path(path))


def stream_cohort_averages(spark: SparkSession, path: str, out: str,
                           files_per_batch: int | None = None, scale: int = 1) -> DataFrame:
    """Rounded cohort averages kept current as files arrive.

    Each batch keeps respondents not seen before (copies count once across
    files), sets rows holding a null aside, and appends per-cohort sums of
    minutes and counts; the averages are exact sums over all batches.
    """
    stream = read_survey_stream(spark, path, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger = period_ledger(f"{out}/ledger", ID)
        # Fold each wide row to a few narrow columns first; copies stay
        # identical, so the ledger's de-duplication shuffles narrow rows.
        narrow = batch.select(ID, null_count(batch.columns).cast("int").alias("null_columns"),
                              "telfs", *respondent_columns(batch.columns))
        narrow = narrow.persist()
        try:
            fresh = ledger.new_rows(narrow, batch_id).persist()
            write_batch(fresh.where(F.col("null_columns") > 0).select(ID, "null_columns"),
                        f"{out}/quarantine", batch_id)
            clean = fresh.where((F.col("null_columns") == 0) & (F.col("telfs") <= 4))
            sums = (clean.groupBy(*COHORT_KEYS)
                    .agg(F.count(F.lit(1)).alias("n"),
                         *[F.sum(f"{g}_minutes").alias(g) for g in GROUPS]))
            write_batch(sums, f"{out}/sums", batch_id)
            ledger.record(fresh, batch_id)
            fresh.unpersist()
        finally:
            narrow.unpersist()

    q = (stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    sums = read_batches(spark, f"{out}/sums", "working string, sex string, age string, n bigint, "
                        "primaryNeeds double, work double, other double")
    total = sums.groupBy(*COHORT_KEYS).agg(F.sum("n").alias("n"),
                                           *[F.sum(g).alias(g) for g in GROUPS])
    return total.select(*COHORT_KEYS, *[round_half_up(F.col(g) / (F.col("n") * 60.0), scale)
                                        .alias(g) for g in GROUPS])
