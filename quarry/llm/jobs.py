"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import pii, quality, secrets, toxicity
from quarry.llm.decontaminate import benchmark_overlaps, drop_contaminated
from quarry.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from quarry.llm.hard_negatives import hard_negatives
from quarry.llm.lexical import rank_documents
from quarry.llm.line_rules import apply_line_rules
from quarry.llm.repeats import remove_repeats
from quarry.llm.sentencepiece import Vocabulary, round_trip
from quarry.llm.sharding import kd_shards
from quarry.llm.simhash import drop_near_duplicates, near_duplicates

#: Scores from here on count as label 1.
PREDICTED_FROM = 0.3
#: The tokenizer file, inside the folder that TOKENIZER_DIR names.
TOKENIZER_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to and the id that stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def documents_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of near-equal bytes."""
    shards = kd_shards(_table(spark, data_dir, "documents"), shards=40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def _crc_part(parts: int):
    """The part (0 to ``parts`` - 1) that a document's id falls into, for holding rows out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _quality_model(documents: DataFrame, labels: DataFrame) -> quality.TextModel:
    return quality.fit(documents, labels.where(_crc_part(5) != 0), "quality")


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out of training."""
    documents = _table(spark, data_dir, "documents")
    model = _quality_model(documents, _table(spark, data_dir, "labels"))
    return (documents.select("doc_id", (_crc_part(5) == 0).alias("held_out"), quality.probability(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int")))


def documents_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a benchmark item found in a document."""
    return benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_token_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return _tokenised(_table(spark, data_dir, "documents"), model_path)


def _tokenised(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    vocabulary = Vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL))
    return round_trip(documents, vocabulary).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text")


def keep_good_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = _quality_model(documents, _table(spark, data_dir, "labels"))
    return documents.where(quality.probability(model) >= PREDICTED_FROM)


def keep_one_of_equal_texts(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(documents)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: three-word shingles, at most three differing bits."""
    return drop_near_duplicates(documents, shingle_words=3, max_bits=3)


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(documents, _table(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, with the text that they decode to."""
    return _tokenised(documents)


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the labels is held out of training."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.fit(documents, _table(spark, data_dir, "labels").where(_crc_part(4) != 2), "toxic")
    return (documents.select("doc_id", (_crc_part(4) == 2).alias("held_out"), toxicity.probability(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int")))


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts per kind, a digest of the fixed patterns' spans, and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    kinds = list(secrets.BASE)
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(secrets.span_list(kinds), 256).alias("base_sha256"),
                        secrets.span_list([*kinds, secrets.RANDOM]).alias("spans"))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts per kind, a digest of the fixed patterns' spans, and all spans."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"),
                        pii.span_list(F.concat("base", "learned")).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without passages of 200 bytes that occur elsewhere, and its hash."""
    kept = remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of every document, and whether it stays after cleaning line by line."""
    return apply_line_rules(_table(spark, data_dir, "documents")).drop("cleaned")


def benchmark_ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item's terms."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels is shifted, as noisy labels would be."""
    rows = _table(spark, data_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", noisy), F.col("vec_id") % 100 == 0)
