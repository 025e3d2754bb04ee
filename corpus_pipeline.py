"""From raw documents to clean, tokenised training data.

Each stage takes the documents that the stage before it kept and writes its own
result to shared storage, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import jobs
from quarry.llm.staging import staged

#: Name and function of each stage. A function takes the session, the documents
#: so far and the data folder with the other tables.
STAGES = [
    ("quality classifier", jobs.keep_good_quality),
    ("exact dedup", jobs.keep_one_of_equal_texts),
    ("SimHash near-dedup", jobs.keep_one_of_near_copies),
    ("benchmark decontamination", jobs.keep_uncontaminated),
    ("SentencePiece encoding and decoding", jobs.tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, data_dir), name.lower().replace(" ", "_"))
    return documents
