"""Keyed message jobs: the pieces of each message joined in sequence order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import keyed
from quarry.sources import catalog

MESSAGE_SCHEMA = "msg_key bigint, message string, pieces bigint"


def _fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.load(spark, data_dir, "fragments", ["msg_key", "seq", "piece"])


def concat_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's non-null pieces joined in ascending sequence (built-in aggregates)."""
    return keyed.concat_by_key(_fragments(spark, data_dir))


def map_groups_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same concatenation by a Python function over each whole message."""
    return keyed.map_groups(_fragments(spark, data_dir), "msg_key", keyed.concat_group,
                            MESSAGE_SCHEMA)


def custom_concat_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same concatenation by a zero/reduce/merge/finish aggregator with partial results."""
    return keyed.aggregate_in_order(_fragments(spark, data_dir), keyed.concat_aggregator())
