"""Subscription jobs: nested details and usage locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import subscriptions as subs
from quarry.sources import catalog


def flatten_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription details as flat columns."""
    return subs.flatten(catalog.load(spark, data_dir, "subscriptions"))


def join_subscription_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions paired with their distinct location rows."""
    return subs.with_locations(catalog.load(spark, data_dir, "subscriptions"),
                               catalog.load(spark, data_dir, "sub_locations"))


def subscriptions_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions never seen at a location."""
    return subs.without_location(catalog.load(spark, data_dir, "subscriptions"),
                                 catalog.load(spark, data_dir, "sub_locations"))


def nest_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription with its details and all towns where it was used, as one nested record."""
    return subs.nested(catalog.load(spark, data_dir, "subscriptions"),
                       catalog.load(spark, data_dir, "sub_locations"))


def town_travel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions of each home town by the town where they were used."""
    return subs.travel_matrix(catalog.load(spark, data_dir, "subscriptions"),
                              catalog.load(spark, data_dir, "sub_locations"))
