"""Subscriptions with nested details, and the locations they were used in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_columns(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Fold ``columns`` into one struct column ``name`` (the inverse of :func:`flatten`)."""
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.struct(*columns).alias(name))


def flatten(subscriptions: DataFrame, nested: str = "details") -> DataFrame:
    """``sub_id`` with the fields of ``nested`` as columns; a null struct gives nulls."""
    return subscriptions.select("sub_id", f"{nested}.*")


def with_locations(subscriptions: DataFrame, locations: DataFrame) -> DataFrame:
    """Each subscription paired with its distinct location rows (inner join on ``sub_id``)."""
    return (flatten(subscriptions)
            .join(locations.select("sub_id", "location").distinct(), "sub_id", "inner")
            .select("sub_id", "city", "plan", "location"))


def without_location(subscriptions: DataFrame, locations: DataFrame) -> DataFrame:
    """Subscriptions whose id has no location row (a null location still counts)."""
    return flatten(subscriptions).join(locations.select("sub_id"), "sub_id", "left_anti")


def nested(subscriptions: DataFrame, locations: DataFrame) -> DataFrame:
    """One record per subscription: ``sub_id``, ``details`` and the sorted distinct ``locations`` it was used in.

    Texts stay as stored. ``details`` is never null (its fields may be), and a
    subscription without locations has an empty list.
    """
    used = (locations.where("location IS NOT NULL").groupBy("sub_id")
            .agg(F.array_sort(F.collect_set("location")).alias("locations")))
    return (nest_columns(flatten(subscriptions), "details", ["city", "plan"]).join(used, "sub_id", "left")
            .select("sub_id", "details", F.coalesce("locations", F.array().cast("array<string>")).alias("locations")))


def town_name(text: Column) -> Column:
    """A town without outer spaces and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def travel_matrix(subscriptions: DataFrame, locations: DataFrame) -> DataFrame:
    """How many subscriptions of each ``home_town`` were used in each ``used_town``."""
    home = flatten(subscriptions).select("sub_id", town_name(F.col("city")).alias("home_town"))
    used = locations.select("sub_id", town_name(F.col("location")).alias("used_town")).distinct()
    return (home.where("home_town IS NOT NULL").join(used.where("used_town IS NOT NULL"), "sub_id")
            .groupBy("home_town", "used_town").agg(F.count("*").alias("subscriptions")))
