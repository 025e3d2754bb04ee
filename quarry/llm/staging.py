"""Intermediate tables on shared storage, and text expressions the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.config import fresh_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread of the files, never
    a rerun of the steps before them.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z (and no other letter) in lower case."""
    return F.translate(text, _UPPER, _UPPER.lower())
