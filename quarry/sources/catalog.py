"""Locating the tables of a data folder.

A data folder holds one Parquet table per name (``post_feed.parquet``,
``activity_summary.parquet``, ...), stored either as one file or as a folder
of part files. Paths may be local, HDFS or object-store URIs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A glob matching ``path`` that the streaming file source accepts.

    The file source requires a folder or a glob; wrapping the last component
    in braces matches it exactly whether it is one file or a folder of parts.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}"


def load(spark: SparkSession, data_dir: str, name: str,
         columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name``; selecting ``columns`` here keeps the scan pruned."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
