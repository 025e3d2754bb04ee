"""Publishing results: session views and catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def register_view(df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """Name ``df`` for SQL; with ``replace=False`` an existing name is an error."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return df


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Replace catalog table ``name`` with ``df`` and return the table.

    The rows are written to a new folder of their own inside the warehouse
    first; only then is the name dropped and re-created over that folder (an
    external table, so dropping it never deletes files). A stop before the
    switch leaves the old table in place, and a rerun, in the same session or
    a new one, writes a new folder and points the name at it.
    """
    spark = df.sparkSession
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    location = f"{warehouse}/{name}__versions/{uuid.uuid4().hex}"
    df.write.format(fmt).save(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source=fmt)
    return spark.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table (or view) by name."""
    return spark.table(name)
