"""The time-use survey: a wide table of one text id and numeric codes and minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: What counts as a number: digits with an optional sign, point and exponent. A plain
#: cast would also take NaN, Infinity and Java's type suffixes (12d).
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_header_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited files with a header: names from the header, types by position.

    The first column is text, every other one a double. A value that is not a
    number fails the job; an empty field is read as null, for the caller to
    quarantine.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    names = reader.csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return cast_numeric_rows(reader.schema(schema).option("mode", "FAILFAST")
                             .option("enforceSchema", False).csv(path))


def cast_numeric_rows(df: DataFrame) -> DataFrame:
    """A table of strings as the survey types: first column text, the rest doubles.

    The whole row is checked, whichever columns are used later.
    """
    first, *rest = df.columns
    faulty = F.filter(F.expr(f"array({', '.join(f'`{c}`' for c in rest)})"), lambda v: ~v.rlike(NUMBER))
    checked = df.where(F.when(F.size(faulty) > 0, F.raise_error(F.concat(
        F.lit("not a number: "), faulty[0])).cast("boolean")).otherwise(True))
    return checked.selectExpr(f"CAST(`{first}` AS STRING) AS `{first}`", *[f"CAST(`{c}` AS DOUBLE) AS `{c}`" for c in rest])
