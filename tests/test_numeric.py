"""Integer quotients are exact and truncate toward zero."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import truncated_div


@pytest.mark.parametrize("numerator, denominator, quotient", [
    (19_999_999, 4_000_000, 4), (-19_999_999, 4_000_000, -4), (7, 7, 1), (-1, 2, 0),
    (9_007_199_254_740_993, 1, 9_007_199_254_740_993)])
def test_truncated_div(spark, numerator, denominator, quotient):
    row = spark.range(1).select(truncated_div(F.lit(numerator), F.lit(denominator)).alias("q")).first()
    assert row.q == quotient
