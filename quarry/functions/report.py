"""The fixed-width line of the cluster report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Median right-aligned in 7, two spaces, language left-aligned in 17, a space,
# "(" percent with one decimal left-aligned in 5 "%)", six spaces, size
# right-aligned in 7. Wider numbers are not cut.
CLUSTER_LINE_FORMAT = "%7d  %-17s (%-5.1f%%)      %7d"


# The lines above the clusters.
REPORT_HEADER = ["Resulting clusters:", "  Score  Dominant language (%percent)  Questions", "=" * 48]


def cluster_report_line(median_score: Column, language: Column, percent: Column,
                        size: Column) -> Column:
    """One report line per cluster summary row."""
    return F.format_string(CLUSTER_LINE_FORMAT, median_score, language, percent, size)
