"""Column expressions: built-in Spark functions only, so they stay in whole-stage codegen."""

from quarry.functions.categories import (
    LANGUAGES,
    age_band,
    category_index,
    category_label,
    sex_label,
    working_status,
)
from quarry.functions.numeric import balanced_sum, round_half_up, truncated_div
from quarry.functions.parsing import is_integer_text, split_fields
from quarry.functions.report import cluster_report_line

__all__ = [
    "LANGUAGES",
    "age_band",
    "balanced_sum",
    "category_index",
    "category_label",
    "cluster_report_line",
    "is_integer_text",
    "round_half_up",
    "sex_label",
    "split_fields",
    "truncated_div",
    "working_status",
]
