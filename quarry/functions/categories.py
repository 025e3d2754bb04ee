"""Categorical encodings: the forum language vocabulary and the survey labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed language vocabulary of the forum clustering, in index order 0 to 14.
LANGUAGES: tuple[str, ...] = (
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
)

#: Index given to a missing or unknown tag (the position of Java).
DEFAULT_LANGUAGE_INDEX = 1


def category_index(tag: Column, vocabulary: Sequence[str] = LANGUAGES,
                   default_index: int = DEFAULT_LANGUAGE_INDEX) -> Column:
    """Zero-based position of ``tag`` in ``vocabulary``; ``default_index`` when absent.

    Matching is exact and case-sensitive, with no trimming. ``array_position``
    is one-based, 0 when absent and null for a null tag.
    """
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    position = F.array_position(vocab, tag)
    return F.coalesce(F.nullif(position, F.lit(0)) - 1, F.lit(default_index)).cast("int")


def category_label(index: Column, vocabulary: Sequence[str] = LANGUAGES) -> Column:
    """The vocabulary label at zero-based ``index`` (null when out of range)."""
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    return F.get(vocab, index.cast("int"))


def working_status(telfs: Column) -> Column:
    """'working' for labor-force codes 1 and 2, otherwise 'not working'."""
    return F.when((telfs >= 1) & (telfs < 3), F.lit("working")).otherwise(F.lit("not working"))


def sex_label(tesex: Column) -> Column:
    """'male' for code 1, otherwise 'female'."""
    return F.when(tesex == 1, F.lit("male")).otherwise(F.lit("female"))


# Age bands of the survey: inclusive bounds, checked in order; anything else is 'elder'.
AGE_BANDS: tuple[tuple[str, int, int], ...] = (("young", 15, 22), ("active", 23, 55))


def age_band(teage: Column, bands=AGE_BANDS, fallback: str = "elder") -> Column:
    """Label of the first band whose inclusive bounds hold ``teage``."""
    expr = None
    for label, lo, hi in bands:
        cond = teage.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))
