"""Parsing raw comma-separated posting lines without quote handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is an optional sign then ASCII digits, nothing else: no spaces,
# no decimal point and no carriage return. ``\z`` anchors at the true end of
# the text (``$`` would also match before a final line terminator).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an integer literal as defined by ``INTEGER_PATTERN``."""
    return text.rlike(INTEGER_PATTERN)


def split_fields(line: Column, keep: int = 7) -> Column:
    """Split on every comma after dropping trailing empty fields.

    At most ``keep`` entries come back; the last one holds the rest of the
    line, so a line with hundreds of fields never becomes a large array.
    """
    stripped = F.regexp_replace(line, r",+\z", "")
    return F.split(stripped, ",", keep)


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """The integer in ``text``, or null when it is not one or does not fit ``type_name``."""
    return F.when(is_integer_text(text), text.try_cast(type_name))
