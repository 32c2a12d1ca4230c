"""Regex matching and label formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column

MISSING_TEXT = "NA"


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the regex ``pattern`` matches anywhere in ``text``."""
    return as_column(text).rlike(pattern)


def extract_full_match(text: ColumnLike, pattern: str) -> Column:
    """Return the first capture group if ``pattern`` matches all of ``text``, otherwise null."""
    return F.nullif(F.regexp_extract(text, rf"\A(?:{pattern})\z", 1), F.lit(""))


def format_label(template: str, *numbers: ColumnLike, digits: int = 1) -> Column:
    """Fill the ``%s`` placeholders in ``template`` with numbers in fixed-point notation.

    Rounds half to even, drops the sign of negative zero and formats null as ``NA``.
    """
    return F.format_string(
        template,
        *[_format_fixed_point(as_column(number), digits) for number in numbers],
    )


def _format_fixed_point(number: Column, digits: int) -> Column:
    formatted = F.format_string(f"%.{digits}f", F.bround(number, digits) + 0.0)
    return F.when(number.isNull(), MISSING_TEXT).otherwise(formatted)
