"""Helpers for accepting either a column or a column name, as Spark's built-in functions do."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value
