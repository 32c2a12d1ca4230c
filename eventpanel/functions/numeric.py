"""Arithmetic on double columns. Missing and undefined values are represented as null."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Uses a range check to allow predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def linear_predictor(
    coefficients: Sequence[ColumnLike], features: Sequence[ColumnLike]
) -> Column:
    """Return the intercept (the first coefficient) plus the dot product of the other coefficients and ``features``."""
    intercept, *slopes = map(as_column, coefficients)
    terms = [
        slope * as_column(feature)
        for slope, feature in zip(slopes, features, strict=True)
    ]
    return sum(terms, intercept)


def scaled_surprise(
    actual: ColumnLike, expected: ColumnLike, price: ColumnLike
) -> Column:
    """Return actual minus expected earnings, scaled by price, or null if the price is 0."""
    return F.try_divide(as_column(actual) - as_column(expected), price)


def interval_index(value: ColumnLike, breaks: Sequence[ColumnLike]) -> Column:
    """Return the bin index of ``value``: the number of ``breaks`` less than or equal to it."""
    return sum(
        ((as_column(edge) <= as_column(value)).cast("int") for edge in breaks), F.lit(0)
    )


def grid_value(
    index: ColumnLike, start: Column | float, end: Column | float, num_points: int
) -> Column:
    """Return the value at ``index`` of an evenly spaced grid from ``start`` to ``end`` inclusive."""
    index = as_column(index)
    return F.when(index == num_points - 1, end).otherwise(
        start + (end - start) * index / (num_points - 1)
    )


def explode_grid_points(num_points: int) -> Column:
    """Explode each row into ``num_points`` rows, indexed from 0."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
