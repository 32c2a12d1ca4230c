"""Predicates and conditionals that follow SQL's three-valued logic: a null never satisfies a condition."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with AND. An empty sequence gives true."""
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR. An empty sequence gives false."""
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def has_codes(allowed_codes: Mapping[str, Sequence]) -> Column:
    """Check that every named column exactly matches one of its allowed codes."""
    return all_of([F.col(name).isin(*codes) for name, codes in allowed_codes.items()])


def in_ranges(value: ColumnLike, ranges: Sequence[tuple]) -> Column:
    """Check whether ``value`` is in any of the inclusive ``(low, high)`` ranges. A null value gives null."""
    return any_of([as_column(value).between(low, high) for low, high in ranges])


def within_all(day: ColumnLike, intervals: Sequence[tuple[str, str]]) -> Column:
    """Check that ``day`` is in every inclusive interval, each given as a pair of start and end column names."""
    return all_of(
        [as_column(day).between(F.col(start), F.col(end)) for start, end in intervals]
    )


def recode(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition.

    ``default`` applies only where every condition is false. If none is true and any is null, the result is null.
    """
    (condition, value), *remaining_cases = cases
    case_expr = reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(condition, value)
    )
    return (
        case_expr
        if default is None
        else case_expr.when(~any_of([cond for cond, _ in cases]), default)
    )
