"""Trailing window operators for ordered series."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.operators.ranking import add_row_numbers
from eventpanel.operators.skew import size_aware
from eventpanel.runtime import get_max_group_rows

# Multiplying lagged values is faster up to this window width; beyond it, a sliding frame is faster.
MAX_LAGS = 8


@size_aware
def with_trailing(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    width: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    spread: bool,
) -> DataFrame:
    """Add window columns that depend on the current row and at most ``width - 1`` preceding rows.

    With ``spread``, each series is split into blocks that overlap the previous block by ``width - 1`` rows.
    """
    if not spread:
        return df.withColumns(columns(Window.partitionBy(*by).orderBy(*order)))
    block_size = max(get_max_group_rows(df.sparkSession), width)
    block_ids = F.expr(
        f"explode(sequence(_row DIV {block_size}, (_row + {width - 1}) DIV {block_size}))"
    )
    return (
        add_row_numbers(df, by, order, "_row", spread=True)
        .withColumn("_block", block_ids)
        .withColumns(columns(Window.partitionBy(*by, "_block").orderBy("_row")))
        .filter(f"_block = _row DIV {block_size}")
        .drop("_row", "_block")
    )


def trailing_product(factor: ColumnLike, window: WindowSpec, width: int) -> Column:
    """Return the product of ``factor`` over the last ``width`` rows, or null if there are fewer or any is null."""
    if width > MAX_LAGS:
        frame = window.rowsBetween(1 - width, Window.currentRow)
        return F.when(
            F.count(factor).over(frame) == width, F.product(factor).over(frame) + 0.0
        )
    lags = [F.lag(factor, offset).over(window) for offset in range(width - 1, 0, -1)]
    # Adding 0.0 normalizes negative zero.
    return math.prod([*lags, as_column(factor)]) + 0.0


def add_rolling_product(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    factor: ColumnLike,
    output_col: str,
    width: int,
    *,
    spread: bool | None = None,
) -> DataFrame:
    """Add :func:`trailing_product` as ``output_col``. Windows are row-based and ignore gaps in the series."""

    def build_product_column(window: WindowSpec) -> dict[str, Column]:
        return {output_col: trailing_product(factor, window, width)}

    return with_trailing(df, by, order, width, build_product_column, spread=spread)


def drop_contained_intervals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    start: str,
    end: str,
    *,
    spread: bool | None = None,
) -> DataFrame:
    """Drop each row whose interval is contained in the previous row's, even if the previous row is also dropped."""

    def flag_contained(window: WindowSpec) -> dict[str, Column]:
        return {
            "_contained": (F.col(start) >= F.lag(start).over(window))
            & (F.col(end) <= F.lag(end).over(window))
        }

    return (
        with_trailing(df, by, order, 2, flag_contained, spread=spread)
        .filter("_contained IS NOT TRUE")
        .drop("_contained")
    )
