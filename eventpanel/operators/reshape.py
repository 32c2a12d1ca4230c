"""Union, pivot and nesting operators."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.operators.ranking import add_row_numbers


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def union_with_source_label(
    tables: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union tables by column name, adding a leading ``label_col`` that identifies each row's source table."""
    return union_tables(
        *[
            table.select(F.lit(label).alias(label_col), "*")
            for label, table in tables.items()
        ]
    )


def to_wide(
    df: DataFrame,
    id_cols: Sequence[str],
    name_col: str,
    value_col: str,
    levels: Mapping[str, str],
) -> DataFrame:
    """Pivot name/value rows into one row per ``id_cols``. ``levels`` maps each name to its output column.

    Rows with other names are ignored. Each name should occur at most once per output row.
    """
    pivot_exprs = [
        F.max(F.when(F.col(name_col) == level, F.col(value_col))).alias(column)
        for level, column in levels.items()
    ]
    return df.filter(F.col(name_col).isin(*levels)).groupBy(*id_cols).agg(*pivot_exprs)


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Mapping[str, ColumnLike],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot labelled columns of the same type into name/value rows. Rows with null values are kept."""
    stack_args = [
        arg
        for label, column in columns.items()
        for arg in (F.lit(label), as_column(column))
    ]
    return df.select(
        *id_cols, F.stack(F.lit(len(columns)), *stack_args).alias(name_col, value_col)
    )


def nest_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    array_col: str,
) -> DataFrame:
    """Collect each group's ``fields`` into one array of structs, sorted ascending by ``order``.

    Each output record is built by a single task and cannot exceed 2 GB; :func:`nest_pages` has no such limit.
    """
    sortable_record = F.struct(*order, F.struct(*fields).alias("_record"))
    return df.groupBy(*by).agg(
        F.sort_array(F.collect_list(sortable_record))["_record"].alias(array_col)
    )


def nest_pages(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    array_col: str,
    page_rows: int,
) -> DataFrame:
    """Like :func:`nest_rows`, but split each group into pages of up to ``page_rows`` rows, with a 0-based ``page``."""
    paged = add_row_numbers(df, by, order, "_row").withColumn(
        "page", F.expr(f"(_row - 1) DIV {page_rows}")
    )
    return nest_rows(paged, [*by, "page"], order, fields, array_col)


def unnest_rows(df: DataFrame, array_col: str) -> DataFrame:
    """Explode the array of structs ``array_col`` into one row per element, keeping the other columns."""
    return df.select(
        *[column for column in df.columns if column != array_col], F.inline(array_col)
    )


def unnest_pages(
    pages: DataFrame, array_col: str, page_rows: int, position_col: str
) -> DataFrame:
    """Invert :func:`nest_pages`. ``position_col`` holds the 1-based row number within each group, across its pages."""
    other_cols = [column for column in pages.columns if column != array_col]
    exploded = pages.select(
        *other_cols, F.posexplode(array_col).alias("_place", "_record")
    )
    return exploded.select(
        *other_cols,
        F.expr(f"page * {page_rows} + _place + 1").alias(position_col),
        "_record.*",
    )
