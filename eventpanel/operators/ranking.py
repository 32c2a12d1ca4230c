"""Running totals, row numbers and ranks over groups of any size, including an entire table."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.operators.skew import (
    deduplicate_with_counts,
    join_group_aggregates,
    repeat_rows,
    size_aware,
)
from eventpanel.runtime import materialize


@size_aware
def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    value: ColumnLike,
    name: str,
    slices: Column | None = None,
    *,
    spread: bool,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    With ``spread``, groups are range-partitioned on ``order`` using sampled bounds. Pass ``slices`` to skip that step:
    an integer column that is non-decreasing along ``order`` and splits each group into slices that fit in a task.
    """
    if not spread:
        return df.withColumn(name, F.sum(value).over(_cumulative_window(by, order)))
    return _prefix_scan_by_slice(
        df, by, order, value, name, slices, F.sum, operator.add
    )


def running_minimum(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    value: ColumnLike,
    name: str,
    slices: Column,
) -> DataFrame:
    """Add the cumulative minimum of ``value`` within each group, including the current row; see :func:`running_total`."""
    return _prefix_scan_by_slice(df, by, order, value, name, slices, F.min, F.least)


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    name: str,
    slices: Column | None = None,
    *,
    spread: bool | None = None,
) -> DataFrame:
    """Add 1-based, 64-bit row numbers within each group. ``order`` must be unique within a group."""
    return running_total(df, by, order, F.lit(1), name, slices, spread=spread)


@size_aware
def average_rank(
    df: DataFrame, by: Sequence[str], value: str, name: str, *, spread: bool
) -> DataFrame:
    """Rank each group's rows by ``value``, ascending from 1. Ties get their average rank."""
    if not spread:
        window = Window.partitionBy(*by).orderBy(value)
        return df.withColumn(
            name, (F.rank().over(window) + F.count("*").over(window)) / 2
        )
    tie_counts = df.groupBy(*by, value).agg(F.count("*").alias("_ties"))
    ranks = running_total(tie_counts, by, [value], "_ties", "_last", spread=True)
    mean_rank = F.expr("_last - (_ties - 1) / 2").alias(name)
    return join_group_aggregates(
        df, ranks.select(*by, value, mean_rank), [*by, value], "left"
    )


def add_dense_id(df: DataFrame, key: str, name: str, spread: bool = True) -> DataFrame:
    """Assign consecutive IDs 1..J to the distinct values of ``key``. Strings are ordered by code point.

    Set ``spread=False`` if the whole table is known to fit in one task.
    """
    if not spread:
        global_window = Window.partitionBy(F.pmod(F.hash(key), F.lit(1)))
        return df.withColumn(
            name, F.dense_rank().over(global_window.orderBy(key)).cast("long")
        )
    ids = materialize(add_row_numbers(df.select(key).distinct(), [], [key], name))
    return join_group_aggregates(df, ids, [key], "left")


def add_unique_ids(df: DataFrame, name: str) -> DataFrame:
    """Assign deterministic IDs 1..N, ordering the rows by all columns. Duplicate rows are allowed."""
    cumulative_counts = running_total(
        deduplicate_with_counts(df), [], df.columns, "copies", "_last"
    )
    return repeat_rows(cumulative_counts, index="_nth").select(
        F.expr("_last - _nth").alias(name), *df.columns
    )


def top_n_rows(
    df: DataFrame, order: Sequence[ColumnLike], n: int, name: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1. Each task emits only its local top ``n``."""
    # A limit produces a single sorted partition, so the generated IDs are 0, 1, 2, ...
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order).limit(n).select(position.alias(name), "*")


def sort_order(*keys: str) -> list[Column]:
    """Build sort expressions with nulls last in either direction. A leading ``-`` sorts a key in descending order."""
    return [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in keys
    ]


def _cumulative_window(
    by: Sequence[ColumnLike], order: Sequence[ColumnLike], last: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last)
    )


def _prefix_scan_by_slice(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    value: ColumnLike,
    name: str,
    slices: Column | None,
    aggregate: Callable[[ColumnLike], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Run a prefix scan within each slice of a group, then combine it with the totals of the preceding slices."""
    columns = df.columns
    if slices is None:
        df = df.repartitionByRange(*by, *order)
        # Range bounds are sampled, so materialize the slices to keep them consistent across both branches of the plan.
        sliced = materialize(df.withColumn("_slice", F.spark_partition_id()))
    else:
        sliced = df.withColumn("_slice", slices)
    slice_totals = sliced.groupBy(*by, "_slice").agg(
        aggregate(as_column(value)).alias("_total")
    )
    # This window has only one row per slice, so a constant partition key is safe for an ungrouped table.
    preceding_total = aggregate("_total").over(
        _cumulative_window(by or [F.expr("_slice - _slice")], ["_slice"], last=-1)
    )
    # The join and the window share one key, so the rows are shuffled only once. Struct equality is also null-safe.
    partition_key = F.struct(*by, "_slice").alias("_part")
    with_carry = sliced.select("*", partition_key).join(
        slice_totals.select(partition_key, preceding_total.alias("_carry")),
        "_part",
        "left",
    )
    scanned = with_carry.withColumn(
        "_own", aggregate(as_column(value)).over(_cumulative_window(["_part"], order))
    )
    result = F.coalesce(combine(F.col("_carry"), F.col("_own")), "_own", "_carry")
    return scanned.select(*columns, result.alias(name))
