"""Filter and deduplicate rows based on group-level aggregates.

Each operator aggregates first and joins back if needed, so that no task has to hold a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.operators.skew import join_group_aggregates


def semi_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], hot_keys: bool = True
) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``lookup_df``. Set ``hot_keys=False`` if ``lookup_df`` has no hot keys."""
    keys = lookup_df.select(*on)
    return join_group_aggregates(
        df, keys.distinct() if hot_keys else keys, on, "left_semi"
    )


def get_latest_per_key(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Nulls sort lowest, and the remaining columns break ties."""
    other_cols = [column for column in df.columns if column not in (*by, *order)]
    # Spark uses sort-based aggregation for structs. With a hash as the first key, most comparisons need only the hash.
    latest = df.groupBy(F.xxhash64(*by), *by).agg(
        F.max(F.struct(*order, *other_cols)).alias("_winner")
    )
    return latest.select(*by, "_winner.*").select(*df.columns)


def keep_group_max(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Keep the rows with their group's maximum ``value``, including ties."""
    non_null_df = df.dropna(subset=value)
    return join_group_aggregates(
        non_null_df,
        non_null_df.groupBy(*by).agg(F.max(value).alias(value)),
        [*by, value],
        "left_semi",
    )


def find_groups_with_min_above(
    df: DataFrame, by: Sequence[str], value: str, threshold: float, output_col: str
) -> DataFrame:
    """Return the groups whose minimum non-null ``value`` exceeds ``threshold``, with that minimum as ``output_col``."""
    return (
        df.groupBy(*by)
        .agg(F.min(value).alias(output_col))
        .filter(F.col(output_col) > threshold)
    )


def filter_by_group_min(
    df: DataFrame, by: Sequence[str], value: str, threshold: float, output_col: str
) -> DataFrame:
    """Keep the rows of the groups from :func:`find_groups_with_min_above`, adding their minimum as ``output_col``."""
    return join_group_aggregates(
        df, find_groups_with_min_above(df, by, value, threshold, output_col), by
    )


def filter_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    min_size: int,
    output_col: str,
    weight: str | None = None,
    spread: bool = True,
) -> DataFrame:
    """Keep groups with at least ``min_size`` rows and add their size as ``output_col``. Each row counts ``weight`` times.

    If every group is known to fit in one task, set ``spread=False`` to avoid the second pass over ``df``.
    """
    group_size = F.sum(weight) if weight else F.count("*")
    if not spread:
        return df.withColumn(
            output_col, group_size.over(Window.partitionBy(*by))
        ).filter(F.col(output_col) >= min_size)
    return join_group_aggregates(
        df,
        df.groupBy(*by)
        .agg(group_size.alias(output_col))
        .filter(F.col(output_col) >= min_size),
        by,
    )


def resolve_duplicate_keys(
    df: DataFrame, by: Sequence[str], is_primary: Column, weight: str | None = None
) -> DataFrame:
    """Keep each key's only row, or else its only ``is_primary`` row; drop other keys. Each row counts ``weight`` times."""
    row_weight = F.col(weight) if weight else F.lit(1)
    is_primary = F.coalesce(is_primary, F.lit(False))
    other_cols = [column for column in df.columns if column not in by]
    aggregated = df.groupBy(*by).agg(
        F.sum(row_weight).alias("_rows"),
        F.sum(F.when(is_primary, row_weight)).alias("_primaries"),
        F.max(F.struct(is_primary.alias("_primary"), *other_cols)).alias("_best"),
    )
    return (
        aggregated.filter("_rows = 1 OR _primaries = 1")
        .select(*by, "_best.*")
        .select(*df.columns)
    )
