"""Data cleaning: missing value handling, rounding, centring and outlier trimming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.conditions import all_of
from eventpanel.functions.numeric import finite_or_null, is_finite
from eventpanel.operators.quantiles import summarise, summarise_approx
from eventpanel.operators.reshape import to_long
from eventpanel.operators.skew import join_group_aggregates

TRIM_LEVELS = (0.01, 0.99)

Bounds = dict[str, tuple[Column, Column]]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name in _get_double_columns(df)}
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or, for double columns, non-finite."""
    double_cols = _get_double_columns(df)
    return df.filter(
        all_of(
            [
                is_finite(name) if name in double_cols else F.isnotnull(name)
                for name in columns
            ]
        )
    )


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a default value per column. Unlike ``fillna``, this also supports dates."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def round_numeric(df: DataFrame, digits: int) -> DataFrame:
    """Round every double column to ``digits`` decimal places using half-even rounding."""
    return df.withColumns(
        {name: F.bround(name, digits) for name in _get_double_columns(df)}
    )


def demean(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Subtract the global mean from each column. ``columns`` maps source column names to output column names."""
    means_df = df.agg(*[F.avg(source).alias(f"_mean_{source}") for source in columns])
    centred_cols = {
        target: F.col(source) - F.col(f"_mean_{source}")
        for source, target in columns.items()
    }
    return (
        join_group_aggregates(df, means_df, [], "left")
        .withColumns(centred_cols)
        .drop(*means_df.columns)
    )


def add_period_index(df: DataFrame, period: str, output_col: str) -> DataFrame:
    """Add a 1-based index of integer periods, starting at the earliest. Missing periods leave gaps in the index."""
    return df.withColumn(output_col, F.col(period) - df.agg(F.min(period)).scalar() + 1)


def compute_quantile_bounds(
    df: DataFrame,
    columns: Sequence[str],
    levels: tuple[float, float] = TRIM_LEVELS,
    exact: bool = True,
    spread: bool = True,
) -> Bounds:
    """Return the lower and upper quantiles of each column's finite values as literals, or nulls if it has none.

    Pass ``spread=False`` if the whole table is known to fit in a single task.
    """
    long_df = to_long(
        df,
        [],
        {name: finite_or_null(F.col(name).cast("double")) for name in columns},
        "var",
        "value",
    )
    named_levels = dict(zip(("low", "high"), levels))
    if exact:
        summary_df = summarise(long_df, ["var"], "value", named_levels, spread=spread)
    else:
        summary_df = summarise_approx(long_df, ["var"], "value", named_levels)
    bounds = {
        name: pair for name, *pair in summary_df.select("var", *named_levels).collect()
    }
    return {
        name: tuple(
            F.lit(bound).cast("double") for bound in bounds.get(name, (None, None))
        )
        for name in columns
    }


def is_within_bounds(bounds: Bounds) -> Column:
    """Return a predicate that is true when every column is within its bounds (inclusive)."""
    return all_of(
        [F.col(name).between(low, high) for name, (low, high) in bounds.items()]
    )


def trim_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: tuple[float, float] = TRIM_LEVELS,
    exact: bool = True,
    spread: bool = True,
) -> DataFrame:
    """Drop rows outside the quantile bounds of any column. All bounds are computed before trimming."""
    return df.filter(
        is_within_bounds(compute_quantile_bounds(df, columns, levels, exact, spread))
    )


def _get_double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]
