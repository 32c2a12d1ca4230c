"""Descriptive statistics. NaN and infinite values are treated as missing unless documented otherwise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.functions.numeric import finite_or_null, is_finite
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.quantiles import moment_aggregates, percent_levels, summarise
from eventpanel.operators.reshape import to_long
from eventpanel.operators.skew import join_group_aggregates
from eventpanel.runtime import create_local_df, materialize

DESCRIBE_LEVELS = percent_levels(5, 25, 50, 75, 95)
DESCRIPTIVE_STATS = ["mean", "sd", *DESCRIBE_LEVELS]
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
SIX_NUMBER_STATS = ["minimum", "q25", "median", "mean", "q75", "maximum"]

Variables = Sequence[str] | Mapping[str, ColumnLike]


def moments(df: DataFrame, variables: Variables, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``mean``, ``sd``, ``minimum`` and ``maximum`` for each group and variable (``var``)."""
    return (
        _unpivot_variables(df, variables, by)
        .groupBy(*by, "var")
        .agg(*moment_aggregates("value"))
        .drop("n_missing")
    )


def describe(
    df: DataFrame,
    variables: Variables,
    by: Sequence[str] = (),
    levels: Mapping[str, float] = DESCRIBE_LEVELS,
    spread: bool | None = None,
) -> DataFrame:
    """Return counts, moments and exact quantiles for each group and variable (``var``).

    ``variables`` is a list of columns or a mapping of labels to expressions. Without ``by``, every variable
    gets a row even if the input is empty.
    """
    long_df = _unpivot_variables(df, variables, by)
    if by:
        return summarise(long_df, [*by, "var"], "value", levels, spread=spread)
    labels = create_local_df(df.sparkSession, [{"var": label} for label in variables])
    summary = summarise(long_df, ["var"], "value", levels, spread=True)
    return labels.join(summary, "var", "left").fillna(0, ["n", "n_missing"])


def six_number_summary(
    df: DataFrame, value: ColumnLike, by: Sequence[str] = (), spread: bool | None = None
) -> DataFrame:
    """Return the minimum, maximum, quartiles and mean of ``value``, with non-missing and missing counts."""
    return describe(df, {"value": value}, by, QUARTILES, spread).select(
        *by, "n", "n_missing", *SIX_NUMBER_STATS
    )


def missing_count_exprs(df: DataFrame) -> dict[str, Column]:
    """Return an aggregate expression per column that counts nulls and NaNs, but not infinite values."""
    return {
        name: F.expr(
            f"count_if(`{name}` IS NULL{f' OR isnan(`{name}`)' if dtype in ('double', 'float') else ''})"
        )
        for name, dtype in df.dtypes
    }


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with ``n_rows`` and ``n_missing``, as counted by :func:`missing_count_exprs`."""
    map_args = [
        arg
        for name, count in missing_count_exprs(df).items()
        for arg in (F.lit(name), count)
    ]
    counts = df.agg(
        F.count("*").alias("n_rows"), F.create_map(*map_args).alias("missing")
    )
    exploded = counts.select(
        "n_rows", F.explode("missing").alias("column_name", "n_missing")
    )
    return exploded.select("column_name", "n_rows", "n_missing")


def null_profile_from_totals(table: ProfiledTable) -> DataFrame:
    """Build a :func:`null_profile` without rescanning. ``table.totals`` must come from :func:`missing_count_exprs`."""
    rows = [
        {"column_name": name, "n_rows": table.count, "n_missing": count}
        for name, count in table.totals.items()
    ]
    return create_local_df(table.rows.sparkSession, rows).coalesce(1)


def group_size_distribution(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the number of groups (``n_groups``) for each observed group ``size``."""
    sizes = df.groupBy(*by).agg(F.count("*").alias("size"))
    return sizes.groupBy("size").agg(F.count("*").alias("n_groups"))


def histogram_by_width(
    df: DataFrame, value: str, width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in fixed-width, left-closed bins anchored at 0. Empty bins are omitted."""
    counts = (
        df.filter(is_finite(value))
        .groupBy(*by, F.floor(F.col(value) / width).alias("bin"))
        .count()
    )
    return counts.select(
        *by, "bin", (F.col("bin") * width).alias("bin_start"), F.col("count").alias("n")
    )


def histogram_by_count(
    df: DataFrame, value: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in ``num_bins`` equal-width, left-closed bins spanning their range, including empty bins.

    The last bin also includes the maximum. If all values are equal, only bin 0 is returned.
    """
    values = df.filter(is_finite(value)).select(*by, F.col(value).alias("_value"))
    ranges = values.groupBy(*by).agg(
        F.min("_value").alias("_low"),
        F.expr(f"(max(_value) - min(_value)) / {num_bins}").alias("_width"),
    )
    ranges = materialize(ranges.dropna(subset="_low"))
    bin_index = F.expr(
        f"IF(_width > 0, int(least(floor((_value - _low) / _width), {num_bins - 1})), 0)"
    )
    counts = (
        join_group_aggregates(values, ranges, by, "left")
        .groupBy(*by, bin_index.alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn(
        "bin", F.expr(f"explode(sequence(0, IF(_width > 0, {num_bins - 1}, 0)))")
    )
    return join_group_aggregates(all_bins, counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        F.expr("_low + bin * _width").alias("bin_start"),
        F.zeroifnull("count").alias("n"),
    )


def _unpivot_variables(
    df: DataFrame, variables: Variables, by: Sequence[str]
) -> DataFrame:
    exprs = (
        variables
        if isinstance(variables, Mapping)
        else {name: name for name in variables}
    )
    numeric_cols = {
        label: finite_or_null(as_column(expr).cast("double"))
        for label, expr in exprs.items()
    }
    return to_long(df, by, numeric_cols, "var", "value")
