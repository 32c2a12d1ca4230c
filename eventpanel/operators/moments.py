"""Per-group sufficient statistics used to fit every simple linear regression in this library.

They are the count ``n``, the means ``mean_x`` and ``mean_y``, and the centred sums of squares and cross products
``sxx``, ``sxy`` and ``syy``. Spark aggregates them map-side, so a group of any size shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.numeric import is_finite

MOMENT_COLUMNS = ["n", "mean_x", "mean_y", "sxx", "sxy", "syy"]

# Detect constant columns by comparing min and max, so their sums are exactly 0 with no floating-point error.
_MOMENT_EXPRS = [
    "count(_x) AS n",
    "IF(min(_x) < max(_x), avg(_x), coalesce(min(_x), 0)) AS mean_x",
    "IF(min(_y) < max(_y), avg(_y), coalesce(min(_y), 0)) AS mean_y",
    "IF(min(_x) < max(_x), var_pop(_x) * count(_x), 0) AS sxx",
    "IF(min(_x) < max(_x) AND min(_y) < max(_y), covar_pop(_x, _y) * count(_x), 0) AS sxy",
    "IF(min(_y) < max(_y), var_pop(_y) * count(_x), 0) AS syy",
]

# Merge partial moments using their offsets (``_dx``, ``_dy``) from the means of the largest part (``_x``, ``_y``).
# This avoids catastrophic cancellation and keeps a constant column's sums at exactly 0.
_MERGE_EXPRS = [
    "sum(n) AS n",
    "max(_x) + sum(n * _dx) / sum(n) AS mean_x",
    "max(_y) + sum(n * _dy) / sum(n) AS mean_y",
    "sum(sxx + n * _dx * _dx) - sum(n * _dx) * sum(n * _dx) / sum(n) AS sxx",
    "sum(sxy + n * _dx * _dy) - sum(n * _dx) * sum(n * _dy) / sum(n) AS sxy",
    "sum(syy + n * _dy * _dy) - sum(n * _dy) * sum(n * _dy) / sum(n) AS syy",
]


def compute_moments(
    df: DataFrame, by: Sequence[str], x: str, y: str, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute per-group moments over rows where ``x`` and ``y`` are finite. All moments are 0 if there are none.

    ``extra_aggs`` lists additional aggregate expressions. Streaming DataFrames are supported.
    """
    both_finite = is_finite(x) & is_finite(y)
    masked_cols = {
        alias: F.when(both_finite, F.col(name).cast("double"))
        for alias, name in (("_x", x), ("_y", y))
    }
    return (
        df.withColumns(masked_cols)
        .groupBy(*by)
        .agg(*map(F.expr, _MOMENT_EXPRS), *extra_aggs)
    )


def compute_partial_moments(
    df: DataFrame, by: Sequence[str], x: str, y: str, part: str
) -> DataFrame:
    """Collect each group's moments per value of ``part`` into the array ``cells``. ``part`` should be low-cardinality."""
    moments_df = compute_moments(df, [*by, part], x, y).filter("n > 0")
    sorted_by_count = F.sort_array(
        F.collect_list(F.struct(*MOMENT_COLUMNS, F.col(part).alias("part")))
    )
    return moments_df.groupBy(*by).agg(sorted_by_count.alias("cells"))


def merge_partial_moments(
    partials_df: DataFrame, by: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge the ``cells`` in each row from :func:`compute_partial_moments`. All moments are 0 if the array is empty."""
    reference_means = [
        f"try_element_at(cells, -1).mean_{axis} AS _{axis}" for axis in "xy"
    ]
    exploded_df = partials_df.selectExpr(*by, *reference_means, "cells").select(
        *by, "_x", "_y", F.inline_outer("cells")
    )
    offsets_df = exploded_df.selectExpr("*", "mean_x - _x AS _dx", "mean_y - _y AS _dy")
    return (
        offsets_df.groupBy(*by)
        .agg(*map(F.expr, _MERGE_EXPRS), *extra_aggs)
        .fillna(0, MOMENT_COLUMNS)
    )


def leave_fold_out_moments(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    fold: str,
    folds: Sequence[int] | None = None,
) -> DataFrame:
    """For each group and fold, compute the moments of the group's rows in all other folds, in a single scan.

    Each group gets one row for each of ``folds``, or by default for each fold in which it appears.
    """
    held_out_fold = F.explode("cells.part" if folds is None else F.lit(list(folds)))
    partials_df = compute_partial_moments(df, by, x, y, fold).withColumn(
        fold, held_out_fold
    )
    return merge_partial_moments(
        partials_df.withColumn(
            "cells", F.expr(f"filter(cells, cell -> cell.part != `{fold}`)")
        ),
        [*by, fold],
    )
