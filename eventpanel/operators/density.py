"""Binned Gaussian kernel density estimation (KDE) on evenly spaced grids.

Spark first aggregates each group into bins a small fraction of a bandwidth wide, recording the count and mean of each
bin. NumPy then sums the kernels over those bins. The approximation error is within 1% of the peak density.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.functions.numeric import grid_value, interval_index
from eventpanel.operators.cleaning import drop_missing
from eventpanel.operators.quantiles import summarise
from eventpanel.operators.reshape import to_long, to_wide
from eventpanel.operators.skew import fan_out, join_group_aggregates
from eventpanel.runtime import materialize

CURVE_POINTS = 512
SURFACE_POINTS = 100
CELLS_PER_BATCH = 4_096
TILE_SIZE = 256

# Beyond this many bandwidths a kernel's contribution is negligible, even for a bin with a trillion values.
KERNEL_CUTOFF = 9

_QUARTILES = {"_q25": 0.25, "_q75": 0.75}


def estimate_density_curves(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    num_points: int = CURVE_POINTS,
    levels: Mapping[str, float] | None = None,
) -> DataFrame:
    """Estimate each group's density at ``num_points`` grid points, returning one row with the array ``curve``.

    Groups with fewer than two distinct values are skipped. The bandwidth ``h`` follows Silverman's rule of thumb
    (1986), and the grid runs from ``start`` to ``end``, three bandwidths beyond the data range. ``levels`` maps
    output column names to additional quantiles to return.
    """
    levels = dict(levels or {})
    values_df = drop_missing(df, [value]).select(*by, F.col(value).alias("_x"))
    grids_df = materialize(
        summarise(values_df, by, "_x", _QUARTILES | levels)
        .withColumn(
            "h",
            F.expr("0.9D * least(sd, nullif(_q75 - _q25, 0) / 1.34D) * pow(n, -0.2D)"),
        )
        .where("h > 0")
        .select(
            *by,
            *levels,
            "n",
            "h",
            F.expr("minimum - 3 * h AS start"),
            F.expr("maximum + 3 * h AS end"),
        )
    )
    step = f"((end - start) / {num_points - 1})"
    # Drop values beyond the kernel cutoff of every grid point, so the grid size bounds the number of bins per group.
    bins_df = (
        join_group_aggregates(values_df, grids_df.select(*by, "h", "start", "end"), by)
        .where(
            f"abs(_x - start - {step} * rint((_x - start) / {step})) <= {KERNEL_CUTOFF} * h"
        )
        .groupBy(*by, _bin_index("_x", "start", "h", step))
        .agg(F.avg("_x").alias("_x"), F.count("*").alias("_weight"))
        .groupBy(*by)
        .agg(F.collect_list(F.struct("_x", "_weight")).alias("_cells"))
    )

    @F.pandas_udf("array<double>")
    def evaluate_curve(
        centres: pd.Series, weights: pd.Series, grid: pd.DataFrame
    ) -> pd.Series:
        return pd.Series(
            _sum_kernels(np.linspace(start, end, num_points), x, weight / n, h)
            for x, weight, (start, end, h, n) in zip(
                centres, weights, grid.itertuples(index=False)
            )
        )

    curve = evaluate_curve(
        "_cells._x", "_cells._weight", F.struct("start", "end", "h", "n")
    )
    return (
        fan_out(join_group_aggregates(grids_df, bins_df, by), *by)
        .withColumn("curve", curve)
        .drop("_cells")
    )


def explode_curves(curves_df: DataFrame, num_points: int = CURVE_POINTS) -> DataFrame:
    """Explode the output of :func:`estimate_density_curves` into one row per ``point``, with ``x`` and ``density``."""
    points_df = curves_df.select(
        "*", F.posexplode_outer("curve").alias("point", "density")
    ).drop("curve")
    return points_df.withColumn(
        "x", grid_value("point", F.col("start"), F.col("end"), num_points)
    )


def interpolate_density(x: ColumnLike) -> Column:
    """Linearly interpolate a curve from :func:`estimate_density_curves` at ``x``, returning 0 outside its grid."""
    x, curve = as_column(x), F.col("curve")
    position = (x - F.col("start")) / F.expr("end - start") * (F.size(curve) - 1)
    left = F.least(F.floor(position), F.size(curve) - 2)
    low, high = (F.get(curve, left.try_cast("int") + offset) for offset in (0, 1))
    in_range = x.between(F.col("start"), F.col("end"))
    return F.when(
        in_range, (1 - (position - left)) * low + (position - left) * high
    ).otherwise(0.0)


def compute_density_bands(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    interval: tuple[float, float] = (0.05, 0.95),
) -> DataFrame:
    """Return one row per density curve point, with a ``band`` label and an ``is_mode`` flag for the peak.

    ``band`` is 0, 1 or 2 for points below, inside or above the quantile ``interval`` of the values.
    """
    curves_df = estimate_density_curves(
        df, by, value, levels=dict(zip(("_low", "_high"), interval))
    )
    points_df = explode_curves(
        curves_df.withColumn(
            "_mode", F.expr("array_position(curve, array_max(curve)) - 1")
        )
    )
    band = interval_index("x", ["_low", "_high"])
    return points_df.select(
        *by,
        "point",
        "x",
        "density",
        band.alias("band"),
        F.expr("point = _mode AS is_mode"),
    )


def estimate_joint_density(
    df: DataFrame, by: Sequence[str], x: str, y: str, num_points: int = SURFACE_POINTS
) -> DataFrame:
    """Estimate the joint ``density`` of two columns on a grid over their ranges, indexed by ``i`` (x) and ``j`` (y).

    Each axis uses the normal reference bandwidth of Scott (1992). Groups where either bandwidth is 0 are skipped.
    """
    pairs_df = drop_missing(df, [x, y]).select(
        *by, F.col(x).alias("_x"), F.col(y).alias("_y")
    )
    grids_df = materialize(_build_surface_grids(pairs_df, by))

    @F.pandas_udf("array<double>")
    def evaluate_surface(
        bins: pd.DataFrame, x_axes: pd.DataFrame, y_axes: pd.DataFrame
    ) -> pd.Series:
        def kernel_matrix(
            centres: np.ndarray, start: float, end: float, h: float
        ) -> np.ndarray:
            return _gaussian_kernels(np.linspace(start, end, num_points), centres, h)

        return pd.Series(
            (
                (kernel_matrix(x_centres, *x_axis) * weight)
                @ kernel_matrix(y_centres, *y_axis).T
            ).ravel()
            for (x_centres, y_centres, weight), x_axis, y_axis in zip(
                bins.to_numpy(), x_axes.to_numpy(), y_axes.to_numpy()
            )
        )

    tiles_df = fan_out(
        join_group_aggregates(
            _build_surface_tiles(pairs_df, grids_df, by, num_points), grids_df, by
        ),
        *by,
        "_tile",
    )
    partial_densities = F.posexplode_outer(
        evaluate_surface("_cells", "_x_axis", "_y_axis")
    ).alias("_point", "_share")
    density_df = (
        tiles_df.select(*by, partial_densities)
        .groupBy(*by, "_point")
        .agg(F.sum("_share").alias("density"))
    )
    indexed_df = density_df.withColumns(
        {
            "i": F.expr(f"int(_point DIV {num_points})"),
            "j": F.expr(f"_point % {num_points}"),
        }
    )
    return join_group_aggregates(indexed_df, grids_df, by, "left").select(
        *by,
        "i",
        "j",
        grid_value("i", F.col("_x_axis.start"), F.col("_x_axis.end"), num_points).alias(
            x
        ),
        grid_value("j", F.col("_y_axis.start"), F.col("_y_axis.end"), num_points).alias(
            y
        ),
        "density",
    )


def _build_surface_grids(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's row count and, for each axis, a struct of ``start``, ``end`` and bandwidth ``h``."""
    axis_sql = "struct(minimum AS start, maximum AS end, 1.06D * least(sd, (_q75 - _q25) / 1.34D) * pow(n, -0.2D) AS h)"
    long_df = to_long(pairs_df, by, {"x": "_x", "y": "_y"}, "_axis", "_at")
    axes_df = summarise(long_df, [*by, "_axis"], "_at", _QUARTILES).selectExpr(
        *by, "n AS _n", "_axis", f"{axis_sql} AS _grid"
    )
    wide_df = to_wide(
        axes_df, [*by, "_n"], "_axis", "_grid", {"x": "_x_axis", "y": "_y_axis"}
    )
    return wide_df.where("_x_axis.h > 0 AND _y_axis.h > 0")


def _build_surface_tiles(
    pairs_df: DataFrame, grids_df: DataFrame, by: Sequence[str], num_points: int
) -> DataFrame:
    """Collect each group's weighted bins into square tiles, to limit how much of a group a task holds in memory."""
    x_bin, y_bin = (
        _bin_index(
            value,
            f"{axis}.start",
            f"{axis}.h",
            f"({axis}.end - {axis}.start) / {num_points - 1}",
        )
        for value, axis in (("_x", "_x_axis"), ("_y", "_y_axis"))
    )
    return (
        join_group_aggregates(pairs_df, grids_df, by)
        .groupBy(*by, x_bin.alias("_across"), y_bin.alias("_down"))
        .agg(
            F.avg("_x").alias("_x"),
            F.avg("_y").alias("_y"),
            F.expr("count(*) / max(_n) AS _weight"),
        )
        .groupBy(
            *by,
            F.expr(f"array(_across DIV {TILE_SIZE}, _down DIV {TILE_SIZE}) AS _tile"),
        )
        .agg(F.collect_list(F.struct("_x", "_y", "_weight")).alias("_cells"))
        .select(
            *by,
            "_tile",
            F.struct("_cells._x", "_cells._y", "_cells._weight").alias("_cells"),
        )
    )


def _bin_index(value: str, start: str, h: str, step: str) -> Column:
    """Return a value's bin index. A grid coarser than the bandwidth samples only kernel tails and needs finer bins."""
    return F.expr(f"floor(({value} - {start}) / {h} * IF({step} <= {h}, 8, 64))")


def _gaussian_kernels(grid: np.ndarray, centres: np.ndarray, h: float) -> np.ndarray:
    distance = (grid[:, None] - centres) / h
    return np.exp(-0.5 * distance * distance) / (h * math.sqrt(2 * math.pi))


def _sum_kernels(
    grid: np.ndarray, centres: np.ndarray, weights: np.ndarray, h: float
) -> np.ndarray:
    batches = (
        slice(offset, offset + CELLS_PER_BATCH)
        for offset in range(0, len(centres), CELLS_PER_BATCH)
    )
    return sum(
        _gaussian_kernels(grid, centres[batch], h) @ weights[batch] for batch in batches
    )
