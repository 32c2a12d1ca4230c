"""Score rows using stored draws of their group's regression coefficients."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.draws.block_selection import summarise_predictions_across_blocks
from eventpanel.draws.selection import JOINT_DRAW_KEYS
from eventpanel.draws.summary import SUMMARY_LEVELS
from eventpanel.functions.text import extract_full_match
from eventpanel.models.batches import rows_per_batch
from eventpanel.operators.skew import (
    fan_out,
    join_many_to_many,
    size_aware,
    salt_groups,
)
from eventpanel.runtime import materialize

PREDICTION_LEVELS = {"posterior_median": 0.5, **SUMMARY_LEVELS}
PREDICTION_COLUMNS = [
    "posterior_mean",
    "posterior_median",
    "posterior_sd",
    *SUMMARY_LEVELS,
]

ROWS_PER_BATCH = 1_000


def pivot_coefficient_draws(draws: DataFrame) -> DataFrame:
    """Pivot ``b[j,1]`` and ``b[j,2]`` into ``intercept`` and ``slope`` columns per fit, ticker and draw."""
    return (
        draws.where(F.col("variable").startswith("b["))
        .withColumn("firm", extract_full_match("variable", r"b\[([0-9]+),[12]\]"))
        .dropna(subset=["firm", "ticker"])
        .groupBy(*JOINT_DRAW_KEYS, "firm", "ticker")
        .agg(
            F.expr("max(IF(endswith(variable, '1]'), value, NULL)) AS intercept"),
            F.expr("max(IF(endswith(variable, '2]'), value, NULL)) AS slope"),
        )
        .dropna(subset=["intercept", "slope"])
        .select(
            "fit_id",
            "ticker",
            F.xxhash64("chain", "iteration", "firm").alias("draw"),
            "intercept",
            "slope",
        )
    )


@size_aware
def predict_from_lines(
    lines: DataFrame,
    by: Sequence[str],
    rows: DataFrame,
    group: str,
    key: str,
    x: str,
    *,
    spread: bool,
) -> DataFrame:
    """Summarise ``intercept + slope * x`` over the draws of each row's ``group``, excluding observation noise.

    ``by`` identifies one set of draws and includes ``group``; ``key`` identifies a row. A set that fits in one task
    is collected into two arrays and joined to batches of rows; a larger set is processed block by block. In both
    cases the rows-by-draws prediction matrix is never stored or shuffled.
    """
    rows = rows.select(key, group, F.col(x).alias("_x"))
    if spread:
        summary = summarise_predictions_across_blocks(
            lines, by, rows.withColumnRenamed("_x", "x"), group, PREDICTION_LEVELS
        )
        predictions = join_many_to_many(
            rows, materialize(summary.withColumnRenamed("x", "_x")), [group, "_x"]
        )
    else:
        summarise_udf = F.pandas_udf(
            _summarise_batches,
            ", ".join(f"{name} ARRAY<DOUBLE>" for name in PREDICTION_COLUMNS),
        )
        draw_sets = lines.groupBy(*by).agg(
            F.collect_list(F.struct("intercept", "slope")).alias("_lines")
        )
        collected_rows = F.collect_list(F.struct(key, "_x")).alias("_rows")
        row_batches = (
            salt_groups(rows, [group], key, ROWS_PER_BATCH)
            .groupBy(group, "_salt")
            .agg(collected_rows)
        )
        row_summaries = F.arrays_zip(
            f"_rows.{key}", *[f"_described.{name}" for name in PREDICTION_COLUMNS]
        )
        predictions = (
            fan_out(row_batches.join(draw_sets, group), *by, "_salt")
            .withColumn(
                "_described",
                summarise_udf("_lines.intercept", "_lines.slope", "_rows._x"),
            )
            .select(
                *by,
                F.expr("bigint(size(_lines)) AS n_draws"),
                F.inline_outer(row_summaries),
            )
        )
    return predictions.select(*by, key, "n_draws", *PREDICTION_COLUMNS)


def _summarise_batches(
    intercepts: pd.Series, slopes: pd.Series, xs: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(_summarise_batch, intercepts, slopes, xs), columns=PREDICTION_COLUMNS
    )


def _summarise_batch(
    intercept: np.ndarray, slope: np.ndarray, x: np.ndarray
) -> list[np.ndarray]:
    summaries = []
    chunk_size = rows_per_batch(len(slope))
    for start in range(0, len(x), chunk_size):
        predictions = np.sort(intercept + slope * x[start : start + chunk_size, None])
        median, *quantiles = np.quantile(
            predictions, list(PREDICTION_LEVELS.values()), axis=1
        )
        sd = (
            predictions.std(axis=1, ddof=1)
            if len(slope) > 1
            else np.full(len(predictions), np.nan)
        )
        summaries.append([predictions.mean(axis=1), median, sd, *quantiles])
    return list(np.hstack(summaries))
