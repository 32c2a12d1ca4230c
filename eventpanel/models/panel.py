"""Per-group moments for a multilevel fit, and the distributed aggregation that evaluates its likelihood.

The design matrix has columns (1, x, y). Integrating out a group's random effects leaves a small quadratic form in those
columns. The forms are additive over groups, so one Spark job evaluates thousands of candidate variance parameters and
returns one small matrix for each. See :mod:`~eventpanel.models.period_panel` for the design with a slope per period.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventpanel.models.batches import (
    to_column_vectors,
    slice_batches,
    split_batches_by_key,
)
from eventpanel.models.sums import sum_over_tasks
from eventpanel.operators.moments import compute_moments, leave_fold_out_moments
from eventpanel.operators.ols import fit_ols_from_moments
from eventpanel.runtime import checkpoint

# Fit ID used by panels that contain a single fit.
DEFAULT_FIT_ID = 0
NO_PERIODS = np.zeros(0, dtype=int)

MIN_GROUPS_PER_TASK = 500
MAX_GROUPS_PER_TASK = 250_000
GROUPS_PER_BATCH = 1_024
CANDIDATES_PER_BLOCK = 256

# The priors are simplest at x = 0, so the search centres on the median x only if 0 is outside a typical group's range.
_MEDIAN_X_EXPR = "percentile_approx(IF(n > 0, mean_x, NULL), 0.5)"
_MEDIAN_VARIANCE_EXPR = (
    "coalesce(percentile_approx(nullif(try_divide(sxx, n), 0), 0.5), 0)"
)

_TOTAL_EXPRS = [
    "count(*) AS listed",
    "sum(n) AS n",
    "count_if(n > 0) AS groups",
    "count(slope) AS sloped_groups",
    "sum(rss) AS rss",
    "count(residual_variance) AS noisy_groups",
    f"IF({_MEDIAN_X_EXPR} * {_MEDIAN_X_EXPR} > {_MEDIAN_VARIANCE_EXPR}, {_MEDIAN_X_EXPR}, 0) AS centre_x",
    "sum(n * mean_x) AS sum_x",
    "sum(n * mean_y) AS sum_y",
    "sum(n * mean_y * mean_y) AS height_squares",
    "sum(n * mean_x * mean_x + sxx) AS x_squares",
    "sum(sxx) AS sxx",
    "sum(sxy) AS sxy",
    "sum(syy) AS syy",
]


class NoValidRowsError(ValueError):
    """Raised when the input has no valid rows to fit a model to."""


class GroupRegressions(NamedTuple):
    """Per-group OLS fits of each design column on x, for one batch. ``heights`` are the fitted values at ``mean_x``."""

    n: np.ndarray
    mean_x: np.ndarray
    sxx: np.ndarray
    heights: np.ndarray
    slopes: np.ndarray


class QuadraticForms(NamedTuple):
    """Per candidate, the log determinant of the rows' covariance and the design's quadratic form, at sigma = 1."""

    log_volume: np.ndarray
    quadratic: np.ndarray


# Reduces the forms of a block of candidates to a vector. Takes the fit ID, the block's start index and the forms.
Finalizer = Callable[[int, int, QuadraticForms], np.ndarray]


class Panel:
    """Checkpointed moments, one row per ``fit`` and group. Multiple fits, such as folds, share every Spark job."""

    # Periods that have their own slope.
    periods = NO_PERIODS

    def __init__(self, moments_df: DataFrame, group: str) -> None:
        checkpointed_df = checkpoint(moments_df)
        totals = (
            fit_ols_from_moments(checkpointed_df)
            .groupBy("fit")
            .agg(*map(F.expr, _TOTAL_EXPRS))
            .collect()
        )
        self.group = group
        self.totals: dict[int, Row] = {row["fit"]: row for row in sorted(totals)}
        n_rows = sum(row["listed"] for row in totals)
        cores = moments_df.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(
            min(n_rows // MIN_GROUPS_PER_TASK, cores),
            math.ceil(n_rows / MAX_GROUPS_PER_TASK),
            1,
        )
        self.groups = checkpoint(
            checkpointed_df.repartition(self.tasks, group).sortWithinPartitions("fit")
        )
        self._last_ratios: dict[int, np.ndarray] = {}
        self._last_forms: dict[int, QuadraticForms] = {}

    @classmethod
    def of_groups(cls, df: DataFrame, group: str, x: str, y: str) -> "Panel":
        """Build a panel for a single fit with one mean slope."""
        return cls(
            compute_moments(df, [group], x, y)
            .filter("n > 0")
            .withColumn("fit", F.lit(DEFAULT_FIT_ID)),
            group,
        )

    @classmethod
    def of_folds(
        cls, df: DataFrame, group: str, x: str, y: str, fold: str, folds: Sequence[int]
    ) -> "Panel":
        """Build a panel with one fit per fold, each trained on the rows of all other folds."""
        moments_df = leave_fold_out_moments(df, [group], x, y, fold, folds)
        return cls(moments_df.withColumnRenamed(fold, "fit"), group)

    def forms(self, ratios: Mapping[int, np.ndarray]) -> dict[int, QuadraticForms]:
        """Compute the quadratic forms for each fit's candidates in one Spark job.

        A candidate is the covariance of a group's intercept and slope divided by sigma squared, stored as the row
        (intercept variance, covariance, slope variance, determinant).
        """
        groups_df = self.groups.filter(F.col("fit").isin(*ratios)).drop(self.group)
        length = packed_length(3) * sum(map(len, ratios.values()))
        blocks = sum_over_tasks(
            groups_df, partial(_compute_block_sums, ratios=ratios), self.tasks, length
        )
        forms = {}
        for fit, candidates in ratios.items():
            sums = np.concatenate(
                [
                    blocks[fit, start]
                    for start in range(0, len(candidates), CANDIDATES_PER_BLOCK)
                ]
            )
            forms[fit] = unpack_forms(
                sums, within=np.diag([0.0, 0.0, self.totals[fit]["rss"]])
            )
        return forms

    def map_forms(
        self, ratios: Mapping[int, np.ndarray], finalize: Finalizer
    ) -> dict[int, np.ndarray]:
        """Apply ``finalize`` to each fit's :meth:`forms`, preserving candidate order.

        These forms are small, so ``finalize`` runs on the driver and each fit's latest forms are cached for reuse.
        """
        uncached = {
            fit: candidates
            for fit, candidates in ratios.items()
            if not np.array_equal(candidates, self._last_ratios.get(fit))
        }
        if uncached:
            self._last_forms |= self.forms(uncached)
            self._last_ratios |= uncached
        return {fit: finalize(fit, 0, self._last_forms[fit]) for fit in ratios}


def packed_length(width: int) -> int:
    """Return the length of a packed form: its log determinant plus the upper triangle of its symmetric matrix."""
    return 1 + width * (width + 1) // 2


def unpack_forms(sums: np.ndarray, within: np.ndarray) -> QuadraticForms:
    """Unpack sums over groups into full symmetric forms and add ``within``, the within-group residual term."""
    index = np.zeros(within.shape, dtype=int)
    upper = np.triu_indices(len(within))
    index[upper] = index.T[upper] = np.arange(1, packed_length(len(within)))
    rows = sums.reshape(-1, packed_length(len(within)))
    return QuadraticForms(rows[:, 0], rows.take(index, axis=1) + within)


def read_group_regressions(
    batch: pa.RecordBatch, periods: np.ndarray
) -> GroupRegressions:
    """Convert an Arrow batch of group moments to :class:`GroupRegressions`."""
    n, mean_x, mean_y, sxx, sxy = to_column_vectors(
        batch, "n", "mean_x", "mean_y", "sxx", "sxy"
    )
    if len(periods):
        cells = pa.RecordBatch.from_struct_array(batch["cells"].flatten())
        group_idx = pc.list_parent_indices(batch["cells"]).to_numpy()
        period, cell_n, cell_x, cell_sxx = (
            v[:, 0] for v in to_column_vectors(cells, "period", "n", "mean_x", "sxx")
        )
        cell_idx = group_idx, np.searchsorted(periods, period)
        x_means, x_products = np.zeros((2, batch.num_rows, len(periods)))
        x_means[cell_idx] = cell_n * cell_x / n[group_idx, 0]
        x_products[cell_idx] = cell_sxx + cell_n * cell_x * (
            cell_x - mean_x[group_idx, 0]
        )
    else:
        x_means, x_products = mean_x, sxx
    products = np.hstack([np.zeros_like(n), x_products, sxy])
    slopes = np.divide(products, sxx, out=np.zeros_like(products), where=sxx > 0)
    return GroupRegressions(
        n, mean_x, sxx, np.hstack([np.ones_like(n), x_means, mean_y]), slopes
    )


def _compute_block_sums(
    batches: Iterable[pa.RecordBatch], ratios: Mapping[int, np.ndarray]
) -> Iterator:
    """Yield the summed log determinants and packed forms for each batch of groups and block of candidates.

    A group's determinant is 1 plus the candidate's four entries times ``det_terms``. Its form is the first of
    ``form_terms`` plus the candidate's first three entries times the others, all divided by that determinant. The sum
    over groups is therefore one matrix product.
    """
    for batch in slice_batches(split_batches_by_key(batches, "fit"), GROUPS_PER_BATCH):
        fit = batch["fit"][0].as_py()
        n, mean_x, sxx, means, slopes = read_group_regressions(batch, NO_PERIODS)
        intercepts = means - mean_x * slopes
        i, j = np.triu_indices(means.shape[1])
        det_terms = np.hstack([n, 2 * n * mean_x, n * mean_x * mean_x + sxx, n * sxx]).T
        form_terms = np.hstack(
            [
                n * means[:, i] * means[:, j] + sxx * slopes[:, i] * slopes[:, j],
                n * sxx * slopes[:, i] * slopes[:, j],
                -n
                * sxx
                * (intercepts[:, i] * slopes[:, j] + slopes[:, i] * intercepts[:, j]),
                n * sxx * intercepts[:, i] * intercepts[:, j],
            ]
        )
        for start in range(0, len(ratios[fit]), CANDIDATES_PER_BLOCK):
            block = ratios[fit][start : start + CANDIDATES_PER_BLOCK]
            dets = 1 + np.maximum(block @ det_terms, 0)
            terms = (np.reciprocal(dets) @ form_terms).reshape(len(block), 4, -1)
            forms = terms[:, 0] + np.einsum("ct,ctp->cp", block[:, :3], terms[:, 1:])
            yield (fit, start), np.column_stack(
                [np.log(dets).sum(axis=1), forms]
            ).ravel()
