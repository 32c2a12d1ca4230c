"""Per-group moments for a fit with a slope per period, for any number of periods.

The design matrix has columns (1, x in each period, y), so a candidate's form grows quadratically with the number of
periods. These forms are never collected to the driver. Groups are split into shards and candidates into blocks, and
each task sums one shard's forms for its subset of blocks. Each block's partial sums are then shuffled to a single task,
which factorises them and returns a few values per point.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.models.batches import rows_per_batch, slice_batches
from eventpanel.models.panel import (
    DEFAULT_FIT_ID,
    Finalizer,
    GroupRegressions,
    Panel,
    read_group_regressions,
    packed_length,
    unpack_forms,
)
from eventpanel.models.sums import sum_and_finalize_on_executors, sum_over_tasks
from eventpanel.operators.moments import (
    MOMENT_COLUMNS,
    merge_partial_moments,
    compute_partial_moments,
)
from eventpanel.runtime import checkpoint

# Memory limits: a task holds its shard as two (groups, columns) arrays, plus the packed forms of one candidate block.
NUMBERS_PER_SHARD = 1 << 22
ELEMENTS_PER_BLOCK = 1 << 18
MAX_CANDIDATES_PER_BLOCK = 16
# A shard's candidates are split across parallel tasks (lanes), one per this many columns, capped by available cores.
COLUMNS_PER_LANE = 8


class PeriodPanel(Panel):
    """Panel for one fit with a slope per integer ``period``. Each group's per-period moments are stored in ``cells``."""

    def __init__(self, df: DataFrame, group: str, x: str, y: str, period: str) -> None:
        cells_col = F.collect_list(
            F.struct(F.col("part").alias("period"), *MOMENT_COLUMNS)
        ).alias("cells")
        moments_df = merge_partial_moments(
            compute_partial_moments(df, [group], x, y, period), [group], [cells_col]
        )
        super().__init__(moments_df.withColumn("fit", F.lit(DEFAULT_FIT_ID)), group)
        agg_exprs = [
            "sum(n) AS n",
            "sum(sxx + n * mean_x * mean_x) AS xx",
            "sum(sxy + n * mean_x * mean_y) AS xy",
        ]
        period_totals_df = (
            self.groups.select(F.inline("cells"))
            .groupBy("period")
            .agg(*map(F.expr, agg_exprs))
        )
        self.period_totals = sorted(period_totals_df.collect())
        self.periods = np.array(
            [row["period"] for row in self.period_totals], dtype=int
        )
        if self.totals:
            self._lay_out_tiles()
            self._within = self._within_groups()

    def map_forms(
        self, ratios: Mapping[int, np.ndarray], finalize: Finalizer
    ) -> dict[int, np.ndarray]:
        """Compute the candidates' forms in one Spark job and apply ``finalize`` to each block on the executors."""
        candidates = ratios[DEFAULT_FIT_ID]
        periods = self.periods
        n_lanes = self._lanes
        within = self._within
        block_size = min(
            max(ELEMENTS_PER_BLOCK // packed_length(len(within)), 1),
            MAX_CANDIDATES_PER_BLOCK,
        )

        def compute_shard_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple[int], np.ndarray]]:
            lane, shard = None, []
            for batch in slice_batches(batches, rows_per_batch(2 * len(within))):
                lane = batch["lane"][0].as_py()
                shard.append(read_group_regressions(batch, periods))
            for start in (
                range(lane * block_size, len(candidates), n_lanes * block_size)
                if shard
                else ()
            ):
                yield (start,), _compute_packed_forms(
                    shard, candidates[start : start + block_size]
                )

        def finalize_block(key: tuple[int], sums: np.ndarray) -> np.ndarray:
            return finalize(DEFAULT_FIT_ID, key[0], unpack_forms(sums, within))

        blocks = sum_and_finalize_on_executors(
            self._tiles, compute_shard_sums, finalize_block, self._shards
        )
        return {DEFAULT_FIT_ID: np.concatenate([blocks[key] for key in sorted(blocks)])}

    def _lay_out_tiles(self) -> None:
        """Checkpoint one partition per shard and lane. Using few shards keeps the shuffle of partial sums small."""
        width = len(self.periods) + 2
        cores = self.groups.sparkSession.sparkContext.defaultParallelism
        self._shards = math.ceil(
            self.totals[DEFAULT_FIT_ID]["listed"] * width / NUMBERS_PER_SHARD
        )
        self._lanes = max(min(cores // self._shards, width // COLUMNS_PER_LANE), 1)
        replicated_df = self.groups.withColumn(
            "lane", F.explode(F.lit(list(range(self._lanes))))
        )
        partition_id = F.col("lane") * self._shards + F.pmod(
            F.hash(self.group), F.lit(self._shards)
        )
        self._tiles = checkpoint(
            replicated_df.repartitionById(
                self._lanes * self._shards, partition_id
            ).drop(self.group)
        )

    def _within_groups(self) -> np.ndarray:
        """Compute the within-group residual term of the quadratic form, which is the same for all candidates."""
        periods = self.periods
        width = len(self.periods) + 2

        def compute_explained_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple[int], np.ndarray]]:
            for batch in slice_batches(batches, rows_per_batch(2 * width)):
                yield (0,), _compute_packed_forms(
                    [read_group_regressions(batch, periods)], np.zeros((1, 4))
                )

        # Residual = total - explained, where the explained part is the form at zero random-effect covariance.
        sums = sum_over_tasks(
            self.groups.drop(self.group),
            compute_explained_sums,
            self.tasks,
            packed_length(width),
        )
        within = -unpack_forms(sums[(0,)], np.zeros((width, width))).quadratic[0]
        for index, row in enumerate(self.period_totals, 1):
            within[index, index] += row["xx"]
            within[index, -1] = within[-1, index] = within[index, -1] + row["xy"]
        within[0, :] = within[:, 0] = 0.0
        within[-1, -1] = self.totals[DEFAULT_FIT_ID]["rss"]
        return within


def _compute_packed_forms(
    shard: Sequence[GroupRegressions], candidates: np.ndarray
) -> np.ndarray:
    """Return the packed sum of the shard's forms for each candidate.

    A group's form is the sum of the outer products of two rows: its column slopes, and the residuals of its column
    means conditional on those slopes, each divided by its standard deviation.
    """
    width = shard[0].heights.shape[1]
    log_dets = np.zeros(len(candidates))
    forms = np.zeros((len(candidates), width, width))
    intercept_var, cov, slope_var, cov_det = candidates.T[:, :, None, None]
    for n, mean_x, sxx, means, slopes in shard:
        mean_slope_cov = cov + mean_x * slope_var
        slope_det = 1 + sxx * slope_var
        det = slope_det + n * np.maximum(
            intercept_var + mean_x * (cov + mean_slope_cov) + sxx * cov_det, 0
        )
        log_dets += np.log(det).sum(axis=(1, 2))
        regression_coef = sxx * mean_slope_cov / slope_det
        mean_weight = np.sqrt(n * slope_det / det)
        slope_weight = np.sqrt(sxx / slope_det)
        chunk_size = rows_per_batch(2 * means.size)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(candidates), chunk_size)
        ):
            for rows in (
                mean_weight[chunk] * (means - regression_coef[chunk] * slopes),
                slope_weight[chunk] * slopes,
            ):
                forms[chunk] += rows.mT @ rows
    return np.column_stack([log_dets, forms[:, *np.triu_indices(width)]]).ravel()
