"""Posterior predictive checks that compare a fitted multilevel model's simulated outcomes with the observed ones.

The rows-by-replicates outcomes are never shuffled or collected. Each task emits only sums and a histogram per
replicate, whose sizes are independent of the data size. Outcomes are deterministic per row key, so every pass
reproduces them, and passes repeat with finer bins until the replicates' quantiles are resolved. For large inputs, a few
pilot replicates locate the fine bins first, so the remaining replicates are generated only once.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.models.batches import to_column_vectors, rows_per_batch
from eventpanel.models.effects import drawn_lines
from eventpanel.models.multilevel import MultilevelFit
from eventpanel.models.population import Population
from eventpanel.models.randomness import keyed_normals
from eventpanel.models.sums import sum_over_tasks
from eventpanel.operators.skew import join_group_aggregates
from eventpanel.operators.summaries import DESCRIBE_LEVELS, describe
from eventpanel.runtime import checkpoint, create_local_df, get_shuffle_partitions

RESULT_SCHEMA = (
    "statistic STRING, n BIGINT, observed DOUBLE, "
    "rep_mean DOUBLE, rep_sd DOUBLE, rep_q5 DOUBLE, rep_q95 DOUBLE, prob_at_least DOUBLE"
)
_COMPARISON_COLUMNS = (
    "observed",
    "rep_mean",
    "rep_sd",
    "rep_q5",
    "rep_q95",
    "prob_at_least",
)

# Initial bin edges in outcome standard deviations: linearly spaced near the mean, log-spaced in the tails.
INITIAL_BIN_EDGES = np.sinh(np.linspace(-20, 20, 640))
# Bins per order statistic in later passes. Refinement stops once its replicates occupy at least half as many bins.
BINS_PER_RANK = 64
# This many passes refine a bin beyond double precision.
MAX_PASSES = 20

# Above this row count, the pilot passes cost less than the full passes they save.
PILOT_ROWS = 100_000
PILOT_REPLICATES = 100
# Bin edges around a quantile, in units of its standard deviation across the pilot replicates.
PILOT_BIN_EDGES = np.union1d(np.linspace(-4, 4, 81), [-32, -8, 8, 32])

# Bins holding more than this fraction of the outcomes are faster to count by direct comparison than by binary search.
DENSE_BIN_FRACTION = 0.025


def summarise_posterior_predictive(
    fit: MultilevelFit, df: DataFrame, key: str, x: str, y: str
) -> DataFrame:
    """Compare the mean, standard deviation and quantiles of ``y`` with their distributions across replicates.

    Each replicate uses one joint posterior draw to simulate a new outcome for every row, identified by ``key``.
    ``prob_at_least`` is the fraction of replicates at or above the observed value; near 0 or 1 it indicates poor fit.
    """
    observed = describe(df, {y: y}).first()
    n, centre = observed["n"], observed["mean"]
    population = fit.population_draws()
    replicate = _make_replicator(fit, df, key, x, centre)
    edges = INITIAL_BIN_EDGES * max(
        np.median(population.spread.sigma), observed["sd"] or 0
    )

    positions = (n - 1) * np.array(list(DESCRIBE_LEVELS.values()))
    ranks = np.concatenate([np.floor(positions), np.ceil(positions)])
    if n > PILOT_ROWS:
        *_, pilot = _refine_histograms(
            partial(replicate, population.first(PILOT_REPLICATES)),
            edges,
            np.floor(positions),
        )
        edges = np.union1d(
            pilot.mean(axis=1) + np.outer(PILOT_BIN_EDGES, pilot.std(axis=1)),
            edges[[0, -1]],
        )
    sums, sum_squares, order_stats = _refine_histograms(
        partial(replicate, population), edges, ranks
    )

    lower, upper = np.split(order_stats, 2)
    replicated = {
        "mean": centre + sums / n,
        "sd": np.sqrt((sum_squares - sums**2 / n) / (n - 1)) if n > 1 else None,
        **dict(
            zip(
                DESCRIBE_LEVELS,
                centre + lower + (upper - lower) * (positions % 1)[:, None],
            )
        ),
    }
    rows = [
        {"statistic": name, "n": n, **_compare_to_replicates(observed[name], draws)}
        for name, draws in replicated.items()
    ]
    return create_local_df(df.sparkSession, rows, RESULT_SCHEMA)


def _refine_histograms(
    replicate: Callable, edges: np.ndarray, ranks: np.ndarray
) -> list[np.ndarray]:
    """Return each replicate's sum, sum of squares and order statistics at ``ranks``, refining the bins as needed."""
    for _ in range(MAX_PASSES):
        sums, sum_squares, counts = replicate(edges)
        bins, order_stats = zip(
            *(_estimate_order_statistics(edges, counts, rank) for rank in ranks)
        )
        if min(len(np.unique(rank_bins)) for rank_bins in bins) >= BINS_PER_RANK // 2:
            return [sums, sum_squares, np.array(order_stats)]
        inner_edges = np.quantile(order_stats, np.linspace(0, 1, BINS_PER_RANK), axis=1)
        outer_edges = [
            np.linspace(
                *edges.take([rank_bins.min() - 1, rank_bins.max()], mode="clip"), 8
            )
            for rank_bins in bins
        ]
        edges = np.union1d(inner_edges, outer_edges)
    raise ArithmeticError(
        "the replicates' quantiles do not vary; the model fits the rows exactly"
    )


def _make_replicator(
    fit: MultilevelFit, df: DataFrame, key: str, x: str, centre: float
) -> Callable:
    """Build a function that maps population draws and bin edges to each replicate's sum, sum of squares and histogram.

    All three are computed after subtracting ``centre`` from the outcomes.
    """
    group = fit.panel.group
    periods = fit.panel.periods
    seed = fit.seed
    keyed_df = df.select(
        group,
        F.xxhash64(group).alias("key"),
        F.xxhash64(group, key).alias("row"),
        F.col(x).alias("x"),
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range partitioning co-locates a small group's rows, so its effects are sampled once, but still splits large groups.
    partitioned_df = (
        join_group_aggregates(keyed_df, fit.panel.groups, [group])
        .drop(group)
        .repartitionByRange(num_partitions, "key", "row")
    )
    sorted_df = checkpoint(partitioned_df.sortWithinPartitions("key"))

    def simulate_outcomes(
        batch: pa.RecordBatch, population: Population
    ) -> Iterator[np.ndarray]:
        """Yield simulated outcomes for a batch sorted by group, in chunks of shape (rows, replicates)."""
        _, first_rows, group_ids = np.unique(
            batch["key"].to_numpy(), return_index=True, return_inverse=True
        )
        row_keys, (xs,) = batch["row"].to_numpy(), to_column_vectors(batch, "x")
        chunk_size = rows_per_batch(population.size)
        for offset in range(0, len(first_rows), chunk_size):
            intercept, slope = drawn_lines(
                batch.take(first_rows[offset : offset + chunk_size]),
                population,
                periods,
                seed,
            )
            intercept -= centre
            start, stop = np.searchsorted(group_ids, [offset, offset + chunk_size])
            for chunk in (
                slice(i, min(i + chunk_size, stop))
                for i in range(start, stop, chunk_size)
            ):
                local_ids = group_ids[chunk] - offset
                noise = keyed_normals(seed, row_keys[chunk], population.size)
                noise *= population.spread.sigma
                outcomes = slope[local_ids]
                outcomes *= xs[chunk]
                outcomes += intercept[local_ids]
                outcomes += noise
                yield outcomes

    def replicate(population: Population, edges: np.ndarray) -> list[np.ndarray]:
        shape = (len(edges) + 3, population.size)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple[int], np.ndarray]]:
            totals, dense_bins = np.zeros(shape), None
            for outcomes in chain.from_iterable(
                simulate_outcomes(batch, population) for batch in batches
            ):
                totals[0] += outcomes.sum(axis=0)
                totals[1] += np.einsum("ij,ij->j", outcomes, outcomes)
                dense_bins = (
                    _find_dense_bins(edges, outcomes)
                    if dense_bins is None
                    else dense_bins
                )
                _update_histogram(totals[2:], edges, outcomes, dense_bins)
            yield (0,), totals.ravel()

        totals = sum_over_tasks(
            sorted_df, aggregate_partition, num_partitions, shape[0] * shape[1]
        )[(0,)].reshape(shape)
        return [totals[0], totals[1], totals[2:].T]

    return replicate


def _find_dense_bins(edges: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.bincount(np.searchsorted(edges, outcomes.ravel()))
        > DENSE_BIN_FRACTION * outcomes.size
    )


def _update_histogram(
    counts: np.ndarray, edges: np.ndarray, outcomes: np.ndarray, dense_bins: np.ndarray
) -> None:
    """Add ``outcomes`` to the (bins, replicates) ``counts`` in place. ``dense_bins`` only affects performance."""
    bounds = np.concatenate([[-np.inf], edges, [np.inf]])
    uncounted = np.ones(outcomes.shape, dtype=bool)
    for bin_index in dense_bins:
        in_bin = (outcomes > bounds[bin_index]) & (outcomes <= bounds[bin_index + 1])
        counts[bin_index] += in_bin.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(outcomes))
        )
        uncounted ^= in_bin
    remaining = np.flatnonzero(uncounted)
    flat_indices = (
        np.searchsorted(edges, outcomes.take(remaining)) * counts.shape[1]
        + remaining % counts.shape[1]
    )
    np.add.at(counts.reshape(-1, copy=False), flat_indices, 1.0)


def _estimate_order_statistics(
    edges: np.ndarray, counts: np.ndarray, rank: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each replicate's bin for the zero-based ``rank`` and its value, interpolated linearly within the bin."""
    cum_counts = np.cumsum(counts, axis=1)
    bins = (cum_counts <= rank).sum(axis=1)
    index, (low, high) = (np.arange(len(counts)), bins), edges.take(
        [bins - 1, bins], mode="clip"
    )
    return bins, high - (high - low) * (cum_counts[index] - rank - 0.5) / counts[index]


def _compare_to_replicates(
    observed: float | None, replicated: np.ndarray | None
) -> dict[str, float | None]:
    if replicated is None:
        return dict.fromkeys(_COMPARISON_COLUMNS)
    summary = [
        replicated.mean(),
        replicated.std(ddof=1),
        *np.quantile(replicated, [0.05, 0.95]),
    ]
    return dict(
        zip(_COMPARISON_COLUMNS, [observed, *summary, np.mean(replicated >= observed)])
    )
