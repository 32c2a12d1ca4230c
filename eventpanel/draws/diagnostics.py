"""Split R-hat and effective sample size (ESS), following Vehtari, Gelman, Simpson, Carpenter and Bürkner (2021).

Both compare the two halves of every chain using rank-normalised draws. Variables whose draws fit in one task are
processed with NumPy; :mod:`~eventpanel.draws.long_chains` is the distributed implementation for larger ones.
Chains that differ in length or contain a null cannot be compared and produce null diagnostics.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from eventpanel.draws import long_chains
from eventpanel.draws.long_chains import (
    MIN_HALF_FOR_RHAT,
    MIN_HALF_FOR_ESS,
    TAIL_LEVELS,
    ZERO_TOLERANCE,
)
from eventpanel.functions.normal_quantile import normal_quantiles
from eventpanel.operators.grouped import summarise_groups
from eventpanel.operators.skew import size_aware


def rhat(draws: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute split R-hat for each variable; values near 1 indicate that the chains have mixed.

    ``rhat_bulk`` compares the locations of the half chains, ``rhat_folded`` their scales, and ``rhat`` is the maximum
    of the two. They are null for chains with fewer than four draws, and when every half chain is constant.
    """
    columns = "n_chains INT, rhat_bulk DOUBLE, rhat_folded DOUBLE, rhat DOUBLE"
    return _compute_per_variable(draws, by, _compute_rhat, columns, long_chains.rhat)


def compute_effective_sample_sizes(draws: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the bulk and tail effective sample sizes for each variable.

    ``ess_bulk`` applies to the centre of the posterior, and ``ess_tail`` is the minimum ESS of the 5% and 95%
    quantiles. They are null for chains with fewer than twelve draws, and when every half chain is constant.
    """
    return _compute_per_variable(
        draws,
        by,
        _compute_bulk_tail_ess,
        "ess_bulk DOUBLE, ess_tail DOUBLE",
        long_chains.effective_sizes,
    )


@size_aware
def _compute_per_variable(
    draws: DataFrame,
    by: Sequence[str],
    statistic: Callable,
    columns: str,
    across_tasks: Callable,
    *,
    spread: bool,
) -> DataFrame:
    draws = draws.select(*by, "chain", "iteration", "value")
    if spread:
        return across_tasks(draws, by)

    def summarise_variable(pdf: pd.DataFrame) -> list:
        chain, iteration, value = (
            pdf[name].to_numpy() for name in ("chain", "iteration", "value")
        )
        chain_lengths = np.unique_counts(chain).counts
        if np.ptp(chain_lengths) or not np.isfinite(value).all():
            chains = np.empty((len(chain_lengths), 0))
        else:
            chains = value[np.lexsort((iteration, chain))].reshape(
                len(chain_lengths), -1
            )
        return [*(pdf[key].iat[0] for key in by), *statistic(chains)]

    return summarise_groups(
        draws, by, summarise_variable, f"{draws.select(*by).schema.toDDL()}, {columns}"
    )


def _compute_rhat(chains: np.ndarray) -> list:
    halves, n = _split_chains(chains)
    if n < MIN_HALF_FOR_RHAT:
        return [len(chains), np.nan, np.nan, np.nan]
    rhats = []
    for values in (halves, np.abs(halves - np.median(chains))):
        within_var, pooled_var = _compute_variances(_rank_normalise(values))
        rhats.append(np.sqrt(pooled_var / within_var))
    return [len(chains), *rhats, np.max(rhats)]


def _compute_bulk_tail_ess(chains: np.ndarray) -> list:
    halves, n = _split_chains(chains)
    if n < MIN_HALF_FOR_ESS:
        return [np.nan, np.nan]
    tail_ess = [
        _compute_ess(1.0 * (halves <= bound))
        for bound in np.quantile(chains, list(TAIL_LEVELS.values()))
    ]
    return [_compute_ess(_rank_normalise(halves)), np.min(tail_ess)]


def _compute_ess(series: np.ndarray) -> float:
    """Estimate ESS with the initial monotone sequence estimator (Geyer, 1992).

    Pairs of autocorrelations are forced to be non-increasing and summed up to the first non-positive pair.
    """
    n, (within_var, pooled_var) = series.shape[1], _compute_variances(series)
    spectrum = np.fft.rfft(series - series.mean(axis=1, keepdims=True), 2 * n)
    rho = (
        1
        - (within_var - np.fft.irfft(np.mean(np.abs(spectrum) ** 2, axis=0))[:n] / n)
        / pooled_var
    )
    rho[0] = 1
    pair_sums = rho[: n - 1 : 2] + rho[1::2]
    cutoff = np.argmax(
        (pair_sums <= ZERO_TOLERANCE) | (2 * np.arange(len(pair_sums)) >= n - 5)
    )
    autocorr_time = (
        2 * np.minimum.accumulate(pair_sums[:cutoff]).sum()
        - 1
        + np.maximum(rho[2 * cutoff], 0)
    )
    return series.size / np.maximum(autocorr_time, 1 / np.log10(series.size))


def _split_chains(chains: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the half chains as rows, and their length. The middle draw of an odd-length chain is dropped."""
    length = chains.shape[1]
    return (
        np.vstack([chains[:, : length // 2], chains[:, length - length // 2 :]]),
        length // 2,
    )


def _compute_variances(halves: np.ndarray) -> tuple[float, float]:
    """Return the mean within-half variance (NaN if all halves are constant) and the pooled within/between variance."""
    n = halves.shape[1]
    within_var = (
        halves.var(axis=1, ddof=1).mean() if np.ptp(halves, axis=1).any() else np.nan
    )
    return within_var, within_var * (n - 1) / n + halves.mean(axis=1).var(ddof=1)


def _rank_normalise(values: np.ndarray) -> np.ndarray:
    _, inverse, tie_counts = np.unique(values, return_inverse=True, return_counts=True)
    fractional_ranks = (np.cumsum(tie_counts) - (tie_counts - 1) / 2 - 3 / 8) / (
        values.size + 1 / 4
    )
    return normal_quantiles(fractional_ranks)[inverse]
