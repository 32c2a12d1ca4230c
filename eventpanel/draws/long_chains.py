"""Distributed versions of :mod:`~eventpanel.draws.diagnostics` for variables with too many draws for one task.

Ranks come from a distributed sort, and autocovariances from a distributed Fourier transform of each half chain.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.normal_quantile import normal_quantile
from eventpanel.operators.quantiles import moment_aggregates, percent_levels, summarise
from eventpanel.operators.ranking import average_rank, add_row_numbers, running_minimum
from eventpanel.operators.reshape import to_long, to_wide
from eventpanel.operators.skew import fan_out, join_group_aggregates
from eventpanel.runtime import get_max_group_rows, materialize

MIN_HALF_FOR_RHAT = 2
MIN_HALF_FOR_ESS = 6
TAIL_LEVELS = percent_levels(5, 95)

# Autocorrelations of 0/1 series can sum to exactly 0, which the FFT only reproduces to within this tolerance.
ZERO_TOLERANCE = 1e-12


def rhat(draws: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute split R-hat for each variable."""
    chain_stats, halves = _split_chains(draws, by, MIN_HALF_FOR_RHAT, {"median": 0.5})
    keys = [*by, "n_chains", "n", "series"]
    series_columns = {"bulk": "value", "folded": F.expr("abs(value - median)")}
    series = to_long(
        halves, [*keys[:-1], "chain", "half"], series_columns, "series", "value"
    )
    variances = _compute_variances(
        _compute_half_chain_moments(_with_normal_scores(series, keys, "x"), keys), keys
    )
    ratios = variances.withColumn("ratio", F.expr("sqrt(pooled / within)"))
    wide = to_wide(
        ratios, by, "series", "ratio", {"bulk": "rhat_bulk", "folded": "rhat_folded"}
    )
    max_rhat_expr = "IF(isnull(rhat_bulk + rhat_folded), NULL, greatest(rhat_bulk, rhat_folded)) AS rhat"
    return join_group_aggregates(
        chain_stats.select(*by, "n_chains"), wide, by, "left"
    ).selectExpr("*", max_rhat_expr)


def effective_sizes(draws: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the bulk and tail effective sample sizes for each variable."""
    chain_stats, halves = _split_chains(draws, by, MIN_HALF_FOR_ESS, TAIL_LEVELS)
    keys = [*by, "n_chains", "n", "series"]
    series_columns = {
        "bulk": "score",
        "low": F.expr("double(value <= q5)"),
        "high": F.expr("double(value <= q95)"),
    }
    normalised = _with_normal_scores(halves, by, "score")
    series = materialize(
        to_long(
            normalised,
            [*keys[:-1], "chain", "half", "position"],
            series_columns,
            "series",
            "x",
        )
    )
    wide = to_wide(
        _compute_ess(series, keys),
        by,
        "series",
        "size",
        {name: name for name in series_columns},
    )
    tail_ess_expr = "IF(isnull(low + high), NULL, least(low, high)) AS ess_tail"
    return join_group_aggregates(chain_stats, wide, by, "left").selectExpr(
        *by, "bulk AS ess_bulk", tail_ess_expr
    )


def _split_chains(
    draws: DataFrame, by: Sequence[str], min_half_length: int, levels: dict[str, float]
) -> tuple[DataFrame, DataFrame]:
    """Return each variable's ``n_chains``, half length ``n`` and quantiles, and the draws of comparable chains.

    Each draw is labelled with its ``half`` of the chain (0 or 1) and its ``position`` within that half. The middle
    draw of an odd-length chain is dropped.
    """
    chain_counts = draws.groupBy(*by, "chain").agg(
        F.count("*").alias("length"), F.count("value").alias("present")
    )
    half_length = F.expr("IF(min(present) = max(length), max(length) DIV 2, NULL) AS n")
    counts = chain_counts.groupBy(*by).agg(
        F.expr("int(count(*)) AS n_chains"),
        F.max("length").alias("length"),
        half_length,
    )
    quantiles = summarise(draws, by, "value", levels, spread=True).select(*by, *levels)
    chain_stats = materialize(join_group_aggregates(counts, quantiles, by))
    valid_draws = join_group_aggregates(
        draws, chain_stats.where(F.col("n") >= min_half_length), by
    )
    return chain_stats, materialize(
        add_row_numbers(valid_draws, [*by, "chain"], ["iteration"], "row", spread=True)
        .where("row <= n OR row > length - n")
        .withColumn("half", F.expr("int(row > n)"))
        .withColumn("position", F.expr("row - 1 - half * (length - n)"))
    )


def _with_normal_scores(
    halves: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    fractional_rank = F.expr("(rank - 0.375D) / (2 * n * n_chains + 0.25D)")
    ranked = average_rank(halves, by, "value", "rank", spread=True).withColumn(
        output_col, fractional_rank
    )
    return ranked.withColumn(output_col, normal_quantile(output_col))


def _compute_half_chain_moments(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    _, _, mean, sd, _, _ = moment_aggregates("x")
    return series.groupBy(*keys, "chain", "half").agg(mean, sd)


def _compute_variances(half_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    within_var = "nullif(avg(sd * sd), 0)"
    return half_moments.groupBy(*keys).agg(
        F.expr(f"{within_var} AS within"),
        F.expr(f"{within_var} * (n - 1) / n + var_samp(mean) AS pooled"),
    )


def _compute_ess(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the effective sample ``size`` of each non-constant series."""
    block_size = get_max_group_rows(series.sparkSession)
    half_keys = [*keys, "chain", "half"]
    moments = materialize(_compute_half_chain_moments(series, keys))
    variances = materialize(_compute_variances(moments, keys).dropna(subset="within"))
    blocks = materialize(
        join_group_aggregates(series, moments, half_keys, "left")
        .groupBy(*half_keys, F.expr(f"position DIV {block_size}").alias("block"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, x - mean AS centred))).centred AS run"
            )
        )
    )
    covariances = _compute_autocovariances(
        join_group_aggregates(blocks, variances, keys, "left_semi"), keys, block_size
    )
    return _ess_from_autocovariances(
        join_group_aggregates(covariances, variances, keys), keys, block_size
    )


def _compute_autocovariances(
    blocks: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Compute the mean half-chain autocovariances at all lags 2k (``even``) and 2k + 1 (``odd``) in O(n log n) time.

    Each block is Fourier transformed. The spectra of a half chain are regrouped by frequency band and correlated across
    blocks, giving one spectrum per block offset (``gap``). The inverse transform of that spectrum gives a block of lags.
    No row holds much more than one block of values at any step. Complex numbers are serialised as pairs of doubles.
    """

    def fft_to_bands(values: np.ndarray, num_bands: int) -> list[np.ndarray]:
        return [
            band.view(float)
            for band in np.array_split(np.fft.rfft(values, 2 * block_size), num_bands)
        ]

    def correlate_blocks(band_by_block: np.ndarray, _: int) -> list[np.ndarray]:
        spectra = np.stack(band_by_block).view(complex)
        power = np.abs(np.fft.fft(spectra, 2 * len(spectra), axis=0)) ** 2
        return list(
            np.ascontiguousarray(np.fft.ifft(power, axis=0)[: len(spectra)]).view(float)
        )

    def ifft_to_lags(bands: np.ndarray, _: int) -> list[np.ndarray]:
        return [np.roll(np.fft.irfft(np.concatenate(bands).view(complex)), block_size)]

    half_keys = [*keys, "chain", "half"]

    def apply_and_explode(
        df: DataFrame, key_col: str, kernel: Callable, pos_col: str
    ) -> DataFrame:
        @F.pandas_udf("array<array<double>>")
        def kernel_udf(arrays: pd.Series, band_counts: pd.Series) -> pd.Series:
            return pd.Series(map(kernel, arrays, band_counts))

        num_bands = F.expr(f"least(ceil(n / {block_size}), {block_size + 1})")
        return df.select(
            *half_keys,
            key_col,
            F.posexplode_outer(kernel_udf("run", num_bands)).alias(pos_col, "run"),
        )

    def regroup(df: DataFrame, by: str, order_col: str) -> DataFrame:
        sorted_arrays = F.sort_array(F.collect_list(F.struct(order_col, "run")))[
            "run"
        ].alias("run")
        return fan_out(df, *half_keys, by).groupBy(*half_keys, by).agg(sorted_arrays)

    by_band = regroup(
        apply_and_explode(blocks, "block", fft_to_bands, "band"), "band", "block"
    )
    by_gap = regroup(
        apply_and_explode(by_band, "band", correlate_blocks, "gap"), "gap", "band"
    )
    return (
        apply_and_explode(by_gap, "gap", ifft_to_lags, "only")
        .select(*keys, "gap", F.posexplode_outer("run"))
        .selectExpr(
            *keys,
            f"(gap - 1L) * {block_size} + pos AS lag",
            "col / (2 * n * n_chains) AS share",
        )
        .where("lag >= 0 AND lag < n")
        .groupBy(*keys, F.expr("lag DIV 2").alias("k"))
        .agg(
            F.expr("sum(share * (1 - lag % 2)) AS even"),
            F.expr("sum(share * (lag % 2)) AS odd"),
        )
    )


def _ess_from_autocovariances(
    covariances: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Compute each series' effective sample ``size`` from its autocorrelation pairs up to the first non-positive one."""
    pairs = covariances.selectExpr(
        *keys,
        "k",
        "IF(k = 0, 1, 1 - (within - even) / pooled) AS rho",
        "rho + 1 - (within - odd) / pooled AS pair",
        f"pair <= {ZERO_TOLERANCE} OR 2 * k >= n - 5 AS stop",
    )
    # Zeroing the pair at the cutoff holds the running minimum at 0 from there on, which truncates the sum.
    masked_pair = F.expr("IF(stop, 0, pair)")
    bucket = F.expr(f"k DIV {block_size}")
    terms = running_minimum(
        materialize(pairs), keys, ["k"], masked_pair, "term", bucket
    )
    autocorr_time = "2 * sum(term) - 1 + greatest(min_by(rho, IF(stop, k, NULL)), 0)"
    total_draws = "(2 * n * n_chains)"
    return terms.groupBy(*keys).agg(
        F.expr(
            f"{total_draws} / greatest({autocorr_time}, 1 / log10({total_draws})) AS size"
        )
    )
