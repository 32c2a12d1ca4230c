"""Prior predictive checks for the multilevel model, using the input table's groups and predictor values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.models.batches import to_column_vectors, rows_per_batch, slice_batches
from eventpanel.models.panel import NoValidRowsError
from eventpanel.models.population import Population
from eventpanel.models.priors import MultilevelPrior
from eventpanel.models.randomness import SEED, keyed_normals
from eventpanel.models.shrinkage import VarianceComponents
from eventpanel.operators.reshape import union_with_source_label
from eventpanel.operators.skew import fan_out
from eventpanel.operators.summaries import DESCRIBE_LEVELS
from eventpanel.runtime import create_local_df, get_shuffle_partitions

PRIOR_DRAWS = 1_000

# Values are binned by dropping this many low-order bits of their float32 representation, which is accurate to 0.1%.
TRUNCATED_BITS = 14

HISTOGRAM_SCHEMA = "value DOUBLE, weight BIGINT"


def summarise_prior_predictive(
    df: DataFrame,
    group: str,
    key: str,
    x: str,
    y: str,
    prior: MultilevelPrior = MultilevelPrior(),
    draws: int = PRIOR_DRAWS,
    seed: int = SEED,
    noise: bool = True,
) -> DataFrame:
    """Summarise four quantities over independent prior draws, returning one row per ``var``.

    The quantities are the mean slope ('mu_a1_prip'), the standard deviation of slopes ('sig_a1_prip'), the group slopes
    ('a_1_prip') and the row outcomes, shifted by the mean of ``y`` ('Ret_prip'). ``key`` identifies a row. The
    rows-by-draws outcomes are never shuffled: each task emits a fine-grained histogram of bounded size.
    """
    mean_y = df.agg(F.avg(y)).first()[0]
    if mean_y is None:
        raise NoValidRowsError(
            "the prior check needs at least one row with both variables"
        )
    population = _sample_prior(prior, draws, seed)

    def build_slope_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches(batches, rows_per_batch(draws))
        yield build_histogram(
            _sample_group_effects(population, seed, chunk["group"].to_numpy())[1]
            for chunk in chunks
        )

    def simulate_outcomes(batch: pa.RecordBatch) -> np.ndarray:
        group_keys, group_ids = np.unique(
            batch["group"].to_numpy(), return_inverse=True
        )
        intercept, slope = _sample_group_effects(population, seed, group_keys)
        outcome = (
            intercept[group_ids] + slope[group_ids] * to_column_vectors(batch, "x")[0]
        )
        if noise:
            outcome += population.spread.sigma * keyed_normals(
                seed, batch["row"].to_numpy(), draws
            )
        return outcome

    def build_outcome_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield build_histogram(
            map(simulate_outcomes, slice_batches(batches, rows_per_batch(draws))),
            mean_y,
        )

    def to_unit_weight_df(values: np.ndarray) -> DataFrame:
        return create_local_df(
            df.sparkSession, [{"value": value, "weight": 1} for value in values]
        )

    keyed_df = df.select(
        F.xxhash64(group).alias("group"),
        F.xxhash64(group, key).alias("row"),
        F.col(x).alias("x"),
    )
    # Range partitioning co-locates a small group's rows, so its effects are sampled once, but still splits large groups.
    partitioned_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "group", "row"
    ).sortWithinPartitions("group")
    histograms = {
        "mu_a1_prip": to_unit_weight_df(population.coefficients[:, 1]),
        "sig_a1_prip": to_unit_weight_df(population.spread.tau2),
        "a_1_prip": fan_out(keyed_df.select("group").distinct(), "group").mapInArrow(
            build_slope_histogram, HISTOGRAM_SCHEMA
        ),
        "Ret_prip": partitioned_df.mapInArrow(
            build_outcome_histogram, HISTOGRAM_SCHEMA
        ),
    }
    return summarise_histogram(union_with_source_label(histograms, "var"))


def summarise_histogram(histogram_df: DataFrame) -> DataFrame:
    """Compute summary statistics per ``var`` from weighted values, whose number is bounded by the histogram size."""
    bins_df = histogram_df.groupBy("var", "value").agg(F.sum("weight").alias("weight"))
    stats_df = bins_df.groupBy("var").agg(
        F.expr("sum(weight) AS n"),
        F.expr("sum(weight * value) / sum(weight) AS mean"),
        F.expr("sum(weight * value * value) AS squares"),
        F.percentile("value", list(DESCRIBE_LEVELS.values()), F.col("weight")).alias(
            "quantiles"
        ),
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(DESCRIBE_LEVELS)
    ]
    sd_expr = "sqrt(try_divide(greatest(squares - n * mean * mean, 0), n - 1)) AS sd"
    return stats_df.selectExpr("var", "n", "mean", sd_expr, *quantile_exprs)


def _sample_prior(prior: MultilevelPrior, num_draws: int, seed: int) -> Population:
    rng = np.random.default_rng(seed)
    tau1, tau2, sigma = rng.exponential(
        [[prior.tau1_mean], [prior.tau2_mean], [prior.sigma_mean]], (3, num_draws)
    )
    r = 2 * rng.beta(prior.lkj_shape, prior.lkj_shape, num_draws) - 1
    return Population(
        VarianceComponents(tau1, tau2, r, sigma),
        rng.normal(0, (prior.mu1_sd, prior.mu2_sd), (num_draws, 2)),
    )


def _sample_group_effects(
    population: Population, seed: int, group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample each group's intercept and slope for each draw, as arrays of shape (groups, draws)."""
    (tau1, tau2, r, _), (mu1, mu2) = population.spread, population.coefficients.T
    z1, z2 = np.hsplit(keyed_normals(seed, group_keys, 2 * len(r)), 2)
    return mu1 + tau1 * z1, mu2 + tau2 * (r * z1 + np.sqrt(1 - r * r) * z2)


def build_histogram(chunks: Iterator[np.ndarray], shift: float = 0.0) -> pa.RecordBatch:
    """Bin the values and return one row per non-empty bin: ``value`` (centre plus ``shift``) and ``weight`` (count)."""
    counts = np.zeros(1 << (32 - TRUNCATED_BITS), dtype=np.int64)
    for values in chunks:
        np.add.at(
            counts,
            values.astype(np.float32).view(np.uint32).ravel() >> TRUNCATED_BITS,
            1,
        )
    nonempty_bins = np.flatnonzero(counts).astype(np.uint32)
    centres = (
        ((2 * nonempty_bins + 1) << (TRUNCATED_BITS - 1)).view(np.float32).astype(float)
    )
    return pa.record_batch({"value": centres + shift, "weight": counts[nonempty_bins]})
