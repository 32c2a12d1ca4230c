"""Per-group intercept and slope posteriors, given draws of the population parameters.

Conditional on one draw, a group's coefficients are exactly normal, so their posterior is a mixture over the draws.
The draws are small enough to ship in the task closure, while the groups stay partitioned.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventpanel.functions.distributions import LOG_TWO_PI
from eventpanel.models.batches import (
    to_column_vectors,
    compute_columns,
    rows_per_batch,
    slice_batches,
)
from eventpanel.models.mixtures import mixture_summary, summarise_shifted_mixtures
from eventpanel.models.panel import Panel, read_group_regressions
from eventpanel.models.population import Population
from eventpanel.models.randomness import keyed_normals
from eventpanel.models.shrinkage import (
    VarianceComponents,
    PosteriorUpdate,
    compute_posterior_update,
)
from eventpanel.operators.moments import MOMENT_COLUMNS, compute_moments
from eventpanel.operators.ols import fit_ols_from_moments
from eventpanel.operators.quantiles import percent_levels
from eventpanel.operators.skew import (
    fan_out,
    join_group_aggregates,
    salted_join,
    compute_salts,
)

EFFECT_LEVELS = percent_levels(5, 25, 75, 95)
EFFECT_STATISTICS = ["posterior_mean", "posterior_sd", *EFFECT_LEVELS]


class FittedGroups(NamedTuple):
    """Panel data needed for prediction: moments per ``fit`` and ``group``, and the periods if there is a trend."""

    moments: DataFrame
    group: str
    periods: np.ndarray


def summarise_group_effects(panel: Panel, population: Population) -> DataFrame:
    """Summarise each group's ``b0`` and ``b1`` posteriors in two rows, with ``term`` 'intercept' and 'slope'."""
    periods = panel.periods

    def summarise_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        posterior = _compute_line_posteriors(batch, population, periods)
        intercept_summary = mixture_summary(*posterior.at(0.0), EFFECT_LEVELS.values())
        return intercept_summary + mixture_summary(
            posterior.slope, posterior.slope_variance, EFFECT_LEVELS.values()
        )

    intercept_cols, slope_cols = (
        [f"{term}_{name}" for name in EFFECT_STATISTICS]
        for term in ("intercept", "slope")
    )
    wide_df = compute_columns(
        panel.groups,
        [panel.group, "n"],
        intercept_cols + slope_cols,
        summarise_batch,
        population.size,
    )
    stack_expr = F.expr(
        f"stack(2, 'intercept', {', '.join(intercept_cols)}, 'slope', {', '.join(slope_cols)})"
    )
    long_df = wide_df.select(
        panel.group, "n", stack_expr.alias("term", *EFFECT_STATISTICS)
    )
    return long_df.select(panel.group, "term", "n", *EFFECT_STATISTICS)


def summarise_period_slopes(panel: Panel, population: Population) -> DataFrame:
    """Summarise the posterior of the total slope ``b_t + b1`` per group and observed ``period``, with row count ``n``.

    Each group's posterior is computed once and reused for all of its periods.
    """
    group_col = panel.group
    periods = panel.periods
    levels = list(EFFECT_LEVELS.values())
    key_schema = (
        panel.groups.select(group_col, F.inline("cells"))
        .select(group_col, "period", "n")
        .schema
    )
    schema = StructType(
        [*key_schema, *[StructField(name, DoubleType()) for name in EFFECT_STATISTICS]]
    )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trends = np.ascontiguousarray(population.coefficients.T[1:])
        for batch in slice_batches(batches, rows_per_batch(population.size)):
            cells = batch["cells"].flatten()
            group_indices = pc.list_parent_indices(batch["cells"]).to_numpy()
            batch_periods, period_indices = np.unique(
                cells.field("period").to_numpy(), return_inverse=True
            )
            posterior = _compute_line_posteriors(batch, population, periods)
            trend = trends[np.searchsorted(periods, batch_periods)]
            summary = summarise_shifted_mixtures(
                posterior.slope,
                posterior.slope_variance,
                trend,
                (group_indices, period_indices),
                levels,
            )
            keys = [
                batch[group_col].take(group_indices),
                cells.field("period"),
                cells.field("n"),
            ]
            yield pa.record_batch([*keys, *summary], names=schema.names)

    return panel.groups.mapInArrow(summarise_partition, schema)


def summarise_predictions(
    fitted: FittedGroups, populations: Mapping[int, Population], df: DataFrame, x: str
) -> DataFrame:
    """Add a posterior summary of ``b0 + b1 x`` under each row's ``fit``, and the training row count ``n_train``.

    For trend models, the slope includes the trend forecast ``ahead`` periods after the last fitted period.
    """
    periods = fitted.periods
    levels = {"posterior_median": 0.5, **EFFECT_LEVELS}

    def summarise_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        population, (x_values,) = populations[
            batch["fit"][0].as_py()
        ], to_column_vectors(batch, x)
        _, first_indices, group_indices = np.unique(
            batch["_group"].to_numpy(), return_index=True, return_inverse=True
        )
        posteriors = _compute_line_posteriors(
            batch.take(first_indices), population, periods
        )
        mean, variance = PosteriorUpdate(
            *[field[group_indices] for field in posteriors[:-2]],
            volume=None,
            misfit=None,
        ).at(x_values)
        if len(periods):
            decay = population.rho ** to_column_vectors(batch, "ahead")[0]
            mean += x_values * decay * population.coefficients[:, -1]
            variance += (
                (x_values * population.sig_t) ** 2
                * (1 - decay**2)
                / (1 - population.rho**2)
            )
        return mixture_summary(mean, variance, levels.values())

    join_keys = ["fit", fitted.group]
    salts = compute_salts(df, join_keys)
    joined = salted_join(
        fan_out(df, *join_keys) if salts is None else df,
        fitted.moments,
        join_keys,
        salts,
        "left",
    )
    with_moments = (
        joined.fillna(0, MOMENT_COLUMNS)
        .withColumn("_group", F.xxhash64(fitted.group))
        .sortWithinPartitions(*join_keys)
    )
    max_draws = max((population.size for population in populations.values()), default=1)
    output_cols = ["posterior_mean", "posterior_sd", *levels]
    predictions = compute_columns(
        with_moments,
        [*df.columns, "n"],
        output_cols,
        summarise_batch,
        max_draws,
        split="fit",
    )
    return predictions.withColumnRenamed("n", "n_train")


def sample_group_effects(
    panel: Panel, population: Population, seed: int, group_ids: DataFrame
) -> DataFrame:
    """Add the arrays ``b0`` and ``b1`` to ``group_ids``, with one sampled intercept and slope per population draw."""
    sample_batch = partial(
        drawn_lines, population=population, periods=panel.periods, seed=seed
    )
    groups = fan_out(
        join_group_aggregates(panel.groups, group_ids, [panel.group]), panel.group
    )
    keyed = groups.withColumn("key", F.xxhash64(panel.group))
    return compute_columns(
        keyed,
        group_ids.columns,
        ["b0", "b1"],
        sample_batch,
        population.size,
        arrays=True,
    )


def drawn_lines(
    batch: pa.RecordBatch, population: Population, periods: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Sample one intercept and slope per population draw for each group in the batch, seeded by its ``key``."""
    normals = np.hsplit(
        keyed_normals(seed, batch["key"].to_numpy(), 2 * population.size), 2
    )
    return _compute_line_posteriors(batch, population, periods).draw(*normals)


def shrink_to_population(
    df: DataFrame,
    group_col: str,
    x: str,
    y: str,
    mu1: float,
    mu2: float,
    variance_components: VarianceComponents,
) -> DataFrame:
    """Compute each group's coefficient posterior for known population parameters, using only column expressions.

    ``log_marginal`` is the log marginal likelihood of the group's rows under those parameters. Groups with no valid
    rows fall back to the population means and standard deviations.
    """
    if (
        min(variance_components.tau1, variance_components.tau2) < 0
        or variance_components.sigma <= 0
        or abs(variance_components.r) > 1
    ):
        raise ValueError(f"not a possible population: {variance_components}")
    n = F.col("n")
    mean_x = F.col("mean_x")
    noise_variance = variance_components.sigma**2
    mean_residual = F.col("mean_y") - mu1 - mean_x * mu2
    slope_residual = F.zeroifnull("slope") - mu2
    posterior = compute_posterior_update(
        n, mean_x, F.col("sxx"), mean_residual, slope_residual, variance_components
    )
    intercept, intercept_variance = posterior.at(0.0)
    deviance = (
        n * (LOG_TWO_PI + math.log(noise_variance))
        + F.col("rss") / noise_variance
        + F.log(posterior.volume)
        + posterior.misfit
    )
    return fit_ols_from_moments(compute_moments(df, [group_col], x, y)).select(
        group_col,
        "n",
        (intercept + mu1).alias("b0_mean"),
        (posterior.slope + mu2).alias("b1_mean"),
        F.sqrt(intercept_variance).alias("b0_sd"),
        F.sqrt(posterior.slope_variance).alias("b1_sd"),
        (0.0 - deviance / 2).alias("log_marginal"),
    )


def _compute_line_posteriors(
    batch: pa.RecordBatch, population: Population, periods: np.ndarray
) -> PosteriorUpdate:
    """Compute the normal posterior of ``b0 + b1 x`` per group and population draw, as (groups, draws) arrays."""
    n, mean_x, sxx, means, slopes = read_group_regressions(batch, periods)
    # Applied to the design columns, these weights give the residual of y after removing the fixed effects.
    residual_weights = np.vstack([-population.coefficients.T, np.ones(population.size)])
    random_effects = compute_posterior_update(
        n,
        mean_x,
        sxx,
        means @ residual_weights,
        slopes @ residual_weights,
        population.spread,
    )
    mu1 = population.coefficients[:, 0]
    mu2 = 0.0 if len(periods) else population.coefficients[:, 1]
    return random_effects._replace(
        height=random_effects.height + mu1 + mu2 * mean_x,
        slope=random_effects.slope + mu2,
    )
