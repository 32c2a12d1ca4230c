"""Queries on stored MCMC draws from an external sampler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.draws import derived
from eventpanel.draws.diagnostics import compute_effective_sample_sizes, rhat
from eventpanel.draws.prediction import (
    PREDICTION_COLUMNS,
    pivot_coefficient_draws,
    predict_from_lines,
)
from eventpanel.draws.selection import (
    INDEX_PATTERN,
    JOINT_DRAW_KEYS,
    LOG_DENSITY,
    VARIABLE_KEYS,
    drop_warmup,
    pivot_joint_draws,
    select_indexed,
    filter_valid_draws,
)
from eventpanel.draws.summary import credible_interval, posterior_summary
from eventpanel.models.priors import VERY_WEAK_PRIOR, WEAKLY_INFORMATIVE_PRIOR
from eventpanel.operators.cleaning import drop_missing
from eventpanel.operators.density import compute_density_bands, estimate_joint_density
from eventpanel.operators.reshape import to_wide
from eventpanel.response.events import EVENT, FIRM, SURPRISE, read_events
from eventpanel.response.single_firm import firm_lines
from eventpanel.runtime import materialize
from eventpanel.sources.parquet import read_table

# Maps the sampler's single-level model names to their priors.
SINGLE_LEVEL_PRIORS = {
    "simple_vweak": VERY_WEAK_PRIOR,
    "simple_wkinfo": WEAKLY_INFORMATIVE_PRIOR,
}


def select_slope_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the draws of the firm slopes ``b[j,2]``, parsing the index j from the variable name."""
    slopes = select_indexed(
        drop_warmup(_read_draws(spark, data_dir)), "b[*,2]", "firm_index", INDEX_PATTERN
    )
    return slopes.select(
        *VARIABLE_KEYS, "chain", "iteration", "firm_index", FIRM, "value"
    )


def draws_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the single-level fits to one numbered row per joint draw and one column per variable."""
    draws = drop_warmup(_read_draws(spark, data_dir)).filter(
        F.col("model").isin(*SINGLE_LEVEL_PRIORS)
    )
    return pivot_joint_draws(
        draws, {"a0": "a0", "a1": "a1", "sigma": "sigma", LOG_DENSITY: "lp"}
    )


def summarise_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posterior location, dispersion and quantiles for each fit and variable."""
    return posterior_summary(
        filter_valid_draws(_read_draws(spark, data_dir)), VARIABLE_KEYS
    )


def credible_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's central 90% credible interval and posterior probability of being non-positive."""
    intervals = credible_interval(
        filter_valid_draws(_read_draws(spark, data_dir)), VARIABLE_KEYS
    )
    return intervals.withColumnRenamed("share_at_or_below", "prob_nonpositive")


def split_rhat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank-normalised split R-hat convergence diagnostic for each variable."""
    return rhat(drop_warmup(_read_draws(spark, data_dir)), VARIABLE_KEYS)


def effective_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bulk and tail effective sample size (ESS) for each variable."""
    return compute_effective_sample_sizes(
        drop_warmup(_read_draws(spark, data_dir)), VARIABLE_KEYS
    )


def posterior_density_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's density curve and mode, labelling points as below, inside or above the 90% interval."""
    return compute_density_bands(
        filter_valid_draws(_read_draws(spark, data_dir)), VARIABLE_KEYS, "value"
    )


def joint_posterior_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of intercept and slope on a 100 x 100 grid for each single-level fit."""
    pairs = to_wide(
        filter_valid_draws(_read_draws(spark, data_dir)),
        JOINT_DRAW_KEYS,
        "variable",
        "value",
        {"a0": "a0", "a1": "a1"},
    )
    return estimate_joint_density(pairs, ["fit_id"], "a0", "a1")


def belief_curves(
    spark: SparkSession,
    data_dir: str,
    model: str = "simple_wkinfo",
    draws_dir: str | None = None,
) -> DataFrame:
    """Evaluate a slope's prior density, log-likelihood and posterior density on one grid to show the Bayesian update.

    Draws are read from ``draws_dir`` if given, otherwise from ``data_dir``.
    """
    draws = filter_valid_draws(_read_draws(spark, draws_dir or data_dir)).dropna(
        subset=FIRM
    )
    slopes = draws.filter((F.col("model") == model) & (F.col("variable") == "a1"))
    ols_fits = firm_lines(read_events(spark, data_dir))
    return derived.compute_slope_densities(
        slopes, ["fit_id", FIRM], ols_fits, FIRM, SINGLE_LEVEL_PRIORS[model]
    )


def prior_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the prior density at each draw of the single-level fits, to reveal prior-posterior conflict."""
    densities = derived.with_prior_density(
        filter_valid_draws(_read_draws(spark, data_dir)), SINGLE_LEVEL_PRIORS
    )
    return densities.select(
        *JOINT_DRAW_KEYS, "variable", "value", "density", "log_density"
    )


def ar1_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each draw's AR(1) year effects from its standardised yearly innovations."""
    return derived.period_effects(drop_warmup(_read_draws(spark, data_dir)))


def noncentred_firm_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each draw's firm intercepts and slopes on the data scale from the non-centred parameters."""
    return derived.firm_lines_from_scores(drop_warmup(_read_draws(spark, data_dir)))


def posterior_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's expected return under every fit with stored coefficient draws for its firm."""
    coefficient_draws = materialize(
        pivot_coefficient_draws(filter_valid_draws(_read_draws(spark, data_dir)))
    )
    events = drop_missing(read_table(spark, data_dir, "event_panel"), [SURPRISE])
    predictions = predict_from_lines(
        coefficient_draws, ["fit_id", FIRM], events, FIRM, EVENT, SURPRISE
    )
    return predictions.select("fit_id", EVENT, FIRM, "n_draws", *PREDICTION_COLUMNS)


def _read_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "draws")
