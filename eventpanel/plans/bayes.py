"""Queries that estimate the earnings response with Bayesian and multilevel models."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.models.effects import shrink_to_population
from eventpanel.models.max_likelihood import fit_max_likelihood
from eventpanel.models.priors import WEAKLY_INFORMATIVE_PRIOR, RegressionPrior
from eventpanel.models.shrinkage import VarianceComponents
from eventpanel.models.single_level import by_parameter, regression_posteriors
from eventpanel.operators.ols import filter_testable_slopes
from eventpanel.response.events import FIRM, RETURN, SURPRISE, YEAR, read_events
from eventpanel.response.out_of_sample import (
    fit_folds,
    assign_folds_by_id,
    multilevel_predictions,
)
from eventpanel.response.single_firm import firm_lines, sensitivity_to_prior
from eventpanel.response.study import ResponseStudy
from eventpanel.sources.parquet import read_table


def bayes_regression(
    spark: SparkSession,
    data_dir: str,
    prior: RegressionPrior = WEAKLY_INFORMATIVE_PRIOR,
) -> DataFrame:
    """Fit a Bayesian regression per firm and summarise the posterior of its intercept, slope and noise."""
    ols_fits = filter_testable_slopes(firm_lines(read_events(spark, data_dir)))
    posteriors = by_parameter(
        regression_posteriors(ols_fits, [FIRM], {"own": prior}), [FIRM, "n"]
    )
    return posteriors.select(FIRM, "variable", "n", "mean", "sd", "q5", "q50", "q95")


def prior_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the prior's influence on each firm's slope decreases when the sample size is quadrupled."""
    return sensitivity_to_prior(read_events(spark, data_dir))


def multilevel_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the posterior of the population distribution of firm intercepts and slopes."""
    return ResponseStudy(read_events(spark, data_dir)).plain_fit.population_summary()


def multilevel_max_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population parameters by maximum likelihood over all firms' events."""
    return fit_max_likelihood(read_events(spark, data_dir), FIRM, SURPRISE, RETURN)


def firm_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each firm's partially pooled intercept and earnings response, including population-level uncertainty."""
    return ResponseStudy(read_events(spark, data_dir)).plain_fit.group_effects()


def firm_effects_known_population(
    spark: SparkSession,
    data_dir: str,
    means: tuple[float, float] = (0.0, 3.0),
    spread: VarianceComponents = VarianceComponents(
        tau1=0.01, tau2=2.0, r=0.2, sigma=0.08
    ),
) -> DataFrame:
    """Return each firm's coefficients shrunk toward a previously fitted population, and its log marginal likelihood."""
    events = read_table(spark, data_dir, "event_panel")
    return shrink_to_population(events, FIRM, SURPRISE, RETURN, *means, spread)


def multilevel_ar1_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the posterior of the population parameters and yearly earnings responses under the AR(1) model."""
    return ResponseStudy(read_events(spark, data_dir)).trend_fit.population_summary()


def ar1_firm_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank firms by their firm-specific earnings response, net of the yearly trend."""
    return ResponseStudy(read_events(spark, data_dir)).firm_ranking()


def ar1_firm_year_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total earnings response (year effect plus firm effect) for each firm-year with an announcement."""
    return (
        ResponseStudy(read_events(spark, data_dir))
        .trend_fit.group_period_slopes()
        .withColumnRenamed("period", YEAR)
    )


def shrinkage_by_series_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much pooling shifts firm slopes and reduces their uncertainty, by length of event history."""
    return ResponseStudy(read_events(spark, data_dir)).shrinkage_by_length()


def compare_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of firm slopes under both multilevel models and OLS."""
    return ResponseStudy(read_events(spark, data_dir)).estimator_comparison()


def compare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed yearly earnings response with 50% and 90% bands, alongside each year's OLS slope."""
    return ResponseStudy(read_events(spark, data_dir)).trend_comparison()


def cv_multilevel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's return from a multilevel model fitted on the other nine folds, including unseen firms."""
    events_with_folds = assign_folds_by_id(read_events(spark, data_dir))
    return multilevel_predictions(events_with_folds, fit_folds(events_with_folds))
