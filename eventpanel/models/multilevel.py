"""Multilevel regression: every group has its own intercept and slope, drawn from a bivariate normal population.

Without a trend, ``y ~ N(b0 + b1 x, sigma)`` and a group's ``(b0, b1)`` has means ``(mu1, mu2)``, standard
deviations ``(tau1, tau2)`` and correlation ``r``. With a trend, ``y ~ N(b0 + (b_t + b1) x, sigma)``, where ``b_t``
follows a stationary AR(1) process over the periods and ``b1`` is the group's deviation from it, with mean 0.

Fitting takes three steps: :mod:`~eventpanel.models.panel` aggregates the rows to moments per group,
:mod:`~eventpanel.models.population` estimates the population parameters in a few passes over those moments, and
:mod:`~eventpanel.models.effects` summarises each group's posterior.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.models import effects
from eventpanel.models.panel import NoValidRowsError, Panel
from eventpanel.models.period_panel import PeriodPanel
from eventpanel.models.population import (
    Population,
    sample_populations,
    impute_period_slopes,
    fit_populations,
)
from eventpanel.models.priors import MultilevelPrior, TrendPrior
from eventpanel.models.randomness import SEED
from eventpanel.models.search import WeightedSample
from eventpanel.models.weights import make_quantile_function, weighted_moments
from eventpanel.operators.reshape import union_tables
from eventpanel.operators.summaries import DESCRIBE_LEVELS
from eventpanel.reporting import log
from eventpanel.runtime import create_local_df

POPULATION_DRAWS = 20_000

# Number of population draws that each group's posterior is averaged over.
MIXTURE_DRAWS = 4_000

# Variable names of tau1, tau2, r, sigma, rho and sig_t in the draws table.
VARIANCE_PARAMETERS = ["tau[1]", "tau[2]", "L_Omega[2,1]", "sigma", "rho", "sig_t"]


class ConvergenceError(ArithmeticError):
    """Raised when a fit did not converge and is too inaccurate to use or persist."""


class MultilevelFit:
    """A fitted model, as returned by :func:`fit_multilevel`, :func:`fit_with_trend` or :func:`fit_multilevel_per_fold`."""

    def __init__(
        self,
        panel: Panel,
        prior: MultilevelPrior,
        trend: TrendPrior | None = None,
        seed: int = SEED,
        min_effective: int = 0,
    ) -> None:
        self.spark = panel.groups.sparkSession
        self.panel = panel
        self.trend = trend
        self.seed = seed
        self.posteriors = fit_populations(panel, prior, trend, min_effective)
        for fit, posterior in self.posteriors.items():
            log_convergence(
                f"{'trend' if trend else 'multilevel'} fit {fit}", posterior.sample
            )

    def checked(self) -> "MultilevelFit":
        """Return this fit, or raise if it did not converge. Jobs persist results only from checked fits."""
        require_convergence(
            *[posterior.sample for posterior in self.posteriors.values()]
        )
        return self

    def diagnostics(self) -> DataFrame:
        """Return convergence diagnostics for all fits; see :func:`build_convergence_table`."""
        return build_convergence_table(
            self.spark,
            {fit: posterior.sample for fit, posterior in self.posteriors.items()},
        )

    def population_summary(self) -> DataFrame:
        """Return the posterior mean, standard deviation and quantiles of each population-level ``variable``."""
        summaries = {
            name: summarise_draws(values)
            for name, values in self._summary_draws.items()
        }
        # The weighted sample estimates the tails of the scale parameters more accurately than resampled draws do.
        posterior = self.posteriors[self._single_fit()]
        for name, values in zip(VARIANCE_PARAMETERS, posterior.variance_parameters().T):
            summaries[name] = summarise_draws(values, posterior.sample.weights)
        return create_local_df(
            self.spark, [{"variable": name, **row} for name, row in summaries.items()]
        )

    def population_draws(self) -> Population:
        """Return the joint draws of the population parameters that the group posteriors are averaged over."""
        return self._mixture_draws[self._single_fit()]

    def group_effects(self) -> DataFrame:
        """Summarise the posteriors of ``b0`` and ``b1`` in two rows per group, ``term`` 'intercept' and 'slope'."""
        return effects.summarise_group_effects(self.panel, self.population_draws())

    def period_effects(self) -> DataFrame:
        """Summarise the posterior slope ``b_t`` and row count ``n`` of every ``period`` from the first to the last."""
        self._require_trend(True)
        counts = {row["period"]: row["n"] for row in self.panel.period_totals}
        rows = [
            {
                "period": period,
                "n": counts.get(period, 0),
                **summarise_draws(self._summary_draws[f"b_t[{index}]"]),
            }
            for index, period in enumerate(range(min(counts), max(counts) + 1), 1)
        ]
        return create_local_df(self.spark, rows)

    def group_period_slopes(self) -> DataFrame:
        """Summarise the posterior of each group's total slope ``b_t + b1`` in every ``period`` in which it has rows."""
        self._require_trend(True)
        return effects.summarise_period_slopes(self.panel, self.population_draws())

    def predict(self, df: DataFrame, x: str, fit: str | None = None) -> DataFrame:
        """Summarise the posterior of ``b0 + b1 x`` for each row, excluding observation noise.

        If there are several fits, ``fit`` names the column that selects the fit for each row. ``n_train`` is the number
        of training rows in the row's group; unseen groups fall back to the population distribution.
        """
        self._require_trend(False)
        scoring_df = df.withColumn(
            "fit", F.col(fit) if fit else F.lit(self._single_fit())
        )
        fitted_groups = effects.FittedGroups(
            self.panel.groups, self.panel.group, self.panel.periods
        )
        return effects.summarise_predictions(
            fitted_groups, self._mixture_draws, scoring_df, x
        ).drop("fit")

    def draws(self, n_draws: int, group_ids: DataFrame, index: str) -> DataFrame:
        """Return ``n_draws`` joint draws in long format: one ``value`` per ``variable`` and zero-based ``draw``.

        A group's coefficients are named ``b[j,1]`` and ``b[j,2]``, where j is its ``index`` in ``group_ids``; with
        a trend they are named ``b_i``.
        """
        population = self._draw(n_draws)[self._single_fit()]
        effects_df = effects.sample_group_effects(
            self.panel, population, self.seed, group_ids
        )
        prefix_sql = f"'{'b_i' if self.trend else 'b'}[', {index}"
        stack_expr = f"stack(2, concat({prefix_sql}, ',1]'), b0, concat({prefix_sql}, ',2]'), b1) AS (variable, drawn)"
        population_rows = [
            {"variable": name, "drawn": values}
            for name, values in self._named(population).items()
        ]
        variables_df = union_tables(
            effects_df.selectExpr(self.panel.group, stack_expr),
            create_local_df(self.spark, population_rows),
        )
        return variables_df.select(
            "variable",
            self.panel.group,
            F.posexplode_outer("drawn").alias("draw", "value"),
        )

    @cached_property
    def _mixture_draws(self) -> dict[int, Population]:
        return self._draw(MIXTURE_DRAWS)

    @cached_property
    def _summary_draws(self) -> dict[str, np.ndarray]:
        return self._named(self._draw(POPULATION_DRAWS)[self._single_fit()])

    def _draw(self, n_draws: int) -> dict[int, Population]:
        return sample_populations(self.panel, self.posteriors, n_draws, self.seed)

    def _named(self, population: Population) -> dict[str, np.ndarray]:
        """Key the population parameters by their names in the draws table, so that results match that table."""
        tau1, tau2, r, sigma = population.spread
        mu1, mu2 = population.coefficients.T[:2]
        variance_params = {
            "tau[1]": tau1,
            "tau[2]": tau2,
            "sigma": sigma,
            "L_Omega[2,1]": r,
        }
        if not self.trend:
            return {"mu_b[1]": mu1, "mu_b[2]": mu2, **variance_params}
        slopes = impute_period_slopes(population, self.panel.periods, self.seed)
        period_slopes = {
            f"b_t[{index}]": values for index, values in enumerate(slopes.T, 1)
        }
        return {
            "mu_b[1]": mu1,
            **variance_params,
            "rho": population.rho,
            "sig_t": population.sig_t,
            **period_slopes,
        }

    def _single_fit(self) -> int:
        if len(self.posteriors) != 1:
            raise ValueError(
                "fits to several folds can only predict, given the column that holds the fold"
            )
        return next(iter(self.posteriors))

    def _require_trend(self, expected: bool) -> None:
        if bool(self.trend) != expected:
            raise ValueError(
                f"this needs a model {'with' if expected else 'without'} a trend"
            )


def fit_multilevel(
    df: DataFrame,
    group: str,
    x: str,
    y: str,
    prior: MultilevelPrior = MultilevelPrior(),
    seed: int = SEED,
    min_effective: int = 0,
) -> MultilevelFit:
    """Fit the model without a trend. ``min_effective`` is the minimum effective sample size to aim for."""
    return MultilevelFit(
        _validate_panel(Panel.of_groups(df, group, x, y)),
        prior,
        None,
        seed,
        min_effective,
    )


def fit_with_trend(
    df: DataFrame,
    group: str,
    x: str,
    y: str,
    period: str,
    prior: MultilevelPrior = MultilevelPrior(),
    trend: TrendPrior = TrendPrior(),
    seed: int = SEED,
    min_effective: int = 0,
) -> MultilevelFit:
    """Fit the model with an AR(1) slope per integer ``period``, such as a calendar year or quarter."""
    return MultilevelFit(
        _validate_panel(PeriodPanel(df, group, x, y, period)),
        prior,
        trend,
        seed,
        min_effective,
    )


def fit_multilevel_per_fold(
    df: DataFrame,
    group: str,
    x: str,
    y: str,
    fold: str,
    folds: Sequence[int],
    prior: MultilevelPrior = MultilevelPrior(),
    seed: int = SEED,
) -> MultilevelFit:
    """For each of ``folds``, fit the model without a trend to the other folds' rows. All fits share their Spark jobs."""
    return MultilevelFit(
        Panel.of_folds(df, group, x, y, fold, folds), prior, None, seed
    )


def log_convergence(name: str, sample: WeightedSample) -> None:
    """Log whether the named fit converged."""
    log_fn, status = (
        (log.info, "converged")
        if sample.converged
        else (log.warning, "did not converge")
    )
    message = "%s %s: %.0f effective points, error about %.3f posterior standard deviations, Pareto shape %.2f"
    log_fn(
        message, name, status, sample.effective_size, sample.error, sample.tail_shape
    )


def build_convergence_table(
    spark: SparkSession, samples: Mapping[int, WeightedSample]
) -> DataFrame:
    """Return each fit's convergence flag, effective sample size, sampling error and Pareto shape of its weights."""
    metrics = ["converged", "effective_size", "error", "tail_shape"]
    rows = [
        {"fit": fit} | {name: getattr(sample, name) for name in metrics}
        for fit, sample in samples.items()
    ]
    schema = "fit INT, converged BOOLEAN, effective_size DOUBLE, error DOUBLE, tail_shape DOUBLE"
    return create_local_df(spark, rows, schema)


def require_convergence(*samples: WeightedSample) -> None:
    """Raise :class:`ConvergenceError` unless all samples converged."""
    if not all(sample.converged for sample in samples):
        raise ConvergenceError(
            "the fit did not converge; look for wild values, or for priors at odds with the data"
        )


def _validate_panel(panel: Panel) -> Panel:
    if not panel.totals:
        raise NoValidRowsError(
            "the multilevel model needs at least one row with both variables"
        )
    return panel


def summarise_draws(
    values: np.ndarray, weights: np.ndarray | None = None
) -> dict[str, float]:
    """Return the mean, standard deviation and quantiles of one variable's draws. Weights default to uniform."""
    weights = np.full(len(values), 1 / len(values)) if weights is None else weights
    quantiles = make_quantile_function(values, weights)(list(DESCRIBE_LEVELS.values()))
    return dict(
        zip(
            ["mean", "sd", *DESCRIBE_LEVELS],
            [*weighted_moments(values, weights), *quantiles],
        )
    )
