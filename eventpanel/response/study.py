"""The three earnings response estimators and their comparison tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.models.effects import EFFECT_LEVELS
from eventpanel.models.multilevel import MultilevelFit, fit_multilevel, fit_with_trend
from eventpanel.models.prior_predictive import summarise_prior_predictive
from eventpanel.models.priors import MultilevelPrior, TrendPrior
from eventpanel.operators.cleaning import add_period_index
from eventpanel.operators.ols import build_coefficient_table, fit_ols, add_slope_tests
from eventpanel.operators.quantiles import summarise
from eventpanel.operators.ranking import average_rank
from eventpanel.operators.reshape import union_with_source_label, union_tables, to_long
from eventpanel.operators.summaries import DESCRIBE_LEVELS, DESCRIPTIVE_STATS
from eventpanel.response.events import (
    EVENT,
    FIRM,
    RETURN,
    SURPRISE,
    YEAR,
    build_firm_ids,
    add_announcement_year,
)
from eventpanel.runtime import locked_cached_property, run_concurrently, materialize

PLAIN, WITH_TREND = "multilevel", "multilevel_ar1"


class ResponseStudy:
    """Fit and compare OLS, the multilevel model and the multilevel model with a yearly trend on one event panel.

    Each model is fitted lazily and cached. With ``strict``, a model that fails to converge raises an error instead
    of only logging a warning.
    """

    def __init__(
        self,
        events: DataFrame,
        prior: MultilevelPrior = MultilevelPrior(),
        trend: TrendPrior = TrendPrior(),
        strict: bool = False,
    ) -> None:
        self.events = events
        self.prior = prior
        self.trend = trend
        self.strict = strict

    def prior_check(self) -> DataFrame:
        """Summarise the prior predictive slopes and returns for these firms and surprises."""
        return summarise_prior_predictive(
            self.events, FIRM, EVENT, SURPRISE, RETURN, self.prior
        )

    def pooled_coefficients(self) -> DataFrame:
        """Return the pooled OLS coefficients, with the variables centred over all events."""
        return build_coefficient_table(
            fit_ols(self.events, [], SURPRISE, RETURN, centre=True), []
        )

    def firm_coefficients(self) -> DataFrame:
        """Return the OLS coefficients per firm, with the variables centred over all events."""
        return build_coefficient_table(
            fit_ols(self.events, [FIRM], SURPRISE, RETURN, centre=True), [FIRM]
        )

    def yearly_slopes(self) -> DataFrame:
        """Return the OLS slope per announcement year, pooled across firms."""
        slope_tests = add_period_index(
            add_slope_tests(
                fit_ols(add_announcement_year(self.events), [YEAR], SURPRISE, RETURN)
            ),
            YEAR,
            "year_id",
        )
        return slope_tests.select(
            YEAR, "year_id", "n", "estimate", "std_error", "statistic", "p_value"
        )

    @locked_cached_property
    def firm_slopes(self) -> DataFrame:
        """Each firm's OLS slope and its significance test."""
        slope_tests = add_slope_tests(fit_ols(self.events, [FIRM], SURPRISE, RETURN))
        return materialize(
            slope_tests.select(
                FIRM, "n", "estimate", "std_error", "statistic", "p_value"
            )
        )

    @locked_cached_property
    def plain_fit(self) -> MultilevelFit:
        """The fitted multilevel model with a single mean slope."""
        fit = fit_multilevel(self.events, FIRM, SURPRISE, RETURN, self.prior)
        return fit.checked() if self.strict else fit

    @locked_cached_property
    def trend_fit(self) -> MultilevelFit:
        """The fitted multilevel model with an AR(1) slope across announcement years."""
        fit = fit_with_trend(
            add_announcement_year(self.events),
            FIRM,
            SURPRISE,
            RETURN,
            YEAR,
            self.prior,
            self.trend,
        )
        return fit.checked() if self.strict else fit

    @locked_cached_property
    def plain_effects(self) -> DataFrame:
        """Each firm's partially pooled intercept and slope."""
        return materialize(self.plain_fit.group_effects())

    @locked_cached_property
    def trend_effects(self) -> DataFrame:
        """Each firm's intercept and its slope's deviation from the yearly trend."""
        return materialize(self.trend_fit.group_effects())

    def firm_ranking(self) -> DataFrame:
        """Rank firms by their slope's deviation from the yearly trend, with 90% credible intervals."""
        slopes = _filter_slopes(self.trend_effects).select(
            FIRM, "n", "posterior_mean", "posterior_sd", "q5", "q95"
        )
        return average_rank(slopes, [], "posterior_mean", "avg_rank")

    def trend_comparison(self) -> DataFrame:
        """Compare each year's posterior slope with its OLS slope."""
        year_effects = self.trend_fit.period_effects().selectExpr(
            f"int(period) AS {YEAR}", "n", "mean AS posterior_mean", *EFFECT_LEVELS
        )
        return year_effects.join(
            self.yearly_slopes().select(YEAR, F.col("estimate").alias("ols_slope")),
            YEAR,
            "left",
        )

    def estimator_comparison(
        self, models: tuple[str, ...] = (PLAIN, WITH_TREND)
    ) -> DataFrame:
        """Summarise posterior slopes, 90% interval widths and OLS results across firms for each model."""
        posterior_cols = {
            "post_mean": "posterior_mean",
            "post90_width": F.expr("q95 - q5"),
        }
        ols_cols = {
            PLAIN: {"OLS": "estimate", "OLS pval": "p_value"},
            WITH_TREND: {"OLS": "estimate"},
        }
        firm_stats = {
            model: union_tables(
                to_long(slopes, [], posterior_cols, "var", "value"),
                to_long(self.firm_slopes, [], ols_cols[model], "var", "value"),
            )
            for model, slopes in zip(models, self._posterior_slopes(*models))
        }
        summary = summarise(
            union_with_source_label(firm_stats, "model"),
            ["model", "var"],
            "value",
            DESCRIBE_LEVELS,
            spread=True,
        )
        return summary.select(
            "model", "var", F.col("n").alias("n_firms"), *DESCRIPTIVE_STATS
        )

    def shrinkage_by_length(self) -> DataFrame:
        """Summarise OLS and posterior slopes and their mean absolute difference, grouping firms by event count."""
        (posterior_slopes,) = self._posterior_slopes(PLAIN)
        firms = posterior_slopes.join(self.firm_slopes.select(FIRM, "estimate"), FIRM)
        return firms.groupBy(F.col("n").alias("n_events")).agg(
            F.count("*").alias("n_firms"),
            F.avg("estimate").alias("ols_mean"),
            F.stddev_samp("estimate").alias("ols_spread"),
            F.avg("posterior_mean").alias("post_mean"),
            F.stddev_samp("posterior_mean").alias("post_spread"),
            F.expr("avg(abs(posterior_mean - estimate)) AS mean_shift"),
        )

    def firm_estimates(self) -> DataFrame:
        """Return one row per firm with its slope from each of the three estimators."""
        plain_slopes, trend_slopes = self._posterior_slopes(PLAIN, WITH_TREND)
        return (
            build_firm_ids(self.firm_slopes)
            .join(
                self.firm_slopes.selectExpr(
                    FIRM, "n", "estimate AS ols_slope", "p_value AS ols_p_value"
                ),
                FIRM,
            )
            .join(
                plain_slopes.selectExpr(
                    FIRM, "posterior_mean AS post_mean", "posterior_sd AS post_sd"
                ),
                FIRM,
            )
            .join(
                trend_slopes.selectExpr(
                    FIRM, "posterior_mean AS ar1_mean", "posterior_sd AS ar1_sd"
                ),
                FIRM,
            )
        )

    def _posterior_slopes(self, *models: str) -> list[DataFrame]:
        """Return each model's firm slopes, fitting the models and the OLS regressions concurrently."""
        loaders = {
            PLAIN: lambda: self.plain_effects,
            WITH_TREND: lambda: self.trend_effects,
        }
        *effects, _ = run_concurrently(
            self.events.sparkSession,
            *map(loaders.get, models),
            lambda: self.firm_slopes,
        )
        return [_filter_slopes(df) for df in effects]


def _filter_slopes(effects: DataFrame) -> DataFrame:
    return effects.filter("term = 'slope'")
