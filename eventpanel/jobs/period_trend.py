"""Fit the trend model over configurable calendar periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.calendar import CALENDAR_PERIODS, Periods
from eventpanel.jobs.output import create_output_version, write_tables
from eventpanel.models.multilevel import fit_with_trend
from eventpanel.models.priors import MultilevelPrior, TrendPrior
from eventpanel.operators.ols import fit_ols
from eventpanel.operators.reshape import union_tables
from eventpanel.operators.summaries import DESCRIPTIVE_STATS
from eventpanel.response.events import FIRM, RETURN, SURPRISE, load_validated_events


def period_trend_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Periods = CALENDAR_PERIODS["quarter"],
    prior: MultilevelPrior = MultilevelPrior(),
    trend: TrendPrior = TrendPrior(),
) -> DataFrame:
    """Fit the trend model by period (quarterly by default) and compare each period's response with its OLS slope.

    Returns one row per population parameter, and one per period from the first to the last with events. ``rho`` and
    ``sig_t`` are expressed per period. Also writes each firm's intercept and slope deviation.
    """
    events = load_validated_events(spark, data_dir).withColumn(
        "period", periods.number(F.col("ea_date"))
    )
    fit = fit_with_trend(
        events, FIRM, SURPRISE, RETURN, "period", prior, trend
    ).checked()
    population = fit.population_summary().filter(~F.col("variable").startswith("b_t["))
    ols_slopes = fit_ols(events, ["period"], SURPRISE, RETURN).select("period", "slope")
    effects = fit.period_effects().join(ols_slopes, "period", "left")
    period_effects = effects.select(
        F.format_string(
            "b_t[%d]", F.col("period") - int(fit.panel.periods[0]) + 1
        ).alias("variable"),
        periods.first_day(F.col("period")).alias("period_start"),
        "n",
        *DESCRIPTIVE_STATS,
        F.col("slope").alias("ols_slope"),
    )
    tables = {
        "population": lambda: population,
        "period_effects": lambda: period_effects,
        "firm_effects": fit.group_effects,
    }
    with create_output_version(spark, output) as version:
        written_tables = write_tables(spark, version, tables)
    return union_tables(written_tables["period_effects"], written_tables["population"])
