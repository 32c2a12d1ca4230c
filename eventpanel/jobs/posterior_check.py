"""Posterior predictive check for the multilevel model."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.jobs.output import create_output_version, write_table
from eventpanel.models.multilevel import fit_multilevel
from eventpanel.models.posterior_predictive import summarise_posterior_predictive
from eventpanel.response.events import (
    EVENT,
    FIRM,
    RETURN,
    SURPRISE,
    load_validated_events,
)


def posterior_check_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the location, spread and quantiles of the observed returns with those of 4,000 model replicates."""
    events = load_validated_events(spark, data_dir)
    fit = fit_multilevel(events, FIRM, SURPRISE, RETURN).checked()
    summary = summarise_posterior_predictive(fit, events, EVENT, SURPRISE, RETURN)
    with create_output_version(spark, output) as version:
        return write_table(summary, version, "posterior_check")
