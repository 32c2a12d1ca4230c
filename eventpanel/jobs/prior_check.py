"""Prior predictive check for the multilevel model."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.jobs.output import create_output_version, write_table
from eventpanel.models.priors import MultilevelPrior
from eventpanel.response.events import load_validated_events
from eventpanel.response.study import ResponseStudy
from eventpanel.sources.store import Version


def prior_check_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prior: MultilevelPrior = MultilevelPrior(),
) -> DataFrame:
    """Summarise the slopes and returns that 1,000 prior draws imply for the input events."""
    study = ResponseStudy(load_validated_events(spark, data_dir), prior)
    with create_output_version(spark, output) as version:
        return write_prior_check(study, version)


def write_prior_check(study: ResponseStudy, version: Version) -> DataFrame:
    """Write the four summary rows as CSV."""
    return write_table(study.prior_check(), version, "prior_check")
