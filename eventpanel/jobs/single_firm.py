"""Per-firm OLS and Bayesian estimates of the earnings response."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.jobs.output import create_output_version, write_tables
from eventpanel.operators.summaries import moments
from eventpanel.reporting import log_table
from eventpanel.response.events import FIRM, RETURN, SURPRISE, read_events
from eventpanel.response.single_firm import (
    classical_beside_bayes,
    coefficient_variation,
    firm_lines,
)
from eventpanel.runtime import materialize
from eventpanel.sources.parquet import validate_table_schemas


def ols_vs_bayes_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each firm's OLS slope test with its posterior under two priors.

    Also writes per-firm means and standard deviations, and the variation of the coefficients across firms.
    """
    validate_table_schemas(spark, data_dir, "event_panel")
    events = read_events(spark, data_dir)
    firm_fits = materialize(firm_lines(events))
    table_builders = {
        "ols_vs_bayes": lambda: classical_beside_bayes(firm_fits),
        "sample_moments": lambda: moments(events, [SURPRISE, RETURN], [FIRM]),
        "sampling_variation": lambda: coefficient_variation(firm_fits),
    }
    with create_output_version(spark, output) as version:
        written_tables = write_tables(spark, version, table_builders)
    log_table(
        "least-squares coefficients across firms", written_tables["sampling_variation"]
    )
    return written_tables["ols_vs_bayes"]
