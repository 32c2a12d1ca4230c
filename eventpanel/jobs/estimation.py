"""Estimate the earnings response with OLS and both multilevel models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.jobs.output import create_output_version, write_tables
from eventpanel.operators.reshape import union_with_source_label
from eventpanel.reporting import log_table
from eventpanel.response.events import load_validated_events, sample_descriptives
from eventpanel.response.study import PLAIN, WITH_TREND, ResponseStudy
from eventpanel.runtime import run_concurrently, materialize
from eventpanel.sources.store import Version


def response_estimation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all estimate tables and return each firm's slope under OLS and both multilevel models."""
    study = ResponseStudy(load_validated_events(spark, data_dir), strict=True)
    with create_output_version(spark, output) as version:
        return write_estimates(study, version)


def write_estimates(study: ResponseStudy, version: Version) -> DataFrame:
    """Write the study's tables as CSV. Tables that need no multilevel model are written while the models are fitted."""
    spark = study.events.sparkSession
    baseline_tables = {
        "sample_descriptives": lambda: sample_descriptives(study.events),
        "pooled_ols": study.pooled_coefficients,
        "yearly_ols": study.yearly_slopes,
    }
    written_tables, comparison = run_concurrently(
        spark,
        lambda: write_tables(spark, version, baseline_tables),
        lambda: materialize(study.estimator_comparison()),
    )
    log_table("pooled least squares", written_tables["pooled_ols"])
    log_table("yearly least squares", written_tables["yearly_ols"].orderBy("ea_year"))

    diagnostics = {
        PLAIN: study.plain_fit.diagnostics(),
        WITH_TREND: study.trend_fit.diagnostics(),
    }
    model_tables = {
        "firm_estimates": study.firm_estimates,
        "firm_ols": lambda: study.firm_slopes,
        "multilevel_population": study.plain_fit.population_summary,
        "multilevel_firms": lambda: study.plain_effects,
        "multilevel_comparison": lambda: comparison.filter(F.col("model") == PLAIN),
        "multilevel_ar1_population": study.trend_fit.population_summary,
        "multilevel_ar1_firms": lambda: study.trend_effects,
        "multilevel_ar1_years": study.trend_comparison,
        "multilevel_ar1_comparison": lambda: comparison.filter(
            F.col("model") == WITH_TREND
        ),
        "convergence": lambda: union_with_source_label(diagnostics, "model").drop(
            "fit"
        ),
    }
    return write_tables(spark, version, model_tables)["firm_estimates"]
