"""Build the event sample from the vendor tables and write it to storage."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.functions.calendar import STUDY_PERIOD, Period
from eventpanel.jobs.output import create_output_version, write_table
from eventpanel.reporting import log_table
from eventpanel.runtime import run_concurrently
from eventpanel.sample import EventStudy
from eventpanel.sources.parquet import validate_table_schemas, write_parquet
from eventpanel.sources.schemas import VENDOR_SCHEMAS
from eventpanel.sources.store import Version


def event_sample_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    split_adjust: bool = False,
) -> DataFrame:
    """Write the trimmed sample of announcements with their earnings surprises and abnormal returns."""
    validate_table_schemas(spark, data_dir, *VENDOR_SCHEMAS)
    with create_output_version(spark, output) as version:
        return write_event_sample(
            EventStudy.from_folder(spark, data_dir, period, split_adjust), version
        )


def split_adjusted_event_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Write the event sample, adjusting forecasts for stock splits before computing the consensus."""
    return event_sample_job(spark, data_dir, output, period, split_adjust=True)


def write_event_sample(study: EventStudy, version: Version) -> DataFrame:
    """Write the sample as gzip-compressed Parquet, and write two data quality reports to CSV and the log."""
    spark = study.counted_surprises.sparkSession

    def write_quality_report(name: str, df: DataFrame) -> None:
        log_table(name.replace("_", " "), write_table(df, version, name))

    sample, *_ = run_concurrently(
        spark,
        lambda: write_parquet(
            study.sample(), version.path("event_sample.parquet"), compression="gzip"
        ),
        lambda: write_quality_report("missing_in_actuals", study.missing_in_actuals()),
        lambda: write_quality_report("forecast_errors", study.forecast_errors()),
    )
    return sample
