"""Sensitivity of the earnings response to the return window length, computed from a single persisted daily panel."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.calendar import STUDY_PERIOD, Period, next_business_day
from eventpanel.jobs.output import create_output_version, write_table
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.moments import compute_moments
from eventpanel.operators.ols import fit_ols_from_moments, add_slope_tests
from eventpanel.operators.reshape import union_with_source_label, union_tables
from eventpanel.operators.skew import repeat_rows
from eventpanel.response.events import FIRM, RETURN, SURPRISE
from eventpanel.runtime import run_concurrently, create_local_df, new_scratch_path
from eventpanel.sample import EventStudy, events, prices
from eventpanel.sources.bucketed import read_bucketed
from eventpanel.sources.parquet import validate_table_schemas, write_parquet
from eventpanel.sources.schemas import VENDOR_SCHEMAS
from eventpanel.sources.store import VersionedStore, Version

# Three days, a week, a month and a quarter, in trading days.
WINDOW_LENGTHS = (3, 5, 22, 62)
PANEL = "daily_panel"
SURPRISES = "surprises.parquet"


def window_sensitivity_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    lengths: Sequence[int] = WINDOW_LENGTHS,
    rebuild: bool = True,
) -> DataFrame:
    """Write the daily panel bucketed by security, rerun the event study for each window length, and compare the slopes.

    Every window starts one weekday before the announcement. Each sample is trimmed at its own quantiles and written
    as gzip Parquet. If ``rebuild`` is false, reuse the panel and surprises that a previous run saved in ``output``
    without reading any vendor tables.
    """
    lengths = sorted(set(lengths))
    if not lengths or lengths[0] < 1:
        raise ValueError("there must be window lengths, each of at least one day")
    output = output or new_scratch_path(spark, "output")
    panel_store = VersionedStore(spark, f"{output}/panel")
    if rebuild:
        validate_table_schemas(spark, data_dir, *VENDOR_SCHEMAS)
        study = EventStudy.from_folder(spark, data_dir, period)
        with panel_store.writing() as version:
            run_concurrently(
                spark,
                lambda: study.store_panel(version.path(PANEL)),
                lambda: study.consensus,
            )
            study.counted_surprises.write.parquet(version.path(SURPRISES))
    with create_output_version(spark, f"{output}/windows") as version:
        samples = write_window_samples(spark, panel_store.current(), lengths, version)
        return write_table(compare_responses(spark, samples), version, "responses")


def write_window_samples(
    spark: SparkSession,
    panel_version: Version,
    lengths: Sequence[int],
    output_version: Version,
) -> dict[int, DataFrame]:
    """Write one event sample per window length. The bucketed panel is scanned once and is not shuffled."""
    surprises = spark.read.parquet(panel_version.path(SURPRISES))
    returns = prices.compute_returns_by_window_length(
        read_bucketed(spark, panel_version.path(PANEL)), lengths
    )
    event_returns = prices.filter_security_days(
        returns,
        surprises.withColumn("ea_match_date", next_business_day("ea_date")),
        "ea_match_date",
    )

    def write_sample(length: int) -> DataFrame:
        joined = events.join_abnormal_returns(
            surprises, event_returns.filter(F.col("window_length") == length)
        )
        untrimmed = ProfiledTable(repeat_rows(joined))
        distributed = not untrimmed.fits_task()
        sample = events.assign_firm_ids(
            events.trim_outlier_events(untrimmed.rows, distributed), distributed
        )
        return write_parquet(
            sample,
            output_version.path(f"event_sample_{length}.parquet"),
            compression="gzip",
        )

    return dict(
        zip(
            lengths,
            run_concurrently(
                spark, *[partial(write_sample, length) for length in lengths]
            ),
        )
    )


def compare_responses(
    spark: SparkSession, samples: Mapping[int, DataFrame]
) -> DataFrame:
    """Return the event count, firm count and pooled slope test for each ``window_length``."""
    # Placeholder rows are not counted, but they keep window lengths with no events in the result.
    placeholders = create_local_df(
        spark, [{"window_length": length} for length in samples], "window_length INT"
    )
    combined = union_tables(
        union_with_source_label(samples, "window_length"), placeholders
    )
    moments = compute_moments(
        combined,
        ["window_length"],
        SURPRISE,
        RETURN,
        [F.count_distinct(FIRM).alias("n_firms")],
    )
    slope_tests = add_slope_tests(fit_ols_from_moments(moments))
    return slope_tests.select(
        "window_length", "n", "n_firms", "estimate", "std_error", "statistic", "p_value"
    )
