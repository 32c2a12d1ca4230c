"""Queries that prepare and summarise the event panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.jobs.output import create_output_version
from eventpanel.operators import cleaning, validation
from eventpanel.operators.ranking import average_rank, top_n_rows, sort_order
from eventpanel.operators.reshape import nest_pages, nest_rows, unnest_pages
from eventpanel.operators.summaries import group_size_distribution, moments
from eventpanel.response.events import (
    EVENT,
    FIRM,
    RETURN,
    SURPRISE,
    load_validated_events,
    build_model_input,
    read_events,
    sample_descriptives,
)
from eventpanel.sources.parquet import read_table, write_parquet

HISTORY_ORDER = ["ea_date", EVENT]
HISTORY_FIELDS = [EVENT, "ea_date", SURPRISE, RETURN]
EVENTS_PER_PAGE = 40


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated events with mean-centred variables and integer firm and year IDs."""
    return build_model_input(load_validated_events(spark, data_dir))


def head_events(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Preview the first ``count`` events, ordered by latest quarter and then lowest surprise."""
    events = _read_all_events(spark, data_dir, "event_panel").select(
        EVENT, FIRM, "fpend_date", SURPRISE
    )
    return top_n_rows(events, sort_order("-fpend_date", SURPRISE, EVENT), count)


def describe_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and quantiles of returns and surprises, with event and firm counts."""
    return sample_descriptives(read_events(spark, data_dir))


def firm_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of surprises and returns per firm, for choosing priors."""
    return moments(
        read_table(spark, data_dir, "event_panel"), [SURPRISE, RETURN], [FIRM]
    )


def series_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firms by their number of valid events."""
    return group_size_distribution(read_events(spark, data_dir), [FIRM]).toDF(
        "n_events", "n_firms"
    )


def rank_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all finite surprises in ascending order, assigning ties their average rank."""
    surprises = cleaning.drop_missing(
        read_table(spark, data_dir, "event_panel"), [SURPRISE]
    ).select(EVENT, SURPRISE)
    return average_rank(surprises, [], SURPRISE, "avg_rank")


def trim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events whose surprise and return are both within their exact 1% and 99% quantiles, inclusive."""
    return cleaning.trim_quantiles(
        read_events(spark, data_dir), [SURPRISE, RETURN]
    ).drop("fpend_date")


def approx_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add approximate 1% and 99% quantile bounds for surprise (x) and return (y), and flag events within them."""
    events = read_events(spark, data_dir).select(EVENT, SURPRISE, RETURN)
    bounds = cleaning.compute_quantile_bounds(events, [SURPRISE, RETURN], exact=False)
    bound_columns = dict(
        zip(
            ("x_low", "x_high", "y_low", "y_high"), (*bounds[SURPRISE], *bounds[RETURN])
        )
    )
    return events.withColumns(
        {**bound_columns, "kept": cleaning.is_within_bounds(bounds)}
    )


def nest_firm_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each firm's events into one sorted array. Use ``unnest_rows`` to explode it back into rows."""
    nested = nest_rows(
        _read_all_events(spark, data_dir, "event_panel"),
        [FIRM],
        HISTORY_ORDER,
        HISTORY_FIELDS,
        "history",
    )
    return nested.select(
        FIRM, F.size("history").cast("long").alias("n_events"), "history"
    )


def page_firm_histories(
    spark: SparkSession, data_dir: str, page_events: int = EVENTS_PER_PAGE
) -> DataFrame:
    """Paginate each firm's sorted ``skewed_events`` into bounded arrays, for histories too large for one row."""
    events = _read_all_events(spark, data_dir, "skewed_events")
    nested = nest_pages(
        events, [FIRM], HISTORY_ORDER, HISTORY_FIELDS, "history", page_events
    )
    return nested.select(
        FIRM, "page", F.size("history").cast("long").alias("n_events"), "history"
    )


def unnest_firm_histories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    page_events: int = EVENTS_PER_PAGE,
) -> DataFrame:
    """Write paginated histories to Parquet, then explode them into events with their position in the history."""
    with create_output_version(spark, output) as version:
        stored_pages = write_parquet(
            page_firm_histories(spark, data_dir, page_events),
            version.path("histories.parquet"),
        )
    events = unnest_pages(stored_pages, "history", page_events, "position")
    return events.select(EVENT, FIRM, "page", "position", *HISTORY_FIELDS[1:])


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all events to ten equal-sized folds using a reproducible random split."""
    return validation.assign_folds(
        read_table(spark, data_dir, "event_panel").select(EVENT, FIRM), EVENT
    )


def _read_all_events(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return cleaning.nullify_non_finite(read_table(spark, data_dir, table))
