"""Load and prepare the event panel for modelling: one row per announcement, with a surprise and a return."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.numeric import is_finite
from eventpanel.models.panel import NoValidRowsError
from eventpanel.operators.cleaning import demean, drop_missing, add_period_index
from eventpanel.operators.ranking import add_dense_id, add_row_numbers
from eventpanel.operators.summaries import DESCRIPTIVE_STATS, describe
from eventpanel.reporting import log
from eventpanel.sources.parquet import validate_table_schemas, read_table

EVENT = "event_id"
FIRM = "ticker"
SURPRISE = "earn_surp"
RETURN = "ab_ev_ret"
YEAR = "ea_year"


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events whose surprise and return are both finite."""
    return drop_missing(events, [SURPRISE, RETURN])


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the event panel in ``data_dir``."""
    return filter_valid_events(read_table(spark, data_dir, "event_panel"))


def load_validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_events`, but also validate the schema and run :func:`validate_events`."""
    validate_table_schemas(spark, data_dir, "event_panel")
    return validate_events(read_table(spark, data_dir, "event_panel"))


def validate_events(events: DataFrame) -> DataFrame:
    """Return the valid events and log the rejected count. Raise ``NoValidRowsError`` if none are valid."""
    n_total, n_valid = events.agg(
        F.count("*"), F.count_if(is_finite(SURPRISE) & is_finite(RETURN))
    ).first()
    log.info(
        "accepted %d events and rejected %d without a finite surprise and return",
        n_valid,
        n_total - n_valid,
    )
    if not n_valid:
        raise NoValidRowsError(
            f"none of the {n_total} events has a finite surprise and return"
        )
    return filter_valid_events(events)


def add_announcement_year(events: DataFrame) -> DataFrame:
    """Add the calendar year of the announcement."""
    return events.withColumn(YEAR, F.year("ea_date"))


def response_predictors() -> dict[str, Column]:
    """Return the predictors for the baseline surprise response and the incremental response to negative surprises."""
    return {"slope": F.col(SURPRISE), "bad_news": F.least(SURPRISE, F.lit(0.0))}


def build_firm_ids(firms: DataFrame) -> DataFrame:
    """Assign each distinct ticker a ``firm_id`` from 1 to J, in code-point order."""
    return add_row_numbers(firms.select(FIRM).distinct(), [], [FIRM], "firm_id")


def build_model_input(events: DataFrame) -> DataFrame:
    """Prepare events for an external sampler by centring the variables and adding firm and year IDs."""
    centred = demean(
        add_announcement_year(events), {SURPRISE: "earn_surp_dm", RETURN: "ret_dm"}
    )
    indexed = add_dense_id(add_period_index(centred, YEAR, "year_id"), FIRM, "firm_id")
    return indexed.select(
        EVENT, FIRM, "firm_id", YEAR, "year_id", "earn_surp_dm", "ret_dm"
    )


def sample_descriptives(events: DataFrame) -> DataFrame:
    """Compute descriptive statistics for returns ('Ret') and surprises ('X'), with event and firm counts."""
    n_firms = events.agg(F.count_distinct(FIRM)).scalar()
    return describe(events, {"Ret": RETURN, "X": SURPRISE}).select(
        "var", *DESCRIPTIVE_STATS, "n", n_firms.alias("firms")
    )
