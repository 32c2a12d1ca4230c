"""Out-of-sample return forecasts from a saved trend model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.draws.prediction import PREDICTION_COLUMNS
from eventpanel.functions.numeric import is_finite
from eventpanel.jobs.output import create_output_version, write_table
from eventpanel.models.forecast import forecast, save_trend_fit
from eventpanel.models.multilevel import fit_with_trend
from eventpanel.response.events import (
    EVENT,
    FIRM,
    RETURN,
    SURPRISE,
    YEAR,
    validate_events,
    add_announcement_year,
)
from eventpanel.runtime import new_scratch_path
from eventpanel.sources.parquet import validate_table_schemas, read_table
from eventpanel.sources.store import VersionedStore

CUTOFF = date(2016, 1, 1)


def trend_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    refit: bool = True,
) -> DataFrame:
    """Fit the trend model on events before ``cutoff``, save it, and predict returns for events on or after that date.

    If ``refit`` is false, reuse the model that a previous run saved in ``output``.
    """
    validate_table_schemas(spark, data_dir, "event_panel")
    output = output or new_scratch_path(spark, "forecast")
    events = add_announcement_year(read_table(spark, data_dir, "event_panel"))
    model_store = VersionedStore(spark, f"{output}/model")
    is_before_cutoff = F.col("ea_date") < cutoff
    if refit:
        fit = fit_with_trend(
            validate_events(events.filter(is_before_cutoff)),
            FIRM,
            SURPRISE,
            RETURN,
            YEAR,
        ).checked()
        with model_store.writing() as version:
            save_trend_fit(fit, version)
    holdout_events = events.filter(~is_before_cutoff & is_finite(SURPRISE)).select(
        EVENT, FIRM, YEAR, SURPRISE
    )
    predictions = forecast(
        spark, model_store.current(), holdout_events, FIRM, SURPRISE, YEAR
    )
    with create_output_version(spark, f"{output}/predictions") as version:
        return write_table(
            predictions.select(EVENT, FIRM, YEAR, "n_train", *PREDICTION_COLUMNS),
            version,
            "predictions",
        )
