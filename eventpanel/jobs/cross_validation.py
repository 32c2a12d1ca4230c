"""Out-of-sample comparison of per-firm OLS and the multilevel model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventpanel.draws.prediction import PREDICTION_COLUMNS
from eventpanel.jobs.output import create_output_version, write_table
from eventpanel.operators.validation import NUM_FOLDS
from eventpanel.response import out_of_sample
from eventpanel.response.events import read_events
from eventpanel.runtime import run_concurrently, new_scratch_path
from eventpanel.sources.csv import read_csv
from eventpanel.sources.parquet import validate_table_schemas
from eventpanel.sources.store import VersionedStore, Version

_EVENT_COLUMNS = (
    "event_id BIGINT, ticker STRING NOT NULL, fold INT, n_train BIGINT, ret_dm DOUBLE"
)
PREDICTION_SCHEMAS = {
    "ols_predictions": f"{_EVENT_COLUMNS}, ols_pred DOUBLE",
    "multilevel_predictions": ", ".join(
        [_EVENT_COLUMNS, *[f"{name} DOUBLE" for name in PREDICTION_COLUMNS]]
    ),
}


def cross_validation_job(
    spark: SparkSession, data_dir: str, output: str | None = None, refit: bool = True
) -> DataFrame:
    """Write both models' predictions for the same ten folds, then score the stored predictions.

    Predictions and scores are versioned separately, so ``refit=False`` rescores the last committed
    predictions.
    """
    output = output or new_scratch_path(spark, "output")
    prediction_store = VersionedStore(spark, f"{output}/predictions")
    if refit:
        validate_table_schemas(spark, data_dir, "event_panel")
        events_with_folds = out_of_sample.assign_folds_by_id(
            read_events(spark, data_dir)
        )
        with prediction_store.writing() as version:
            write_predictions(events_with_folds, range(NUM_FOLDS), version)
    with create_output_version(spark, f"{output}/scores") as version:
        return write_scores(spark, prediction_store.current(), version)


def write_predictions(
    events_with_folds: DataFrame, folds: Sequence[int], version: Version
) -> None:
    """Write both models' out-of-fold predictions and the multilevel model's per-fold convergence diagnostics as CSV."""

    def write_ols() -> None:
        write_table(
            out_of_sample.predict_ols_out_of_fold(events_with_folds),
            version,
            "ols_predictions",
        )

    def write_multilevel() -> None:
        fit = out_of_sample.fit_folds(events_with_folds, folds).checked()
        write_table(
            out_of_sample.multilevel_predictions(events_with_folds, fit),
            version,
            "multilevel_predictions",
        )
        write_table(
            fit.diagnostics().withColumnRenamed("fit", "fold"), version, "convergence"
        )

    run_concurrently(events_with_folds.sparkSession, write_ols, write_multilevel)


def write_scores(
    spark: SparkSession, predictions: Version, version: Version
) -> DataFrame:
    """Score stored predictions and write the score table as CSV."""
    prediction_dfs = [
        read_csv(spark, predictions.path(name), schema)
        for name, schema in PREDICTION_SCHEMAS.items()
    ]
    return write_table(out_of_sample.score_models(*prediction_dfs), version, "scores")
