"""Out-of-fold prediction of event returns and model evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.draws.prediction import PREDICTION_COLUMNS
from eventpanel.models.multilevel import MultilevelFit, fit_multilevel_per_fold
from eventpanel.operators.cleaning import demean, round_numeric
from eventpanel.operators.reshape import union_tables
from eventpanel.operators.validation import (
    NUM_FOLDS,
    cross_validate_lines,
    compute_regression_metrics,
)
from eventpanel.response.events import EVENT, FIRM, RETURN, SURPRISE
from eventpanel.runtime import create_local_df

TARGET_COLUMN = "ret_dm"
SCORE_DIGITS = 4

# Maps each row of the metrics table to its prediction expression, which is null for events outside that sample.
EVALUATION_CASES = {
    "Bayes (Full sample)": "posterior_mean",
    "Bayes (OLS sample)": "IF(isnull(ols_pred), NULL, posterior_mean)",
    "OLS": "ols_pred",
}


def assign_folds_by_id(events: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Assign a zero-based ``fold`` as the event ID modulo ``num_folds``, so other tools can reproduce the split."""
    return events.withColumn("fold", F.pmod(EVENT, F.lit(num_folds)).cast("int"))


def predict_ols_out_of_fold(events: DataFrame) -> DataFrame:
    """Predict each centred return from its firm's OLS fit on the other folds, if the firm appears in any of them."""
    predictions = cross_validate_lines(
        demean(events, {RETURN: TARGET_COLUMN}),
        [FIRM],
        SURPRISE,
        TARGET_COLUMN,
        "fold",
        "ols_pred",
    )
    return predictions.select(EVENT, FIRM, "fold", "n_train", TARGET_COLUMN, "ols_pred")


def fit_folds(
    events: DataFrame, folds: Sequence[int] = range(NUM_FOLDS), centred: bool = False
) -> MultilevelFit:
    """Fit the multilevel model once per fold.

    By default the model is trained on uncentred returns but evaluated against centred ones, which slightly reduces
    its accuracy. Set ``centred`` to train on the same target as OLS.
    """
    train = demean(events, {RETURN: TARGET_COLUMN}) if centred else events
    return fit_multilevel_per_fold(
        train, FIRM, SURPRISE, TARGET_COLUMN if centred else RETURN, "fold", folds
    )


def multilevel_predictions(events: DataFrame, fit: MultilevelFit) -> DataFrame:
    """Summarise the posterior of each event's expected return, using the fit that held out its fold."""
    centred = demean(
        events.select(EVENT, FIRM, "fold", SURPRISE, RETURN), {RETURN: TARGET_COLUMN}
    ).drop(RETURN)
    predictions = fit.predict(centred, SURPRISE, "fold")
    return predictions.select(
        EVENT, FIRM, "fold", "n_train", TARGET_COLUMN, *PREDICTION_COLUMNS
    )


def score_models(ols_preds: DataFrame, multilevel_preds: DataFrame) -> DataFrame:
    """Evaluate the multilevel model on all events, and both models on the events that have both predictions."""
    return score_paired_predictions(
        multilevel_preds.join(ols_preds.select(EVENT, "ols_pred"), EVENT, "left"),
        TARGET_COLUMN,
    )


def score_paired_predictions(predictions: DataFrame, target_col: str) -> DataFrame:
    """Compute the :func:`score_models` metrics from rows with ``posterior_mean`` and a nullable ``ols_pred``."""
    stack_args = ", ".join(
        f"'{case}', {prediction_expr}"
        for case, prediction_expr in EVALUATION_CASES.items()
    )
    unpivoted = predictions.selectExpr(
        target_col,
        f"stack({len(EVALUATION_CASES)}, {stack_args}) AS (model_case, prediction)",
    )
    # Placeholder rows have no prediction and are not scored, but keep every case in the output when the input is empty.
    placeholders = create_local_df(
        predictions.sparkSession, [{"model_case": case} for case in EVALUATION_CASES]
    )
    metrics = compute_regression_metrics(
        union_tables(unpivoted, placeholders), target_col, "prediction", ["model_case"]
    )
    return round_numeric(metrics, SCORE_DIGITS)
