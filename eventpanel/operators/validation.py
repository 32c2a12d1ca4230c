"""Cross-validation: fold assignment, out-of-fold OLS predictions and regression metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.operators.moments import compute_moments, leave_fold_out_moments
from eventpanel.operators.ols import fit_ols_from_moments, predict
from eventpanel.operators.ranking import add_row_numbers
from eventpanel.runtime import get_shuffle_partitions

NUM_FOLDS = 10
FOLD_SEED = 3597


def assign_folds(
    df: DataFrame, key: str, num_folds: int = NUM_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Randomly assign each row a ``fold`` from 1 to ``num_folds``. Fold sizes differ by at most one.

    Rows are assigned round-robin, ordered by a hash of ``seed`` and their unique ``key``, so the folds do not
    depend on the input's order or partitioning.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    # The hash is uniform, so its leading bits give evenly sized range buckets, a few per shuffle partition.
    bucket = F.shiftright(
        key_hash, 62 - get_shuffle_partitions(df.sparkSession).bit_length()
    )
    numbered = add_row_numbers(df, [], [key_hash, key], "_turn", bucket)
    return numbered.withColumn(
        "fold", F.expr(f"int((_turn - 1) % {num_folds} + 1)")
    ).drop("_turn")


def cross_validate_lines(
    df: DataFrame, by: Sequence[str], x: str, y: str, fold: str, output_col: str
) -> DataFrame:
    """Predict each row from an OLS fit on its group's ``n_train`` rows in the other folds.

    Rows whose group has no training data in the other folds are dropped.
    """
    fits = fit_ols_from_moments(leave_fold_out_moments(df, by, x, y, fold))
    return (
        predict(df, fits, [*by, fold], x, output_col)
        .filter("n > 0")
        .withColumnRenamed("n", "n_train")
    )


def compute_regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and ``rsq`` over rows that have both a label and a prediction.

    ``rsq`` is the squared correlation of the two columns, and is null if either is constant.
    """
    error = F.col(prediction_col) - F.col(label_col)
    error_metrics = [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]
    rsq = F.expr(
        "IF(sxx > 0 AND syy > 0, least(sxy / sxx * sxy / syy, 1), NULL) AS rsq"
    )
    return compute_moments(df, by, prediction_col, label_col, error_metrics).select(
        *by, "n", "mae", "rmse", rsq
    )
