"""Per-firm OLS influence and holdout diagnostics, written as user-defined functions for the grouped operators.

Each has a pandas implementation for firms that fit in one task and a distributed implementation for larger firms.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.operators.ols import EXACT_FIT_TOLERANCE, filter_testable_slopes
from eventpanel.operators.skew import join_group_aggregates
from eventpanel.response.events import EVENT, FIRM, RETURN, SURPRISE
from eventpanel.response.single_firm import firm_lines
from eventpanel.runtime import materialize

INFLUENCE_SCHEMA = "event_id BIGINT, ticker STRING, leverage DOUBLE, std_residual DOUBLE, cooks_distance DOUBLE"
HOLDOUT_SCHEMA = "ticker STRING, n_train BIGINT, n_test BIGINT, slope DOUBLE, mae DOUBLE, rmse DOUBLE"

# Leverage this close to 1 forces the fit through the event, so its residual cannot be standardised.
LEVERAGE_TOLERANCE = 1e-8


def influence(firm: pd.DataFrame) -> pd.DataFrame:
    """Return leverage, standardised residual and Cook's distance per event, or no rows if the slope is untestable."""
    x = firm[SURPRISE].to_numpy()
    y = firm[RETURN].to_numpy()
    if len(x) < 3 or not np.ptp(x) or not np.ptp(y):
        return pd.DataFrame()
    x, y = x - x.mean(), y - y.mean()
    residuals = y - x * (x @ y) / (x @ x)
    if residuals @ residuals <= EXACT_FIT_TOLERANCE * (y @ y):
        return pd.DataFrame()
    leverage = 1 / len(x) + x * x / (x @ x)
    one_minus_leverage = np.where(
        1 - leverage < LEVERAGE_TOLERANCE, np.nan, 1 - leverage
    )
    std_residuals = residuals / np.sqrt(
        one_minus_leverage * (residuals @ residuals) / (len(x) - 2)
    )
    return pd.DataFrame(
        {
            EVENT: firm[EVENT].to_numpy(),
            FIRM: firm[FIRM].to_numpy(),
            "leverage": leverage,
            "std_residual": std_residuals,
            "cooks_distance": std_residuals**2 * leverage / (2 * one_minus_leverage),
        }
    )


def compute_influence_distributed(events: DataFrame) -> DataFrame:
    """Compute the :func:`influence` diagnostics with the DataFrame API, for firms of any size."""
    return (
        join_group_aggregates(
            events, materialize(filter_testable_slopes(firm_lines(events))), [FIRM]
        )
        .withColumn(
            "leverage", F.expr(f"1 / n + try_divide(pow({SURPRISE} - mean_x, 2), sxx)")
        )
        .withColumn(
            "slack",
            F.expr(f"IF(1 - leverage < {LEVERAGE_TOLERANCE}, NULL, 1 - leverage)"),
        )
        .withColumn(
            "residual", F.expr(f"{RETURN} - mean_y - slope * ({SURPRISE} - mean_x)")
        )
        .withColumn(
            "std_residual", F.expr("residual / sqrt(slack * residual_variance)")
        )
        .withColumn(
            "cooks_distance", F.expr("pow(std_residual, 2) * leverage / (2 * slack)")
        )
        .select(EVENT, FIRM, "leverage", "std_residual", "cooks_distance")
    )


def holdout_errors(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
    """Evaluate a firm's OLS fit on its test set. Predict the training mean if the training surprise is constant."""
    x = train[SURPRISE].to_numpy()
    y = train[RETURN].to_numpy()
    x_centred = x - x.mean()
    slope = (
        x_centred @ (y - y.mean()) / (x_centred @ x_centred) if np.ptp(x) else np.nan
    )
    errors = (
        test[RETURN].to_numpy()
        - y.mean()
        - np.nan_to_num(slope) * (test[SURPRISE].to_numpy() - x.mean())
    )
    metrics = {
        "slope": slope,
        "mae": np.abs(errors).mean(),
        "rmse": np.sqrt(errors @ errors / len(errors)),
    }
    return pd.DataFrame(
        [
            {
                FIRM: train[FIRM].iat[0],
                "n_train": len(train),
                "n_test": len(test),
                **metrics,
            }
        ]
    )


def compute_holdout_errors_distributed(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the :func:`holdout_errors` metrics with the DataFrame API, for firms of any size."""
    error_expr = f"({RETURN} - mean_y - coalesce(slope, 0) * ({SURPRISE} - mean_x))"
    aggs = ["max(n) AS n_train", "count(*) AS n_test", "max(slope) AS slope"]
    aggs += [
        f"avg(abs({error_expr})) AS mae",
        f"sqrt(avg({error_expr} * {error_expr})) AS rmse",
    ]
    return (
        join_group_aggregates(test, materialize(firm_lines(train)), [FIRM])
        .groupBy(FIRM)
        .agg(*map(F.expr, aggs))
    )
