"""Walk-forward prediction of each return from its firm's earlier events only, avoiding look-ahead bias.

An event's history is all events of its firm on earlier dates, so same-day events are excluded. If the historical
surprise is constant, the slope is null and the prediction is the mean return. With no history, both are null.

There are two implementations: a stateful user-defined function for
:func:`~eventpanel.operators.ordered.apply_by_sorted_group`, and a DataFrame version that distributes even a single
firm across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.operators.moments import MOMENT_COLUMNS, compute_moments
from eventpanel.operators.skew import join_group_aggregates
from eventpanel.response.events import EVENT, FIRM, RETURN, SURPRISE

PREDICTION_SCHEMA = "event_id BIGINT, ticker STRING, ea_date DATE, n_past BIGINT, slope DOUBLE, ols_pred DOUBLE"


def predict_from_past(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield walk-forward predictions for one firm from batches of its events sorted by date.

    The state holds the moments of all events seen so far and of those before the latest date. Values are shifted by
    the first event, which keeps the sums for a constant surprise at exactly 0.
    """
    origin = None
    last_day = None
    moments_before_last_day = np.zeros(len(MOMENT_COLUMNS))
    total_moments = np.zeros(len(MOMENT_COLUMNS))
    for batch in pieces:
        points = np.column_stack([batch[SURPRISE].to_numpy(), batch[RETURN].to_numpy()])
        origin = points[0] if origin is None else origin
        days = batch["ea_date"].cast(pa.int32()).to_numpy()
        points = points - origin
        running_moments = _running_moments(total_moments, points)
        past_moments = running_moments[np.searchsorted(days, days)]
        past_moments[days == last_day] = moments_before_last_day
        last_day = days[-1]
        moments_before_last_day = past_moments[-1]
        total_moments = running_moments[-1]

        n, mean_x, mean_y, sxx, sxy, _ = past_moments.T
        slope = np.divide(sxy, sxx, out=np.zeros_like(sxx), where=sxx > 0)
        predictions = origin[1] + mean_y + slope * (points[:, 0] - mean_x)
        outputs = {
            "n_past": n,
            "slope": pa.array(slope, mask=sxx <= 0),
            "ols_pred": pa.array(predictions, mask=n == 0),
        }
        yield pa.record_batch(
            {name: batch[name] for name in (EVENT, FIRM, "ea_date")} | outputs
        )


def predict_walk_forward_distributed(events: DataFrame) -> DataFrame:
    """Compute the :func:`predict_from_past` results for all firms, pre-aggregating by date to bound the window size."""
    firm_window = Window.partitionBy(FIRM).orderBy("ea_date")
    history_window = firm_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(expression: str) -> Column:
        return F.sum(F.expr(expression)).over(history_window)

    daily_fits = (
        compute_moments(events, [FIRM, "ea_date"], SURPRISE, RETURN)
        .withColumns(
            {
                f"first_{axis}": F.first(f"mean_{axis}").over(firm_window)
                for axis in "xy"
            }
        )
        .withColumns({axis: F.expr(f"mean_{axis} - first_{axis}") for axis in "xy"})
        .withColumn("n_past", F.zeroifnull(sum_preceding("n")))
        .withColumns(
            {
                f"past_{axis}": F.try_divide(sum_preceding(f"n * {axis}"), "n_past")
                for axis in "xy"
            }
        )
        # Each date contributes its own centred sums plus the weighted product of its deviations from the past means.
        .withColumn("pull", F.expr("n * (n_past / (n_past + n)) * (x - past_x)"))
        .withColumn("past_sxx", sum_preceding("sxx + coalesce(pull * (x - past_x), 0)"))
        .withColumn(
            "slope",
            F.try_divide(
                sum_preceding("sxy + coalesce(pull * (y - past_y), 0)"), "past_sxx"
            ),
        )
        .select(
            FIRM, "ea_date", "n_past", "slope", "first_x", "first_y", "past_x", "past_y"
        )
    )
    prediction_expr = f"first_y + past_y + coalesce(slope, 0) * ({SURPRISE} - first_x - past_x) AS ols_pred"
    joined = join_group_aggregates(events, daily_fits, [FIRM, "ea_date"])
    return joined.selectExpr(EVENT, FIRM, "ea_date", "n_past", "slope", prediction_expr)


def _running_moments(initial: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the ``initial`` moments followed by the updated moments after each point (Welford, 1962)."""
    counts = initial[0] + np.arange(1, len(points) + 1)[:, None]
    means = initial[1:3] + np.cumsum(points - initial[1:3], axis=0) / counts
    dx, dy = (points - np.vstack([initial[1:3], means[:-1]])).T
    products = np.column_stack([dx * dx, dx * dy, dy * dy]) * (counts - 1) / counts
    return np.vstack(
        [initial, np.hstack([counts, means, initial[3:] + np.cumsum(products, axis=0)])]
    )
