"""Per-firm OLS regression over a stream of events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.operators.moments import compute_moments
from eventpanel.operators.ols import fit_ols_from_moments
from eventpanel.response.events import FIRM, RETURN, SURPRISE, filter_valid_events
from eventpanel.sources.changelog import ChangeLogTable
from eventpanel.streaming.job import StreamJob


class FirmRegressionStream(StreamJob):
    """Incrementally updates each firm's earnings response regression. State is one row of running moments per firm.

    Event IDs are unique in the input and each file is processed once, so no per-event deduplication state is needed.
    """

    tables = [
        ChangeLogTable(
            "firm_lines",
            "ticker STRING, n BIGINT, intercept DOUBLE, slope DOUBLE, slope_std_error DOUBLE, last_ea_date DATE",
            keys=[FIRM],
        )
    ]

    def prepare(self, stream: DataFrame) -> DataFrame:
        last_ea_date = F.max("ea_date").alias("last_ea_date")
        fits = fit_ols_from_moments(
            compute_moments(
                filter_valid_events(stream), [FIRM], SURPRISE, RETURN, [last_ea_date]
            )
        )
        return fits.select(
            FIRM, "n", "intercept", "slope", "slope_std_error", "last_ea_date"
        )
