"""Brokers' latest forecasts, updated incrementally from batch deliveries or a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.calendar import STUDY_PERIOD, Period
from eventpanel.functions.conditions import all_of
from eventpanel.operators.selection import get_latest_per_key, semi_join
from eventpanel.runtime import materialize, scratch_scope
from eventpanel.sample.forecasts import (
    BROKER_QUARTER_KEYS,
    QUARTER_KEYS,
    RECENCY_ORDER,
    filter_eligible_forecasts,
    compute_quarter_consensus,
)
from eventpanel.sources.changelog import ChangeLog, ChangeLogTable
from eventpanel.streaming.job import StreamJob

LATEST_FORECASTS_TABLE = ChangeLogTable(
    "latest_forecasts",
    "ticker STRING, fpend_date DATE, analyst BIGINT, forecast_date DATE, forecast_time INT, forecast DOUBLE",
    keys=BROKER_QUARTER_KEYS,
    sort_by=["fpend_date"],
)
CONSENSUS_TABLE = ChangeLogTable(
    "consensus",
    "ticker STRING, fpend_date DATE, num_forecasts BIGINT, median_fcast_eps DOUBLE, last_forecast_date DATE",
    keys=QUARTER_KEYS,
)


class LatestForecastStore:
    """Stores the latest forecast per broker and firm-quarter, upserted from vendor deliveries.

    A row is only ever replaced by a later forecast, so merges are idempotent and order-independent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
    ) -> None:
        self.log = ChangeLog(spark, folder, [LATEST_FORECASTS_TABLE])
        self.period = period

    def merge(self, delivery: DataFrame) -> bool:
        """Upsert a delivery of raw forecasts and return whether the table changed."""
        with scratch_scope(self.log.spark):
            upserts = _get_forecast_upserts(
                filter_eligible_forecasts(delivery, self.period), self.log
            )
            if upserts.isEmpty():
                return False
            self.log.append({LATEST_FORECASTS_TABLE.name: upserts})
            return True

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self.log.read(LATEST_FORECASTS_TABLE.name)


class ConsensusStream(StreamJob):
    """Incrementally updates each firm-quarter's consensus. A batch recomputes only the quarters that it changes."""

    tables = [CONSENSUS_TABLE, LATEST_FORECASTS_TABLE]

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
    ) -> None:
        super().__init__(spark, folder)
        self.period = period

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_eligible_forecasts(stream, self.period)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        latest = upserts = _get_forecast_upserts(batch, self.log)
        if not self.log.is_empty():
            existing = semi_join(
                _read_matching_forecasts(upserts, self.log), upserts, QUARTER_KEYS
            )
            latest = materialize(
                get_latest_per_key(
                    upserts.unionByName(existing), BROKER_QUARTER_KEYS, RECENCY_ORDER
                )
            )
        return {
            CONSENSUS_TABLE.name: compute_quarter_consensus(latest),
            LATEST_FORECASTS_TABLE.name: upserts,
        }


def _get_forecast_upserts(forecasts: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the latest forecast per broker and firm-quarter, unless the log already has one at least as recent."""
    incoming = materialize(
        get_latest_per_key(forecasts, BROKER_QUARTER_KEYS, RECENCY_ORDER)
    )
    if log.is_empty():
        return incoming
    key_conditions = [
        F.col(f"arrived.{key}").eqNullSafe(F.col(f"held.{key}"))
        for key in BROKER_QUARTER_KEYS
    ]
    incoming_recency, existing_recency = (
        F.struct(*[f"{alias}.{name}" for name in RECENCY_ORDER])
        for alias in ("arrived", "held")
    )
    existing = _read_matching_forecasts(incoming, log).alias("held")
    return materialize(
        incoming.alias("arrived").join(
            existing,
            all_of([*key_conditions, existing_recency >= incoming_recency]),
            "left_anti",
        )
    )


def _read_matching_forecasts(forecasts: DataFrame, log: ChangeLog) -> DataFrame:
    """Read stored rows, including superseded ones, pruning the scan to the buckets and quarters in ``forecasts``."""
    buckets, quarters = forecasts.agg(
        F.collect_set(log.bucket(LATEST_FORECASTS_TABLE.name)),
        F.collect_set("fpend_date"),
    ).first()
    return (
        log.history(LATEST_FORECASTS_TABLE.name, buckets)
        .filter(F.col("fpend_date").isin(quarters))
        .drop("_version")
    )
