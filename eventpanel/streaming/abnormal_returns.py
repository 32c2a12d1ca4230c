"""Event-window returns over a stream of daily prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpanel.operators.skew import fan_out
from eventpanel.runtime import materialize
from eventpanel.sample.prices import (
    EVENT_WINDOW,
    join_market_returns,
    select_market_returns,
    compute_market_values,
    add_window_returns,
)
from eventpanel.sources.changelog import ChangeLogTable
from eventpanel.streaming.job import StreamJob

# Each window includes this many preceding rows, so each day also affects the windows of this many following rows.
WINDOW_LOOKBACK = EVENT_WINDOW[1] - EVENT_WINDOW[0]

WINDOWS_TABLE = ChangeLogTable(
    "windows",
    "permno BIGINT, date DATE, ret DOUBLE, mkt_ret DOUBLE, ea_match_date DATE, ab_ev_ret DOUBLE, year INT",
    keys=["permno", "date"],
    sort_by=["year"],
)
DAY_COUNTS_TABLE = ChangeLogTable(
    "day_counts", "permno BIGINT, year INT, days BIGINT", keys=["permno", "year"]
)

_INPUT_COLUMNS = ["permno", "date", "ret", "mkt_ret", "year"]


class AbnormalReturnsStream(StreamJob):
    """Incrementally updates each security's window returns, recomputing windows affected by late-arriving rows.

    Stored daily rows are sorted by year. A small table of row counts identifies the years within one window of a
    batch, even across long trading halts, so a batch does not scan the full history.
    """

    tables = [WINDOWS_TABLE, DAY_COUNTS_TABLE]

    def __init__(
        self, spark: SparkSession, folder: str, market_index: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        # Safe to broadcast: the market index has at most one row per date, regardless of the number of securities.
        self.market = F.broadcast(select_market_returns(market_index))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return join_market_returns(
            compute_market_values(stream), self.market, "left_semi"
        ).select("permno", "date", "ret")

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        daily = self._with_market(batch)
        if self.log.is_empty():
            # Initial load: every window is new. Add date-derived columns after the shuffle by security.
            windows = add_window_returns(self._with_market(fan_out(batch, "permno")))
        else:
            existing = self._stored_near(daily).join(
                daily, WINDOWS_TABLE.keys, "left_anti"
            )
            incoming = daily.withColumn("arrived", F.lit(True))
            daily = materialize(
                incoming.unionByName(
                    existing.select(*_INPUT_COLUMNS, F.lit(False).alias("arrived"))
                )
            )
            is_affected = F.max("arrived").over(
                Window.partitionBy("permno")
                .orderBy("date")
                .rowsBetween(-WINDOW_LOOKBACK, 0)
            )
            windows = (
                add_window_returns(daily)
                .withColumn("affected", is_affected)
                .filter("affected")
            )
        return {
            WINDOWS_TABLE.name: windows.drop("arrived", "affected"),
            DAY_COUNTS_TABLE.name: daily.groupBy(*DAY_COUNTS_TABLE.keys).agg(
                F.count("*").alias("days")
            ),
        }

    def read(self) -> DataFrame:
        return super().read().select("permno", "date", "ea_match_date", "ab_ev_ret")

    def _with_market(self, daily: DataFrame) -> DataFrame:
        return (
            join_market_returns(daily, self.market)
            .withColumn("year", F.year("date"))
            .select(*_INPUT_COLUMNS)
        )

    def _stored_near(self, batch: DataFrame) -> DataFrame:
        """Read the stored security-years separated from one in the batch by fewer than ``WINDOW_LOOKBACK`` rows."""
        batch_keys = (
            batch.select(*DAY_COUNTS_TABLE.keys)
            .distinct()
            .withColumn("touched", F.lit(True))
        )
        buckets = batch_keys.agg(
            F.collect_set(self.log.bucket(WINDOWS_TABLE.name))
        ).first()[0]
        day_counts = (
            self.log.read(DAY_COUNTS_TABLE.name, buckets=buckets)
            .join(batch_keys, DAY_COUNTS_TABLE.keys, "full")
            .fillna(0, "days")
        )
        in_range = F.lit(False)
        for direction in (F.asc, F.desc):
            running_window = Window.partitionBy("permno").orderBy(direction("year"))
            running_total = F.sum("days").over(running_window)
            total_at_last_batch_year = F.max(
                F.when(F.col("touched"), running_total)
            ).over(running_window)
            in_range |= (
                running_total - F.col("days") - total_at_last_batch_year
                < WINDOW_LOOKBACK
            )
        required_keys = materialize(
            day_counts.withColumn("near", in_range)
            .filter("near")
            .select(*DAY_COUNTS_TABLE.keys)
        )
        in_required_years = F.col("year").isin(
            [row["year"] for row in required_keys.select("year").distinct().collect()]
        )

        def filter_required_keys(daily: DataFrame) -> DataFrame:
            return daily.filter(in_required_years).join(
                required_keys, DAY_COUNTS_TABLE.keys, "left_semi"
            )

        return self.log.read(WINDOWS_TABLE.name, filter_required_keys, buckets)
