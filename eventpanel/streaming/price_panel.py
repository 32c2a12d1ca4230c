"""A price-screened daily panel, updated incrementally from batch deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.calendar import STUDY_PERIOD, Period
from eventpanel.operators.measured import ProfiledTable
from eventpanel.runtime import scratch_scope
from eventpanel.sample.prices import PRICE_FLOOR, compute_market_values
from eventpanel.sources.changelog import ChangeLog, ChangeLogTable

DAYS_TABLE = ChangeLogTable(
    "days",
    "permno BIGINT, date DATE, ret DOUBLE, price DOUBLE, mve DOUBLE, cfacshr DOUBLE",
    sort_by=["date"],
)
PRICE_SCREEN_TABLE = ChangeLogTable(
    "screen", "permno BIGINT, min_price DOUBLE", keys=["permno"]
)


class PricePanel:
    """Daily rows within the period for securities whose minimum price across all deliveries exceeds the price floor.

    Each security's minimum price is stored separately, so a refresh never needs an earlier delivery. Rows for a
    security with no price yet are stored but excluded from reads. When a security fails the screen, its bucket is
    rewritten without its rows. A refresh reads and writes only the buckets of the securities in the delivery.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
    ) -> None:
        self.log = ChangeLog(spark, folder, [DAYS_TABLE, PRICE_SCREEN_TABLE])
        self.period = period

    def read(self) -> DataFrame:
        """Read the panel as of the last committed refresh."""
        eligible_securities = self.log.read(PRICE_SCREEN_TABLE.name).filter(
            F.col("min_price") > PRICE_FLOOR
        )
        return self.log.read(DAYS_TABLE.name).join(
            eligible_securities, "permno", "left_semi"
        )

    def refresh(self, delivery: DataFrame) -> bool:
        """Merge a delivery of raw daily rows and return whether anything changed. Existing days are not overwritten."""
        with scratch_scope(self.log.spark):
            prices = compute_market_values(delivery)
            bucket = self.log.bucket(DAYS_TABLE.name)
            date_in_period = F.when(self.period.contains("date"), F.col("date"))
            aggregates = [
                F.min("price").alias("delivered_price"),
                F.min(date_in_period).alias("first_day"),
            ]
            delivery_stats = ProfiledTable(
                prices.groupBy("permno").agg(*aggregates),
                totals={
                    "buckets": F.collect_set(bucket),
                    "first_day": F.min("first_day"),
                },
            )
            affected_buckets = delivery_stats.totals["buckets"]
            min_date = delivery_stats.totals["first_day"]
            stored_prices = self.log.read(
                PRICE_SCREEN_TABLE.name, buckets=affected_buckets
            ).withColumnRenamed("min_price", "stored_price")
            joined = delivery_stats.rows.join(stored_prices, "permno", "left")

            fails_screen = F.col("min_price") <= PRICE_FLOOR
            is_lower = F.expr("min_price IS DISTINCT FROM stored_price")
            newly_fails = fails_screen & F.expr(
                f"stored_price IS NULL OR stored_price > {PRICE_FLOOR}"
            )
            screen = ProfiledTable(
                joined.withColumn(
                    "min_price", F.least("delivered_price", "stored_price")
                ),
                totals={
                    "lowered": F.count_if(is_lower),
                    "rewrite": F.collect_set(F.when(newly_fails, bucket)),
                },
            )
            screen_upserts = screen.rows.filter(is_lower).select("permno", "min_price")
            daily = prices.filter(self.period.contains("date")).join(
                screen.rows.filter(fails_screen), "permno", "left_anti"
            )
            if min_date is None:
                # A delivery entirely outside the period only updates the screen, so avoid scanning it again.
                daily = daily.limit(0)
            if self.log.is_empty():
                self.log.append(
                    {DAYS_TABLE.name: daily, PRICE_SCREEN_TABLE.name: screen_upserts}
                )
                return True

            # Only stored rows on or after the delivery's earliest date can be duplicates, so skip older ones.
            existing = self.log.read(DAYS_TABLE.name, buckets=affected_buckets).filter(
                F.col("date") >= F.lit(min_date)
            )
            new_rows = daily.join(existing, ["permno", "date"], "left_anti")
            if not screen.totals["lowered"] and new_rows.isEmpty():
                return False
            self.log.append(
                {DAYS_TABLE.name: new_rows, PRICE_SCREEN_TABLE.name: screen_upserts},
                rewrite=screen.totals["rewrite"],
                keep={
                    DAYS_TABLE.name: lambda df: df.join(
                        screen.rows.filter(newly_fails), "permno", "left_anti"
                    )
                },
            )
            return True
