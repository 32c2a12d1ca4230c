"""Idempotent jobs that merge one batch of vendor data into a stored table."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.functions.calendar import STUDY_PERIOD, Period
from eventpanel.reporting import log
from eventpanel.sources.parquet import validate_table_schemas, read_table
from eventpanel.streaming.forecasts import LatestForecastStore
from eventpanel.streaming.price_panel import PricePanel


def merge_forecasts_job(
    spark: SparkSession, data_dir: str, output: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Upsert a batch of forecasts into the stored table of each broker's latest forecast."""
    validate_table_schemas(spark, data_dir, "forecasts")
    forecast_store = LatestForecastStore(spark, output, period)
    if not forecast_store.merge(read_table(spark, data_dir, "forecasts")):
        log.info("the delivery holds no new forecast")
    return forecast_store.read()


def refresh_prices_job(
    spark: SparkSession, data_dir: str, output: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Merge a batch of daily prices into the stored panel and remove securities that now fail the price screen."""
    validate_table_schemas(spark, data_dir, "daily")
    panel = PricePanel(spark, output, period)
    if not panel.refresh(read_table(spark, data_dir, "daily")):
        log.info("the delivery changes nothing in the panel")
    return panel.read()
