"""Streaming queries that process all available files of a table and return the persisted result.

Rerunning a query with the same ``output`` processes only new files. A backlog is processed in micro-batches of
``files_per_batch`` files, so an interruption loses at most one batch of work.
"""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.runtime import new_scratch_path
from eventpanel.sources.parquet import read_table, read_table_stream
from eventpanel.streaming.abnormal_returns import AbnormalReturnsStream
from eventpanel.streaming.chain_monitor import ChainMonitor
from eventpanel.streaming.firm_lines import FirmRegressionStream
from eventpanel.streaming.forecasts import ConsensusStream

FILES_PER_BATCH = 1_000


def stream_consensus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the consensus per firm-quarter. Forecasts and revisions may arrive out of order."""
    job = ConsensusStream(spark, output or new_scratch_path(spark, "consensus"))
    return job.catch_up(
        read_table_stream(spark, data_dir, "forecasts", files_per_batch)
    )


def stream_abnormal_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Five-day abnormal returns, kept current while daily prices arrive and corrected when a day comes late."""
    market = read_table(spark, data_dir, "market_index")
    job = AbnormalReturnsStream(
        spark, output or new_scratch_path(spark, "abnormal-returns"), market
    )
    return job.catch_up(read_table_stream(spark, data_dir, "daily", files_per_batch))


def stream_firm_ols(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each firm's OLS earnings response as events arrive."""
    job = FirmRegressionStream(spark, output or new_scratch_path(spark, "firm-lines"))
    return job.catch_up(
        read_table_stream(spark, data_dir, "event_panel", files_per_batch)
    )


def stream_chain_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Summarise running MCMC chains in blocks of 100 iterations to help detect stuck or drifting chains."""
    job = ChainMonitor(spark, output or new_scratch_path(spark, "chain-monitor"))
    return job.catch_up(read_table_stream(spark, data_dir, "draws", files_per_batch))
