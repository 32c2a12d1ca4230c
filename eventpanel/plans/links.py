"""Queries on the links between forecast tickers, securities and companies."""

from pyspark.sql import DataFrame, SparkSession

from eventpanel.sample import EventStudy
from eventpanel.sample.links import count_ambiguous_days, compute_ticker_overlaps


def link_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tickers to securities on CUSIP: score 0 if date ranges overlap, 1 if they are disjoint but names match."""
    return EventStudy.from_folder(spark, data_dir).scored_links


def link_spans_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validity span per ticker and security, dropping aliases and spans contained in the previous one."""
    return EventStudy.from_folder(spark, data_dir).link_spans


def build_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company-security-ticker mapping table, with the validity interval of each component."""
    return EventStudy.from_folder(spark, data_dir).link_table


def reused_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit tickers that map to multiple securities, counting overlapping days for each pair of securities."""
    return compute_ticker_overlaps(EventStudy.from_folder(spark, data_dir).link_spans)


def ambiguous_link_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit ticker overlaps with one row per link, scaling linearly with the number of securities per ticker."""
    return count_ambiguous_days(EventStudy.from_folder(spark, data_dir).link_spans)
