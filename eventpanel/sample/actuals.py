"""Match reported earnings to their announcement dates and securities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.calendar import Period
from eventpanel.functions.conditions import has_codes
from eventpanel.functions.numeric import finite_or_null, is_finite
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.range_join import join_valid_at
from eventpanel.operators.selection import resolve_duplicate_keys
from eventpanel.operators.skew import deduplicate_with_counts
from eventpanel.sample.links import ALL_SPANS, SPAN_BOUNDS, filter_linked_rows

# Vendor codes for standard consolidated filings, quarterly EPS in USD and a company's primary issue.
STANDARD_FILING_FILTER = {
    "indfmt": ("INDL",),
    "datafmt": ("STD",),
    "popsrc": ("D",),
    "consol": ("C",),
}
QUARTERLY_EPS_FILTER = {"measure": ("EPS",), "pdicity": ("QTR",), "curr_act": ("USD",)}
PRIMARY_ISSUE_ID = "01"

ANNOUNCEMENT_COLUMNS = ["ticker", "permno", "fpend_date", "ea_date", "actual_eps"]


def match_filings_to_tickers(
    filings: DataFrame, links: ProfiledTable, period: Period
) -> DataFrame:
    """Match each standard filing to its company's ticker as of the quarter end (``pends``).

    A filing with multiple matches is kept only if exactly one is to the primary issue. Quarters with conflicting
    filing versions are ambiguous regardless of their links and are dropped before the join.
    """
    quarter_keys = ["gvkey", "datadate"]
    version = F.struct("conm", "rdq", finite_or_null("ceqq").alias("ceqq"))
    unique_filings = (
        filings.filter(has_codes(STANDARD_FILING_FILTER) & period.contains("datadate"))
        .groupBy(*quarter_keys)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter("first = last")
        .select(*quarter_keys, "first.rdq", "first.ceqq")
    )
    link_ranges = links.rows.select("gvkey", "liid", "ticker", *SPAN_BOUNDS)
    may_be_skewed = links.may_be_crowded("gvkey")
    # Deduplicating links requires a shuffle, which is only worthwhile if a company may have many links.
    counted_links = (
        deduplicate_with_counts(link_ranges)
        if may_be_skewed
        else link_ranges.withColumn("copies", F.lit(1))
    )
    matches = join_valid_at(
        unique_filings, counted_links, ["gvkey"], "datadate", ALL_SPANS, may_be_skewed
    )
    resolved = resolve_duplicate_keys(
        matches.drop(*SPAN_BOUNDS),
        quarter_keys,
        F.col("liid") == PRIMARY_ISSUE_ID,
        weight="copies",
    )
    return resolved.select(
        "ticker", F.col("datadate").alias("pends"), "rdq", "ceqq"
    ).distinct()


def dated_actuals(
    actuals: DataFrame, filings: DataFrame, links: ProfiledTable, period: Period
) -> DataFrame:
    """Return quarterly earnings for linked tickers, taking ``ea_date`` from the filing or, if missing, the vendor."""
    quarterly_actuals = actuals.filter(
        has_codes(QUARTERLY_EPS_FILTER) & period.contains("pends") & is_finite("value")
    )
    linked_actuals = filter_linked_rows(quarterly_actuals, links, "ticker")
    return linked_actuals.join(filings, ["ticker", "pends"], "left").selectExpr(
        "ticker",
        "cname",
        "pends AS fpend_date",
        "value AS actual_eps",
        "ceqq",
        "coalesce(rdq, anndats) AS ea_date",
    )


def counted_announcements(actuals: DataFrame, links: ProfiledTable) -> DataFrame:
    """Map each dated actual's ticker to its security as of the quarter end.

    Return one row per announcement, where ``copies`` is its input row count times its number of distinct valid links.
    """
    unique_actuals = deduplicate_with_counts(
        actuals.select("ticker", "fpend_date", "ea_date", "actual_eps")
    )
    securities = links.rows.select("ticker", "permno", *SPAN_BOUNDS).distinct()
    matches = join_valid_at(
        unique_actuals,
        securities,
        ["ticker"],
        "fpend_date",
        ALL_SPANS,
        links.may_be_crowded("ticker"),
    )
    return matches.groupBy(*ANNOUNCEMENT_COLUMNS).agg(F.sum("copies").alias("copies"))
