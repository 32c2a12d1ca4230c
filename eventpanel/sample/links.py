"""Point-in-time links between forecast tickers, securities and companies.

A span's ``fdate``, ``ldate`` and ``lname`` are its start date, end date and company name. The suffix ``_i`` marks
columns from the forecast vendor and ``_c`` marks columns from the exchange.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.calendar import count_days_inclusive
from eventpanel.functions.conditions import has_codes, recode
from eventpanel.functions.text import matches
from eventpanel.operators.cleaning import fill_missing
from eventpanel.operators.intervals import (
    collapse_intervals,
    generate_member_pairs,
    shared_days,
)
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.range_join import join_overlapping, join_valid_at, overlap
from eventpanel.operators.selection import semi_join
from eventpanel.operators.skew import join_many_to_many
from eventpanel.operators.windows import drop_contained_intervals

# Vendor codes for a valid primary link, the sentinel end date for open-ended links, and the alias ticker pattern.
VALID_LINK_FILTER = {
    "usedflag": (0, 1),
    "linktype": ("LU", "LC"),
    "linkprim": ("P", "C"),
}
OPEN_LINK_END = date(2030, 6, 30)
ALIAS_TICKER_PATTERN = "/[0-9]"

TICKER_SPAN = ("fdate_i", "ldate_i")
SECURITY_SPAN = ("fdate_c", "ldate_c")
COMPANY_SPAN = ("linkdt", "linkenddt")
ALL_SPANS = [COMPANY_SPAN, TICKER_SPAN, SECURITY_SPAN]
SPAN_BOUNDS = [bound for span in ALL_SPANS for bound in span]

_SPAN_AND_NAME_COLUMNS = [*TICKER_SPAN, *SECURITY_SPAN, "lname_i", "lname_c"]


def score_links(forecast_ids: DataFrame, security_names: DataFrame) -> DataFrame:
    """Match US tickers to securities on CUSIP and score each match.

    The score is 0 if the date ranges overlap, and 1 if they do not but the company names match. Other pairs are
    false matches and are dropped. For skewed CUSIPs, the join avoids generating them at all.
    """
    tickers = forecast_ids.filter("usfirm = 1 AND cusip IS NOT NULL").selectExpr(
        "ticker", "cusip", "sdates AS fdate_i", "sdates AS ldate_i", "cname AS lname_i"
    )
    securities = security_names.filter("ncusip IS NOT NULL").selectExpr(
        "permno",
        "ncusip AS cusip",
        "namedt AS fdate_c",
        "nameenddt AS ldate_c",
        "comnam AS lname_c",
    )
    ticker_spans = collapse_intervals(
        tickers, ["ticker", "cusip"], ["fdate_i"], ["ldate_i", "lname_i"]
    )
    security_spans = collapse_intervals(
        securities, ["permno", "cusip"], ["fdate_c"], ["ldate_c", "lname_c"]
    )
    profiled_spans = ProfiledTable(security_spans, [["cusip"]])
    spans_overlap = overlap(TICKER_SPAN, SECURITY_SPAN)
    if profiled_spans.may_be_crowded("cusip"):
        overlapping = join_overlapping(
            ticker_spans, profiled_spans.rows, ["cusip"], TICKER_SPAN, SECURITY_SPAN
        )
        pairs = overlapping.unionByName(
            _match_by_cusip_and_name(ticker_spans, profiled_spans.rows).filter(
                ~spans_overlap
            )
        )
    else:
        pairs = ticker_spans.join(profiled_spans.rows, "cusip").filter(
            spans_overlap | (~spans_overlap & F.expr("lname_i = lname_c"))
        )
    return pairs.select(
        "ticker",
        "permno",
        "cusip",
        *_SPAN_AND_NAME_COLUMNS,
        recode([(spans_overlap, 0)], 1).alias("score")
    )


def merge_links(scored_links: DataFrame) -> ProfiledTable:
    """Merge links into one span per ticker and security, excluding alias tickers."""
    spans = collapse_intervals(
        scored_links.filter(~matches("ticker", ALIAS_TICKER_PATTERN)),
        ["ticker", "permno"],
        least=["fdate_i", "fdate_c"],
        greatest=["ldate_i", "ldate_c", "lname_i", "lname_c"],
    )
    return ProfiledTable(spans, [["ticker"], ["permno"]])


def prune_links(merged_links: ProfiledTable) -> DataFrame:
    """Drop links whose ticker span is contained in the previous link's span, per ticker in ``permno`` order."""
    spread = False if merged_links.fits_task("ticker") else None
    pruned = drop_contained_intervals(
        merged_links.rows, ["ticker"], ["permno"], *TICKER_SPAN, spread=spread
    )
    return pruned.select("ticker", "permno", *_SPAN_AND_NAME_COLUMNS)


def filter_valid_company_links(company_links: DataFrame) -> DataFrame:
    """Keep valid primary company-security links, filling null end dates with ``OPEN_LINK_END``."""
    valid_links = company_links.filter(has_codes(VALID_LINK_FILTER)).dropna(
        subset="lpermno"
    )
    filled = fill_missing(valid_links, {"linkenddt": OPEN_LINK_END})
    return filled.select(
        "gvkey", "liid", F.col("lpermno").alias("permno"), *COMPANY_SPAN
    )


def link_companies(
    company_links: DataFrame, spans: DataFrame, hot_keys: bool = True
) -> DataFrame:
    """Join ticker-security spans to company links that have a null start date or cover either span's end date."""
    valid_links = filter_valid_company_links(company_links)
    end_date_cols = ["ldate_i", "ldate_c"]
    pairs = join_valid_at(
        spans,
        valid_links,
        ["permno"],
        end_date_cols,
        [COMPANY_SPAN],
        hot_keys,
        always=F.isnull("linkdt"),
    )
    return pairs.select(
        "gvkey", "liid", "permno", "ticker", *COMPANY_SPAN, *_SPAN_AND_NAME_COLUMNS
    )


def filter_linked_rows(df: DataFrame, links: ProfiledTable, key: str) -> DataFrame:
    """Keep rows whose ``key`` value appears in the link table."""
    return semi_join(df, links.rows, [key], links.may_be_crowded(key))


def compute_ticker_overlaps(spans: DataFrame) -> DataFrame:
    """For each pair of securities sharing a ticker, count the days each link is valid and the days they overlap."""
    overlap_start = F.expr(
        "IF(isnull(a.first_day) OR isnull(b.first_day), NULL, greatest(a.first_day, b.first_day))"
    )
    return generate_member_pairs(
        _select_validity_intervals(spans), ["ticker"], "permno"
    ).select(
        "ticker",
        F.col("a.permno").alias("permno_a"),
        F.col("b.permno").alias("permno_b"),
        count_days_inclusive("a.first_day", "a.last_day").alias("days_a"),
        count_days_inclusive("b.first_day", "b.last_day").alias("days_b"),
        count_days_inclusive(overlap_start, F.least("a.last_day", "b.last_day")).alias(
            "overlap_days"
        ),
    )


def count_ambiguous_days(spans: DataFrame) -> DataFrame:
    """Count each link's valid ``days`` and the ``shared_days`` on which its ticker also maps to another security."""
    with_shared_days = shared_days(
        _select_validity_intervals(spans),
        ["ticker"],
        "first_day",
        "last_day",
        "shared_days",
    )
    return with_shared_days.select(
        "ticker",
        "permno",
        count_days_inclusive("first_day", "last_day").alias("days"),
        "shared_days",
    )


def _match_by_cusip_and_name(
    ticker_spans: DataFrame, security_spans: DataFrame
) -> DataFrame:
    """Join tickers to securities on CUSIP and company name, excluding spans where both dates are null."""
    tickers = ticker_spans.dropna("all", subset=TICKER_SPAN).withColumn(
        "name", F.col("lname_i")
    )
    securities = security_spans.dropna("all", subset=SECURITY_SPAN).withColumn(
        "name", F.col("lname_c")
    )
    return join_many_to_many(tickers, securities, ["cusip", "name"]).drop("name")


def _select_validity_intervals(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        "ticker",
        "permno",
        "IF(fdate_i <= ldate_i AND fdate_c <= ldate_c, greatest(fdate_i, fdate_c), NULL) AS first_day",
        "least(ldate_i, ldate_c) AS last_day",
    )
