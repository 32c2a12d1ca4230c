"""Earnings surprises and their abnormal returns.

For functions that accept ``spread``, pass False when each group, or the whole input, is known to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.calendar import add_business_days, next_business_day
from eventpanel.functions.conditions import has_codes
from eventpanel.functions.numeric import scaled_surprise
from eventpanel.operators.cleaning import trim_quantiles
from eventpanel.operators.range_join import join_valid_at
from eventpanel.operators.ranking import add_dense_id
from eventpanel.operators.reshape import union_with_source_label, union_tables
from eventpanel.operators.summaries import six_number_summary
from eventpanel.runtime import create_local_df, materialize
from eventpanel.sample.actuals import ANNOUNCEMENT_COLUMNS, STANDARD_FILING_FILTER
from eventpanel.sample.forecasts import compute_median_forecast
from eventpanel.sample.links import COMPANY_SPAN, filter_valid_company_links
from eventpanel.sample.prices import (
    EVENT_WINDOW,
    compute_weighted_window_returns,
    select_market_returns,
    compute_market_values,
    filter_security_days,
    add_window_returns,
)

# Weekday offset from the announcement to the price used to scale surprises, just before the event window.
PRICE_OFFSET = -2

SURPRISE_COLUMNS = [
    *ANNOUNCEMENT_COLUMNS,
    "median_fcast_eps",
    "num_forecasts",
    "two_days_bef_ea",
    "price",
    "earn_surp",
]
EVENT_COLUMNS = [*SURPRISE_COLUMNS, "ea_match_date", "ab_ev_ret"]


def compute_event_consensus(
    fresh_forecasts: DataFrame,
    count_conditions: dict[str, Column] | None = None,
    spread: bool | None = None,
) -> DataFrame:
    """Compute the median and count of fresh forecasts per announcement. Any null forecast makes the median null.

    ``count_conditions`` defines extra conditional counts by column name. ``copies`` weights counts but not the median.
    """
    count_conditions = {"num_forecasts": F.lit(True), **(count_conditions or {})}
    count_exprs = [
        F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    ]
    return compute_median_forecast(
        fresh_forecasts, ANNOUNCEMENT_COLUMNS, count_exprs, spread
    ).select(*ANNOUNCEMENT_COLUMNS, "median_fcast_eps", *count_conditions)


def event_days(announcements: DataFrame, panel: DataFrame) -> DataFrame:
    """Select the rows with each announcement's prior price or window return in a single pass over the panel."""
    # Rows are keyed by their window's announcement date, so convert the price date to the same join key.
    price_match_date = add_business_days("ea_date", PRICE_OFFSET - EVENT_WINDOW[1])
    match_dates = F.explode(
        F.array(next_business_day("ea_date"), price_match_date)
    ).alias("ea_match_date")
    return filter_security_days(
        compute_weighted_window_returns(panel),
        announcements.select("permno", match_dates),
        "ea_match_date",
    )


def counted_surprises(consensus: DataFrame, daily_rows: DataFrame) -> DataFrame:
    """Scale each surprise by the price exactly two weekdays before the announcement, dropping rows with no price."""
    with_price_date = consensus.withColumn(
        "two_days_bef_ea", add_business_days("ea_date", PRICE_OFFSET)
    )
    prices = daily_rows.groupBy(
        "permno", F.expr("date AS two_days_bef_ea"), "price"
    ).agg(F.sum("copies").alias("copies"))
    with_price = with_price_date.join(prices, ["permno", "two_days_bef_ea"])
    surprise = scaled_surprise("actual_eps", "median_fcast_eps", "price")
    return (
        with_price.withColumn("earn_surp", surprise)
        .dropna(subset="earn_surp")
        .select(*SURPRISE_COLUMNS, "copies")
    )


def join_abnormal_returns(surprises: DataFrame, daily_rows: DataFrame) -> DataFrame:
    """Join each announcement to its event-window abnormal return, rolling weekend announcements forward to Monday."""
    with_match_date = surprises.withColumn(
        "ea_match_date", next_business_day("ea_date")
    )
    window_returns = daily_rows.selectExpr(
        "permno", "ea_match_date", "ab_ev_ret", "copies AS _windows"
    )
    joined = with_match_date.join(
        window_returns.dropna(subset="ab_ev_ret"), ["permno", "ea_match_date"]
    )
    return joined.selectExpr(*EVENT_COLUMNS, "copies * _windows AS copies")


def trim_outlier_events(events: DataFrame, spread: bool = True) -> DataFrame:
    """Drop events whose surprise or return is in the top or bottom 1%."""
    return trim_quantiles(events, ["earn_surp", "ab_ev_ret"], spread=spread)


def assign_firm_ids(events: DataFrame, spread: bool = True) -> DataFrame:
    """Add ``firm_id``, a dense ID from 1 to the number of distinct tickers."""
    return add_dense_id(events, "ticker", "firm_id", spread)


def forecast_errors(surprises: DataFrame, spread: bool = True) -> DataFrame:
    """Compute six-number summaries of actual minus consensus EPS, per announcement year and for ``period`` 'all'."""
    periods = F.explode(F.array(F.year("ea_date").cast("string"), F.lit("all"))).alias(
        "period"
    )
    errors = surprises.select(periods, F.expr("actual_eps - median_fcast_eps AS error"))
    # The placeholder has a null error and is not counted, but it guarantees an 'all' row when the input is empty.
    placeholder = create_local_df(surprises.sparkSession, [{"period": "all"}])
    return six_number_summary(
        union_tables(errors, placeholder), "error", ["period"], spread
    ).drop("n_missing")


def attrition(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Count the rows, tickers and firm-quarters of each named stage, weighting rows by ``copies`` if present."""

    def select_keys(stage: DataFrame) -> DataFrame:
        return stage.selectExpr(
            "ticker",
            "fpend_date",
            "copies" if "copies" in stage.columns else "1L AS copies",
        )

    combined = union_with_source_label(
        {step: select_keys(stage) for step, (_, stage) in enumerate(stages, 1)}, "step"
    )
    counts = (
        combined.groupBy("step", "ticker")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count_distinct("fpend_date").alias("n_quarters"),
        )
        .groupBy("step")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_tickers"),
            F.sum("n_quarters").alias("n_quarters"),
        )
    )
    stage_names = [
        {"step": step, "stage": name} for step, (name, _) in enumerate(stages, 1)
    ]
    return (
        create_local_df(combined.sparkSession, stage_names, "step INT, stage STRING")
        .join(counts, "step", "left")
        .fillna(0)
    )


def compute_filing_returns(
    filings: DataFrame,
    company_links: DataFrame,
    daily: DataFrame,
    market_index: DataFrame,
) -> DataFrame:
    """Compute the prior price and abnormal return for each announced standard filing, or null if days are missing."""
    keys = ["gvkey", "datadate", "rdq", "permno"]
    announced_filings = (
        filings.filter(has_codes(STANDARD_FILING_FILTER))
        .dropna(subset="rdq")
        .select(*keys[:3])
        .distinct()
    )
    links = filter_valid_company_links(company_links).drop("liid").distinct()
    events = materialize(
        join_valid_at(announced_filings, links, ["gvkey"], "datadate", [COMPANY_SPAN])
        .select(*keys)
        .distinct()
        .withColumns(
            {
                "ea_match_date": next_business_day("rdq"),
                "_priced": add_business_days("rdq", PRICE_OFFSET),
            }
        )
        .withColumn("_closed", add_business_days("ea_match_date", EVENT_WINDOW[1]))
    )
    market = select_market_returns(market_index).withColumn("market_day", F.lit(True))
    securities = events.select("permno").distinct()
    panel = (
        compute_market_values(daily)
        .join(market, "date", "left")
        .join(securities, "permno")
        .repartition("permno")
    )
    # Dates missing from the market index still supply a price, but are excluded from the market-day windows.
    window_returns = add_window_returns(panel, by=("permno", "market_day"))
    lookup_keys = events.select(
        "permno", F.explode(F.array("_priced", "_closed")).alias("date")
    )
    daily_rows = filter_security_days(
        window_returns.select("permno", "date", "price", "market_day", "ab_ev_ret"),
        lookup_keys,
        "date",
    )
    prices = daily_rows.selectExpr("permno", "date AS _priced", "price")
    returns = daily_rows.filter("market_day").selectExpr(
        "permno", "date AS _closed", "ab_ev_ret"
    )
    return (
        events.join(prices, ["permno", "_priced"], "left")
        .join(returns, ["permno", "_closed"], "left")
        .select(*keys, "price", "ea_match_date", "ab_ev_ret")
    )
