"""The daily security panel and its event-window returns.

A security has at most one row per day, so its row count is bounded and it cannot become a hot key. The daily table
therefore stays partitioned by security through every step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventpanel.functions.calendar import Period, add_business_days
from eventpanel.functions.conditions import has_codes, in_ranges, recode
from eventpanel.functions.numeric import finite_or_null
from eventpanel.operators.intervals import count_overlaps
from eventpanel.operators.range_join import join_valid_at
from eventpanel.operators.selection import (
    find_groups_with_min_above,
    filter_by_group_min,
)
from eventpanel.operators.skew import fan_out
from eventpanel.operators.windows import trailing_product, with_trailing
from eventpanel.runtime import materialize, session_settings

# Common shares on the three main exchanges, excluding regulated and financial industries.
COMMON_SHARES_FILTER = {
    "shrcd": (10, 11),
    "exchcd": (1, 2, 3),
    "primexch": ("N", "A", "Q"),
}
EXCLUDED_INDUSTRIES = [(4400, 5500), (6000, 6500)]

# A security must always trade above the price floor. An unknown delisting return is treated as a total loss.
PRICE_FLOOR = 1.0
UNKNOWN_DELISTING_RETURN = -1.0

# Start and end of the return window, as trading-day offsets from the announcement.
EVENT_WINDOW = (-1, 3)

PRICE_COLUMNS = ["permno", "date", "ret", "price", "mve", "cfacshr"]

# Lets a join on security and date reuse an existing partitioning by security alone.
CO_PARTITION_CONFIG = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def compute_market_values(daily: DataFrame) -> DataFrame:
    """Clean daily rows and compute absolute ``price`` (a negative price denotes a quote) and market value ``mve``."""
    price = F.abs(finite_or_null("prc"))
    return daily.select(
        "permno",
        "date",
        finite_or_null("ret").alias("ret"),
        price.alias("price"),
        (price * finite_or_null("shrout")).alias("mve"),
        finite_or_null("cfacshr").alias("cfacshr"),
    )


def select_market_returns(market_index: DataFrame) -> DataFrame:
    """Select the market return ``mkt_ret`` for each trading day."""
    return market_index.select("date", finite_or_null("vwretd").alias("mkt_ret"))


def join_market_returns(
    days: DataFrame, market_returns: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join :func:`select_market_returns` on epoch day, which needs a much smaller hash table than a date key."""
    returns_by_epoch_day = market_returns.select(
        F.unix_date("date").alias("_day"), "mkt_ret"
    )
    return days.join(
        returns_by_epoch_day, F.unix_date("date") == F.col("_day"), how
    ).drop("_day")


def fill_delisting_returns(prices: DataFrame, delist: DataFrame) -> DataFrame:
    """Fill a null ``ret`` from that day's delisting record, and record each return's source in ``ret_source``.

    Non-null returns are left unchanged and are not compounded with the delisting return.
    """
    delistings = delist.groupBy("permno").agg(
        F.map_from_entries(
            F.collect_list(F.struct("dlstdt", finite_or_null("dlret")))
        ).alias("_records")
    )
    delisting_return = F.expr("try_element_at(_records, date)")
    is_delisting_date = F.expr("map_contains_key(_records, date) IS TRUE")
    return_source = recode(
        [
            (F.isnotnull("ret"), "daily"),
            (F.isnotnull(delisting_return), "delist"),
            (is_delisting_date, "default"),
        ],
        "missing",
    )
    filled_return = F.coalesce(
        "ret", delisting_return, F.when(is_delisting_date, UNKNOWN_DELISTING_RETURN)
    )
    filled = prices.join(delistings, "permno", "left").withColumns(
        {"ret": filled_return, "ret_source": return_source}
    )
    return filled.select(*prices.columns, "ret_source")


def filter_security_days(
    days: DataFrame, lookup_keys: DataFrame, day: str
) -> DataFrame:
    """Semi-join ``days`` to ``lookup_keys`` on security and ``day``, and materialize the result."""
    with session_settings(days.sparkSession, CO_PARTITION_CONFIG):
        return materialize(
            days.join(
                lookup_keys.select("permno", day).distinct(),
                ["permno", day],
                "left_semi",
            )
        )


def screen_prices(prices: DataFrame, period: Period) -> DataFrame:
    """The period's rows of securities that never fell to the price floor, inside the period or outside it."""
    return filter_by_group_min(
        prices, ["permno"], "price", PRICE_FLOOR, "min_price"
    ).filter(period.contains("date"))


def build_eligible_spans(listings: DataFrame, daily: DataFrame) -> DataFrame:
    """Build non-overlapping spans in which a security that passes the price screen was a listed common share.

    ``copies`` is the number of listings that cover the span.
    """
    common_shares = listings.filter(
        has_codes(COMMON_SHARES_FILTER) & ~in_ranges("siccd", EXCLUDED_INDUSTRIES)
    )
    screened_securities = find_groups_with_min_above(
        compute_market_values(daily), ["permno"], "price", PRICE_FLOOR, "min_price"
    )
    return count_overlaps(common_shares, ["permno"], "namedt", "nameendt").join(
        screened_securities, "permno", "left_semi"
    )


def counted_panel(
    daily: DataFrame,
    delist: DataFrame,
    market_index: DataFrame,
    spans: DataFrame,
    period: Period,
) -> DataFrame:
    """Build one row per security and trading day in ``period`` within :func:`build_eligible_spans`, with ``copies``."""
    days = compute_market_values(daily.filter(period.contains("date"))).join(
        select_market_returns(market_index), "date"
    )
    eligible_days = join_valid_at(
        days, spans, ["permno"], "date", [("namedt", "nameendt")], hot_keys=False
    )
    return fill_delisting_returns(eligible_days, delist).select(
        *PRICE_COLUMNS, "mkt_ret", "copies"
    )


def build_panel_by_security(
    daily: DataFrame,
    delist: DataFrame,
    market_index: DataFrame,
    spans: DataFrame,
    period: Period,
) -> DataFrame:
    """Build :func:`counted_panel` partitioned by security, for window functions over the full panel.

    The market return is the same for all securities, so it is joined after the shuffle. Its size is bounded by the
    number of trading days, so Spark can broadcast it. Delisting returns are also filled after the shuffle: if that
    join triggered the shuffle, adaptive query execution would coalesce the small partitions into larger tasks.
    """
    panel = counted_panel(
        daily, delist.limit(0), market_index.dropDuplicates(["date"]), spans, period
    )
    filled = fill_delisting_returns(fan_out(panel.drop("mkt_ret"), "permno"), delist)
    return join_market_returns(filled, select_market_returns(market_index)).select(
        *panel.columns
    )


def add_window_returns(
    days: DataFrame,
    event_window: tuple[int, int] = EVENT_WINDOW,
    order: tuple[str, ...] = ("date",),
    by: tuple[str, ...] = ("permno",),
) -> DataFrame:
    """Add ``ab_ev_ret``, compounded ``ret`` minus compounded ``mkt_ret`` over the window ending at each row.

    ``ea_match_date`` is the announcement date that corresponds to the window. Windows are row-based but that date
    is offset in weekdays, so a holiday shifts the window.
    """
    window_length = event_window[1] - event_window[0] + 1
    return with_trailing(
        days,
        by,
        order,
        window_length,
        lambda window_spec: _window_return_exprs(window_spec, event_window),
        spread=False,
    )


def compute_weighted_window_returns(
    panel: DataFrame, event_window: tuple[int, int] = EVENT_WINDOW
) -> DataFrame:
    """Apply :func:`add_window_returns` to a weighted panel, treating each of a day's ``copies`` as a separate row."""
    returns = add_window_returns(
        _explode_duplicates(panel, event_window[1] - event_window[0] + 1),
        event_window,
        ("date", "_nth"),
    )
    return returns.select(
        "permno", "date", "price", "ea_match_date", "ab_ev_ret", "copies"
    )


def compute_returns_by_window_length(
    panel: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Compute weighted window returns for each ``window_length`` in one pass. All windows share a start offset."""
    window_spec = Window.partitionBy("permno").orderBy("date", "_nth")
    start_offset = EVENT_WINDOW[0]

    def build_window_struct(length: int) -> Column:
        fields = {
            "window_length": F.lit(length),
            **_window_return_exprs(
                window_spec, (start_offset, start_offset + length - 1)
            ),
        }
        return F.struct(*[column.alias(name) for name, column in fields.items()])

    with_windows = _explode_duplicates(panel, max(lengths)).withColumn(
        "_windows", F.array(*map(build_window_struct, lengths))
    )
    return with_windows.select("permno", "date", F.inline_outer("_windows"), "copies")


def _window_return_exprs(
    window_spec: WindowSpec, event_window: tuple[int, int]
) -> dict[str, Column]:
    security_return, market_return = (
        trailing_product(
            1 + F.col(name), window_spec, event_window[1] - event_window[0] + 1
        )
        for name in ("ret", "mkt_ret")
    )
    return {
        "ea_match_date": add_business_days("date", -event_window[1]),
        "ab_ev_ret": security_return - market_return,
    }


def _explode_duplicates(panel: DataFrame, window_length: int) -> DataFrame:
    """Explode each row's ``copies`` into at most ``window_length`` rows, numbered by ``_nth``.

    Once a single day fills the window, further duplicates of that day produce the same return. The last exploded
    row therefore carries the remaining count in ``copies``.
    """
    exploded = panel.withColumn(
        "_nth", F.expr(f"explode(sequence(1L, least(copies, {window_length})))")
    )
    return exploded.withColumn(
        "copies", F.expr(f"IF(_nth = {window_length}, copies - {window_length - 1}, 1)")
    )
