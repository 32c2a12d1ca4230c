"""Buy-and-hold returns over long horizons.

The cost of a rolling product grows with the window length. This module uses cumulative log returns per security
instead, so the return over any horizon comes from the difference between two rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def holding_returns(panel: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute ``held``, an array of (``horizon``, ``days``, ``ab_ret``) structs, for each ``permno`` and ``date``.

    A position opens at that day's close and is held for ``horizon`` more rows or until the security's last row, so
    delistings are included. ``days`` is the actual holding period. ``ab_ret`` is compounded ``ret`` minus compounded
    ``mkt_ret``, or null if no days remain. If either return is missing on a day, both are treated as zero. A return
    of -1 or less is a total loss.
    """
    if not horizons or min(horizons) < 1:
        raise ValueError("there must be horizons, each of at least one day")
    security_window = Window.partitionBy("permno").orderBy("date")
    cumulative_window = security_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = security_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = F.struct(
        F.count("*").over(cumulative_window).alias("days"),
        _cumulative_log_return("ret", cumulative_window),
        _cumulative_log_return("mkt_ret", cumulative_window),
    )

    def build_horizon_struct(horizon: int) -> Column:
        entry_totals = F.col("_totals")
        exit_totals = F.coalesce(
            F.lead("_totals", horizon).over(security_window), "_final"
        )
        days_held = exit_totals["days"] - entry_totals["days"]
        security_return, market_return = (
            _gross_return(entry_totals[name], exit_totals[name])
            for name in ("ret", "mkt_ret")
        )
        fields = {
            "horizon": F.lit(horizon),
            "days": days_held,
            "ab_ret": F.when(days_held > 0, security_return - market_return),
        }
        return F.struct(*[column.alias(name) for name, column in fields.items()])

    with_totals = panel.withColumn("_totals", running_totals).withColumn(
        "_final", F.last("_totals").over(full_window)
    )
    return with_totals.select(
        "permno",
        "date",
        F.array(*map(build_horizon_struct, sorted(set(horizons)))).alias("held"),
    )


def _cumulative_log_return(return_col: str, cumulative_window: WindowSpec) -> Column:
    """Return the running sum of log returns. Total losses are counted separately because their log is undefined."""
    daily_return = F.when(
        F.isnotnull("ret") & F.isnotnull("mkt_ret"), F.col(return_col)
    ).otherwise(0.0)
    log_sum = F.sum(
        F.when(daily_return > -1, F.log1p(daily_return)).otherwise(0.0)
    ).over(cumulative_window)
    return F.struct(
        log_sum.alias("log"),
        F.count_if(daily_return <= -1).over(cumulative_window).alias("losses"),
    ).alias(return_col)


def _gross_return(entry_totals: Column, exit_totals: Column) -> Column:
    return F.when(exit_totals["losses"] > entry_totals["losses"], 0.0).otherwise(
        F.exp(exit_totals["log"] - entry_totals["log"])
    )
