"""Posterior summaries of finite draws, with chains pooled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.operators.quantiles import (
    summarise_with_sorted_values,
    percent_levels,
    sorted_quantile,
    summarise,
)
from eventpanel.operators.skew import join_group_aggregates, size_aware
from eventpanel.runtime import materialize

# Scales the median absolute deviation so that it estimates the standard deviation of a normal distribution.
MAD_SCALE = 1.4826

SUMMARY_LEVELS = percent_levels(5, 25, 75, 95)


@size_aware
def posterior_summary(
    draws: DataFrame, by: Sequence[str], *, spread: bool
) -> DataFrame:
    """Compute each group's count, mean, median, standard deviation, scaled median absolute deviation and quantiles."""
    levels = {"median": 0.5, **SUMMARY_LEVELS}
    if spread:
        summary = materialize(summarise(draws, by, "value", levels, spread=True))
        with_median = join_group_aggregates(
            draws, summary.select(*by, "median"), by, "left"
        )
        unscaled_mad = summarise(
            with_median,
            by,
            F.expr("abs(value - median)"),
            {"distance": 0.5},
            spread=True,
        )
        summary = join_group_aggregates(
            summary, unscaled_mad.select(*by, "distance"), by
        )
    else:
        summary = (
            summarise_with_sorted_values(draws, by, "value", levels)
            .withColumn(
                "distances",
                F.expr("sort_array(transform(sorted, value -> abs(value - median)))"),
            )
            .withColumn("distance", sorted_quantile("distances", 0.5))
        )
    return summary.selectExpr(
        *by,
        "n",
        "mean",
        "median",
        "sd",
        f"{MAD_SCALE}D * distance AS mad",
        *SUMMARY_LEVELS,
    )


def credible_interval(
    draws: DataFrame, by: Sequence[str], percent: float = 90, threshold: float = 0.0
) -> DataFrame:
    """Compute each group's equal-tailed interval, its ``width``, and the share of draws at or below ``threshold``."""
    levels = percent_levels((100 - percent) / 2, (100 + percent) / 2)
    lower_col, upper_col = levels
    share = F.avg((F.col("value") <= threshold).cast("double")).alias(
        "share_at_or_below"
    )
    width = F.expr(f"greatest({upper_col} - {lower_col}, 0) AS width")
    return summarise(draws, by, "value", levels, [share]).select(
        *by, "n", lower_col, upper_col, width, "share_at_or_below"
    )
