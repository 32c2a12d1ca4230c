"""Probability density functions for the distributions used in the study."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column

LOG_TWO_PI = math.log(2 * math.pi)


def normal_log_density(
    value: ColumnLike, mean: Column | float, sd: Column | float
) -> Column:
    """Return the normal log density, which stays accurate where the density itself underflows."""
    z_score = (as_column(value) - mean) / sd
    return -0.5 * (z_score * z_score + LOG_TWO_PI) - F.log(F.lit(sd))


def exponential_log_density(value: ColumnLike, rate: Column | float) -> Column:
    """Return the exponential log density, or null for negative values, which are outside the support."""
    value = as_column(value)
    return F.when(value >= 0, F.log(F.lit(rate)) - value * rate)


def normal_density(
    value: ColumnLike, mean: Column | float, sd: Column | float
) -> Column:
    """Return the normal density."""
    return F.exp(normal_log_density(value, mean, sd))


def exponential_density(value: ColumnLike, rate: Column | float) -> Column:
    """Return the exponential density, which is 0 for negative values."""
    return F.when(as_column(value) < 0, 0.0).otherwise(
        F.exp(exponential_log_density(value, rate))
    )
