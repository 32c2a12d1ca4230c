"""Student's t tail probabilities as native arithmetic expressions, so they run in whole-stage code generation.

The two-tailed probability is the incomplete beta function I(x; df/2, 1/2) at the odds x / (1 - x) = df / t^2, and the
central mass is I(1 - x; 1/2, df/2). Each row uses the form whose continued fraction converges faster. Because one
parameter is always 1/2, a fixed depth suffices for all degrees of freedom. In the tails all terms are positive, which
avoids catastrophic cancellation.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column

# The central mass is computed when t^2 is below both this limit and the degrees of freedom.
CENTRAL_REGION_LIMIT = 10.0
CONTINUED_FRACTION_DEPTH = 28

# The coefficients of 1/s, 1/s^3, ... in the asymptotic series of ln(Gamma(s + 1/2) / Gamma(s) / sqrt(s)).
GAMMA_RATIO_SERIES = (-1 / 8, 1 / 192, -1 / 640, 17 / 14336, -31 / 18432, 691 / 180224)
GAMMA_RATIO_SHIFT = 8


def add_t_p_values(
    df: DataFrame, statistic: ColumnLike = "statistic", dof: ColumnLike = "df"
) -> DataFrame:
    """Add the two-sided (``p_value``) and upper-tail (``p_upper``) p-values of the t ``statistic``.

    Both are accurate to ten significant digits, even in the extreme tails. The degrees of freedom ``dof`` may be
    fractional. Both p-values are null unless ``dof`` is positive and the statistic is present.
    """
    # Use NaN instead of null, because null checks would make the generated code too large for the JVM to compile.
    statistic = as_column(statistic)
    nan = F.lit(math.nan)
    t_squared = F.pow(statistic, 2)
    valid_dof = F.when(as_column(dof) > 0, as_column(dof).cast("double"))
    is_central = t_squared < F.least(valid_dof, F.lit(CENTRAL_REGION_LIMIT))
    half_dof = F.coalesce(valid_dof / 2, nan)
    odds = F.when(is_central, F.try_divide(t_squared, valid_dof)).otherwise(
        F.try_divide(valid_dof, t_squared)
    )
    # Use separate columns so these are evaluated once, not at every level of the continued fraction.
    beta_args = {
        "_half_df": half_dof,
        "_a": F.when(is_central, 0.5).otherwise(half_dof),
        "_b": F.when(is_central, half_dof).otherwise(0.5),
        "_odds": F.coalesce(odds, nan),
    }
    mass_sql = f"IF(_odds = 0, 0D, {_incomplete_beta_sql('_odds', '_a', '_b')}) * {_reciprocal_beta_sql('_half_df')}"
    return (
        df.withColumns(beta_args)
        .withColumn("_mass", F.expr(f"nanvl({mass_sql}, NULL)"))
        .withColumn(
            "p_value", F.when(is_central, 1 - F.col("_mass")).otherwise(F.col("_mass"))
        )
        .withColumn(
            "p_upper",
            F.when(statistic >= 0, F.col("p_value") / 2).otherwise(
                1 - F.col("p_value") / 2
            ),
        )
        .drop(*beta_args, "_mass")
    )


def _incomplete_beta_sql(odds: str, a: str, b: str) -> str:
    """Build SQL for B(x; a, b) = x^a (1 - x)^(b - 1) 2F1(1 - b, 1; a + 1; -odds) / a via Gauss's continued fraction."""

    def add_level(denominator: str, depth: int) -> str:
        k = depth // 2
        factor = (
            f"({k + 1}D - {b}) * ({a} + {k}D)"
            if depth % 2
            else f"{k}D * ({a} + {b} + {k - 1}D)"
        )
        return f"{a} + {depth - 1}D + {factor} * {odds} / ({denominator})"

    fraction = reduce(
        add_level,
        range(CONTINUED_FRACTION_DEPTH, 0, -1),
        f"{a} + {CONTINUED_FRACTION_DEPTH}D",
    )
    return f"exp((1D - {b}) * log1p({odds}) - {a} * log1p(1D / {odds})) / ({fraction})"


def _reciprocal_beta_sql(a: str) -> str:
    """Build SQL for 1 / B(a, 1/2). The series uses a shifted argument for accuracy; a recurrence undoes the shift."""
    shifted = f"({a} + {GAMMA_RATIO_SHIFT}D)"
    series = reduce(
        lambda acc, coef: f"{coef!r}D + ({acc}) / ({shifted} * {shifted})",
        reversed(GAMMA_RATIO_SERIES),
        "0D",
    )
    recurrence = " * ".join(
        f"({a} + {step}D) / ({a} + {step}.5D)" for step in range(GAMMA_RATIO_SHIFT)
    )
    return f"(sqrt({shifted} / pi()) * exp(({series}) / {shifted}) * {recurrence})"
