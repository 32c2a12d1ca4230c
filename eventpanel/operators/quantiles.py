"""Counts, moments and quantiles of one column per group."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.operators.ranking import running_total
from eventpanel.operators.skew import join_group_aggregates, size_aware
from eventpanel.runtime import get_max_group_rows, materialize

# Spark's quantile sketch has a rank error of at most n / SKETCH_ACCURACY. Brackets allow three times that error.
SKETCH_ACCURACY = 10_000
BRACKET_MARGIN = 3 / SKETCH_ACCURACY

_MOMENT_EXPRS = [
    "count({0}) AS n",
    "count(*) - count({0}) AS n_missing",
    "IF(min({0}) < max({0}), avg({0}), min({0})) AS mean",
    "CASE WHEN min({0}) < max({0}) THEN stddev_samp({0}) WHEN count({0}) > 1 THEN 0 END AS sd",
    "min({0}) AS minimum",
    "max({0}) AS maximum",
]


def percent_levels(*percents: float) -> dict[str, float]:
    """Return quantile levels keyed by their standard column names: 5 becomes ``{"q5": 0.05}``."""
    return {f"q{percent:g}".replace(".", "_"): percent / 100 for percent in percents}


def moment_aggregates(value: str) -> list[Column]:
    """Return ``n``, ``n_missing``, ``mean``, ``sd``, ``minimum`` and ``maximum``. Constant values give sd exactly 0."""
    return [F.expr(template.format(f"`{value}`")) for template in _MOMENT_EXPRS]


def summarise_approx(
    df: DataFrame, by: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Approximate :func:`summarise` in a single pass. Each quantile has a rank error of at most n/10,000."""
    sketch = F.percentile_approx(value, list(levels.values()), SKETCH_ACCURACY).alias(
        "_sketch"
    )
    quantiles = {name: F.col("_sketch")[index] for index, name in enumerate(levels)}
    return (
        df.groupBy(*by)
        .agg(*moment_aggregates(value), sketch)
        .withColumns(quantiles)
        .drop("_sketch")
    )


@size_aware
def summarise(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnLike,
    levels: Mapping[str, float],
    also: Sequence[Column] = (),
    *,
    spread: bool,
) -> DataFrame:
    """Compute :func:`moment_aggregates`, the extra aggregates in ``also`` and exact quantiles at ``levels`` per group.

    Quantiles use linear interpolation (type 7 of Hyndman and Fan, 1996). Nulls are counted but otherwise ignored;
    all other values must be finite.
    """
    if not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError("quantile levels must lie from 0 to 1")
    values_df = df.withColumn("_value", as_column(value).cast("double"))
    if spread:
        return _exact_quantiles_from_brackets(
            values_df, by, levels, [*moment_aggregates("_value"), *also]
        )
    return summarise_with_sorted_values(values_df, by, "_value", levels, also).drop(
        "sorted"
    )


def summarise_with_sorted_values(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Like :func:`summarise`, but also return each group's values as the array ``sorted``. Groups must fit in a task."""
    sorted_values = F.sort_array(F.collect_list(value)).alias("sorted")
    aggregated = df.groupBy(*by).agg(*moment_aggregates(value), *also, sorted_values)
    return aggregated.withColumns(
        {name: sorted_quantile("sorted", level) for name, level in levels.items()}
    )


def sorted_quantile(array_col: str, level: float) -> Column:
    """Return the exact quantile of the sorted array in ``array_col``, or null if the array is empty."""
    index, fraction = quantile_position_sql(f"CAST(size({array_col}) AS BIGINT)", level)
    return F.expr(
        interpolate_sql(
            f"get({array_col}, int({index}))",
            f"get({array_col}, int({index}) + 1)",
            fraction,
        )
    )


def quantile_position_sql(count: str, level: float) -> tuple[str, str]:
    """Return SQL for the integer and fractional parts of ``level * (count - 1)``, using integers to avoid rounding."""
    ratio = Fraction(level).limit_denominator(100_000)
    scaled = f"({count} - 1) * {ratio.numerator}"
    return (
        f"({scaled} DIV {ratio.denominator})",
        f"({scaled} % {ratio.denominator} / {ratio.denominator})",
    )


def interpolate_sql(low: str, high: str, fraction: str) -> str:
    """Return SQL that interpolates linearly from ``low`` to ``high`` by ``fraction``; ``low`` if ``high`` is null."""
    return f"IF({low} < {high}, (1 - {fraction}) * {low} + {fraction} * {high}, {low})"


def _exact_quantiles_from_brackets(
    values_df: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, float],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute exact quantiles of very large groups in two scans, shuffling only the values near each quantile.

    The first scan uses a sketch to find a narrow bracket around each level. The second counts each distinct value
    inside the brackets and collapses the rest into buckets, which is enough to find the value at each target rank.
    """
    edge_levels = [
        min(max(level + sign * BRACKET_MARGIN, 0.0), 1.0)
        for level in levels.values()
        for sign in (-1, 1)
    ]
    sketch = F.percentile_approx("_value", edge_levels, SKETCH_ACCURACY).alias("_edges")
    group_stats = materialize(values_df.groupBy(*by).agg(*aggregates, sketch))

    brackets = [
        (f"_edges[{2 * index}]", f"_edges[{2 * index + 1}]")
        for index in range(len(levels))
    ]
    in_bracket = " OR ".join(
        f"_value BETWEEN {low} AND {high}" for low, high in brackets
    )
    edges_below = ", ".join(
        f"IF({high} < _value, {high}, NULL)" for _, high in brackets
    )
    value_counts = (
        join_group_aggregates(
            values_df.select(*by, "_value").dropna(subset="_value"),
            group_stats.select(*by, "n", "_edges"),
            by,
            "left",
        )
        # Keep all values of a small group, where a bracket is narrower than one rank.
        .withColumn(
            "_lumped", F.expr(f"n >= {2 * SKETCH_ACCURACY} AND NOT ({in_bracket})")
        )
        .withColumn(
            "_value",
            F.expr(f"IF(_lumped, greatest(double('-inf'), {edges_below}), _value)"),
        )
        .groupBy(*by, "n", "_value", "_lumped")
        .agg(F.count("*").alias("_count"))
    )
    retained_fraction = 3 * BRACKET_MARGIN * len(levels)
    has_large_groups = not group_stats.filter(
        F.col("n") * retained_fraction > get_max_group_rows(values_df.sparkSession)
    ).isEmpty()
    ranked = running_total(
        value_counts,
        [*by, "n"],
        ["_value", "_lumped"],
        "_count",
        "_through",
        spread=has_large_groups,
    )

    def value_at(index: str) -> str:
        value = "IF(_lumped, raise_error('a quantile lies outside its sketched bracket'), _value)"
        return f"max(IF({index} >= _through - _count AND {index} < _through, {value}, NULL))"

    def quantile(level: float) -> Column:
        index, fraction = quantile_position_sql("n", level)
        return F.expr(
            interpolate_sql(value_at(index), value_at(f"{index} + 1"), fraction)
        )

    quantiles = ranked.groupBy(*by, "n").agg(
        *[quantile(level).alias(name) for name, level in levels.items()]
    )
    return join_group_aggregates(
        group_stats.drop("_edges"), quantiles.drop("n"), by, "left"
    )
