"""Per-group co-moments: the count, means and centred cross products of any number of columns.

These are stored as ``n``, ``means`` and ``scatter`` (the upper triangle of the scatter matrix in row-major order).
Centring preserves precision when the means are large, and partial co-moments can be merged into overall ones.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.functions.conditions import all_of
from eventpanel.functions.numeric import is_finite

COMOMENT_COLUMNS = ["n", "means", "scatter"]


def compute_comoments(
    df: DataFrame, by: Sequence[str], columns: Sequence[ColumnLike]
) -> DataFrame:
    """Compute per-group co-moments over rows where all ``columns`` are finite, using map-side partial aggregation."""
    value_cols = {
        f"_column{index}": as_column(column).cast("double")
        for index, column in enumerate(columns)
    }
    valid_df = df.withColumns(value_cols).filter(
        all_of([is_finite(name) for name in value_cols])
    )
    cross_products = [
        F.covar_pop(*pair) * F.count("*")
        for pair in combinations_with_replacement(value_cols, 2)
    ]
    agg_exprs = [
        F.count("*"),
        F.array(*map(F.avg, value_cols)),
        F.array(*cross_products),
    ]
    return valid_df.groupBy(*by).agg(
        *[expr.alias(name) for expr, name in zip(agg_exprs, COMOMENT_COLUMNS)]
    )


def leave_fold_out_comoments(
    comoments_df: DataFrame,
    by: Sequence[str],
    fold: str,
    folds: Sequence[int],
    num_columns: int,
) -> DataFrame:
    """For each group and each of ``folds``, merge the co-moments of all other folds.

    ``comoments_df`` holds the co-moments of ``num_columns`` columns per group and fold. A fold is omitted for a group
    that has no rows in any other fold. Partial co-moments are always summed, never subtracted from the total.
    """

    def build_sum_sql(term: str) -> str:
        return f"aggregate(cells, 0D, (so_far, cell) -> so_far + {term})"

    means = [
        build_sum_sql(f"cell.n * cell.means[{index}]") + " / n"
        for index in range(num_columns)
    ]
    deviations = [
        f"(cell.means[{index}] - means[{index}])" for index in range(num_columns)
    ]
    pairs = enumerate(combinations_with_replacement(deviations, 2))
    scatter = [
        build_sum_sql(f"cell.scatter[{index}] + cell.n * {left} * {right}")
        for index, (left, right) in pairs
    ]
    return (
        comoments_df.groupBy(*by)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col(fold).alias("part"), *COMOMENT_COLUMNS))
            ).alias("cells")
        )
        .withColumn(fold, F.explode(F.lit(list(folds))))
        .withColumn(
            "cells",
            F.filter("cells", lambda cell: ~cell["part"].eqNullSafe(F.col(fold))),
        )
        .filter("size(cells) > 0")
        .withColumn("n", F.expr(f"bigint({build_sum_sql('cell.n')})"))
        .withColumn("means", F.array(*map(F.expr, means)))
        .select(
            *by, fold, "n", "means", F.array(*map(F.expr, scatter)).alias("scatter")
        )
    )
