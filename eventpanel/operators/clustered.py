"""Cluster-robust tests of a pooled OLS slope, for correlated rows such as events from the same firm or year.

The sandwich estimator allows arbitrary error correlation within a cluster (Liang and Zeger, 1986). Multiway clustering
uses inclusion-exclusion (Cameron, Gelbach and Miller, 2011). The input is scanned twice, once to fit the regression
and once to compute the scores, and all clusterings share a single shuffle of partial sums.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.operators.cleaning import drop_missing
from eventpanel.operators.ols import fit_ols, add_t_test
from eventpanel.operators.skew import join_group_aggregates
from eventpanel.runtime import materialize


def clustered_slope_tests(
    df: DataFrame, x: str, y: str, clusterings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Test the OLS slope of ``y`` on ``x`` against 0, returning one row per named ``clustering``.

    Each clustering is a list of columns. Rows that match on any of them may be correlated, and null is treated as a
    regular value. Clustering on a unique key corrects for heteroskedasticity only. ``clusters`` is the smallest
    distinct count among the columns, and the test has ``clusters - 1`` degrees of freedom. The standard error is null
    if the classical standard error is null, if there is only one cluster, or if the multiway variance estimate is not
    positive. The result is empty if there are no valid rows.
    """
    if not clusterings or not all(clusterings.values()):
        raise ValueError("there must be clusterings, each of at least one column")
    subsets = sorted(
        {
            subset
            for columns in clusterings.values()
            for subset in _non_empty_subsets(columns)
        }
    )
    keys = sorted({column for subset in subsets for column in subset})

    def in_grouping_set(subset: tuple[str, ...]) -> Column:
        return F.col("_subset") == sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in subset
        )

    def signed_sum_of_squares(subset: tuple[str, ...]) -> Column:
        num_clusters = F.count_if(in_grouping_set(subset))
        sum_sq = F.sum(F.when(in_grouping_set(subset), F.pow("_total", 2)))
        return (
            (-1) ** (len(subset) - 1)
            * sum_sq
            * F.try_divide(num_clusters, num_clusters - 1)
        )

    def summarise_clustering(name: str, columns: Sequence[str]) -> Column:
        min_clusters = F.array_min(
            F.array(*[F.count_if(in_grouping_set((column,))) for column in columns])
        )
        sum_sq = sum(map(signed_sum_of_squares, _non_empty_subsets(columns)))
        return F.struct(
            F.lit(name).alias("clustering"),
            min_clusters.alias("clusters"),
            sum_sq.alias("_squares"),
        )

    fit_df = materialize(fit_ols(df, [], x, y))
    joined_df = join_group_aggregates(
        drop_missing(df, [x, y]),
        fit_df.select(F.struct("mean_x", "mean_y", "slope").alias("_line")),
        [],
    )
    centred_x = F.col(x) - F.col("_line.mean_x")
    scores_df = joined_df.withColumn(
        "_score",
        centred_x
        * (F.col(y) - F.col("_line.mean_y") - F.col("_line.slope") * centred_x),
    )
    totals_df = scores_df.groupingSets(subsets, *keys).agg(
        F.sum("_score").alias("_total"), F.grouping_id().alias("_subset")
    )
    summary_df = totals_df.agg(
        F.array(*map(summarise_clustering, clusterings, clusterings.values())).alias(
            "_all"
        )
    ).select(F.inline("_all"))

    std_error_sql = "IF(_squares > 0 AND slope_std_error > 0, try_divide(sqrt(_squares * try_divide(n - 1, df)), sxx), NULL)"
    estimates_df = join_group_aggregates(summary_df, fit_df, []).withColumns(
        {"estimate": F.col("slope"), "std_error": F.expr(std_error_sql)}
    )
    result_df = add_t_test(estimates_df.withColumn("df", F.col("clusters") - 1))
    return result_df.select(
        "clustering", "n", "clusters", "estimate", "std_error", "statistic", "p_value"
    )


def _non_empty_subsets(columns: Sequence[str]) -> Iterator[tuple[str, ...]]:
    for size in range(len(columns)):
        yield from combinations(sorted(set(columns)), size + 1)
