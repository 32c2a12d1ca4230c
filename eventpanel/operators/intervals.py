"""Operators for tables whose rows are valid over closed date intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.operators.skew import fan_out, join_group_aggregates, salt_groups

TILE_ROWS = 512


def collapse_intervals(
    df: DataFrame, by: Sequence[str], least: Sequence[str], greatest: Sequence[str]
) -> DataFrame:
    """Collapse to one row per key, with the min of each ``least`` and the max of each ``greatest`` column.

    These are typically start dates and end dates or names, respectively. Gaps between intervals are ignored.
    """
    return df.groupBy(*by).agg(
        *[F.min(name).alias(name) for name in least],
        *[F.max(name).alias(name) for name in greatest],
    )


def count_overlaps(
    intervals_df: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Split each key's intervals into disjoint segments, with ``copies`` counting the intervals that cover each.

    Intervals are aggregated to net changes per day first, so each window partition has at most one row per day.
    """
    deltas = F.stack(
        F.lit(2), F.col(start), F.lit(1), F.date_add(end, 1), F.lit(-1)
    ).alias("_day", "_change")
    day_window = Window.partitionBy(*by).orderBy("_day")
    return (
        intervals_df.filter(F.col(start) <= F.col(end))
        .select(*by, deltas)
        .groupBy(*by, "_day")
        .agg(F.sum("_change").alias("_change"))
        .filter("_change != 0")
        .select(
            *by,
            F.col("_day").alias(start),
            F.date_sub(F.lead("_day").over(day_window), 1).alias(end),
            F.sum("_change").over(day_window).alias("copies"),
        )
        .filter("copies > 0")
    )


def shared_days(
    intervals_df: DataFrame, by: Sequence[str], start: str, end: str, name: str
) -> DataFrame:
    """Add column ``name``, the number of days in each interval that overlap another interval with the same key.

    Empty intervals get 0. To avoid a pairwise self-join, this computes a cumulative sum of overlapping days per key
    and takes the difference between its values at each interval's endpoints.
    """
    deltas = F.stack(
        F.lit(2), F.col(start), F.lit(1), F.date_add(end, 1), F.lit(-1)
    ).alias("_day", "_change")
    day_window = Window.partitionBy(*by).orderBy("_day")
    was_overlapping = F.sum("_change").over(day_window) - F.col("_change") > 1
    cumulative_df = (
        intervals_df.filter(F.col(start) <= F.col(end))
        .select(*by, deltas)
        .groupBy(*by, "_day")
        .agg(F.sum("_change").alias("_change"))
        .withColumn(
            "_gained",
            F.when(
                was_overlapping, F.datediff("_day", F.lag("_day").over(day_window))
            ).otherwise(0),
        )
        .select(*by, "_day", F.sum("_gained").over(day_window))
    )
    joined_df = intervals_df.withColumns(
        {"_from": F.col(start), "_until": F.date_add(end, 1)}
    )
    for endpoint in ("_from", "_until"):
        joined_df = join_group_aggregates(
            joined_df,
            cumulative_df.toDF(*by, endpoint, f"{endpoint}_sum"),
            [*by, endpoint],
            "left",
        )
    return joined_df.select(
        *intervals_df.columns,
        F.expr("int(greatest(_until_sum - _from_sum, 0))").alias(name),
    )


def generate_member_pairs(df: DataFrame, by: Sequence[str], member: str) -> DataFrame:
    """Return one row per pair of members in a group, as structs ``a`` and ``b`` with ``a.member < b.member``.

    The output is quadratic in the group size, so use this only for audits that need the pairs themselves. Large groups
    are salted and joined in tiles to distribute the self-join across tasks.
    """
    salted_df = salt_groups(df, by, member, TILE_ROWS)
    salt = F.col("_salt")
    all_salts = F.expr("explode(sequence(0L, _salts - 1))")
    record = F.struct(*[name for name in df.columns if name not in by])
    left = salted_df.select(
        *by, record.alias("a"), salt.alias("_across"), all_salts.alias("_down")
    )
    right = salted_df.select(
        *by, record.alias("b"), all_salts.alias("_across"), salt.alias("_down")
    )
    join_keys = [*by, "_across", "_down"]
    # Spark's size estimates ignore the rows replicated by explode, so force a shuffle hash join to prevent a broadcast.
    pairs_df = fan_out(left, *join_keys).join(right.hint("shuffle_hash"), join_keys)
    return pairs_df.filter(f"a.{member} < b.{member}").select(*by, "a", "b")
