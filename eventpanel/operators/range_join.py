"""Range joins on a key and closed date intervals, whose cost scales with the output rather than all pairs per key.

A key with few rows on either side uses a plain equi-join followed by a filter. For a *hot* key, a date bin is added
to the join key. Dates are split into dyadic bins of 1, 2, 4, ... days, as in a segment tree. An interval is exploded
into the bins that cover it exactly, at most two of each size, and a date into the one bin of each size that contains
it. The two share exactly one bin if the interval contains the date and none otherwise, and the bins distribute the key
across many tasks.

Bin number i of 2^k days has the ID (2 i + 1) 2^k, which is unique across bin sizes and is never 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.conditions import all_of, any_of, within_all
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.reshape import union_with_source_label
from eventpanel.operators.skew import join_many_to_many, get_fanout_limit
from eventpanel.runtime import materialize

Interval = tuple[str, str]

# ID of the bin that covers all dates.
CATCH_ALL_BIN = 0


def join_valid_at(
    facts: DataFrame,
    intervals_df: DataFrame,
    on: Sequence[str],
    at: str | Sequence[str],
    intervals: Sequence[Interval],
    hot_keys: bool = True,
    always: Column | None = None,
) -> DataFrame:
    """Join each fact, once, to every row with the same key whose ``intervals`` all contain one of its ``at`` dates.

    An interval with a null bound matches nothing. Rows where ``always`` is true match all facts with the same key.
    Set ``hot_keys=False`` to skip hot key detection when every key is known to have few rows on one side.
    """
    date_cols = [at] if isinstance(at, str) else list(at)
    range_conditions = [within_all(day, intervals) for day in date_cols]
    join_condition = any_of(
        range_conditions if always is None else [*range_conditions, always]
    )
    has_bounds = all_of(
        [F.isnotnull(bound) for interval in intervals for bound in interval]
    )
    starts, ends = (F.array(*bounds) for bounds in zip(*intervals))
    first = F.when(has_bounds, _to_epoch_day(F.array_max(starts)))
    last = _to_epoch_day(F.array_min(ends))

    hot_keys_df = (
        _find_hot_interval_keys(on, _interval_lengths(intervals_df, on, first, last))
        if hot_keys
        else None
    )
    if hot_keys_df is not None:
        hot_keys_df = _filter_hot_fact_keys(hot_keys_df, facts, on)
    if hot_keys_df is None:
        return facts.join(intervals_df, list(on)).filter(join_condition)
    fact_bins = [F.array(_bin_for_day(_to_epoch_day(day))) for day in date_cols]
    interval_bins = F.array(*_covering_bins(first, last))
    if always is not None:
        catch_all = F.array(
            F.when(F.col("_size") == 1, F.lit(CATCH_ALL_BIN).cast("long"))
        )
        fact_bins = [*fact_bins, catch_all]
        interval_bins = F.when(always, catch_all).otherwise(interval_bins)
    joined = _join_in_bins(
        facts,
        F.array_distinct(F.concat(*fact_bins)),
        intervals_df,
        interval_bins,
        on,
        hot_keys_df,
    )
    # Two dates of a fact may match the same interval in different bins. Deduplicate on the first matching date.
    first_matching_day = F.coalesce(
        *[
            F.when(in_range, _to_epoch_day(day))
            for in_range, day in zip(range_conditions, date_cols)
        ]
    )
    return joined.filter(
        join_condition & _bin_contains(F.col("_bin"), first_matching_day)
    ).drop("_bin")


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_interval: Interval,
    right_interval: Interval,
    hot_keys: bool = True,
) -> DataFrame:
    """Join rows with the same key whose intervals :func:`overlap`. For ``hot_keys``, see :func:`join_valid_at`.

    Two intervals overlap if the left contains the start of the right, or if the right starts earlier and contains the
    start of the left. Each case uses its own bins, so a single join handles both.
    """
    (left_first, left_last), (right_first, right_last) = (
        map(_to_epoch_day, interval) for interval in (left_interval, right_interval)
    )
    lengths = _interval_lengths(left, on, left_first, left_last), _interval_lengths(
        right, on, right_first, right_last
    )
    hot_keys_df = _find_hot_interval_keys(on, *lengths) if hot_keys else None
    if hot_keys_df is None:
        return left.join(right, list(on)).filter(overlap(left_interval, right_interval))

    def tag_bins_by_case(
        first_case: Sequence[Column], second_case: Sequence[Column]
    ) -> Column:
        return F.array(
            *[2 * bin_id for bin_id in first_case],
            *[2 * bin_id + 1 for bin_id in second_case]
        )

    left_bins = tag_bins_by_case(
        _covering_bins(left_first, left_last), [_bin_for_day(left_first)]
    )
    right_bins = tag_bins_by_case(
        [_bin_for_day(right_first)], _covering_bins(right_first + 1, right_last)
    )
    joined = _join_in_bins(left, left_bins, right, right_bins, on, hot_keys_df)
    return joined.filter(overlap(left_interval, right_interval)).drop("_bin")


def overlap(left_interval: Interval, right_interval: Interval) -> Column:
    """Return whether neither interval ends before the other starts, or null if null bounds leave it undetermined."""
    return (F.col(left_interval[1]) >= F.col(right_interval[0])) & (
        F.col(right_interval[1]) >= F.col(left_interval[0])
    )


def _to_epoch_day(day: Column | str) -> Column:
    return F.unix_date(day).cast("long")


def _interval_lengths(
    intervals_df: DataFrame, on: Sequence[str], first: Column, last: Column
) -> DataFrame:
    return intervals_df.select(
        *on, F.greatest(last - first + 1, F.lit(1)).alias("_days")
    )


def _find_hot_interval_keys(on: Sequence[str], *lengths: DataFrame) -> DataFrame | None:
    """Materialize the keys that are hot in every table, with the bin ``_sizes`` they need. Return None if there are none."""
    all_lengths = union_with_source_label(dict(enumerate(lengths)), "_side")
    limit = get_fanout_limit(lengths[0].sparkSession)
    is_hot = all_of(
        [F.count_if(F.col("_side") == side) > limit for side in range(len(lengths))]
    )
    bin_sizes = F.expr(
        "transform(sequence(0, length(bin(max(_days))) - 1), level -> shiftleft(1L, level))"
    )
    key_stats = all_lengths.groupBy(*on).agg(
        is_hot.alias("_many"), bin_sizes.alias("_sizes")
    )
    hot_keys_table = ProfiledTable(key_stats.filter("_many").drop("_many"))
    return hot_keys_table.rows if hot_keys_table.count else None


def _filter_hot_fact_keys(
    keys: DataFrame, facts: DataFrame, on: Sequence[str]
) -> DataFrame | None:
    """Materialize the ``keys`` that are also hot in ``facts``. Return None if there are none."""
    hot_fact_keys = (
        facts.groupBy(*on)
        .count()
        .filter(F.col("count") > get_fanout_limit(facts.sparkSession))
    )
    hot_keys_df = materialize(keys.join(hot_fact_keys, list(on), "left_semi"))
    return None if hot_keys_df.isEmpty() else hot_keys_df


def _join_in_bins(
    left: DataFrame,
    left_bins: Column,
    right: DataFrame,
    right_bins: Column,
    on: Sequence[str],
    crowded: DataFrame,
) -> DataFrame:
    """Join on the key and ``_bin``. A bin with many rows on both sides is salted like any other hot key.

    Each side computes its bins for one exploded ``_size`` at a time. Spark generates code for that, whereas a
    higher-order function over all sizes would be interpreted.
    """

    def explode_bins(df: DataFrame, bins: Column) -> DataFrame:
        with_sizes = (
            df.join(crowded, list(on), "left")
            .withColumn("_size", F.explode_outer("_sizes"))
            .drop("_sizes")
        )
        bin_ids = F.when(F.isnull("_size"), _catch_all_bins()).otherwise(bins)
        return (
            with_sizes.withColumn("_bin", F.explode(bin_ids))
            .filter(F.isnotnull("_bin"))
            .drop("_size")
        )

    # Spark's size estimates ignore the exploded rows, so hint a sort-merge join to prevent a broadcast.
    return join_many_to_many(
        explode_bins(left, left_bins),
        explode_bins(right, right_bins).hint("merge"),
        [*on, "_bin"],
    )


def _catch_all_bins() -> Column:
    return F.array(F.lit(CATCH_ALL_BIN).cast("long"))


def _bin_for_day(day: Column) -> Column:
    size = F.col("_size")
    return 2 * day.bitwiseAND(-size) + size


def _covering_bins(first: Column, last: Column) -> list[Column]:
    """Return the outermost bins of ``_size`` inside the interval, unless a bin of twice the size covers them."""
    size = F.col("_size")
    start = (first + size - 1).bitwiseAND(-size)
    stop = (last + 1).bitwiseAND(-size)
    edge_bins = ((start, 2 * start + size), (stop, 2 * stop - size))
    return [
        F.when((start < stop) & (edge.bitwiseAND(size) != 0), bin_id)
        for edge, bin_id in edge_bins
    ]


def _bin_contains(name: Column, day: Column) -> Column:
    """Return whether bin ID ``name`` contains ``day``. An ID is twice the midpoint; its lowest set bit is the size."""
    return (name == CATCH_ALL_BIN) | (
        F.abs(2 * day + 1 - name) < name.bitwiseAND(-name)
    )
