"""Utilities for skewed data, where a single group may hold a large share of all rows.

Counts, sums and moments need no skew handling, because Spark partially aggregates them before the shuffle.
Operators that sort or collect a group do. They are decorated with :func:`size_aware` and have two equivalent
implementations: one processes each group in a single task, the other distributes a group across many tasks.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.runtime import get_max_group_rows, materialize, get_shuffle_partitions

MAX_LISTED_GROUPS = 1_000
# A join is treated as many-to-many once the matches per row can exceed this fraction of the group size limit.
MAX_FANOUT_FRACTION = 0.001
COPIES_PER_CHUNK = 256


def get_fanout_limit(spark: SparkSession) -> float:
    """Return the maximum number of join matches per row before a key needs skew handling."""
    return MAX_FANOUT_FRACTION * get_max_group_rows(spark)


def oversized_group_predicate(df: DataFrame, by: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows of groups too large for one task, or None if there are no such groups.

    The predicate may also match entire normal-sized groups: those with a key hash collision, or all of them
    if there are more than ``MAX_LISTED_GROUPS`` oversized groups.
    """
    oversized = (
        df.groupBy(F.xxhash64(*by))
        .count()
        .filter(F.col("count") > get_max_group_rows(df.sparkSession))
    )
    key_hashes = [
        key_hash
        for key_hash, _ in oversized.orderBy("count").take(MAX_LISTED_GROUPS + 1)
    ]
    if not key_hashes:
        return None
    return (
        F.lit(True)
        if len(key_hashes) > MAX_LISTED_GROUPS
        else F.xxhash64(*by).isin(*key_hashes)
    )


def compute_salts(
    rows: DataFrame, by: Sequence[str], other: DataFrame | None = None
) -> DataFrame | None:
    """Return a materialized table of salt counts per hot key for :func:`salted_join`, or None if no key is hot.

    A key is hot if its row count exceeds the per-task limit. Given the ``other`` side of a many-to-many join,
    output pairs are counted instead, because adaptive query execution (AQE) only sees input bytes and would miss
    that skew. AQE is sufficient while fan-out is low, which can be checked from the smaller ``other`` side alone.
    """
    key_hash = F.xxhash64(*by).alias("_key")
    spark = rows.sparkSession
    if other is None:
        sizes = rows.groupBy(key_hash).agg(
            F.count("*").alias("rows"), F.count("*").alias("work")
        )
    elif (
        other.groupBy(key_hash)
        .count()
        .filter(F.col("count") > get_fanout_limit(spark))
        .isEmpty()
    ):
        return None
    else:
        tagged_keys = rows.select(key_hash, F.lit(True).alias("own")).union(
            other.select(key_hash, F.lit(False))
        )
        pair_count = F.expr("double(count_if(own)) * count_if(NOT own) AS work")
        sizes = tagged_keys.groupBy("_key").agg(
            F.count_if("own").alias("rows"), pair_count
        )
    n_salts = F.least(
        F.ceil(F.col("work") / get_max_group_rows(spark)),
        "rows",
        F.lit(4 * get_shuffle_partitions(spark)),
    )
    hot_keys = sizes.select("_key", n_salts.cast("int").alias("_salts")).filter(
        "_salts > 1"
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    salts: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that salts the hot keys in ``rows`` and replicates their ``other`` rows per salt.

    ``salts`` is the result of :func:`compute_salts` for the join keys ``on``.
    """
    if salts is None:
        return rows.join(other, list(on), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        key_hash = F.xxhash64(
            *[F.col(name).cast(rows.schema[name].dataType) for name in on]
        )
        with_salt_counts = (
            df.withColumn("_key", key_hash)
            .join(salts, "_key", "left")
            .fillna(1, "_salts")
        )
        return fan_out(
            with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts"),
            *on,
            "_salt",
        )

    salted = add_salt(rows, F.pmod(F.hash(*rows.columns), "_salts"))
    replicated = add_salt(other, F.expr("explode(sequence(0, _salts - 1))"))
    # Force a sort-merge join: Spark's size estimates ignore the replication, so it might otherwise broadcast.
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_many_to_many(
    rows: DataFrame, other: DataFrame, on: Sequence[str], hot_keys: bool = True
) -> DataFrame:
    """Run an inner join that distributes keys frequent on both sides across many tasks.

    Pass ``hot_keys=False`` to skip hot key detection when every key is known to have few rows on one side.
    """
    return salted_join(
        rows, other, on, compute_salts(rows, on, other) if hot_keys else None
    )


def size_aware(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``operator(df, by, ..., spread)`` so that ``spread`` is chosen per group, based on its size.

    Group sizes are counted eagerly, which evaluates ``df``; materialize an expensive input first. Ungrouped
    input (empty ``by``) is distributed by default. Pass ``spread`` explicitly if the sizes are already known.
    """

    @wraps(operator)
    def dispatch(
        df: DataFrame, by: Sequence[str], *args, spread: bool | None = None, **kwargs
    ) -> DataFrame:
        def apply_operator(rows: DataFrame, distributed: bool) -> DataFrame:
            return operator(rows, list(by), *args, spread=distributed, **kwargs)

        if spread is not None or not by:
            return apply_operator(df, spread is not False)
        is_oversized = oversized_group_predicate(df, by)
        if is_oversized is None:
            return apply_operator(df, False)
        return apply_operator(df.filter(~is_oversized), False).unionByName(
            apply_operator(df.filter(is_oversized), True)
        )

    return dispatch


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's row in ``aggregates``, using null-safe key equality.

    The null-safe keys also force a new shuffle between the aggregation and the join, which adaptive query
    execution needs to split a hot key. If ``by`` is empty, the single aggregate row is read as a scalar subquery.
    """
    if not by:
        joined = rows.withColumn("_whole", aggregates.select(F.struct("*")).scalar())
        return (joined if how == "left" else joined.dropna(subset="_whole")).select(
            *rows.columns, "_whole.*"
        )
    key_aliases = {key: f"_group_{key}" for key in by}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(
        aggregates.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def fan_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before expensive per-row work.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into a few tasks. The keys must
    be deterministic across task retries, which a floating-point sum may not be. Without keys, the input is assumed
    to be a single row and is returned unchanged.
    """
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *keys) if keys else df
    )


def salt_groups(df: DataFrame, by: Sequence[str], key: str, rows: int) -> DataFrame:
    """Hash each group by its unique ``key`` into ``_salts`` buckets of about ``rows`` rows, indexed by ``_salt``."""
    salts = df.groupBy(*by).agg(F.expr(f"ceil(count(*) / {rows}) AS _salts"))
    return join_group_aggregates(df, salts, by, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(key), F.col("_salts"))
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df``, with each row's number of occurrences in ``copies``.

    Joining deduplicated rows and multiplying their counts keeps many-to-many joins of duplicate rows small.
    """
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def repeat_rows(
    df: DataFrame, index: str | None = None, spread: bool = True
) -> DataFrame:
    """Invert :func:`deduplicate_with_counts`. ``index`` names a column that numbers each row's copies from 0.

    Rows are exploded in small chunks. With ``spread``, the chunks are repartitioned first, so that a row with
    a very high count is expanded by many tasks.
    """
    chunk_starts = F.expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}))")
    chunks = df.filter("copies > 0").withColumn("_first", chunk_starts)
    if spread:
        chunks = fan_out(chunks, *chunks.columns)
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK}, copies) - 1))"
    )
    return chunks.withColumn(index or "_copy", copy_index).drop(
        "copies", "_first", "_copy"
    )
