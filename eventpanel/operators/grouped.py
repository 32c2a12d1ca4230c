"""Apply user-defined pandas functions to each group.

The function receives an entire group at once, so every group must fit in a single task's memory.

For small groups, the overhead of passing a DataFrame to Python far exceeds the computation, so groups are batched into
hash buckets. A group with at least ``BUNDLE_ROWS`` rows gets a dedicated bucket.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from eventpanel.operators.skew import fan_out
from eventpanel.runtime import materialize, get_shuffle_partitions

BUNDLE_ROWS = 20_000


def apply_by_group(
    df: DataFrame,
    by: Sequence[str],
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group's rows. It may return any number of rows matching ``schema``."""

    def process_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        return _concat_results(map(function, _split_bucket(pdf).values()))

    return _bucket_groups([df], by)[0].applyInPandas(process_bucket, schema)


def summarise_groups(
    df: DataFrame,
    by: Sequence[str],
    function: Callable[[pd.DataFrame], Sequence],
    schema: str,
) -> DataFrame:
    """Like :func:`apply_by_group`, but ``function`` returns one row's values, avoiding a result DataFrame per group."""

    def process_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(map(function, _split_bucket(pdf).values()))

    return _bucket_groups([df], by)[0].applyInPandas(process_bucket, schema)


def apply_by_cogroup(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    function: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group's rows from both DataFrames. Groups missing from either side are skipped."""
    if left.select(*by).dtypes != right.select(*by).dtypes:
        raise ValueError(f"the keys {list(by)} must have the same types in both tables")

    def process_bucket(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        right_groups = _split_bucket(right_pdf)
        return _concat_results(
            function(group, right_groups[key])
            for key, group in _split_bucket(left_pdf).items()
            if key in right_groups
        )

    left_grouped, right_grouped = _bucket_groups([left, right], by)
    return left_grouped.cogroup(right_grouped).applyInPandas(process_bucket, schema)


def _bucket_groups(tables: Sequence[DataFrame], by: Sequence[str]) -> list[GroupedData]:
    """Group each table by hash bucket, assigning a given key to the same bucket in every table."""
    key_hash = F.xxhash64(*by)
    sizes_df = (
        reduce(
            DataFrame.union, [table.select(key_hash.alias("_key")) for table in tables]
        )
        .groupBy("_key")
        .count()
    )
    total_rows, max_group_size = (
        value or 0 for value in sizes_df.agg(F.sum("count"), F.max("count")).first()
    )
    shared_bucket = F.pmod(
        key_hash,
        F.lit(
            max(
                total_rows // BUNDLE_ROWS,
                8 * get_shuffle_partitions(sizes_df.sparkSession),
            )
        ),
    )
    large_keys_df = (
        materialize(sizes_df.where(F.col("count") >= BUNDLE_ROWS).select("_key"))
        if max_group_size >= BUNDLE_ROWS
        else None
    )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Serialise keys to JSON so pandas can distinguish keys of any type, including nulls.
        df = df.withColumns(
            {"_group": F.to_json(F.struct(*by, key_hash)), "_bundle": shared_bucket}
        )
        if large_keys_df is not None:
            df = df.join(large_keys_df, key_hash == F.col("_key"), "left")
            df = df.withColumn("_bundle", F.coalesce("_key", "_bundle")).drop("_key")
        # Re-alias the columns to avoid ambiguous references when both sides of a cogroup share the same source.
        return fan_out(df.toDF(*df.columns), "_bundle").groupBy("_bundle")

    return list(map(group_by_bucket, tables))


def _split_bucket(bucket_pdf: pd.DataFrame) -> dict[str, pd.DataFrame]:
    pdf = bucket_pdf.drop(columns=["_group", "_bundle"])
    return {
        key: pdf.take(indices).reset_index(drop=True)
        for key, indices in bucket_pdf.groupby("_group").indices.items()
    }


def _concat_results(results: Iterable[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(
        [result for result in results if len(result)] or [pd.DataFrame()],
        ignore_index=True,
    )
