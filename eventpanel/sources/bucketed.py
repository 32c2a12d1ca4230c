"""Bucketed, sorted Parquet tables that avoid a shuffle in joins, aggregations and windows on the bucket key.

Spark reads bucketing metadata only from a catalog, and the in-memory catalog does not outlive its session. The layout
is therefore saved in a sidecar file, and a table is registered in the catalog only while being written or opened.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventpanel.runtime import get_shuffle_partitions
from eventpanel.sources import files

LAYOUT_FILE = "_layout.json"


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_cols: Sequence[str],
    sort_cols: Sequence[str] = (),
    buckets: int | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to a new directory, bucketed by ``bucket_cols`` and sorted by those columns, then ``sort_cols``.

    Each bucket is one file, later read by one task. ``buckets`` defaults to the session's shuffle partition count.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    buckets = buckets or get_shuffle_partitions(df.sparkSession)
    writer = (
        df.repartition(buckets, *bucket_cols)
        .write.options(**(options or {}))
        .bucketBy(buckets, *bucket_cols)
        .sortBy(*bucket_cols, *sort_cols)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    layout = {
        "columns": schema_ddl,
        "by": list(bucket_cols),
        "order": [*bucket_cols, *sort_cols],
        "buckets": buckets,
    }
    files.write_bytes(spark, f"{path}/{LAYOUT_FILE}", json.dumps(layout).encode())


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in any session. Raise ``FileNotFoundError`` if incomplete."""
    if not files.exists(spark, f"{path}/{LAYOUT_FILE}"):
        raise FileNotFoundError(f"no finished bucketed table in {path}")
    layout = json.loads(files.read_bytes(spark, f"{path}/{LAYOUT_FILE}"))
    bucket_cols_sql, sort_cols_sql = (
        ", ".join(f"`{name}`" for name in layout[key]) for key in ("by", "order")
    )
    location = files.qualify_path(spark, path).replace("'", r"\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet"
            f" CLUSTERED BY ({bucket_cols_sql}) SORTED BY ({sort_cols_sql}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are preserved."""
    table_name = f"eventpanel_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
