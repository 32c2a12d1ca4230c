"""Helpers for writing a job's output tables."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from eventpanel.runtime import run_concurrently, new_scratch_path
from eventpanel.sources.csv import read_csv, write_csv
from eventpanel.sources.store import VersionedStore, Version


def create_output_version(
    spark: SparkSession, output: str | None
) -> AbstractContextManager[Version]:
    """Open a new version of ``output`` for writing. It replaces the previous version only if the run succeeds."""
    return VersionedStore(spark, output or new_scratch_path(spark, "output")).writing()


def write_table(df: DataFrame, version: Version, name: str) -> DataFrame:
    """Write ``df`` as CSV and return a DataFrame read back from the written files.

    String columns hold keys and labels and are read as non-nullable, so a ticker such as ``NA`` is not parsed as null.
    """
    write_csv(df, version.path(name))
    fields = [
        StructField(field.name, field.dataType, nullable=field.dataType != StringType())
        for field in df.schema
    ]
    return read_csv(df.sparkSession, version.path(name), StructType(fields))


def write_tables(
    spark: SparkSession, version: Version, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build the named tables concurrently and write each with :func:`write_table`."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(tables[name](), version, name)

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *[partial(build_and_write, name) for name in tables]
            ),
        )
    )
