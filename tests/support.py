"""Helpers for building input tables and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from eventpanel.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
}


def arrow_schema(name):
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.schema(
        [
            pa.field(column, ARROW_TYPES[sql_type], nullable=not required)
            for column, sql_type, *required in columns
        ]
    )


def write_tables(data_dir, **rows):
    """Write all input tables to ``data_dir`` from lists of tuples or dicts. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        schema = arrow_schema(name)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_events(data_dir, rows):
    """Write the event panel from (ticker, year, surprise, return) tuples, with sequential IDs starting at 0."""
    events = [
        (key, ticker, date(year, 3, 31), date(year, 5, 1), x, y)
        for key, (ticker, year, x, y) in enumerate(rows)
    ]
    return write_tables(data_dir, event_panel=events)


def read_pandas(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_valid_events(data_dir):
    events = read_pandas(data_dir, "event_panel")
    return events[np.isfinite(events.earn_surp) & np.isfinite(events.ab_ev_ret)]


def run_sql(data_dir, sql, other_tables=()):
    with duckdb.connect() as connection:
        for name in [*SCHEMAS, *other_tables]:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df):
    """Collect the rows of ``df`` as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected, relative=1e-7, absolute=1e-11):
    """Assert that two DataFrames or Arrow tables match within a floating-point tolerance, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            (
                math.isclose(a, b, rel_tol=relative, abs_tol=absolute)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(left, right)
        ), f"{left} != {right}"


def shuffled_columns(df, key):
    """Return the input column names of each shuffle that hash-partitions by ``key`` in the plan of ``df``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    shuffles = re.findall(
        rf"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\({key}#\w+, \d+\)",
        plan,
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffles]


@contextmanager
def setting(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row):
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{round(value, 10):.7g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return exact_values, rounded_floats, [value is None for value in row]
