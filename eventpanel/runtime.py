"""Spark session utilities: configuration, shared scratch storage and materialized intermediate tables."""

import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cached_property
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from eventpanel.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_KEY = "spark.eventpanel.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_dir_lock = threading.Lock()
_config_lock = threading.Lock()
# For each overridden config key, its original value followed by the active overrides.
_config_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with sessions created elsewhere."""
    builder = SparkSession.builder.appName("eventpanel").config(
        map={**SESSION_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A session that names no such folder gets one in its warehouse, which is removed when the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            f"{files.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(
                get_warehouse_scratch_dir(
                    sc.master, spark.conf.get("spark.sql.warehouse.dir", "")
                )
            )
            files.delete_dir_on_exit(spark, sc.getCheckpointDir())
        return sc.getCheckpointDir()


def get_warehouse_scratch_dir(master: str, warehouse_dir: str) -> str:
    """Return a scratch directory in the warehouse. Raise if it is on a local filesystem and the master is not local."""
    if urlparse(warehouse_dir).scheme in ("", "file") and not re.fullmatch(
        r"local(\[.*\])?", master
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/_scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and has a known size, so Spark broadcasts it exactly when
    it is small enough. It is deleted when the application exits, or earlier by :func:`scratch_scope`.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**(options or {})).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    scoped_paths = _scoped_tables.get()
    if scoped_paths is None:
        files.delete_dir_on_exit(spark, path)
    else:
        scoped_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory. Unlike :func:`materialize`, this preserves its partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote in this context. Useful in long-running applications."""
    scoped_paths: list[str] = []
    token = _scoped_tables.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scoped_paths:
            files.delete_dir(spark, path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config values.

    Concurrent contexts may exit in any order: a key's original value is restored when its last override exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_config(spark, key, value))
        yield


@contextmanager
def _override_config(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _config_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _config_overrides.setdefault((spark, key), {None: previous_value})
        overrides[token] = value
    try:
        yield
    finally:
        with _config_lock:
            del overrides[token]
            if len(overrides) == 1:
                del _config_overrides[spark, key]
            *_, latest_value = overrides.values()
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in this context finishes, instead of waiting for garbage collection."""
    return session_settings(spark, {SHUFFLE_CLEANUP_KEY: "true"})


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | None = None
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the query plan and needs no task to read."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows)) if rows else [], schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property: the first caller computes the value while the others block."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
