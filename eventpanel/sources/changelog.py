"""Parquet tables that are updated incrementally by writing only changed rows.

Rows are hash-bucketed on one column. Each version of a :class:`VersionedStore` holds one change set, and reads return
the latest row per key (merge-on-read). A bucket with too many change sets is compacted into a full snapshot, so reads
can skip its earlier versions. Writes, compactions and read-time shuffles all skip unchanged buckets.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.operators.reshape import union_tables
from eventpanel.operators.selection import get_latest_per_key
from eventpanel.runtime import run_concurrently
from eventpanel.sources import files
from eventpanel.sources.store import VersionedStore, Version

MAX_CHANGE_SETS = 32
NUM_BUCKETS_KEY = "spark.eventpanel.storedBuckets"
DEFAULT_BUCKETS, MAX_BUCKETS = 16, 512


@dataclass(frozen=True)
class ChangeLogTable:
    """A table's name and DDL schema. A table without ``keys`` is append-only.

    The first column is the bucketing column and must be one of the keys. Files are sorted by ``sort_by``, so that a
    filter on those columns skips most of each file.
    """

    name: str
    schema: str
    keys: Sequence[str] = ()
    sort_by: Sequence[str] = ()


class ChangeLog:
    """A set of tables in one directory that are updated atomically.

    The bucket count is fixed by ``spark.eventpanel.storedBuckets`` at the first write. Each version's tag encodes
    the bucket count, a bitmask of the buckets stored as full snapshots, and the commit note.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[ChangeLogTable],
        max_change_sets: int = MAX_CHANGE_SETS,
    ) -> None:
        self.spark = spark
        self.store = VersionedStore(spark, folder)
        self.tables = {table.name: table for table in tables}
        self.max_change_sets = max_change_sets
        latest = self.store.latest()
        configured_buckets = spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_BUCKETS))
        self.buckets = int(latest.tag.split("-")[0] if latest else configured_buckets)
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"{NUM_BUCKETS_KEY} must be from 1 to {MAX_BUCKETS}")
        self._listings: dict[str, set[int]] = {}

    def is_empty(self) -> bool:
        """Return True if no version has been committed yet."""
        return self.store.latest() is None

    def last_note(self) -> str | None:
        """Return the latest version's commit note, or None if the log is empty."""
        latest = self.store.latest()
        return latest and latest.tag.split("-", 2)[2]

    def bucket(self, name: str) -> Column:
        """Return the expression that computes a row's bucket ID in table ``name``."""
        return F.pmod(
            F.xxhash64(self.tables[name].schema.split()[0]), F.lit(self.buckets)
        )

    def history(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the rows in ``buckets`` (default: all), including superseded ones, with their ``_version`` number."""
        schema, dfs = self.tables[name].schema, []
        for version, bucket_ids in self._live(name, buckets).items():
            df = self.spark.read.schema(schema).parquet(
                *[f"{version.path(name)}/_bucket={b}" for b in bucket_ids]
            )
            dfs.append(df.withColumn("_version", F.lit(version.number)))
        return (
            union_tables(*dfs)
            if dfs
            else self.spark.createDataFrame([], f"{schema}, _version INT").limit(0)
        )

    def read(
        self,
        name: str,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows in ``buckets`` (default: all). ``key_filter`` filters by key before any shuffle."""
        version_counts = self._depths(name, buckets)
        to_merge = {bucket for bucket, count in version_counts.items() if count > 1}
        df = key_filter(self.history(name, version_counts.keys() - to_merge)).drop(
            "_version"
        )
        return (
            df.unionByName(self._newest(name, key_filter(self.history(name, to_merge))))
            if to_merge
            else df
        )

    def append(
        self,
        changes: Mapping[str, DataFrame],
        note: str = "",
        rewrite: Collection[int] = (),
        keep: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ) -> None:
        """Upsert rows into all tables atomically. Keys must be unique within each change set.

        To delete rows, list their buckets in ``rewrite`` and pass a per-table filter in ``keep`` that selects the rows
        to retain. The incoming changes must satisfy that filter.
        """
        latest = self.store.latest()
        to_compact = set(rewrite)
        for name in self.tables:
            to_compact.update(
                bucket
                for bucket, count in self._depths(name).items()
                if count > self.max_change_sets
            )

        def write_table(name: str, version: Version) -> None:
            df, keep_filter = changes[name], (keep or {}).get(name, lambda df: df)
            if to_compact and not self.tables[name].keys:
                # Append-only tables replace no rows, so avoid recomputing the changes for the compacted buckets.
                df = df.unionByName(
                    keep_filter(self.history(name, to_compact).drop("_version"))
                )
            elif to_compact:
                needs_compaction = self.bucket(name).isin(*to_compact)
                incoming = df.filter(needs_compaction).withColumn(
                    "_version", F.lit(version.number)
                )
                merged = self._newest(
                    name, self.history(name, to_compact).unionByName(incoming)
                )
                df = df.filter(~needs_compaction).unionByName(keep_filter(merged))
            bucketed = df.withColumn("_bucket", self.bucket(name)).hint(
                "rebalance", "_bucket"
            )
            sorted_df = bucketed.sortWithinPartitions(
                "_bucket", *self.tables[name].sort_by
            )
            sorted_df.write.partitionBy("_bucket").parquet(version.path(name))

        snapshot_mask = sum(
            1 << bucket for bucket in (to_compact if latest else range(self.buckets))
        )
        with self.store.writing(f"{self.buckets}-{snapshot_mask:x}-{note}") as version:
            run_concurrently(
                self.spark,
                *[partial(write_table, name, version) for name in self.tables],
            )

    def _newest(self, name: str, df: DataFrame) -> DataFrame:
        keys = self.tables[name].keys
        return (get_latest_per_key(df, keys, ["_version"]) if keys else df).drop(
            "_version"
        )

    def _depths(self, name: str, buckets: Collection[int] | None = None) -> Counter:
        """Count the live versions that contain rows for each bucket."""
        return Counter(
            bucket
            for bucket_ids in self._live(name, buckets).values()
            for bucket in bucket_ids
        )

    def _live(
        self, name: str, buckets: Collection[int] | None
    ) -> dict[Version, set[int]]:
        """Map each live version, newest first, to its buckets that no later snapshot supersedes."""
        live_versions, remaining = {}, set(
            range(self.buckets) if buckets is None else buckets
        )
        for version in self.store.versions():
            if not remaining:
                break
            if bucket_ids := remaining & self._buckets_in(version.path(name)):
                live_versions[version] = bucket_ids
            snapshot_mask = int(version.tag.split("-")[1], 16)
            remaining = {
                bucket for bucket in remaining if not snapshot_mask >> bucket & 1
            }
        return live_versions

    def _buckets_in(self, folder: str) -> set[int]:
        if folder not in self._listings:
            partition_specs = [
                name.partition("=") for name in files.list_dir(self.spark, folder)
            ]
            self._listings[folder] = {
                int(value)
                for column, _, value in partition_specs
                if column == "_bucket"
            }
        return self._listings[folder]
