"""Tree aggregation of arrays computed per partition."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.models.batches import list_array
from eventpanel.operators.skew import fan_out

# Collect the partial sums once their total size is within this limit. Until then, each shuffle merges FAN_IN into one.
MAX_COLLECTED_BYTES = 64 << 20
FAN_IN = 64

_PARTIAL_SUMS_SCHEMA = "part BIGINT, key ARRAY<BIGINT>, sums ARRAY<DOUBLE>"

Key = tuple[int, ...]
Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[Key, np.ndarray]]]


def sum_over_tasks(
    df: DataFrame, kernel: Kernel, tasks: int, total_length: int
) -> dict[Key, np.ndarray]:
    """Sum by key the vectors that ``kernel`` yields across the ``tasks`` partitions of ``df``.

    ``total_length`` is the combined length of all result vectors. It must not grow with the data.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        return _to_batches(
            _sum_by_key(
                ((partition_id, key), vector) for key, vector in kernel(batches)
            ).items()
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(_sum_by_key(_from_batches(batches)).items())

    partial_df, num_parts = df.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA), tasks
    while num_parts > 1 and 8 * total_length * num_parts > MAX_COLLECTED_BYTES:
        shuffled_df = partial_df.withColumn(
            "part", F.expr(f"part DIV {FAN_IN}")
        ).repartition("part", "key")
        partial_df, num_parts = shuffled_df.mapInArrow(
            merge_partials, _PARTIAL_SUMS_SCHEMA
        ), math.ceil(num_parts / FAN_IN)
    return _sum_by_key(
        (key, vector)
        for (_, key), vector in _from_batches(partial_df.toArrow().to_batches())
    )


def sum_and_finalize_on_executors(
    df: DataFrame,
    kernel: Kernel,
    finalize: Callable[[Key, np.ndarray], np.ndarray],
    num_shards: int,
) -> dict[Key, np.ndarray]:
    """Like :func:`sum_over_tasks`, but collect only ``finalize(key, sum)``, for sums too large for the driver.

    Partition ``p`` of ``df`` belongs to shard ``p % num_shards``, and ``kernel`` yields each key once per shard. The
    vectors are shuffled by key, and each task holds one sum in memory at a time.
    """

    def compute_shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator:
        shard = TaskContext.get().partitionId() % num_shards
        return (((shard, key), vector) for key, vector in kernel(batches))

    def merge_sorted_sums(batches: Iterator[pa.RecordBatch]) -> Iterator:
        return (
            (key, sum(map(itemgetter(1), group)))
            for key, group in groupby(_from_batches(batches), itemgetter(0))
        )

    def add_stage(input_df: DataFrame, sums: Callable, is_last: bool) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_batches(
                (key, finalize(key[1], total) if is_last else total)
                for key, total in sums(batches)
            )

        return input_df.mapInArrow(process_partition, _PARTIAL_SUMS_SCHEMA)

    partial_df, num_parts = (
        add_stage(df, compute_shard_sums, num_shards == 1),
        num_shards,
    )
    while num_parts > 1:
        shuffled_df = fan_out(
            partial_df.withColumn("part", F.expr(f"part DIV {FAN_IN}")), "part", "key"
        )
        num_parts = math.ceil(num_parts / FAN_IN)
        partial_df = add_stage(
            shuffled_df.sortWithinPartitions("part", "key"),
            merge_sorted_sums,
            num_parts == 1,
        )
    return {
        key: vector
        for (_, key), vector in _from_batches(partial_df.toArrow().to_batches())
    }


def _sum_by_key(vectors: Iterable[tuple[Hashable, np.ndarray]]) -> dict:
    totals = {}
    for key, vector in vectors:
        totals[key] = totals.get(key, 0.0) + vector
    return totals


def _to_batches(
    sums: Iterable[tuple[tuple[int, Key], np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for (part, key), vector in sums:
        yield pa.record_batch(
            {"part": [part], "key": [key], "sums": list_array(vector[None])}
        )


def _from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, Key], np.ndarray]]:
    for batch in batches:
        for part, key, vector in zip(*batch.columns):
            yield (part.as_py(), tuple(key.as_py())), vector.values.to_numpy()
