"""Intermediate tables that collect metrics during materialization, so reading the metrics needs no extra Spark job."""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventpanel.operators.skew import get_fanout_limit
from eventpanel.runtime import get_max_group_rows, materialize

SKETCH_WIDTH = 4_096


class ProfiledTable:
    """A DataFrame materialized as ``rows``, with its row ``count``, aggregate ``totals`` and group size bounds.

    Each entry of ``group_keys`` is a list of key columns. Key hashes are counted in a single-row count-min sketch
    with a few thousand counters, and the largest counter is an upper bound on the group size.
    """

    def __init__(
        self,
        df: DataFrame,
        group_keys: Sequence[Sequence[str]] = (),
        totals: Mapping[str, Column] | None = None,
    ) -> None:
        totals, observation = totals or {}, Observation()
        sketches = [
            F.count_min_sketch(F.xxhash64(*by), 2 / SKETCH_WIDTH, 0.5, seed=0)
            for by in group_keys
        ]
        metrics = [F.count("*"), *sketches, *totals.values()]
        names = [f"measure{index}" for index in range(len(metrics))]
        self.rows = materialize(
            df.observe(
                observation,
                *[metric.alias(name) for metric, name in zip(metrics, names)],
            )
        )
        self.count, *values = map(observation.get.get, names)
        self.totals: dict[str, Any] = dict(zip(totals, values[len(group_keys) :]))
        self._bounds = {
            tuple(by): _max_sketch_count(sketch)
            for by, sketch in zip(group_keys, values)
        }

    def largest_group(self, *by: str) -> int:
        """Return an upper bound on the group size, or the total row count if the keys were not profiled."""
        return self._bounds.get(by, self.count)

    def fits_task(self, *by: str) -> bool:
        """Return whether every group (or the whole table, if no keys are given) is guaranteed to fit in one task."""
        return self.largest_group(*by) <= get_max_group_rows(self.rows.sparkSession)

    def may_be_crowded(self, *on: str) -> bool:
        """Return whether joining to this table on these keys could exceed the fan-out limit."""
        return self.largest_group(*on) > get_fanout_limit(self.rows.sparkSession)


def _max_sketch_count(sketch: bytes) -> int:
    """Return the largest counter of a serialised sketch, which ends with its counters as big-endian 64-bit integers."""
    return int(np.frombuffer(sketch[-8 * SKETCH_WIDTH :], ">i8").max())
