"""Test Hilbert curve indexing, shard balance and ordering, and file pruning on every dimension."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventpanel.llm.sharding import (
    hilbert_index,
    shard_by_hilbert_curve,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, get_physical_plan, table
from tests.support import setting


def assert_balanced_sorted_shards(rows, n_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    base_size, remainder = divmod(len(rows), n_shards)
    expected_slots = [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert [(row.shard, row.slot) for row in rows] == expected_slots
    sort_keys = [(row.curve, row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def reference_rank_buckets(values, bits=8):
    ordered = sorted(values)
    return [
        (bisect_left(ordered, x) + bisect_right(ordered, x) << bits)
        // (2 * len(values))
        for x in values
    ]


def plain_curve_index(point, bits=8):
    """Compute the Hilbert index using Algorithm 2 of Hamilton (2006), level by level and without a lookup table."""
    axes = len(point)
    index = 0
    entry = 0
    direction = 0

    def rotate_left(corner, shift):
        return sum(
            (corner >> axis & 1) << (axis + shift) % axes for axis in range(axes)
        )

    for level in reversed(range(bits)):
        corner = sum((coord >> level & 1) << axis for axis, coord in enumerate(point))
        gray_rank = [i ^ i >> 1 for i in range(1 << axes)].index(
            rotate_left(corner ^ entry, -direction - 1)
        )
        even_rank = max(gray_rank - 1, 0) // 2 * 2
        odd_bits = f"{gray_rank - 1 | 1:b}" if gray_rank else ""
        entry ^= rotate_left(even_rank ^ even_rank >> 1, direction + 1)
        direction = (direction + len(odd_bits) - len(odd_bits.rstrip("1")) + 1) % axes
        index = index << axes | gray_rank
    return index


@pytest.mark.parametrize(
    ("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_index_is_bijective_and_preserves_locality(spark, axes, bits):
    coords = [F.expr(f"(id >> {axis * bits}) % {1 << bits}") for axis in range(axes)]
    curve = sorted(
        spark.range(1 << axes * bits)
        .select(hilbert_index(coords, bits), F.array(*coords))
        .collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1], curr[1])) == 1
        for prev, curr in pairwise(curve)
    )
    for level in range(bits):
        subcubes = {
            (index >> axes * level, *(coord >> level for coord in point))
            for index, point in curve
        }
        assert len(subcubes) == len(curve) >> axes * level


@pytest.mark.parametrize("shards", [5, 24])
def test_assigns_one_slot_to_each_edge_case_row(spark, shards):
    extra_columns = {
        "size": F.length("text"),
        "nothing": F.lit(None).cast("string"),
        "slot": F.lit("stale"),
    }
    docs_df = table(spark, EDGE_CASE_DOCUMENTS).withColumns(extra_columns)
    sharded_df = shard_by_hilbert_curve(
        docs_df, ["size", "doc_id", "nothing", "a.b"], shards
    )
    rows = sharded_df.collect()
    assert_balanced_sorted_shards(rows, shards)
    assert Counter(
        (row.doc_id, row.text, row.row, row.place) for row in rows
    ) == Counter((*row, "row", "place") for row in EDGE_CASE_DOCUMENTS)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(sharded_df)
    )


def test_filter_on_any_dimension_prunes_most_files(spark, tmp_path):
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', concat('source', pmod(hash(id, 1), 40) + 10)) AS source",
        "exp(pmod(hash(id, 2), 1000) / 50) AS size",
        "date_add(date'2020-01-01', pmod(hash(id, 3), 365)) AS day",
    )
    sharded_df = shard_by_hilbert_curve(docs_df, ["source", "size", "day"], 64)
    assert_balanced_sorted_shards(sharded_df.collect(), 64)
    bounds_df = shard_bounds(sharded_df, ["source", "size", "day"])
    for column, value in {
        "source": "'source45'",
        "size": "10",
        "day": "date'2020-12-01'",
    }.items():
        assert (
            0
            < bounds_df.where(f"{value} BETWEEN min.{column} AND max.{column}").count()
            <= 30
        )

    write_shards(sharded_df, str(tmp_path / "shards"))
    (path,) = (tmp_path / "shards" / "shard=7").glob("*.parquet")
    assert pq.ParquetFile(path).read()["slot"].to_pylist() == list(range(94))


def test_large_shard_is_written_by_multiple_tasks(spark, tmp_path):
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            spark.range(400).selectExpr("0 AS shard", "id AS slot"),
            str(tmp_path / "long"),
            rows_per_task=100,
        )
    file_slots = sorted(
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("long/*/*.parquet")
    )
    assert len(file_slots) > 1 and sum(file_slots, []) == list(range(400))


def test_empty_input_produces_empty_shards(spark):
    assert shard_by_hilbert_curve(table(spark, []), ["text", "doc_id"], 3).count() == 0
