"""Hilbert curve sharding over several metadata columns, enabling data skipping for filters on any of them.

A lexicographic sort clusters only the leading column. A Hilbert curve preserves locality in all dimensions, so each
contiguous segment covers a narrow range of every column. Only DataFrame expressions are used; no Python runs on the
executors.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventpanel.operators.ranking import running_total
from eventpanel.runtime import run_concurrently, materialize

CELL_BITS = 8
MAX_DIMENSIONS = 6
ROWS_PER_TASK = 100_000
# Number of low bits in which ``monotonically_increasing_id`` stores the row number within a partition.
ROW_BITS = 33


def shard_by_hilbert_curve(
    docs: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = CELL_BITS
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), zero-based ``shard``, and consecutive zero-based ``slot`` in it.

    Each of the ``dimensions``, of any orderable type, is quantised by exact rank into ``2 ** bits`` cells, with nulls
    first. Rows are sorted by Hilbert index, then by ``doc_id``, and split into shards whose row counts differ by at
    most one. As a result, a skewed value spans several shards, duplicate rows get distinct slots, and trailing shards
    are empty if there are fewer rows than shards. Existing ``curve``, ``shard`` and ``slot`` columns are overwritten;
    all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark, total = docs.sparkSession, docs.count()
    cells = run_concurrently(
        spark,
        *[
            partial(_quantise_by_rank, docs, column, bits, total)
            for column in dimensions
        ],
    )
    row = F.struct(
        *(
            _quote_column(column)
            for column in docs.drop("curve", "shard", "slot").columns
        )
    )
    binned = docs.select(
        row.alias("row"),
        *(cell.alias(f"axis_{axis}") for axis, cell in enumerate(cells)),
    )
    indexed = binned.select(
        "row",
        hilbert_index([F.col(axis) for axis in binned.columns[1:]], bits).alias(
            "curve"
        ),
    )
    ranked = _with_global_rank(indexed, ["curve", "row.doc_id"])

    base_size, num_large_shards = divmod(total, num_shards)
    rank = F.col("rank")
    rows_in_large_shards = num_large_shards * (base_size + 1)
    shard = F.when(rank < rows_in_large_shards, F.expr(f"rank div {base_size + 1}"))
    shard = shard.otherwise(
        F.expr(f"(rank - {num_large_shards}) div {max(base_size, 1)}")
    )
    slot = rank - shard * base_size - F.least(shard, F.lit(num_large_shards))
    return ranked.select(
        "row.*", "curve", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    sharded: DataFrame, folder: str, rows_per_task: int = ROWS_PER_TASK
) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot. File statistics enable data skipping.

    Large shards are written by multiple tasks, in ranges of ``rows_per_task`` slots.
    """
    partitioned = sharded.repartitionByRange(
        "shard", F.expr(f"slot div {rows_per_task}")
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: the number of ``rows`` and the ``min`` and ``max`` of each dimension."""

    def agg_dimensions(func: str) -> Column:
        return F.struct(
            *(
                F.call_function(func, _quote_column(column)).alias(column)
                for column in dimensions
            )
        ).alias(func)

    return sharded.groupBy("shard").agg(
        F.count("*").alias("rows"), agg_dimensions("min"), agg_dimensions("max")
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point on a grid with ``2 ** bits`` cells per axis."""
    n_dims = len(coordinates)
    if not (1 <= n_dims <= MAX_DIMENSIONS and 1 <= bits <= 16 and n_dims * bits < 64):
        raise ValueError(
            f"use 1 to {MAX_DIMENSIONS} dimensions of 1 to 16 bits, and under 64 bits in all"
        )
    transitions = _long_array(_build_hilbert_state_table(n_dims))

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(acc["point"][axis], level).cast("long") * (1 << axis)
            for axis in range(n_dims)
        )
        transition = F.get(
            transitions, (F.shiftleft(acc["state"], n_dims) + corner).cast("int")
        )
        index = F.shiftleft(acc["index"], n_dims) + transition % (1 << n_dims)
        return F.struct(
            acc["point"].alias("point"),
            index.alias("index"),
            F.shiftright(transition, n_dims).alias("state"),
        )

    initial = F.struct(
        F.array(*coordinates).alias("point"),
        F.expr("0L AS index"),
        F.expr("0L AS state"),
    )
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)),
        initial,
        apply_transition,
        lambda acc: acc["index"],
    )


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= ``value`` by binary search, or return 0 for null.

    ``sorted_array`` must be in ascending order and have at most ``max_length`` elements.
    """

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << bit for bit in range(max_length.bit_length(), -1, -1)]),
        F.lit(0),
        advance,
    )


def _quantise_by_rank(docs: DataFrame, column: str, bits: int, total: int) -> Column:
    """Map each value of ``column`` to one of ``2 ** bits`` quantile cells, using the midrank of its rows."""
    counts = docs.groupBy(_quote_column(column).alias("value")).count()
    ranked = running_total(counts, [], ["value"], "count", "up_to").filter(
        "value IS NOT NULL"
    )
    cell = F.expr(f"((2 * up_to - count) * {1 << bits}) div {2 * max(total, 1)}").alias(
        "cell"
    )
    lower_bounds = ranked.groupBy(cell).agg(F.min("value").alias("floor")).collect()
    lower_bounds.sort(key=lambda row: row.cell)
    boundaries = F.array(*(F.lit(row.floor) for row in lower_bounds)).cast(
        ArrayType(counts.schema["value"].dataType)
    )
    cells = _long_array([0, *(row.cell for row in lower_bounds)])
    return F.get(
        cells, count_at_most(boundaries, _quote_column(column), len(lower_bounds))
    )


def _with_global_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based global row number, ``rank``, with one shuffle. Only partition sizes are collected."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return with_ids.withColumn(
        "rank",
        F.get(_long_array(list(offsets)), partition_id)
        + F.col("place") % (1 << ROW_BITS),
    )


def _build_hilbert_state_table(n_dims: int) -> list[int]:
    """Build the Hilbert curve's state transition table (Hamilton, 2006), indexed by state and hypercube corner.

    A state encodes the curve's entry corner and exit axis. Each table value packs the next state, for the subcube at
    that corner, into the high bits, and the subcube's position in the traversal order into the low ``n_dims`` bits.
    """
    n_corners = 1 << n_dims

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (n_dims - shift)) % n_corners

    def gray_code(number: int) -> int:
        return number ^ number >> 1

    table = [0] * (n_dims * n_corners * n_corners)
    for state in range(n_dims * n_corners):
        direction, entry = divmod(state, n_corners)
        for i in range(n_corners):
            subcube_entry = entry ^ rotate_left(
                gray_code(max(i - 1, 0) & ~1), direction + 1
            )
            odd_index = (i - 1) | 1
            subcube_direction = (
                (gray_code(odd_index) ^ gray_code(odd_index + 1)).bit_length() - 1
                if i
                else 0
            )
            next_state = (
                direction + subcube_direction + 1
            ) % n_dims * n_corners + subcube_entry
            table[
                state * n_corners + (entry ^ rotate_left(gray_code(i), direction + 1))
            ] = (next_state * n_corners + i)
    return table


def _long_array(numbers: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})")


def _quote_column(column: str) -> Column:
    return F.col(f"`{column.replace('`', '``')}`")
