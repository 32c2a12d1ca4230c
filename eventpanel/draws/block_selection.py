"""Exact summaries of ``intercept + slope * x`` over sets of coefficient draws that are too large for one task.

Each set is hash-partitioned into blocks of draws, and the x values are replicated to every block in batches. A task
evaluates one x against one block at a time and emits only aggregates, so predictions are never stored or shuffled.

The first pass brackets each target order statistic using the per-block order statistics. Each later pass builds a
histogram of a few dozen cells over every open (unresolved) bracket, and narrows it to the cell containing the target
rank. Cells are evenly spaced in the bit representation of a double, so at most eleven passes are needed, and two or
three are typical.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.quantiles import interpolate_sql, quantile_position_sql
from eventpanel.operators.reshape import union_tables
from eventpanel.operators.skew import fan_out, join_group_aggregates, salt_groups
from eventpanel.runtime import get_max_group_rows, materialize, get_shuffle_partitions

RANKS_PER_BATCH = 2_000
CELL_BITS = 6
BELOW_BRACKET = np.iinfo(np.int64).min

_TARGET_KEYS = ["set", "x", "rank"]

# Maps a block's sorted predictions at one x, and the state of one target rank, to a few rows of partial aggregates.
Kernel = Callable[[np.ndarray, dict], dict[str, Sequence]]


def summarise_predictions_across_blocks(
    lines: DataFrame,
    by: Sequence[str],
    points: DataFrame,
    group: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_draws`` and the mean, sd and exact quantiles of the predictions for each set of draws and ``x``.

    ``by`` identifies a set, which is evaluated at each distinct ``x`` of its ``group`` in ``points``.
    ``lines`` has ``intercept``, ``slope``, and a ``draw`` ID that is unique within a set.
    """
    size_exprs = [
        "count(*) AS n_draws",
        f"ceil(count(*) / {get_max_group_rows(lines.sparkSession)}) AS blocks",
    ]
    mean_exprs = ["avg(intercept) AS mean_intercept", "avg(slope) AS mean_slope"]
    set_stats = materialize(
        lines.groupBy(*by).agg(*map(F.expr, size_exprs + mean_exprs))
    )
    set_stats = set_stats.withColumn("set", F.struct(*by, "n_draws", "blocks"))
    by_block = join_group_aggregates(lines, set_stats, by).groupBy(
        "set", F.expr("pmod(xxhash64(draw), blocks) AS block")
    )
    blocks = materialize(
        by_block.agg(F.collect_list(F.struct("intercept", "slope")).alias("lines"))
    )

    positions = {
        name: quantile_position_sql("set.n_draws", level)
        for name, level in levels.items()
    }
    rank_exprs = [
        f"least({index} + {offset}, n_draws - 1)"
        for index, _ in positions.values()
        for offset in (0, 1)
    ]
    targets = set_stats.join(points.select(group, "x").distinct(), group).selectExpr(
        "set",
        "x",
        f"explode(array_distinct(array({', '.join(rank_exprs)}))) AS rank",
        "n_draws",
        "mean_intercept + mean_slope * x AS mean",
    )
    agg_exprs = [
        "max(mean) AS mean",
        "sum(squares) AS squares",
        "min(low) AS low",
        "max(high) AS high",
    ]
    partials = _over_blocks(
        targets,
        blocks,
        _compute_initial_bracket,
        "mean DOUBLE, squares DOUBLE, low DOUBLE, high DOUBLE",
    )
    passes = [
        _measure_open_brackets(
            partials.groupBy(*_TARGET_KEYS).agg(*map(F.expr, agg_exprs))
        )
    ]
    while passes[-1].totals["open"]:
        passes.append(
            _measure_open_brackets(
                _narrow_brackets(passes[-1].rows.filter("low < high"), blocks)
            )
        )

    def interpolate_quantile(index: str, fraction: str) -> Column:
        lower, upper = (
            f"max(IF(low = high AND rank = {index} + {offset}, low, NULL))"
            for offset in (0, 1)
        )
        return F.expr(interpolate_sql(lower, upper, fraction))

    moments = [
        "max(mean) AS posterior_mean",
        "sqrt(try_divide(max(squares), set.n_draws - 1)) AS posterior_sd",
    ]
    quantiles = [
        interpolate_quantile(*position).alias(name)
        for name, position in positions.items()
    ]
    summary = (
        union_tables(*[table.rows for table in passes])
        .groupBy("set", "x")
        .agg(*map(F.expr, moments), *quantiles)
    )
    return summary.select("set.*", "*").drop("set", "blocks")


def _measure_open_brackets(brackets: DataFrame) -> ProfiledTable:
    return ProfiledTable(brackets, totals={"open": F.expr("count_if(low < high)")})


def _narrow_brackets(brackets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Narrow each bracket to the cell containing its rank, or to the exact value if the rank is at a cell's edge."""
    targets = brackets.select(*_TARGET_KEYS, "low", "high")
    cell_counts = _over_blocks(
        targets, blocks, _count_cells, "cell BIGINT, n BIGINT, low DOUBLE, high DOUBLE"
    )
    return (
        cell_counts.groupBy(*_TARGET_KEYS, "cell")
        .agg(
            F.sum("n").alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .withColumn(
            "last",
            F.sum("n").over(Window.partitionBy(*_TARGET_KEYS).orderBy("cell")) - 1,
        )
        .filter("rank > last - n AND rank <= last")
        .selectExpr(
            *_TARGET_KEYS,
            "IF(rank = last, high, low) AS low",
            "IF(rank = last - n + 1, low, high) AS high",
        )
    )


def _over_blocks(
    targets: DataFrame, blocks: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to every pair of target and block within a set.

    Sets with few blocks are replicated across ``lane`` values to increase parallelism.
    """
    join_keys = ["set", "block", "lane"]
    num_lanes = f"ceil({get_shuffle_partitions(blocks.sparkSession)} / set.blocks)"
    sorted_targets = F.sort_array(
        F.collect_list(F.struct(*targets.drop("set").columns))
    ).alias("asked")
    target_batches = (
        salt_groups(targets, ["set"], "x", RANKS_PER_BATCH)
        .groupBy("set", "_salt")
        .agg(sorted_targets)
    )
    replicated_targets = target_batches.selectExpr(
        "*",
        "explode(sequence(0L, set.blocks - 1)) AS block",
        f"_salt % {num_lanes} AS lane",
    )
    replicated_blocks = blocks.selectExpr(
        "*", f"explode(sequence(0L, {num_lanes} - 1)) AS lane"
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch[index : index + 1]
            for batch in batches
            for index in range(batch.num_rows)
        ):
            results = list(
                _apply_kernel(kernel, row["lines"][0].values, row["asked"][0].as_py())
            )
            columns = {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
            yield pa.record_batch(
                {"set": row["set"].take(np.zeros(len(columns["x"]), int)), **columns}
            )

    joined = fan_out(replicated_targets, *join_keys).join(
        fan_out(replicated_blocks, *join_keys).hint("merge"), join_keys
    )
    key_schema = (
        f"set {targets.schema['set'].dataType.simpleString()}, x DOUBLE, rank BIGINT"
    )
    return joined.select("set", "asked", "lines").mapInArrow(
        process_batches, f"{key_schema}, {schema}"
    )


def _apply_kernel(
    kernel: Kernel, lines: pa.StructArray, targets: list[dict]
) -> Iterator[dict[str, Sequence]]:
    intercepts, slopes = (field.to_numpy() for field in lines.flatten())
    for x, targets_at_x in groupby(targets, itemgetter("x")):
        # Adding 0.0 normalises -0.0 to 0.0, which would otherwise have a different bit pattern.
        values = np.sort(intercepts + slopes * x + 0.0)
        for target in targets_at_x:
            result = kernel(values, target)
            yield {
                name: np.full(len(result["low"]), target[name])
                for name in ("x", "rank")
            } | result


def _compute_initial_bracket(values: np.ndarray, target: dict) -> dict[str, Sequence]:
    """Return one block's bounds for the target rank and its sum of squared deviations from the mean.

    A set's order statistic lies between the min and max of its blocks' order statistics at the same relative rank.
    """
    block_size = len(values)
    rank = target["rank"]
    n_draws = target["n_draws"]
    mean = target["mean"]
    low = values[rank * block_size // n_draws]
    high = values[((rank + 1) * block_size - 1) // n_draws]
    return {
        "mean": [mean],
        "squares": [np.sum((values - mean) ** 2)],
        "low": [low],
        "high": [high],
    }


def _count_cells(values: np.ndarray, target: dict) -> dict[str, Sequence]:
    """Return the count and value range of each non-empty cell in the bracket, plus the count below the bracket."""
    n_below = np.searchsorted(values, target["low"])
    in_bracket = values[n_below : np.searchsorted(values, target["high"], side="right")]
    low_bits, high_bits = _to_sortable_bits(
        np.array([target["low"], target["high"]])
    ).tolist()
    cell_ids = _to_sortable_bits(in_bracket) >> max(
        (high_bits - low_bits).bit_length() - CELL_BITS, 0
    )
    cells, start_indices, counts = np.unique(
        cell_ids, return_index=True, return_counts=True
    )
    return {
        "cell": np.append(cells, BELOW_BRACKET),
        "n": np.append(counts, n_below),
        "low": np.append(in_bracket[start_indices], -np.inf),
        "high": np.append(in_bracket[start_indices + counts - 1], -np.inf),
    }


def _to_sortable_bits(values: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to integers with the same sort order."""
    bits = values.view(np.int64)
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)
