"""First-order autoregressive filtering of many series, of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.operators.skew import join_group_aggregates
from eventpanel.runtime import materialize

BLOCK_STEPS = 64

# The recurrence within one block, starting from 0. A step that does not match its index follows a gap and yields null.
_FILTER_BLOCK_SQL = f"""
    aggregate(_items, CAST(array() AS ARRAY<DOUBLE>), (done, item) -> array_append(done,
        IF(item._step % {BLOCK_STEPS} = size(done),
           item._shock + IF(size(done) = 0, 0, _decay * element_at(done, -1)),
           NULL)))
"""


def ar1_filter(
    df: DataFrame, by: Sequence[str], period: str, shock: str, rho: str, output_col: str
) -> DataFrame:
    """Turn shocks into a stationary AR(1) series: ``b[1] = e[1] / sqrt(1 - rho^2)``, ``b[m] = rho b[m-1] + e[m]``.

    Periods start at 1 and ``rho`` must be constant within a series. Returns the keys, the period and ``output_col``,
    which is null from the first missing or null shock onwards, and for the whole series unless -1 < rho < 1.
    """
    decay = F.when(F.abs(rho) < 1, F.col(rho))
    scaled_shock = F.when(
        F.col(period) == 1, F.col(shock) / F.sqrt(1 - decay * decay)
    ).otherwise(F.col(shock))
    steps = df.select(
        *by,
        (F.col(period) - 1).alias("_step"),
        scaled_shock.alias("_shock"),
        decay.alias("_decay"),
    )
    return _apply_blockwise_filter(steps, by).select(
        *by, (F.col("_step") + 1).alias(period), F.col("_level").alias(output_col)
    )


def _apply_blockwise_filter(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Filter each block, then recurse on the block-end levels, which follow the same recurrence over fewer steps."""
    blocks = materialize(
        steps.groupBy(*by, F.expr(f"_step DIV {BLOCK_STEPS}").alias("_block"))
        .agg(
            F.max("_decay").alias("_decay"),
            F.expr("sort_array(collect_list(struct(_step, _shock)))").alias("_items"),
        )
        .select(
            *by,
            "_block",
            "_decay",
            "_items._step",
            F.expr(_FILTER_BLOCK_SQL).alias("_own"),
        )
    )
    full_blocks = blocks.filter(f"size(_own) = {BLOCK_STEPS}")
    if full_blocks.isEmpty():
        with_carry = blocks.withColumn("_carry", F.lit(None).cast("double"))
    else:
        block_ends = full_blocks.select(
            *by,
            F.col("_block").alias("_step"),
            F.element_at("_own", -1).alias("_shock"),
            F.pow("_decay", BLOCK_STEPS).alias("_decay"),
        )
        carries = _apply_blockwise_filter(block_ends, by).select(
            *by, F.expr("_step + 1").alias("_block"), F.col("_level").alias("_carry")
        )
        with_carry = join_group_aggregates(blocks, carries, [*by, "_block"], "left")
    level = F.expr(
        f"_own + IF(_block = 0, 0, _carry * pow(_decay, _step % {BLOCK_STEPS} + 1))"
    )
    exploded = with_carry.select(
        *by, "_block", "_decay", "_carry", F.inline(F.arrays_zip("_step", "_own"))
    )
    return exploded.select(*by, "_step", level.alias("_level"))
