"""Per-block summary statistics for running MCMC samplers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.numeric import finite_or_null
from eventpanel.operators.quantiles import moment_aggregates
from eventpanel.sources.changelog import ChangeLogTable
from eventpanel.streaming.job import StreamJob

ITERATIONS_PER_BLOCK = 100
BLOCK_KEYS = ["fit_id", "variable", "chain", "warmup", "block"]


class ChainMonitor(StreamJob):
    """Summarises each chain in blocks of iterations. An sd of 0 indicates a stuck chain; a shifting mean, drift."""

    tables = [
        ChangeLogTable(
            "chain_blocks",
            "fit_id BIGINT, variable STRING, chain INT, warmup BOOLEAN, block INT, "
            "n BIGINT, n_bad BIGINT, mean DOUBLE, sd DOUBLE, minimum DOUBLE, maximum DOUBLE",
            keys=BLOCK_KEYS,
        )
    ]

    def prepare(self, stream: DataFrame) -> DataFrame:
        block_index = F.expr(f"int(floor((iteration - 1L) / {ITERATIONS_PER_BLOCK}))")
        draws = stream.withColumns(
            {"block": block_index, "value": finite_or_null("value")}
        )
        return (
            draws.groupBy(*BLOCK_KEYS)
            .agg(*moment_aggregates("value"))
            .withColumnRenamed("n_missing", "n_bad")
        )
