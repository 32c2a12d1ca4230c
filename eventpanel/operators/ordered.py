"""Apply a stateful user-defined function to each group's rows in sorted order, for groups of any size.

Spark sorts each partition, spilling to disk if needed, and streams it to Python in Arrow batches. The function receives
an iterator over one group's chunks, so a task holds only one chunk and the function's state, never the whole group.
A group's chunks are processed sequentially in one task, because each depends on the state left by the previous one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventpanel.functions.columns import ColumnLike
from eventpanel.operators.skew import fan_out

CHUNK_ROWS = 10_000

GroupFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def apply_by_sorted_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    func: GroupFunction,
    schema: str,
    piece_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Call ``func`` once per group, passing its rows sorted by ``order`` in chunks of at most ``piece_rows`` rows.

    A generator works best: it keeps its state in local variables and can yield batches matching ``schema`` at any
    point, including after the last chunk. It may stop early. Chunks are never empty and may be split anywhere, even
    between tied rows. A null key forms its own group. A retried task reprocesses its groups from the start.
    """
    if not by or piece_rows < 1:
        raise ValueError(
            "there must be group columns, and a piece must hold at least one row"
        )
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_group_chunks(batches, piece_rows), itemgetter(0))
        results = chain.from_iterable(
            func(map(itemgetter(1), chunks)) for _, chunks in groups
        )
        return _coalesce_batches(
            (
                result.select(arrow_schema.names).cast(arrow_schema)
                for result in results
            ),
            CHUNK_ROWS,
        )

    sorted_df = fan_out(df, *by).sortWithinPartitions(*by, *order)
    # Serialise the group key as JSON so that keys of any type, including nulls, can be compared.
    return sorted_df.withColumn(
        "_group", F.to_json(F.struct(*by, F.xxhash64(*by)))
    ).mapInArrow(process_partition, output_schema)


def _iter_group_chunks(
    batches: Iterable[pa.RecordBatch], piece_rows: int
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        rows = batch.drop_columns("_group")
        runs = pc.run_end_encode(batch["_group"])
        start = 0
        for group_key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            for offset in range(start, end, piece_rows):
                yield group_key, rows[offset : min(offset + piece_rows, end)]
            start = end


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since returning a batch to Spark costs more than processing a small group."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
