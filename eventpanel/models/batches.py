"""Helpers for running NumPy kernels over a partition in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Kernels allocate arrays of shape (rows, draws). This limit keeps such an array small enough for the CPU cache.
ELEMENTS_PER_BATCH = 1 << 17


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Slice the input into batches of at most ``max_rows`` rows."""
    for batch in batches:
        for offset in range(0, batch.num_rows, max_rows):
            yield batch.slice(offset, max_rows)


def rows_per_batch(elements_per_row: int) -> int:
    """Return the batch size for a kernel that allocates ``elements_per_row`` array elements per row."""
    return max(ELEMENTS_PER_BATCH // elements_per_row, 1)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Split the input so that each batch contains a single value of the integer column ``key_col``."""
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for key in np.unique(keys):
            yield batch.filter(keys == key)


def to_column_vectors(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as arrays of shape (rows, 1) that broadcast against a vector of draws."""
    return [
        batch[name].to_numpy(zero_copy_only=False).astype(float)[:, None]
        for name in names
    ]


def list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def compute_columns(
    df: DataFrame,
    keep_cols: Sequence[str],
    output_cols: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    elements_per_row: int,
    split: str | None = None,
    arrays: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to each batch of ``df`` and return ``keep_cols`` plus the double columns ``output_cols``.

    If ``split`` is set, each batch contains a single value of that column. If ``arrays`` is true, the kernel returns
    matrices, which become array columns.
    """
    output_type = ArrayType(DoubleType()) if arrays else DoubleType()
    schema = StructType(
        [
            *df.select(*keep_cols).schema,
            *[StructField(name, output_type) for name in output_cols],
        ]
    )
    to_arrow = list_array if arrays else pa.array

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            split_batches_by_key(batches, split) if split else batches,
            rows_per_batch(elements_per_row),
        ):
            outputs = [to_arrow(values) for values in kernel(batch)]
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *outputs],
                names=[*keep_cols, *output_cols],
            )

    return df.mapInArrow(apply_kernel, schema)
