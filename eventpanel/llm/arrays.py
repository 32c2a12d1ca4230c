"""NumPy and Arrow helpers for ragged arrays, stored as flat values with offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total cost of at most ``limit``. A row over the limit gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + limit, side="right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def list_array(
    offsets: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array over ``data``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def pack_lists(offsets: np.ndarray | list[int], values: np.ndarray) -> pa.BinaryArray:
    """Serialize integer lists as byte strings, which the JVM copies in bulk instead of converting element by element.

    All values use the narrowest integer width that fits every value, and each string is prefixed with that width.
    """
    offsets = np.asarray(offsets)
    max_magnitude = max(int(values.max(initial=0)), ~int(values.min(initial=0)))
    width = next(size for size in (1, 2, 4, 8) if max_magnitude.bit_length() < 8 * size)
    data = np.insert(values.astype(f"<i{width}", copy=False), offsets[:-1], width)
    return binary_array((offsets + np.arange(len(offsets))) * width, data).cast(
        pa.binary()
    )


def unpack_lists(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`pack_lists` into flat values and offsets. Widths may differ between rows."""
    lists = [
        np.frombuffer(data, f"<i{data[0]}")[1:]
        for data in (scalar.as_buffer() for scalar in packed)
    ]
    return np.concatenate([np.empty(0, np.int64), *lists]), lengths_to_offsets(
        [len(values) for values in lists]
    )


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit hashes in ascending order and return them with their original indices.

    A plain sort is much faster than ``argsort``, so the indices are packed into the low bits of the sort key. Hashes
    that differ only in those bits are rare, and a second sort corrects their order.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    indices = hashes & ~index_mask
    indices |= np.arange(len(hashes))
    indices.sort()
    indices &= index_mask
    sorted_hashes = hashes[indices]
    if np.all(sorted_hashes[:-1] <= sorted_hashes[1:]):
        return sorted_hashes, indices
    corrected_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes[corrected_order], indices[corrected_order]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)
