"""Test the list packing and hash sorting helpers against pure Python equivalents."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpanel.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    run_offsets,
    sort_hashes,
    unpack_lists,
)

INT_BOUNDARY_VALUES = [
    sign * 2**bits + delta
    for sign in (1, -1)
    for bits in (7, 15, 31)
    for delta in (-1, 0)
]
integers = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-4, 4)
    | st.sampled_from(INT_BOUNDARY_VALUES)
)


def pack(lists):
    return pack_lists(
        lengths_to_offsets([len(values) for values in lists]),
        np.array(sum(lists, []), np.int64),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.lists(integers, max_size=4), max_size=4), max_size=3))
def test_lists_with_mixed_integer_widths_round_trip(batches):
    values, offsets = unpack_lists(pa.chunked_array(map(pack, batches), pa.binary()))
    assert [
        values[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == sum(batches, [])


def test_small_integers_pack_into_one_byte_each():
    assert pack([[1, 127], []]).to_pylist() == [b"\x01\x01\x7f", b"\x01"]


@settings(deadline=None, database=None)
@given(st.lists(integers))
def test_sorts_hashes_that_differ_only_in_low_bits(values):
    sorted_hashes, indices = sort_hashes(np.array(values, np.int64))
    assert sorted_hashes.tolist() == sorted(values)
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert np.diff(run_offsets(sorted_hashes)).tolist() == [
        len(list(run)) for _, run in groupby(sorted(values))
    ]
