"""Test that splitting documents is lossless and that packed sequences respect capacity limits with little waste."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventpanel.llm.packing import (
    SequenceCapacity,
    pack_best_fit,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, library_ids, table


def reference_best_fit(lengths, capacity):
    sequences = {}

    def get_residuals(sequence):
        usage = (sum(sequence), len(sequence), sum(length**2 for length in sequence))
        return [
            (limit - amount) / limit
            for limit, amount in zip(capacity.limits.tolist(), usage)
        ]

    def get_residual_norm(sequence):
        return sum(
            weight * residual**2
            for weight, residual in zip(capacity.weights, get_residuals(sequence))
        )

    for piece_id, length in enumerate(lengths):
        candidates = [
            seq_id
            for seq_id, sequence in sequences.items()
            if min(get_residuals([*sequence, length])) >= 0
        ]
        seq_id = min(
            candidates,
            key=lambda i: get_residual_norm([*sequences[i], length]),
            default=piece_id,
        )
        yield seq_id, sum(sequences.setdefault(seq_id, []))
        sequences[seq_id].append(length)


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        lengths = [row.length for row in pieces]
        assert [row.offset for row in pieces] == list(
            accumulate(lengths[:-1], initial=0)
        )
        assert (
            [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
            <= capacity.limits
        ).all()
    return sequences


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 32), max_size=60),
    st.sampled_from([(1, 0, 0), (1, 1, 1), (0.5, 0, 4)]),
)
def test_best_fit_selects_sequence_with_smallest_residual_norm(lengths, weights):
    capacity = SequenceCapacity(tokens=64, documents=4, attention=1024, weights=weights)
    assert list(zip(*pack_best_fit(np.array(lengths), capacity))) == list(
        reference_best_fit(lengths, capacity)
    )


def test_splits_documents_from_end_and_packs_all_tokens(spark):
    packed_df = pack_pieces(
        split_into_pieces(table(spark, EDGE_CASE_DOCUMENTS), end_id=2)
    )
    rows, expected = packed_df.collect(), Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = np.array([*library_ids(text), 2], "<u4")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected[
                doc_id, piece_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    assert Counter(tuple(row[:5]) for row in rows) == expected

    sequences = validate_sequences(rows, SequenceCapacity())
    assembled = {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        seq_id: (b"".join(row.ids for row in pieces), [row.doc_id for row in pieces])
        for seq_id, pieces in sequences.items()
    }


def test_document_at_length_limit_is_not_split(spark):
    docs_df = table(spark, [(size, " a" * size) for size in (6, 7, 8, 15)])
    pieces_df = split_into_pieces(
        docs_df, SequenceCapacity(tokens=20, attention=70), end_id=2
    ).orderBy("doc_id", "piece")
    assert [(row.doc_id, row.length) for row in pieces_df.collect()] == [
        (6, 7),
        (7, 8),
        (8, 1),
        (8, 8),
        (15, 8),
        (15, 8),
    ]


@pytest.mark.parametrize(
    ("capacity", "slack"),
    [
        (SequenceCapacity(), 1.01),
        (SequenceCapacity(documents=3), 1.25),
        (SequenceCapacity(attention=600**2), 1.25),
    ],
)
def test_sequence_count_is_near_lower_bound(spark, capacity, slack):
    length_col = (F.pmod(F.xxhash64("id"), F.lit(600)) + 1).alias("length")
    df = spark.range(3_000).select(
        "id",
        length_col,
        *(F.lit("mine").alias(name) for name in ("row", "pool", "offset")),
    )
    rows = pack_pieces(df, capacity, pieces_per_pool=1_000).collect()
    lengths = np.array([row.length for row in rows])
    lower_bound = math.ceil(
        max([lengths.sum(), len(lengths), (lengths**2).sum()] / capacity.limits)
    )
    assert sorted((row.id, row.row, row.pool) for row in rows) == [
        (i, "mine", "mine") for i in range(3_000)
    ]
    assert lower_bound <= len(validate_sequences(rows, capacity)) <= slack * lower_bound


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(split_into_pieces(table(spark, []), end_id=2)).count() == 0


def test_oversized_piece_raises(spark):
    with pytest.raises(Exception, match="a length is not in 1..1024"):
        pack_pieces(spark.range(1).selectExpr("id + 1025 AS length"))
