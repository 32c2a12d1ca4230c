"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost, which is the sum of its pieces' squared
lengths when attention is masked at document boundaries. Pieces are placed longest first, each into the feasible
sequence that minimises the weighted norm of the remaining capacity (Panigrahy et al., 2011).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from eventpanel.llm.texts import LARGE_ROW_WRITE_OPTIONS, select_ids_and_bytes
from eventpanel.llm.tokenizer import encode_blocks, read_tokenizer
from eventpanel.operators.skew import fan_out
from eventpanel.runtime import materialize

PIECES_PER_POOL = 16_384
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight of each limit's unused fraction in the best-fit score.

    ``attention`` defaults to the cost of a single piece that fills the sequence. Lowering it balances the cost of
    training steps, and documents are then split into pieces short enough to satisfy it.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention cost limits, in that order."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length in tokens."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def split_into_pieces(
    docs: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    end_id: int,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split only the documents that are too long for one sequence.

    Every piece except a document's first has the maximum length. Returns ``doc_id``, ``piece`` (0-based), ``start``
    (the token offset in the document), ``length`` and ``ids`` as little-endian 32-bit integers. A null or empty
    text yields one piece containing only ``end_id``.
    """
    tokenizer_definition = read_tokenizer(tokenizer)
    max_length = capacity.longest_piece

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, ids, offsets in encode_blocks(batches, tokenizer_definition, end_id):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
            )
            lengths = np.minimum(ends, max_length)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        lengths_to_offsets(4 * lengths), ids.astype("<u4")
                    ).cast(pa.binary()),
                }
            )

    return select_ids_and_bytes(docs).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``. Offsets start at 0 with no gaps.

    Existing columns with those two names are overwritten, and all others are passed through. Duplicate rows are
    packed separately. A length that is null, below 1 or too long for any sequence raises an error.

    Pieces that fill a whole sequence skip the shuffle. The rest are hash-partitioned into pools of about
    ``pieces_per_pool``, which are packed independently at an overhead of about one sequence per pool.
    """
    is_valid_length = F.col("length").between(1, capacity.longest_piece)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(f"a length is not in 1..{capacity.longest_piece}")
    )
    materialized_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            length.cast("long").alias("length"),
            F.monotonically_increasing_id().alias("sequence_id"),
        ),
        LARGE_ROW_WRITE_OPTIONS,
    )
    unpacked_df = materialized_df.withColumn("offset", F.lit(0).cast("long"))
    full_df = unpacked_df.filter(F.col("length") == capacity.tokens)
    short_df = unpacked_df.filter(F.col("length") < capacity.tokens)
    pool_id = F.pmod(
        F.xxhash64("sequence_id"), F.lit(short_df.count() // pieces_per_pool + 1)
    )
    columns = full_df.columns

    def pack_pool(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        piece_ids = pool["sequence_id"].to_numpy()
        order = np.lexsort((piece_ids, -lengths))
        first_pieces, offsets = (
            values[np.argsort(order)]
            for values in pack_best_fit(lengths[order], capacity)
        )
        return pa.table(
            [pool["row"], lengths, piece_ids[order][first_pieces], offsets], columns
        )

    packed_df = (
        fan_out(short_df.withColumn("pool", pool_id), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, full_df.schema)
    )
    return full_df.unionByName(packed_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. For each, return the index of its sequence's first piece and its own offset.

    Ties go to the earliest-created sequence.
    """
    limits = capacity.limits.astype(float)
    scales = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
    remaining = np.tile(limits[:, None], len(lengths))
    first_piece_by_sequence = np.empty(len(lengths), np.int64)
    num_sequences = 0
    first_pieces = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for piece, demand in enumerate(demands):
        feasible = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand[:, None]).all(axis=0)
        )
        if len(feasible):
            sequence = feasible[
                np.argmin(scales @ (remaining[:, feasible] - demand[:, None]) ** 2)
            ]
        else:
            sequence, first_piece_by_sequence[num_sequences], num_sequences = (
                num_sequences,
                piece,
                num_sequences + 1,
            )
        first_pieces[piece], offsets[piece] = (
            first_piece_by_sequence[sequence],
            capacity.tokens - remaining[0, sequence],
        )
        remaining[:, sequence] -= demand
    return first_pieces, offsets
