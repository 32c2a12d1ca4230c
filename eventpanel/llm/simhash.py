"""Near-duplicate detection with SimHash (Charikar, 2002), using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions. Each fingerprint
is therefore indexed under its (position, byte) pairs, shared postings are counted per pair of fingerprints, and the
exact distance is computed only for candidate pairs that reach that minimum.

A corpus-wide posting list would hold 1/256 of the corpus, making the counting quadratic. The index is therefore
sharded by the bytes at a few *anchor* positions, which count as matches for all pairs in a shard. Anchors are chosen
so that every pair that reaches the minimum shares at least one shard, so there are no false negatives. Fingerprints
are deduplicated before indexing, and oversized shards are split into tiles, with each pair of tiles (a *cell*)
processed in its own task.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike
from eventpanel.llm.arrays import (
    bounded_slices,
    flatten_lists,
    parent_indices,
    concat_ranges,
)
from eventpanel.llm.components import find_connected_components, find_local_components
from eventpanel.llm.key_filter import join_one_row_per_key, split_by_bloom_filter
from eventpanel.llm.texts import text_udf, to_utf8
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.skew import fan_out, join_group_aggregates
from eventpanel.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
POSITIONS = range(8)
ANCHOR_BYTES = 3
FINGERPRINTS_PER_TILE = 256
PAIRS_PER_BATCH = 400_000


def simhash(text: ColumnLike = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed long.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting duplicates. A text shorter than ``shingle_words`` forms a single shingle.
    Null text, or text without words, yields 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_compute_fingerprint(value, shingle_words) for value in texts),
                "<i8",
            )
        )

    return text_udf(fingerprint_batch, "long")(to_utf8(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and is null only if all of its ids are null. Texts without words
    have the same fingerprint and therefore form one group.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    grouped = fingerprints.join(
        _find_group_representatives(fingerprints, max_distance).drop("member"),
        "fingerprint",
    )
    return grouped.select(
        "member.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each of the :func:`near_duplicate_groups`.

    Ties between equal ids are broken by text hash, and duplicate rows are reduced to one. Most texts are kept or
    dropped without being shuffled; see :mod:`~eventpanel.llm.key_filter`.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    leaders = (
        _find_group_representatives(fingerprints, max_distance)
        .filter("member = leader")
        .drop("fingerprint")
    )
    members = materialize(
        fingerprints.groupBy("member").count().join(leaders, "member", "left")
    )
    keyed = docs.select(F.struct("*").alias("row"), _member_key())
    drop_candidates, retained = split_by_bloom_filter(
        keyed, members.filter("leader IS NULL OR count > 1"), "member"
    )
    deduped = join_one_row_per_key(
        drop_candidates, members.filter("leader IS NOT NULL"), "member"
    )
    return retained.select("row").union(deduped.select("row")).select("row.*")


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    *,
    anchor_bytes: int = ANCHOR_BYTES,
    tile_size: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Return (``node``, ``parent``) edges with the same connected components as the full similarity graph.

    Nodes are the distinct ``fingerprint`` values. Each additional anchor byte makes shards 256 times smaller but
    requires more anchors. Neither ``anchor_bytes`` nor ``tile_size`` affects connectivity.
    """
    if not 0 <= max_distance < len(POSITIONS):
        raise ValueError(
            "the distance must be from 0 to 7, or linked fingerprints need share no byte"
        )
    masks = anchor_masks(len(POSITIONS) - max_distance, anchor_bytes)
    sharded = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("anchor")
    )
    sharded = sharded.withColumn("shard", F.expr("fingerprint & anchor"))
    shard_sizes = sharded.groupBy("anchor", "shard").count().filter("count > 1")
    tile_counts = shard_sizes.select(
        "anchor", "shard", F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    tiled = join_group_aggregates(sharded, tile_counts, ["anchor", "shard"]).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), tiles) AS own",
        "explode(sequence(0L, tiles - 1)) AS other",
    )
    cell = F.expr(
        "struct(anchor, shard, least(own, other) AS low, greatest(own, other) AS high) AS cell"
    )
    by_cell = fan_out(tiled.select(cell, "fingerprint"), "cell").groupBy("cell")
    members = by_cell.agg(F.collect_list("fingerprint").alias("members")).select(
        "cell.anchor", "members"
    )
    return members.mapInArrow(
        partial(_find_edges_in_cells, max_distance), "node long, parent long"
    )


def choose_anchor_bytes(num_fingerprints: int) -> int:
    """Choose an anchor length at which the average shard fills at most a quarter of a tile."""
    anchor_bytes = ANCHOR_BYTES
    while 4 * num_fingerprints > FINGERPRINTS_PER_TILE * 256**anchor_bytes:
        anchor_bytes += 1
    return anchor_bytes


def anchor_masks(min_shared: int, anchor_bytes: int) -> list[int]:
    """Return bit masks for sets of byte positions such that any ``min_shared`` positions contain one of the sets.

    Anchors are capped at ``min_shared - 1`` bytes, so at least one shared byte is left to match in the postings.
    """
    candidates = [
        set(anchor)
        for anchor in combinations(POSITIONS, min(anchor_bytes, min_shared - 1))
    ]
    uncovered, masks = [
        set(shared) for shared in combinations(POSITIONS, min_shared)
    ], []
    while uncovered:
        best = max(
            candidates, key=lambda anchor: sum(anchor <= shared for shared in uncovered)
        )
        uncovered = [shared for shared in uncovered if not best <= shared]
        masks.append(
            int.from_bytes(
                [0xFF * (position in best) for position in POSITIONS],
                "little",
                signed=True,
            )
        )
    return masks


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _member_key() -> Column:
    """Return the key that identifies and orders documents within a group: id (nulls last), then text hash."""
    return F.expr(
        "struct(doc_id IS NULL AS nameless, doc_id, xxhash64(text) AS digest) AS member"
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(_member_key(), simhash("text", shingle_words).alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``member`` key and its group's minimum, ``leader``."""
    distinct = ProfiledTable(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    edges = build_similarity_edges(
        distinct.rows, max_distance, anchor_bytes=choose_anchor_bytes(distinct.count)
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_root = distinct.rows.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("parent", "fingerprint")
    )
    leaders = with_root.groupBy("root").agg(F.min("member").alias("leader"))
    return join_group_aggregates(with_root, leaders, ["root"]).select(
        "fingerprint", "member", "leader"
    )


def _find_edges_in_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in bounded_slices(sizes * (sizes + 1) // 2, PAIRS_PER_BATCH):
            left, right = _find_candidate_pairs(
                batch[row_slice], len(POSITIONS) - max_distance
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(find_local_components(left[is_match], right[is_match])),
                ["node", "parent"],
            )


def _find_candidate_pairs(
    cells: pa.RecordBatch, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs in each cell that share at least ``min_shared`` bytes, including anchor bytes."""
    fingerprints, offsets = flatten_lists(cells["members"])
    cell_ids = parent_indices(np.diff(offsets))
    is_anchor = _to_byte_matrix(cells["anchor"].to_numpy())[cell_ids] != 0
    pair_keys = []
    for position, values in enumerate(_to_byte_matrix(fingerprints).T):
        rows = np.flatnonzero(~is_anchor[:, position])
        posting_keys = cell_ids[rows] * 256 + values[rows]
        order = np.argsort(posting_keys, kind="stable")
        rows, posting_keys, next_indices = (
            rows[order],
            posting_keys[order],
            np.arange(1, len(rows) + 1),
        )
        n_matches = (
            np.searchsorted(posting_keys, posting_keys, side="right") - next_indices
        )
        pair_keys.append(
            np.repeat(rows, n_matches) * len(fingerprints)
            + rows[concat_ranges(next_indices, n_matches)]
        )
    pairs, shared_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = shared_counts + is_anchor.sum(axis=1)[left] >= min_shared
    return fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]


def _to_byte_matrix(longs: np.ndarray) -> np.ndarray:
    return longs.astype("<i8").view(np.uint8).reshape(-1, len(POSITIONS))
