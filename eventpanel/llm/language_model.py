"""Stupid-backoff language-model scoring (Brants et al., 2007) with distributed n-gram count tables.

The plan is relational: explode the documents into n-grams, aggregate them into a count table partitioned by n-gram
hash, join the exploded n-grams to it partition by partition, and sum the scores per document. N-grams are represented
by their 64-bit hashes. Words come from :func:`~eventpanel.llm.texts.split_words`, and n-grams never span documents.

Documents are processed in blocks of a few megabytes, and n-grams are pre-aggregated per block. A block therefore emits
each n-gram only once, which avoids partition skew. Each (block, partition) pair is shuffled as a single row with the
packed lists ``keys`` and ``counts``, and the lookup returns a packed list of counts in the same order.

The numbers of blocks and partitions both grow with the corpus, so each block's fan-out is capped at a fixed number of
hash ranges. Beyond that, intermediate combiners (*relays*) are added: each merges the n-grams of a group of blocks for
one range, looks them up as a block would, and routes the counts back. This keeps the row count linear in corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.llm.arrays import (
    list_array,
    parent_indices,
    pack_lists,
    concat_ranges,
    run_offsets,
    sort_hashes,
    unpack_lists,
)
from eventpanel.llm.texts import (
    BLOCK_BYTES,
    LARGE_ROW_WRITE_OPTIONS,
    select_ids_and_bytes,
    split_words,
    iter_text_blocks,
)
from eventpanel.runtime import (
    materialize,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
)

BACKOFF_FACTOR = 0.4
WORDS_PER_PARTITION = 1_500_000
# Keeps 100 or more n-grams per shuffled row, and one level of relays scales to 25 trillion words.
FAN_OUT = 4_096

BLOCK_SCHEMA = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
NGRAM_SCHEMA = "partition int, block long, keys binary, counts binary"
COUNT_SCHEMA = "partition int, keys binary, counts binary"
MODEL_SCHEMA = "partition int, keys array<long>, counts array<long>"
MATCH_SCHEMA = "partition int, block long, counts binary"
SCORE_SCHEMA = "doc_id long, n_words long, log_score double, matches array<long>"

# Multipliers from the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class NgramCounts:
    """A corpus's total word count and one count table per n-gram order, starting with unigrams.

    Each table has one row per hash ``partition``, with its sorted ``keys`` and their ``counts``.
    """

    tables: list[DataFrame]
    n_words: int


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    *,
    words_per_partition: int = WORDS_PER_PARTITION,
    fan_out: int = FAN_OUT,
) -> NgramCounts:
    """Count all n-grams of 1 to ``order`` words. Counts are not pruned, and input rows are not deduplicated."""
    blocks, n_words = _build_word_blocks(docs, BLOCK_BYTES)
    partition_plan = _plan_shuffle_partitions(
        docs, n_words, words_per_partition, fan_out
    )
    tables = [
        materialize(
            _unpack_count_table(
                _build_count_table(_shuffle_ngrams(blocks, size, partition_plan)[-1])
            )
        )
        for size in range(1, order + 1)
    ]
    return NgramCounts(tables, n_words)


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    *,
    backoff: float = BACKOFF_FACTOR,
    words_per_partition: int = WORDS_PER_PARTITION,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each document using the n-gram counts of another corpus.

    A word scores ``count(context + word) / count(context)`` for the longest context it was seen with, multiplied by
    ``backoff`` for each context word dropped. An out-of-vocabulary word backs off once more, to ``1 / total words``.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of natural logarithms), ``perplexity`` and ``matches``
    (the number of words that were out of vocabulary, matched as a unigram, matched as a bigram, and so on). A null
    text or one with no words has a ``log_score`` of 0 and a null ``perplexity``.
    """
    blocks, n_words = _build_word_blocks(docs, BLOCK_BYTES)
    partition_plan = _plan_shuffle_partitions(
        docs, n_words + model.n_words, words_per_partition, fan_out
    )

    def lookup_counts(size: int) -> DataFrame:
        *relay_stages, ngrams = _shuffle_ngrams(blocks, size, partition_plan)
        return _route_counts_to_blocks(
            _join_counts(
                ngrams,
                _repartition_count_table(model.tables[size - 1], partition_plan[-1]),
            ),
            relay_stages,
        )

    return _sum_scores(
        blocks,
        lookup_counts,
        _BackoffScorer(len(model.tables), model.n_words, backoff, left_out=0),
    )


def score_corpus(
    docs: DataFrame,
    order: int = 3,
    *,
    backoff: float = BACKOFF_FACTOR,
    words_per_partition: int = WORDS_PER_PARTITION,
    fan_out: int = FAN_OUT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document using the n-gram counts of ``docs`` itself; see :func:`score_documents` for the output.

    Counts are leave-one-out: they exclude the occurrence being scored. Otherwise every n-gram would match, and rare
    text would score best. The aggregation and the join share one shuffle.
    """
    blocks, n_words = _build_word_blocks(docs, block_bytes)
    partition_plan = _plan_shuffle_partitions(
        docs, n_words, words_per_partition, fan_out
    )

    def lookup_counts(size: int) -> DataFrame:
        *relay_stages, ngrams = _shuffle_ngrams(blocks, size, partition_plan)
        return _route_counts_to_blocks(
            _join_counts(ngrams, _build_count_table(ngrams)), relay_stages
        )

    return _sum_scores(
        blocks, lookup_counts, _BackoffScorer(order, n_words, backoff, left_out=1)
    )


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Materialise the documents as numbered blocks of hashed words. Return the blocks and the total word count."""

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            words = split_words(block["text"].to_pylist())
            hashes = map(
                xxhash.xxh64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "doc_ids": list_array([0, len(block)], block["doc_id"]),
                    "lengths": list_array([0, len(block)], words.counts),
                    "n_words": [len(words.ids)],
                    "vocabulary": [np.fromiter(hashes, "<u8").tobytes()],
                    # Split the ids into byte planes, which compress far better than plain integers.
                    "words": [
                        words.ids.astype("<i4")
                        .view(np.uint8)
                        .reshape(-1, 4)
                        .T.tobytes()
                    ],
                }
            )

    raw_blocks = select_ids_and_bytes(docs).mapInArrow(to_blocks, BLOCK_SCHEMA)
    blocks = materialize(
        raw_blocks.withColumn("block", F.monotonically_increasing_id()),
        LARGE_ROW_WRITE_OPTIONS,
    )
    return blocks, blocks.agg(F.sum("n_words")).first()[0] or 0


def _plan_shuffle_partitions(
    docs: DataFrame, n_words: int, words_per_partition: int, fan_out: int
) -> list[int]:
    """Return the number of hash ranges at each shuffle stage. The last is the count table's number of partitions."""
    if fan_out < 2:
        raise ValueError("the fan-out must be at least 2")
    partition_plan = [
        max(
            math.ceil(n_words / words_per_partition),
            get_shuffle_partitions(docs.sparkSession),
        )
    ]
    while partition_plan[0] > fan_out:
        partition_plan.insert(0, math.ceil(partition_plan[0] / fan_out))
    return partition_plan


class _BlockWords:
    """The decoded words of one materialised block."""

    def __init__(self, blocks: pa.RecordBatch | pa.Table, row: int) -> None:
        byte_planes = np.frombuffer(blocks["words"][row].as_buffer(), np.uint8).reshape(
            4, -1
        )
        self.ids = np.stack(list(byte_planes), axis=1).view("<i4").ravel()
        self.vocabulary = np.frombuffer(blocks["vocabulary"][row].as_buffer(), "<i8")
        self.lengths = blocks["lengths"][row].values.to_numpy()

    @cached_property
    def positions(self) -> np.ndarray:
        """The 1-based position of each word in its document."""
        return concat_ranges(1, self.lengths)

    def distinct_ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of the n-grams of ``size`` words, and their counts."""
        if size == 1:
            return _sum_by_key(self.vocabulary, np.bincount(self.ids))
        return np.unique(self._hashes(size), return_counts=True)

    def by_word(self, size: int, values: np.ndarray) -> np.ndarray:
        """Map ``values``, aligned with :meth:`distinct_ngrams`, to each n-gram's last word. Other words get 0."""
        sorted_hashes, sort_indices = sort_hashes(
            self.vocabulary if size == 1 else self._hashes(size)
        )
        ngram_values = np.empty(len(sort_indices), np.int64)
        ngram_values[sort_indices] = np.repeat(
            values, np.diff(run_offsets(sorted_hashes))
        )
        if size == 1:
            return ngram_values[self.ids]
        word_values = np.zeros(len(self.ids), np.int64)
        word_values[self.positions >= size] = ngram_values
        return word_values

    def _hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram that does not cross a document boundary, in text order."""
        keys = word_hashes = self.vocabulary.view(np.uint64)[self.ids]
        for offset in range(1, size):
            for multiplier in HASH_MULTIPLIERS:
                keys = (keys ^ keys >> np.uint64(30)) * multiplier
            keys = keys[:-1] + word_hashes[offset:]
        return keys.view(np.int64)[self.positions[size - 1 :] >= size]


def _partition_counts(
    keys: np.ndarray, counts: np.ndarray, num_partitions: int
) -> dict[str, pa.Array]:
    """Range-partition sorted keys and their counts into one row per non-empty hash range."""
    partition_ids = ((keys >> 32) + (1 << 31)) * num_partitions >> 32
    offsets = run_offsets(partition_ids)
    return {
        "partition": pa.array(partition_ids[offsets[:-1]], pa.int32()),
        "keys": pack_lists(offsets, keys),
        "counts": pack_lists(offsets, counts),
    }


def _build_shuffle_batch(
    source_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    batch = pa.record_batch(_partition_counts(keys, counts, num_partitions))
    return batch.add_column(1, "block", pa.repeat(source_id, len(batch)))


def _shuffle_ngrams(
    blocks: DataFrame, size: int, partition_plan: list[int]
) -> list[DataFrame]:
    """Shuffle the counts of n-grams of ``size`` words. Return each ``relay`` stage's input, then the final shuffle."""

    def explode_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _build_shuffle_batch(
                    batch["block"][row],
                    *_BlockWords(batch, row).distinct_ngrams(size),
                    partition_plan[0],
                )

    def merge_by_relay(relay_df: DataFrame, num_partitions: int) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            return pa.table(
                _build_shuffle_batch(
                    group["relay"][0],
                    *_merge_packed_counts(group["keys"], group["counts"]),
                    num_partitions,
                )
            )

        return relay_df.groupBy("relay").applyInArrow(merge_group, NGRAM_SCHEMA)

    relay_stages = []
    ngrams = blocks.drop("doc_ids").mapInArrow(explode_ngrams, NGRAM_SCHEMA)
    for input_ranges, output_ranges in pairwise(partition_plan):
        # Use as many relays as final partitions, so that a relay holds no more n-grams than a partition does.
        relays_per_range = math.ceil(partition_plan[-1] / input_ranges)
        relay_id = F.expr(
            f"bigint(partition) * {relays_per_range} + pmod(xxhash64(block), {relays_per_range})"
        )
        relay_stages.append(
            ngrams.withColumn("relay", relay_id).repartition(
                partition_plan[-1], "relay"
            )
        )
        ngrams = merge_by_relay(relay_stages[-1], output_ranges)
    return [*relay_stages, ngrams.repartitionById(partition_plan[-1], "partition")]


def _route_counts_to_blocks(
    counts_df: DataFrame, relay_stages: list[DataFrame]
) -> DataFrame:
    """Route the looked-up counts back through the relay stages to their source blocks."""

    def scatter_counts(requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, offsets = unpack_lists(requests["keys"])
        counts, _ = unpack_lists(responses.sort_by("partition")["counts"])
        matched_counts = counts[np.unique(keys, return_inverse=True)[1]]
        return requests.select(["partition", "block"]).append_column(
            "counts", pack_lists(offsets, matched_counts)
        )

    for relay_df in reversed(relay_stages):
        counts_df = (
            relay_df.groupBy("relay")
            .cogroup(counts_df.groupBy("block"))
            .applyInArrow(scatter_counts, MATCH_SCHEMA)
        )
    return counts_df


def _build_count_table(ngrams: DataFrame) -> DataFrame:
    """Sum the per-block counts by key."""

    # The unused block id argument lets this aggregation and the join reuse the same shuffle exchange.
    @F.arrow_udf("struct<keys: binary, counts: binary>")
    def sum_counts(_block_ids: pa.Array, keys: pa.Array, counts: pa.Array) -> pa.Scalar:
        columns = [
            pack_lists([0, len(values)], values)
            for values in _merge_packed_counts(keys, counts)
        ]
        return pa.StructArray.from_arrays(columns, ["keys", "counts"])[0]

    aggregated_df = ngrams.groupBy("partition").agg(
        sum_counts("block", "keys", "counts").alias("table")
    )
    return aggregated_df.select("partition", "table.*")


def _merge_packed_counts(
    key_lists: pa.Array, count_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return _sum_by_key(unpack_lists(key_lists)[0], unpack_lists(count_lists)[0])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct keys and the total count for each."""
    sorted_keys, sort_indices = sort_hashes(keys)
    run_starts = run_offsets(sorted_keys)[:-1]
    return sorted_keys[run_starts], np.add.reduceat(counts[sort_indices], run_starts)


def _unpack_count_table(table: DataFrame) -> DataFrame:
    """Convert a count table's packed keys and counts to array columns that can be queried with SQL."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (keys, offsets), (counts, _) = unpack_lists(batch["keys"]), unpack_lists(
                batch["counts"]
            )
            array_columns = {
                "keys": list_array(offsets, keys),
                "counts": list_array(offsets, counts),
            }
            yield pa.record_batch({"partition": batch["partition"], **array_columns})

    return table.mapInArrow(unpack, MODEL_SCHEMA)


def _repartition_count_table(table: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition a model's count table into ``num_partitions`` hash ranges, each of which may have several rows."""

    def split_by_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                yield pa.record_batch(
                    _partition_counts(
                        keys.values.to_numpy(), counts.values.to_numpy(), num_partitions
                    )
                )

    return table.mapInArrow(split_by_partition, COUNT_SCHEMA).repartitionById(
        num_partitions, "partition"
    )


def _join_counts(ngrams: DataFrame, table: DataFrame) -> DataFrame:
    """Left join the n-grams to the count table by key within each partition. Unmatched n-grams get a count of 0."""

    def join_partition(requests: pa.Table, count_table: pa.Table) -> pa.Table:
        request_keys, offsets = unpack_lists(requests["keys"])
        if len(count_table) > 1:
            # The table's rows cover disjoint key ranges, so sorting the rows sorts all keys.
            keys, starts = unpack_lists(count_table["keys"])
            count_table = count_table.take(np.argsort(keys[starts[:-1]]))
        (keys, _), (counts, _) = unpack_lists(count_table["keys"]), unpack_lists(
            count_table["counts"]
        )
        matched_counts = np.zeros(len(request_keys), np.int64)
        if len(keys):
            sorted_request_keys, sort_indices = sort_hashes(request_keys)
            positions = np.searchsorted(keys[:-1], sorted_request_keys)
            matched_counts[sort_indices] = counts[positions] * (
                keys[positions] == sorted_request_keys
            )
        return requests.select(["partition", "block"]).append_column(
            "counts", pack_lists(offsets, matched_counts)
        )

    return (
        ngrams.groupBy("partition")
        .cogroup(table.groupBy("partition"))
        .applyInArrow(join_partition, MATCH_SCHEMA)
    )


@dataclass(frozen=True)
class _BackoffScorer:
    """Converts n-gram counts to stupid-backoff scores. ``left_out`` is subtracted from every count."""

    order: int
    n_words: int
    factor: float
    left_out: int

    def score_block(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        """Score one block's documents, given the counts of all its distinct n-grams."""
        words = _BlockWords(block, 0)
        lengths = words.lengths
        longest_match = np.zeros(len(words.ids), np.int64)
        context_counts = np.full(
            len(longest_match), float(max(self.n_words - self.left_out, 1))
        )
        frequencies = 1 / context_counts
        for size in range(1, self.order + 1):
            ngram_matches = matches.filter(matches["size"].to_numpy() == size).sort_by(
                "partition"
            )
            counts = words.by_word(
                size, unpack_lists(ngram_matches["counts"])[0] - self.left_out
            )
            seen = counts > 0
            np.divide(
                counts, np.maximum(context_counts, counts), out=frequencies, where=seen
            )
            np.maximum(longest_match, seen * size, out=longest_match)
            context_counts = np.roll(counts, 1)

        backoff_steps = np.minimum(words.positions, self.order) - longest_match
        doc_indices = parent_indices(lengths)
        num_bins = len(lengths) * (self.order + 1)
        log_scores = np.bincount(
            doc_indices,
            np.log(frequencies) + backoff_steps * math.log(self.factor),
            minlength=len(lengths),
        )
        match_histogram = np.bincount(
            doc_indices * (self.order + 1) + longest_match, minlength=num_bins
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": lengths,
                "log_score": pa.array(log_scores, pa.float64()),
                "matches": list_array(
                    np.arange(0, num_bins + 1, self.order + 1), match_histogram
                ),
            }
        )


def _sum_scores(
    blocks: DataFrame, lookup_counts: Callable[[int], DataFrame], scorer: _BackoffScorer
) -> DataFrame:
    """Join the looked-up counts back to their blocks and sum the scores per document.

    The n-gram orders are joined sequentially and only the resulting counts are kept, so shuffle data for at most
    one order is on disk at a time.
    """
    if scorer.order < 1:
        raise ValueError("a language model needs an order of at least 1")
    with eager_shuffle_cleanup(blocks.sparkSession):
        counts_by_order = [
            materialize(lookup_counts(size), LARGE_ROW_WRITE_OPTIONS).withColumn(
                "size", F.lit(size)
            )
            for size in range(1, scorer.order + 1)
        ]
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, counts_by_order).groupBy("block")
    )
    scores_df = cogrouped.applyInArrow(
        lambda block, matches: scorer.score_block(block, matches), SCORE_SCHEMA
    )
    perplexity = F.exp(F.try_divide(-F.col("log_score"), F.col("n_words")))
    return scores_df.select(
        "doc_id", "n_words", "log_score", perplexity.alias("perplexity"), "matches"
    )
