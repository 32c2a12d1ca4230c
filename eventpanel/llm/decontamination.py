"""Detect and remove benchmark contamination in training documents.

Each task builds an :class:`~eventpanel.llm.fm_index.FMIndex` per shard of its documents, searches it for the
benchmark's n-grams, and merges the matches into spans. Documents are read once and never shuffled. The n-grams are
stored in the shared scratch directory in size-bounded blocks that are streamed against each index, so a benchmark of
any size needs only one index per shard and one block in memory. Tasks read the blocks through PyArrow's filesystem API.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from eventpanel.llm.fm_index import NO_SYMBOL, FMIndex
from eventpanel.llm.texts import (
    BLOCK_BYTES,
    LARGE_ROW_WRITE_OPTIONS,
    split_words,
    iter_text_blocks,
    text_udf,
    to_utf8,
    with_edited_text,
)
from eventpanel.runtime import materialize

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 1 << 20

NGRAM_BLOCK_SCHEMA = "vocabulary array<binary>, windows binary, items_of_window array<array<long>>, item_ids array<string>"
CONTAMINATION_TYPE = (
    "struct<n_words: long, items: array<string>,"
    " spans: array<struct<start: int, end: int, first_word: int, n_words: int>>>"
)


class BenchmarkNgrams(NamedTuple):
    """The distinct n-grams in a block of items, as rows of ``vocabulary`` indices, and the items containing each."""

    vocabulary: pa.Array
    windows: np.ndarray
    items_of_window: pa.ListArray
    item_ids: pa.StringArray


@dataclass(frozen=True)
class StoredBenchmarkNgrams:
    """Parquet files with one :class:`BenchmarkNgrams` block per row, which any task can stream one block at a time."""

    files: list[str]
    window: int

    def __iter__(self) -> Iterator[BenchmarkNgrams]:
        for uri in self.files:
            filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
            with filesystem.open_input_file(path) as stream:
                for batch in pq.ParquetFile(stream).iter_batches(1, use_threads=False):
                    vocabulary, windows, items_of_window, item_ids = (
                        column[0] for column in batch.columns
                    )
                    windows = np.frombuffer(windows.as_buffer(), "<i4").reshape(
                        -1, self.window
                    )
                    yield BenchmarkNgrams(
                        vocabulary.values,
                        windows,
                        items_of_window.values,
                        item_ids.values,
                    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence of a ``window``-word n-gram from an item in ``benchmark`` (``item_id``, ``text``).

    Text is tokenized with :func:`~eventpanel.llm.texts.split_words`, so case and punctuation are ignored. An item
    shorter than ``window`` forms a single n-gram, and an item with no words forms none. Returns one row per document
    with ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``items`` (distinct ids as sorted strings; an
    item with a null id matches but is not listed) and ``spans`` (runs of matched words, with ``start`` and ``end`` in
    code points).
    """
    ngrams = store_benchmark_ngrams(benchmark, window, benchmark_block_bytes)
    search_udf = text_udf(
        partial(_find_contaminated_spans, ngrams), CONTAMINATION_TYPE, shard_bytes
    )
    matches = docs.select("doc_id", search_udf(to_utf8()).alias("leaks")).select(
        "doc_id", "leaks.*"
    )
    n_hit = F.aggregate(
        "spans.n_words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.sort_array("items").alias("items"),
        "spans",
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, leaving clean documents unchanged.

    Removing a span can join words into a new match, so edited texts are reprocessed until they are clean. A document
    is dropped only if this removes all its words; null texts, empty texts and duplicate rows are kept. An ``n_chars``
    column, if present, is updated to match.
    """
    ngrams = store_benchmark_ngrams(benchmark, window, benchmark_block_bytes)
    # Marked nondeterministic so that Spark does not duplicate the UDF call in the filter on its result.
    removal_udf = text_udf(
        partial(_remove_contaminated_spans, ngrams),
        "struct<text: string, gone: boolean>",
        shard_bytes,
    ).asNondeterministic()
    cleaned = docs.select(
        F.struct("*").alias("row"), removal_udf(to_utf8()).alias("remains")
    )
    return with_edited_text(cleaned.filter("NOT remains.gone"), F.col("remains.text"))


def store_benchmark_ngrams(
    benchmark: DataFrame, window: int, block_bytes: int
) -> StoredBenchmarkNgrams:
    """Build and store n-gram blocks on the executors, each covering at most ``block_bytes`` of text or a single item."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(F.col("item_id").cast("string"), to_utf8().alias("text"))
    blocks = items.mapInArrow(
        partial(_build_ngram_blocks, window, block_bytes), NGRAM_BLOCK_SCHEMA
    )
    return StoredBenchmarkNgrams(
        materialize(blocks, LARGE_ROW_WRITE_OPTIONS).inputFiles(), window
    )


class _ShardMatches:
    """The matched ``items`` and word spans for a shard of texts, indexed once and searched for all n-grams."""

    def __init__(self, texts: list[bytes], blocks: Iterable[BenchmarkNgrams]) -> None:
        self._texts = texts
        self.words = split_words(texts)
        # Each text ends with a unique terminator, so matches cannot span texts and suffix comparisons stop there.
        self._index = FMIndex(
            np.insert(
                self.words.ids + len(texts),
                self.words.offsets[1:],
                np.arange(len(texts)),
            )
        )
        self._text_starts = self.words.offsets + np.arange(len(texts) + 1)
        self._starts = self._ends = np.zeros(0, np.int64)
        self.items: list[set[str | None]] = [set() for _ in texts]
        for block in blocks:
            self._search(block)

    def spans(self) -> pa.ListArray:
        """Return each text's runs of matched words, with offsets relative to that text."""
        text_indices = self._text_at(self._starts)
        continuation_offsets = np.flatnonzero(
            np.frombuffer(b"\0".join(self._texts), np.uint8) >> 6 == 0b10
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_char_starts = to_char_offsets(
            lengths_to_offsets([len(text) + 1 for text in self._texts])[text_indices]
        )
        fields = {
            "start": to_char_offsets(self.words.starts[self._starts - text_indices])
            - text_char_starts,
            "end": to_char_offsets(self.words.ends[self._ends - text_indices - 1])
            - text_char_starts,
            "first_word": self._starts - self._text_starts[text_indices],
            "n_words": self._ends - self._starts,
        }
        spans = pa.StructArray.from_arrays(
            [pa.array(values, pa.int32()) for values in fields.values()], list(fields)
        )
        return list_array(np.searchsorted(self._starts, self._text_starts), spans)

    def _search(self, phrases: BenchmarkNgrams) -> None:
        shard_word_ids = pc.index_in(
            phrases.vocabulary.cast(pa.large_binary()), value_set=self.words.vocabulary
        )
        is_word = phrases.windows != NO_SYMBOL
        ngram_word_ids = shard_word_ids.fill_null(-1).to_numpy()[phrases.windows]
        candidates = np.flatnonzero(((ngram_word_ids >= 0) | ~is_word).all(axis=1))
        symbols = np.where(
            is_word[candidates],
            ngram_word_ids[candidates] + len(self._texts),
            NO_SYMBOL,
        )
        first_rows, counts = self._index.search(symbols)
        matched_ngrams = np.repeat(candidates, counts)
        starts = self._index.locate(concat_ranges(first_rows, counts))

        ends = starts + is_word.sum(axis=1)[matched_ngrams]
        self._starts, self._ends = _merge_intervals(
            np.append(self._starts, starts), np.append(self._ends, ends)
        )
        text_indices, ngram_indices = np.unique(
            np.stack([self._text_at(starts), matched_ngrams]), axis=1
        )
        item_indices = phrases.items_of_window.take(ngram_indices)
        text_indices, item_indices = np.unique(
            np.stack(
                [
                    np.repeat(text_indices, item_indices.value_lengths()),
                    item_indices.flatten(),
                ]
            ),
            axis=1,
        )
        for text_index, item_id in zip(
            text_indices, phrases.item_ids.take(item_indices).to_pylist()
        ):
            self.items[text_index].add(item_id)

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text_starts, positions, side="right") - 1


def _find_contaminated_spans(
    phrases: Iterable[BenchmarkNgrams], texts: list[bytes]
) -> pa.StructArray:
    matches = _ShardMatches(texts, phrases)
    items = pa.array(
        [list(item_ids - {None}) for item_ids in matches.items], pa.list_(pa.string())
    )
    return pa.StructArray.from_arrays(
        [matches.words.counts, items, matches.spans()], ["n_words", "items", "spans"]
    )


def _remove_contaminated_spans(
    phrases: Iterable[BenchmarkNgrams], texts: list[bytes]
) -> pa.StructArray:
    """Return each cleaned text (null if it had no matches) and whether all its words were removed."""
    cleaned_texts, fully_removed, pending_rows = (
        [None] * len(texts),
        np.zeros(len(texts), bool),
        np.arange(len(texts)),
    )
    while texts:
        matches = _ShardMatches(texts, phrases)
        spans = matches.spans()
        matched_indices = np.flatnonzero(spans.value_lengths().to_numpy())
        for text_index, row in zip(matched_indices, pending_rows[matched_indices]):
            text, text_spans = texts[text_index].decode(), spans[text_index].as_py()
            bounds = [
                0,
                *(span[key] for span in text_spans for key in ("start", "end")),
                len(text),
            ]
            cleaned_texts[row] = "".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            fully_removed[row] = (
                sum(span["n_words"] for span in text_spans)
                == matches.words.counts[text_index]
            )
        pending_rows = pending_rows[matched_indices]
        texts = [cleaned_texts[row].encode() for row in pending_rows]
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), fully_removed], ["text", "gone"]
    )


def _build_ngram_blocks(
    window: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in iter_text_blocks(batches, block_bytes):
        words = split_words(items["text"].to_pylist())
        ngram_lengths = np.minimum(words.counts, window)
        ngrams_per_item = np.where(
            ngram_lengths > 0, words.counts - ngram_lengths + 1, 0
        )
        item_indices = parent_indices(ngrams_per_item)
        positions = concat_ranges(
            words.offsets[:-1] + ngram_lengths - window, ngrams_per_item
        )[:, None] + np.arange(window)
        ngrams = np.where(
            positions >= words.offsets[item_indices, None],
            words.ids.take(positions, mode="clip"),
            NO_SYMBOL,
        )
        distinct_ngrams, inverse, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        items_of_window = list_array(
            lengths_to_offsets(counts), item_indices[np.argsort(inverse)]
        )
        yield pa.record_batch(
            {
                "vocabulary": list_array(
                    [0, len(words.vocabulary)], words.vocabulary.cast(pa.binary())
                ),
                "windows": [distinct_ngrams.astype("<i4").tobytes()],
                "items_of_window": list_array(
                    [0, len(distinct_ngrams)], items_of_window
                ),
                "item_ids": list_array([0, len(items)], items["item_id"]),
            }
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )
