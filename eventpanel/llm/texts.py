"""Text utilities for Arrow batching, word tokenization and span replacement."""

import codecs
import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.llm.arrays import binary_array, bounded_slices, lengths_to_offsets

BLOCK_BYTES = 4 << 20
# Spark's default batch sizes suit narrow rows; with full documents they use hundreds of megabytes per task.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 7 // 8),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
# Parquet options for intermediate tables whose rows can reach megabytes, since readers load a full row group at once.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Words consist of ASCII letters, digits and any non-ASCII characters.
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte in WORD_BYTES else 0 for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, with ASCII letters lowercased.

    Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]``. Word ``j`` is ``vocabulary[ids[j]]``, and spans
    bytes ``starts[j]`` to ``ends[j]`` of the texts joined with a one-byte separator.
    """

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: list[bytes]) -> TokenizedTexts:
    """Tokenize UTF-8 texts into words."""
    normalized = b"\0".join(texts).translate(_WORD_TRANSLATION_TABLE)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != 0, prepend=False, append=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    encoded = binary_array(
        lengths_to_offsets(ends - starts), normalized.translate(None, b"\0")
    ).dictionary_encode()
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
    )


def text_or_empty(text: ColumnLike = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(as_column(text), F.lit(""))


def to_utf8(text: ColumnLike = "text") -> Column:
    """Convert text to UTF-8 bytes. Null becomes empty, and invalid sequences become the replacement character."""
    return F.make_valid_utf8(text_or_empty(text)).cast("binary")


def select_ids_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, converting the text to bytes with :func:`to_utf8`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8().alias("text")
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into blocks, bounded by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in _iter_block_slices(batch["text"], block_bytes):
            yield batch[row_slice]
    release_memory()


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` on size-bounded blocks of text.

    The UDF's first argument is a :func:`to_utf8` column, passed to the kernel as a list. Any other arguments are
    passed as Arrow arrays.
    """

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_columns = batch if isinstance(batch, tuple) else [batch]
            for row_slice in _iter_block_slices(texts, block_bytes):
                yield kernel(
                    texts[row_slice].to_pylist(),
                    *(column[row_slice] for column in extra_columns)
                )
        release_memory()

    return F.arrow_udf(apply_kernel, return_type)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark reuses Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def replace_spans(text: ColumnLike, spans: Column, replacement: str) -> Column:
    """Replace spans of a text, given as structs with ``start`` and exclusive ``end`` offsets in code points.

    Spans may be in any order. Overlapping or adjacent spans are merged. The result is null if there are no spans.
    Invalid UTF-8 is counted and output as the replacement character, as in :func:`to_utf8`.
    """

    def extract_gaps(utf32: Column) -> Column:
        # With starts and ends sorted independently, a gap exists exactly where an end precedes the next start.
        gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
        gap_ends = F.array_append(
            F.sort_array(spans["start"]), F.shiftright(F.length(utf32), 2) + 1
        )
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.struct(start.alias("at"), (end - start).alias("size")),
        )
        valid_gaps = F.filter(gaps, lambda gap, index: (gap["size"] > 0) | (index == 0))
        return F.transform(
            valid_gaps,
            lambda gap: _decode_utf32(
                F.substr(utf32, 4 * gap["at"] + 1, 4 * gap["size"])
            ),
        )

    # UTF-32 allows constant-time indexing by code point; in UTF-8 every substring would scan from the start.
    segments = F.transform(
        F.array(F.encode(F.make_valid_utf8(as_column(text)), "UTF-32")), extract_gaps
    )[0]
    return F.when(F.size(spans) > 0, F.array_join(segments, replacement))


def with_edited_text(df: DataFrame, edited: Column) -> DataFrame:
    """Flatten the ``row`` struct into document columns, applying any text edits.

    Where ``edited`` is not null, it replaces ``text``, and its length replaces ``n_chars`` if that column exists.
    """
    row = F.col("row").withField("text", F.coalesce("edited", "row.text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length("edited").cast(row_schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return (
        df.select("row", edited.alias("edited"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _decode_utf32(utf32: Column) -> Column:
    """Decode UTF-32 bytes. The decoder strips a leading BOM, so prepend one to preserve any BOM in the text itself."""
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), utf32), "UTF-32")


def _iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, block_bytes)
