"""Store token ids as Parquet files that support single-document lookups and metadata-only reads.

A folder holds two tables. ``tokens`` has one file per shard and one row per document, sorted by ascending ``doc_id``
within and across files. Its columns are ``doc_id``, ``shard``, ``offset`` (token offset within the shard), ``n_tokens``
and the array ``token_ids``. ``manifest`` has one row per shard and is written last; a folder without it is incomplete.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.llm.arrays import flatten_lists, list_array
from eventpanel.llm.texts import SMALL_BATCH_CONF, select_ids_and_bytes
from eventpanel.llm.tokenizer import encode_blocks, read_tokenizer
from eventpanel.operators.ranking import running_total
from eventpanel.runtime import materialize, session_settings

TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, first_token long"


@dataclass(frozen=True)
class FileLayout:
    """File, row group and page sizes, and the token id encoding.

    If ``dictionary`` is true, ids are dictionary-encoded and bit-packed to the width needed by each row group's
    vocabulary; otherwise they are delta-encoded. The other columns are always delta-encoded. Every column has a page
    index, so a filter on ``doc_id`` reads only the pages containing matching documents.
    """

    text_bytes_per_file: int = 128 << 20
    row_group_bytes: int = 16 << 20
    documents_per_page: int = 128
    dictionary: bool = True

    def writer_options(self) -> dict[str, str]:
        """Return the Parquet writer options for this layout."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.dictionary
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.row.count.limit": str(self.documents_per_page),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.documents_per_page),
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the ``tokens`` table. Select columns and filter on ``doc_id`` to avoid a full scan."""
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def manifest(self) -> DataFrame:
        """Read each shard's ``doc_id`` range, document and token counts, and global token offset ``first_token``."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def with_starts(self, df: DataFrame) -> DataFrame:
        """Add ``start``, each document's global token offset, to a DataFrame with ``shard`` and ``offset`` columns."""
        joined_df = df.join(self.manifest().select("shard", "first_token"), "shard")
        return joined_df.withColumn(
            "start", F.col("first_token") + F.col("offset")
        ).drop("first_token")

    def checksums(self) -> DataFrame:
        """Scan all files and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

        ``ids_crc32`` is the CRC-32 of the token ids as little-endian 32-bit integers, for verifying a copy or a loader.
        """
        schema = "doc_id long, shard int, offset long, n_tokens long, ids_crc32 long"
        with session_settings(self.spark, SMALL_BATCH_CONF):
            checksums_df = materialize(
                self.documents().mapInArrow(_with_checksums, schema)
            )
        return self.with_starts(checksums_df).select(
            "doc_id", "start", "n_tokens", "ids_crc32"
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    layout: FileLayout = FileLayout(),
) -> TokenFiles:
    """Encode every text using the ``tokenizer`` file, append ``end_id``, and write the result to a new folder.

    A null or empty text yields only the end id. Null ``doc_id`` values sort first, ties on ``doc_id`` are broken by a
    text hash, and duplicate rows are kept. Empty input produces empty tables.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(text_bytes / layout.text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_ids_and_bytes(docs)
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for block, ids, offsets in encode_blocks(batches, tokenizer_json, end_id):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard": block["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": list_array(offsets, ids),
                }
            )
            tokens_written += len(ids)

    encoded_df = sorted_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_shard, TOKENS_SCHEMA
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        encoded_df.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")
    files = TokenFiles(spark, folder)
    _build_manifest(files.documents()).write.parquet(f"{folder}/manifest")
    return files


def _with_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = flatten_lists(batch["token_ids"])
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4"))
            for start, end in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def _build_manifest(tokens_df: DataFrame) -> DataFrame:
    shards_df = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    cumulative_df = running_total(
        shards_df,
        [],
        ["shard"],
        "n_tokens",
        "first_token",
        slices=F.expr("shard div 4096"),
    )
    return cumulative_df.withColumn(
        "first_token", F.col("first_token") - F.col("n_tokens")
    )
