"""Filter and join documents by key while shuffling as little text as possible.

A stage's results are a narrow table, and joining it back to the corpus would shuffle every text. A Bloom filter
(Bloom, 1970) rules out most non-matching rows before the shuffle, and an exact join resolves the rest.

Filter size is capped, so large key sets are handled by splitting the corpus's files into batches (the ``wave`` column),
with one filter each. A batch's filter holds only the keys that occur in its files, and only those files are scanned.
Everything here is a DataFrame expression; no Python runs on the executors.
"""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.runtime import materialize, new_scratch_path
from eventpanel.sources.files import delete_dir_on_exit

# Size of the bitmaps produced by Spark's ``bitmap_construct_agg``.
PAGE_BITS = 1 << 15
# The filter is sent to every task, so cap it at 16 MB.
MAX_PAGES = 4_096
# These give a false positive rate of 1 in 200, rising to 1 in 30 when the largest filter is at full capacity.
BITS_PER_KEY = 16
NUM_HASH_FUNCTIONS = 3
KEYS_PER_FILTER = 1 << 24


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches and definite non-matches, without shuffling them.

    The candidates are all rows whose ``key`` is in the materialised table ``keys``, plus a few false positives.
    Matching is null-safe, and the column must have the same type in both tables. A query plan never holds more than
    one filter, so with multiple file batches the rows are read back from a copy in the shared scratch directory.
    """
    count = keys.count()
    if not count:
        return rows.filter(F.lit(False)), rows
    hashes = keys.select(F.xxhash64(key).alias("hash"))
    num_batches = math.ceil(count / KEYS_PER_FILTER)
    probed_df = (
        _probe(rows, key, hashes, count)
        if num_batches == 1
        else _probe_in_file_batches(rows, key, hashes, num_batches)
    )
    return probed_df.filter("passes").select("row.*"), probed_df.filter(
        "NOT passes"
    ).select("row.*")


def join_one_row_per_key(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join the materialised ``lookup_df`` to one row per key. Its ``count`` column is the number of rows per key.

    Most non-matching rows are filtered out before the shuffle. Nearly all keys have a single row, so only the others
    are deduplicated, which requires a sort that is expensive for rows containing text.
    """
    candidates_df, _ = split_by_bloom_filter(rows, lookup_df, key)
    unique_df = candidates_df.join(lookup_df.filter("count = 1"), key)
    duplicate_keys_df = lookup_df.filter("count > 1")
    return (
        unique_df
        if duplicate_keys_df.isEmpty()
        else unique_df.union(
            candidates_df.join(duplicate_keys_df, key).dropDuplicates([key])
        )
    )


def _probe(rows: DataFrame, key: str, hashes: DataFrame, count: int) -> DataFrame:
    """Return each ``row`` and whether its key ``passes`` a Bloom filter built from ``count`` ``hash`` values."""
    pages = min(count * BITS_PER_KEY // PAGE_BITS + 1, MAX_PAGES)
    bitmap = _build_bitmap(
        hashes.select(
            F.explode(_bloom_bit_positions(F.col("hash"), pages)).alias("slot")
        ),
        pages,
    )
    bit_positions = _bloom_bit_positions(F.xxhash64(key), pages)
    # Spark inlines these columns into the filter condition, so the bitmap is never copied into each row.
    probe_df = rows.select(
        F.struct("*").alias("row"), bit_positions.alias("slots"), bitmap.alias("bitmap")
    )
    might_contain = F.array_min(
        F.zip_with(F.array_repeat("bitmap", NUM_HASH_FUNCTIONS), "slots", _is_bit_set)
    )
    return probe_df.select("row", might_contain.alias("passes"))


def _probe_in_file_batches(
    rows: DataFrame, key: str, hashes: DataFrame, num_batches: int
) -> DataFrame:
    """Run :func:`_probe` on one batch of files at a time. Only hashes are shuffled, once per batch."""
    spark, (rows, file_path) = rows.sparkSession, _resolve_source_files(rows)
    batch_col = F.pmod(F.hash(file_path), F.lit(num_batches))
    scratch_dir = new_scratch_path(spark, "waves")
    row_hashes_df = rows.select(
        F.xxhash64(key).alias("hash"), batch_col.alias("wave")
    ).distinct()
    matched_df = row_hashes_df.join(hashes.distinct(), "hash", "left_semi")
    matched_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(
        f"{scratch_dir}/hashes"
    )
    delete_dir_on_exit(spark, scratch_dir)
    batch_hashes_df = spark.read.schema(matched_df.schema).parquet(
        f"{scratch_dir}/hashes"
    )
    counts = dict(batch_hashes_df.groupBy("wave").count().collect())
    paths = [f"{scratch_dir}/rows-{batch_id}" for batch_id in range(num_batches)]
    for batch_id, path in enumerate(paths):
        probed_df = _probe(
            rows.filter(batch_col == batch_id),
            key,
            batch_hashes_df.filter(F.col("wave") == batch_id),
            counts.get(batch_id, 0),
        )
        probed_df.write.parquet(path)
    return spark.read.schema(probed_df.schema).parquet(*paths)


def _resolve_source_files(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Return the rows and a file path column that supports file pruning, materialising them if not file-backed."""
    try:
        return rows, rows.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        materialized_df = materialize(rows)
        return materialized_df, materialized_df.metadataColumn("_metadata")["file_path"]


def _bloom_bit_positions(key_hash: Column, pages: int) -> Column:
    repeated_hashes = F.array_repeat(key_hash, NUM_HASH_FUNCTIONS)
    return F.transform(
        repeated_hashes, lambda x, i: F.pmod(F.hash(x, i), F.lit(pages * PAGE_BITS))
    )


def _build_bitmap(slots_df: DataFrame, pages: int) -> Column:
    """Build an array of ``pages`` bitmaps with the bit at every ``slot`` position set."""
    set_bits_df = slots_df.selectExpr(
        f"slot div {PAGE_BITS} AS page", f"slot % {PAGE_BITS} AS bit"
    )
    empty_pages_df = slots_df.sparkSession.range(pages, numPartitions=1).selectExpr(
        "id", "bigint(NULL)"
    )
    pages_df = (
        set_bits_df.union(empty_pages_df)
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    return pages_df.select(
        F.sort_array(F.collect_list(F.struct("page", "bits")))["bits"]
    ).scalar()


def _is_bit_set(bitmap: Column, slot: Column) -> Column:
    page = F.get(bitmap, (slot / PAGE_BITS).cast("int"))
    byte = F.substr(page, F.shiftright(slot % PAGE_BITS, 3) + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), slot % 8) == 1
