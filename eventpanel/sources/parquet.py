"""Input tables stored as ``<folder>/<name>.parquet``, each a single file or a directory of files."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventpanel.runtime import run_concurrently
from eventpanel.sources.files import find_first_data_file, is_file, read_bytes
from eventpanel.sources.schemas import SCHEMAS

# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
MAGIC_BYTES = b"PAR1"


class SchemaMismatchError(ValueError):
    """Raised when an input table does not match its declared schema."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each new file in its directory exactly once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = _table_path(folder, name)
    # The file stream source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        _table_path(folder, f"{{{name}}}") if is_file(spark, path) else path
    )


def validate_table_schemas(spark: SparkSession, folder: str, *names: str) -> None:
    """Validate the named tables against their declared schemas.

    Reading with a declared schema would silently fill a missing column with nulls, so jobs validate first. Checking
    one file's footer usually avoids a Spark job; on a mismatch, fall back to the schema that Spark infers.
    """

    def validate_table(name: str) -> None:
        if not _footer_matches_schema(
            spark,
            _table_path(folder, name),
            to_arrow_schema(StructType.fromDDL(SCHEMAS[name])),
        ):
            validate_schema(name, spark.read.parquet(_table_path(folder, name)).schema)

    run_concurrently(spark, *[partial(validate_table, name) for name in names])


def compute_files_signature(
    spark: SparkSession, folder: str, *names: str
) -> tuple[int, int]:
    """Return the tables' file count and a hash of the paths, sizes and modification times. No file is opened."""
    listing = spark.read.load(
        [_table_path(folder, name) for name in names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return tuple(
        listing.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def validate_schema(name: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaMismatchError` listing any columns that are missing, unexpected or of the wrong type."""
    expected = _column_types(StructType.fromDDL(SCHEMAS[name]))
    actual = _column_types(actual_schema)
    mismatches = [
        f"column {column} is {actual.get(column, 'absent')} but should be {expected.get(column, 'absent')}"
        for column in expected | actual
        if expected.get(column) != actual.get(column)
    ]
    if mismatches:
        raise SchemaMismatchError(f"table {name}: {'; '.join(mismatches)}")


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new directory and return a DataFrame that reads the written files."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def _footer_matches_schema(spark: SparkSession, path: str, expected: pa.Schema) -> bool:
    file = find_first_data_file(spark, path)
    trailer = read_bytes(spark, file, last=8) if file else b""
    if not trailer.endswith(MAGIC_BYTES):
        return False
    actual = pq.read_schema(
        pa.BufferReader(
            read_bytes(spark, file, last=8 + int.from_bytes(trailer[:4], "little"))
        )
    )
    return dict(zip(actual.names, actual.types)) == dict(
        zip(expected.names, expected.types)
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
