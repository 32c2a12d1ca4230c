"""Read and write CSV in the format statistics packages expect: a header, RFC 4180 quoting and ``NA`` for null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from eventpanel.functions.numeric import finite_or_null
from eventpanel.functions.text import MISSING_TEXT

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": MISSING_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory. Numbers keep full precision; NaN and infinite values become ``NA``."""
    double_columns = {
        name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    df.withColumns(double_columns).write.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files. Without a schema the column types are inferred, at the cost of a second pass.

    With a schema, the header must match it and a malformed row raises an error. String columns declared
    ``NOT NULL`` keep ``NA`` and empty fields as literal strings; all other columns read them as null.

    ``line_breaks`` allows multiline fields, which forces one task per file. Disable it to let Spark split large files.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_columns = {
        field.name: (
            F.nullif(field.name, F.lit(""))
            if field.nullable
            else F.coalesce(field.name, F.lit(MISSING_TEXT))
        )
        for field in schema
        if isinstance(field.dataType, StringType)
    }
    return reader.csv(path, schema, enforceSchema=False, mode="FAILFAST").withColumns(
        string_columns
    )
