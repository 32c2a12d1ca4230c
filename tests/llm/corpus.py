"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventpanel.llm.tokenizer import DEFAULT_TOKENIZER_FILE

Document = tuple[int | None, str | None]

SYLLABLES = ["ka", "lo", "mi", "ré", "tu", "ßa", "no", "vi"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row score shard block member holder leaks found edited label draw offset count place a.b".split()


def generate_text(seed: int, n_words: int, syllables: int = 4) -> str:
    """Generate random sentences of synthetic words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, syllables)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "two WORDS"),
    (6, "Émoji 😀 and 漢字,  wide  spaces\x00\x1f and it's\r\n\n  done  "),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (8, generate_text(7, 60)),
    (9, generate_text(9, 80)),
    (9, generate_text(10, 30)),
    (None, generate_text(11, 40)),
    (-(2**63), generate_text(12, 25)),
    (2**63 - 1, generate_text(13, 25)),
    (10, generate_text(14, 60_000)),
    (11, "x" * 20_000),
    (12, "again " * 2_000),
]


def table(
    spark: SparkSession, rows: Iterable[Document], id_col: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of (id, text) rows, with extra columns that collide with the operators' internal names."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_label_df(
    spark: SparkSession, name: str, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and a label column called ``name``."""
    schema = pa.schema({"doc_id": pa.int64(), name: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in ``columns`` (all columns by default)."""
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())


def collect_retained_documents(result_df: DataFrame) -> Counter:
    """Count the (id, text) pairs of a filtered :func:`table`, asserting that its other columns are unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = result_df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(tuple(row[:2]) for row in rows)


def run_duckdb_query(data_dir: str, name: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet table ``name`` in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan of ``df``, or the initial plan if it has not been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    """Return the path of a public tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def library_ids(text: str | None, name: str = DEFAULT_TOKENIZER_FILE) -> list[int]:
    """Return reference token ids by encoding the whole text in one tokenizer call."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
