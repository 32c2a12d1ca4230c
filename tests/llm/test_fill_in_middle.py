"""Test fill-in-the-middle against a per-document reference implementation, and check that it round-trips exactly."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventpanel.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from eventpanel.llm.queries import fill_in_middle_digests
from eventpanel.llm.queries_sql import FILL_IN_MIDDLE_SQL
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    get_physical_plan,
    run_duckdb_query,
    table,
)
from tests.support import assert_same_rows

UNIT_PATTERN = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# Partial sentinels, delimiting and non-delimiting whitespace, and characters of every UTF-8 byte length.
TEXT_FRAGMENTS = [
    "<",
    "<P",
    "S>",
    ">",
    "<M",
    "P>",
    " ",
    "\n",
    "\t\r",
    "\x1c",
    "\xa0",
    "\0",
    "a",
    "é",
    "漢",
    "😀",
    "word ",
]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *[
        (doc_id, f"a text that holds <{'PSM'[doc_id % 3]}> itself")
        for doc_id in range(20, 32)
    ],
    *[
        (doc_id, "".join(random.Random(doc_id).choices(TEXT_FRAGMENTS, k=doc_id % 12)))
        for doc_id in range(100, 1_100)
    ],
]


def reference_fill_in_middle(
    doc_id, text, seed, percent, suffix_first_percent, sentinels
):
    text = text or ""
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    units = UNIT_PATTERN.findall(text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in vars(sentinels).values())
        or draws[2] % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    prefix_part = sentinels.prefix + prefix
    suffix_part = sentinels.suffix + suffix
    form, context = (
        ("spm", suffix_part + prefix_part)
        if draws[3] % 100 < suffix_first_percent
        else ("psm", prefix_part + suffix_part)
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + sentinels.middle + middle,
        text,
    )


@pytest.mark.parametrize(
    ("choices", "block_bytes"),
    [
        ((42, 50, 80, Sentinels()), 1 << 19),
        ((7, 100, 50, Sentinels()), 40),
        ((1, 100, 30, Sentinels("«pre»", "§", "<S|")), 999),
    ],
)
def test_outputs_match_reference_and_round_trip(spark, choices, block_bytes):
    docs = table(spark, DOCUMENTS).withColumns(
        {name: F.lit(name) for name in ("form", "output", "result")}
    )
    fim_df = fill_in_middle(docs, *choices, block_bytes=block_bytes)
    actual = count_rows_by(
        fim_df.withColumn(
            "restored", restore_text(sentinels=choices[-1], block_bytes=block_bytes)
        )
    )
    assert actual == Counter(
        reference_fill_in_middle(*row, *choices) for row in DOCUMENTS
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_malformed_outputs_restore_to_null_without_affecting_other_rows(spark):
    # Intentionally corrupted outputs are interleaved with valid ones.
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<P>a<S>c<M", "psm", None),
        (">", "plain", ">"),
        ("<P>a<M>b<S>c", "psm", None),
        ("<P><S><M>", "psm", ""),
        ("<P>a<S>c<M>b<M>", "psm", None),
        ("<P>a<S>c<M>b", "plain", "<P>a<S>c<M>b"),
        (None, "psm", None),
        ("text", "other", None),
        ("text", None, None),
    ]
    df = spark.createDataFrame(
        cases, "output string, form string, expected string"
    ).coalesce(1)
    assert [
        tuple(row) for row in df.select("output", "form", restore_text()).collect()
    ] == cases


def test_empty_input_returns_no_rows(spark):
    assert (
        fill_in_middle(table(spark, []), seed=1).select(restore_text()).collect() == []
    )


@pytest.mark.parametrize(
    "marks", ["<A>,<A>,<B>", "<A>,A,<B>", "ab,bc,x", "||,m,s", ",m,s"]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks.split(","))


def test_report_matches_reference_sql_without_shuffle(spark, medium_dir):
    report = fill_in_middle_digests(spark, medium_dir)
    assert_same_rows(
        report, run_duckdb_query(medium_dir, "documents", FILL_IN_MIDDLE_SQL)
    )
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count("over_blocks(") == 2
    )
