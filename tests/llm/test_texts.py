"""Test word splitting, block slicing, span replacement and tokenization against reference results."""

import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventpanel.llm.arrays import bounded_slices
from eventpanel.llm.texts import replace_spans, split_words, to_utf8
from eventpanel.llm.tokenizer import TextEncoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, library_ids, tokenizer_path

WHITE_SPACE = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
] + ["᠎", "​", "﻿"]
FRAGMENTS = [*"  \n\naZ7.,!:é漢😀\x00\x7f_à", "'s", "'ll", " the", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.sampled_from(WHITE_SPACE)).map("".join)
    | st.text()
)


@pytest.fixture(scope="module")
def forgetful_encoder():
    return TextEncoder(read_tokenizer(), remembered_words=50)


def encode(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=200, deadline=None)
@given(texts=edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, texts):
    assert encode(forgetful_encoder, texts) == [library_ids(text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_library_for_each_tokenizer_type(name):
    encoder = TextEncoder(read_tokenizer(tokenizer_path(name)))
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    expected = [library_ids(text, name) for text in texts]
    assert encode(encoder, texts) == expected
    assert encode(encoder, texts[::-1]) == expected[::-1]


@settings(deadline=None)
@given(edge_case_texts)
def test_words_are_runs_of_alphanumeric_or_non_ascii_characters(texts):
    words = split_words([text.encode() for text in texts])
    actual_words = words.vocabulary.take(words.ids).to_pylist()
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        for text in texts
    ]
    assert [
        actual_words[start:end] for start, end in pairwise(words.offsets)
    ] == expected


def test_oversized_row_gets_its_own_slice():
    assert list(bounded_slices(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    # Intentionally invalid UTF-8.
    malformed_col = F.lit(b"a\xffb").cast("string")
    assert spark.range(1).select(to_utf8(malformed_col)).first()[0] == "a�b".encode()


def test_replace_spans_merges_overlapping_and_adjacent_spans(spark):
    cases = {
        (): None,
        ((0, 8),): "#",
        ((0, 1), (7, 8)): "#é2😀456#",
        ((3, 5), (1, 4)): "0#567",
        ((1, 7), (2, 3)): "0#7",
        ((1, 2), (2, 3), (4, 5)): "0#😀#567",
    }
    df = spark.createDataFrame(
        [(list(spans),) for spans in cases], "spans array<struct<start: int, end: int>>"
    )
    replaced_df = df.select(replace_spans(F.lit("0é2😀4567"), F.col("spans"), "#"))
    assert [row[0] for row in replaced_df.collect()] == list(cases.values())


def make_spans_column(*bounds):
    return F.array(
        *(
            F.struct(F.lit(start).alias("start"), F.lit(end).alias("end"))
            for start, end in bounds
        )
    )


def test_replace_spans_preserves_boms_and_counts_invalid_bytes_as_replacement_characters(
    spark,
):
    bom_col = replace_spans(
        F.lit("\ufeffab\ufeff\ufffec"), make_spans_column((2, 3)), "#"
    )
    # Intentionally invalid UTF-8: the lead byte is missing its three continuation bytes.
    malformed_col = replace_spans(
        F.lit(b"\xf0abcdef").cast("string"), make_spans_column((2, 4)), "#"
    )
    assert tuple(spark.range(1).select(bom_col, malformed_col).first()) == (
        "\ufeffa#\ufeff\ufffec",
        "\ufffda#def",
    )


def test_replace_spans_scales_to_long_text_with_many_spans(spark):
    n_spans = 300_000
    df = spark.range(1).select(
        F.repeat(F.concat(F.lit("é keep cut "), F.col("id")), n_spans).alias("text")
    )
    spans = F.expr(
        f"transform(sequence(0, {n_spans - 1}), n -> struct(12 * n + 7 AS start, 12 * n + 10 AS end))"
    )
    assert (
        df.select(replace_spans("text", spans, "#")).first()[0]
        == "é keep # 0" * n_spans
    )
