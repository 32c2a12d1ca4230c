"""Test chunking against a byte-by-byte gear hash, and containment against a set-based reference."""

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventpanel.llm.fingerprints import (
    GEAR_TABLE,
    ChunkingConfig,
    chunk_fingerprint,
    containment,
    split_chunks,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table


def reference_chunks(text):
    rolling_hash, start = 0, 0
    for end, byte in enumerate(text, 1):
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        size = end - start
        zero_bits = 6 if size < 32 else 4
        if (
            size >= 8
            and rolling_hash >> (16 - zero_bits) == 0
            or size == 256
            or end == len(text)
        ):
            yield text[start:end]
            start = end


def reference_fingerprint(text):
    entries = {
        f"{xxhash.xxh64_hexdigest(chunk)[:13]}{len(chunk):03x}"
        for chunk in reference_chunks(text.encode())
    }
    return "".join(sorted(entries))


def reference_containment(part, whole):
    part_chunks, whole_chunks = (
        set(reference_chunks((text or "").encode())) for text in (part, whole)
    )
    return (
        sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
        if part_chunks
        else float(not whole_chunks)
    )


def collect_containment(spark, pairs):
    df = spark.createDataFrame(pairs, "part string, whole string")
    return [
        row[0]
        for row in df.select(
            containment(chunk_fingerprint("part"), chunk_fingerprint("whole"))
        ).collect()
    ]


@settings(deadline=None)
@given(st.binary(max_size=300), st.integers(1, 600))
def test_chunks_match_rolling_hash_reference(pattern, repeats):
    text = (pattern * repeats)[:3_000]
    assert list(split_chunks(text)) == list(reference_chunks(text))
    assert b"".join(split_chunks(text)) == text


def test_normalisation_reduces_chunk_size_variance():
    text = np.random.default_rng(0).bytes(100_000)
    stddevs = [
        np.std(
            [
                len(chunk)
                for chunk in split_chunks(text, ChunkingConfig(normalisation=bits))
            ]
        )
        for bits in range(3)
    ]
    assert stddevs == sorted(stddevs, reverse=True)


def test_containment_is_length_weighted_overlap_of_distinct_chunks(spark):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    pairs = [*zip(texts, texts), *zip(texts, texts[1:]), *zip(texts[1:], texts)]
    pairs += [(text, text[90:]) for text in texts[6:]]
    assert collect_containment(spark, pairs) == pytest.approx(
        [reference_containment(*pair) for pair in pairs], abs=1e-12
    )


def test_containment_is_shift_resistant_and_asymmetric(spark):
    text = generate_text(1, 1_000)
    other = generate_text(2, 3_000)
    pairs = [
        (text, "x" + text),
        (text, other + text),
        (other + text, text),
        (text, other),
    ]
    assert collect_containment(spark, pairs) == pytest.approx([1, 1, 0.25, 0], abs=0.03)


def test_fingerprints_are_deterministic_and_unique_per_text(spark):
    rows = (
        table(spark, EDGE_CASE_DOCUMENTS)
        .repartition(3)
        .select("text", chunk_fingerprint())
        .collect()
    )
    pairs = {(text or "", fingerprint) for text, fingerprint in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert dict(pairs)[""] == ""
    assert all(
        fingerprint == reference_fingerprint(text) for text, fingerprint in pairs
    )


def test_handles_null_fingerprints_and_empty_tables(spark):
    assert (
        spark.range(1)
        .select(containment(F.lit(None).cast("string"), F.lit("")))
        .first()[0]
        is None
    )
    assert table(spark, []).select(chunk_fingerprint()).collect() == []
