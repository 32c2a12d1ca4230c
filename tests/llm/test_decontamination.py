"""Test the FM-index against naive search, and contamination detection against a sliding-window reference."""

import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventpanel.llm import decontamination
from eventpanel.llm.decontamination import (
    find_contamination,
    remove_contamination,
    store_benchmark_ngrams,
)
from eventpanel.llm.fm_index import NO_SYMBOL, FMIndex, WaveletTree, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_retained_documents,
    get_physical_plan,
    generate_text,
    table,
)

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
QUESTION = generate_text(100, 30)
ANSWER = generate_text(101, 14)
BENCHMARK = [
    (2, QUESTION),
    (10, f"{ANSWER} {QUESTION}"),
    (10, "Two; words"),
    (3, "again " * 12),
    (4, "😀 and 漢字"),
    (None, "one"),
    (5, None),
    (6, "..."),
    (7, "never seen anywhere"),
]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (20, f"Ünrelated 😀 start: {QUESTION.replace('ka', 'KA')} -- and {ANSWER}"),
    (21, " ".join(QUESTION.split()[:9])),
    (22, " ".join(QUESTION.split()[9:18])),
    (23, " / ".join(QUESTION.split()[5:15])),
]
sequence_strategy = st.lists(
    st.integers(1, 3) | st.integers(1, 70_000), max_size=200
).map(lambda body: np.array([*body, 0]))


@settings(deadline=None)
@given(sequence_strategy, st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, n_repeats):
    symbols = np.concatenate([*[symbols[:-1]] * n_repeats, [0]])
    assert suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:].tolist()
    )


@settings(deadline=None)
@given(sequence_strategy)
def test_wavelet_tree_returns_symbols_and_ranks(symbols):
    tree = WaveletTree(symbols)
    positions = np.arange(len(symbols))
    queries = symbols[::-1]
    assert tree.get(positions).tolist() == symbols.tolist()
    assert tree.rank(queries, positions + 1).tolist() == [
        np.sum(symbols[: i + 1] == queries[i]) for i in positions
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3)),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_backward_search_locates_every_occurrence(body, pattern, sample_rate):
    text = [3, *body, 0]
    index = FMIndex(np.array(text), sample_rate)
    (start,), (count,) = index.search(np.array([[NO_SYMBOL, *pattern]]))
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def tokenize_lowercase(text):
    return tuple(word.encode().lower() for word in WORD_PATTERN.findall(text or ""))


def reference_contamination(text, benchmark, ngram_size=10):
    ids_by_ngram = defaultdict(set)
    for item_id, item_text in benchmark:
        words = tokenize_lowercase(item_text)
        for i in range(max(len(words) - ngram_size, 0) + bool(words)):
            ids_by_ngram[words[i : i + ngram_size]].add(item_id)
    words, word_matches, hit_indices, item_ids = (
        tokenize_lowercase(text),
        list(WORD_PATTERN.finditer(text or "")),
        set(),
        set(),
    )
    for size in {len(ngram) for ngram in ids_by_ngram}:
        for i in range(len(words) - size + 1):
            if words[i : i + size] in ids_by_ngram:
                hit_indices.update(range(i, i + size))
                item_ids.update(ids_by_ngram[words[i : i + size]])
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_indices.__contains__)
        if is_hit
    ]
    spans = tuple(
        (word_matches[run[0]].start(), word_matches[run[-1]].end(), run[0], len(run))
        for run in runs
    )
    return (
        len(words),
        len(hit_indices),
        tuple(sorted(map(str, item_ids - {None}))),
        spans,
    )


@pytest.mark.parametrize(
    "layout", [{}, {"shard_bytes": 500, "benchmark_block_bytes": 340}]
)
def test_hits_items_and_spans_match_sliding_window_reference(spark, layout):
    rows = find_contamination(
        table(spark, DOCUMENTS), table(spark, BENCHMARK, "item_id"), **layout
    ).collect()
    actual = Counter(
        (*row[:3], tuple(row["items"]), tuple(map(tuple, row.spans))) for row in rows
    )
    assert actual == Counter(
        (doc_id, *reference_contamination(text, BENCHMARK))
        for doc_id, text in DOCUMENTS
    )
    assert {row.doc_id for row in rows if row.n_hit} == {4, 5, 6, 12, 20, 23}


@pytest.mark.parametrize(
    "layout", [{}, {"shard_bytes": 500, "benchmark_block_bytes": 340}]
)
def test_removes_all_contamination_and_preserves_clean_documents(spark, layout):
    # Removing the inner match from these texts joins the surrounding words into the same n-gram again.
    nested_docs = [
        (30, f"keep two two two words words words {generate_text(30, 9_000)}"),
        (31, "two two words words"),
    ]
    cleaned_df = remove_contamination(
        table(spark, DOCUMENTS + nested_docs),
        table(spark, BENCHMARK, "item_id"),
        **layout,
    )
    clean_docs = Counter(
        row for row in DOCUMENTS if not reference_contamination(row[1], BENCHMARK)[1]
    )
    edited_docs = [
        (20, "Ünrelated 😀 start:  -- and "),
        (6, dict(DOCUMENTS)[6].replace("😀 and 漢字", "")),
    ]
    assert collect_retained_documents(cleaned_df) == clean_docs + Counter(
        [*edited_docs, (30, f"keep  {generate_text(30, 9_000)}")]
    )
    assert (
        "Exchange" not in get_physical_plan(cleaned_df) and not cleaned_df.inputFiles()
    )
    assert get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1


def test_shard_is_indexed_once_for_all_benchmark_blocks(spark, monkeypatch):
    ngram_blocks = store_benchmark_ngrams(
        table(spark, BENCHMARK, "item_id"), 10, block_bytes=30
    )
    index_calls = []
    monkeypatch.setattr(
        decontamination,
        "FMIndex",
        lambda symbols: index_calls.append(symbols) or FMIndex(symbols),
    )
    matches = decontamination._find_contaminated_spans(
        ngram_blocks, [QUESTION.encode(), b"again " * 10]
    )
    assert [sorted(items) for items in matches.field("items").to_pylist()] == [
        ["10", "2"],
        ["3"],
    ]
    assert len(list(ngram_blocks)) > 4 and len(index_calls) == 1


def test_removal_updates_n_chars_for_edited_documents(spark):
    docs = table(spark, [(1, "é two words!"), (2, "clean")]).withColumn(
        "n_chars", F.lit(99).cast("long")
    )
    cleaned_df = remove_contamination(docs, table(spark, BENCHMARK, "item_id"))
    assert cleaned_df.dtypes == docs.dtypes
    assert {(row.text, row.n_chars) for row in cleaned_df.collect()} == {
        ("é !", 3),
        ("clean", 99),
    }


@pytest.mark.parametrize(
    ("docs", "benchmark"),
    [([], BENCHMARK), (DOCUMENTS[:7], []), ([(1, None)], BENCHMARK)],
)
def test_finds_no_contamination_when_documents_or_benchmark_are_empty(
    spark, docs, benchmark
):
    rows = find_contamination(
        table(spark, docs), table(spark, benchmark, "item_id")
    ).collect()
    assert [(row.n_hit, row["items"], row.spans) for row in rows] == [
        (0, [], [])
    ] * len(docs)
