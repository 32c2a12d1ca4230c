"""Test n-gram backoff scores against an in-memory reference model."""

import math
import re
from collections import Counter

import pytest

from eventpanel.llm import language_model
from eventpanel.llm.language_model import count_ngrams, score_corpus, score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    get_physical_plan,
    generate_text,
    table,
)


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def count_reference_ngrams(rows, order):
    tokenized_docs = [tokenize_words(text) for _, text in rows]
    sizes = range(1, order + 1)
    return Counter(
        words[i : i + n]
        for words in tokenized_docs
        for n in sizes
        for i in range(len(words) - n + 1)
    )


def reference_scores(rows, corpus, order, left_out):
    counts = count_reference_ngrams(corpus, order)
    total = max(sum(len(tokenize_words(text)) for _, text in corpus) - left_out, 1)

    def score_ngram(ngram):
        if not ngram:
            return 1 / total, 0
        if counts[ngram] > left_out:
            return (counts[ngram] - left_out) / (
                counts[ngram[:-1]] - left_out if ngram[1:] else total
            ), len(ngram)
        backoff_score, matched_order = score_ngram(ngram[1:])
        return 0.4 * backoff_score, matched_order

    for doc_id, text in rows:
        words = tokenize_words(text)
        scores = [
            score_ngram(words[max(end - order, 0) : end])
            for end in range(1, len(words) + 1)
        ]
        order_counts = Counter(matched_order for _, matched_order in scores)
        matches = [order_counts[n] for n in range(order + 1)]
        yield str(doc_id), len(words), matches, math.fsum(
            math.log(value) for value, _ in scores
        )


def assert_scores(scores_df, expected):
    rows, expected = scores_df.collect(), sorted(expected)
    actual = sorted(
        (str(row.doc_id), row.n_words, row.matches, row.log_score) for row in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    for row in rows:
        assert row.perplexity == (
            pytest.approx(math.exp(-row.log_score / row.n_words))
            if row.n_words
            else None
        )


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (3, {}),
        (4, {"words_per_partition": 5_000, "block_bytes": 300}),
        (2, {"fan_out": 2, "block_bytes": 300}),
    ],
)
def test_score_corpus_uses_leave_one_out_counts(spark, order, layout):
    scores_df = score_corpus(table(spark, EDGE_CASE_DOCUMENTS), order, **layout)
    assert_scores(
        scores_df,
        reference_scores(EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS, order, left_out=1),
    )


@pytest.mark.parametrize("fan_out", [4, language_model.FAN_OUT])
def test_scores_documents_with_model_trained_on_another_corpus(spark, fan_out):
    corpus = [(doc_id, generate_text(doc_id, 400, syllables=2)) for doc_id in range(20)]
    model = count_ngrams(
        table(spark, corpus), 3, words_per_partition=700, fan_out=fan_out
    )
    model_counts = [
        count
        for counts_df in model.tables
        for row in counts_df.collect()
        for count in row.counts
    ]
    assert sorted(model_counts) == sorted(count_reference_ngrams(corpus, 3).values())
    scores_df = score_documents(
        table(spark, EDGE_CASE_DOCUMENTS), model, fan_out=fan_out
    )
    assert_scores(scores_df, reference_scores(EDGE_CASE_DOCUMENTS, corpus, 3, 0))


def test_scores_match_hand_computed_values(spark):
    model = count_ngrams(table(spark, [(1, "a b a c")]), 2)
    row = score_documents(table(spark, [(2, "A b c z")]), model).first()
    assert row.log_score == pytest.approx(
        math.log(2 / 4 * 1 / 2 * (0.4 / 4) * (0.4 * 0.4 / 4))
    )
    assert row.matches == [1, 2, 1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?")], [(1, "alone")]])
def test_scores_corpora_with_at_most_one_word(spark, rows):
    assert_scores(
        score_corpus(table(spark, rows), 2), reference_scores(rows, rows, 2, left_out=1)
    )


def test_count_and_join_reuse_one_shuffle(spark):
    blocks_df, _ = language_model._build_word_blocks(
        table(spark, EDGE_CASE_DOCUMENTS[:10]), 1_000
    )
    (ngrams_df,) = language_model._shuffle_ngrams(blocks_df, 2, [11])
    joined_df = language_model._join_counts(
        ngrams_df, language_model._build_count_table(ngrams_df)
    )
    joined_df.collect()
    plan = get_physical_plan(joined_df)
    assert plan.count("+- Exchange") == plan.count("+- ReusedExchange") == 1


def test_rows_per_shuffle_stage_scale_linearly_with_corpus_size(spark):
    def count_max_shuffle_rows(n_docs):
        docs_df = table(
            spark, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(n_docs)]
        )
        blocks_df, n_words = language_model._build_word_blocks(docs_df, 1)
        shuffle_plan = language_model._plan_shuffle_partitions(
            docs_df, n_words, words_per_partition=1_200, fan_out=4
        )
        return max(
            stage_df.count()
            for stage_df in language_model._shuffle_ngrams(blocks_df, 3, shuffle_plan)
        )

    # Without intermediate shuffle stages, each block would emit one row per partition (8 and 16, respectively).
    assert count_max_shuffle_rows(32) <= 4 * 32
    assert count_max_shuffle_rows(64) <= 4 * 64
