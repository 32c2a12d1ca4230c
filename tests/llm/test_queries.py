"""Test the built-in queries and pipeline stages on a corpus against the other tests' reference implementations."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from eventpanel.llm import queries, stages
from eventpanel.llm.quality import fit_quality
from eventpanel.llm.secret_scan import SecretLedger
from eventpanel.llm.tables import read_corpus_table
from eventpanel.llm.texts import SMALL_BATCH_CONF
from eventpanel.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    collect_retained_documents,
    library_ids,
    table,
)
from tests.llm.test_classifiers import plain_quality, plain_toxicity
from tests.llm.test_decontamination import (
    reference_contamination as plain_contamination,
)
from tests.llm.test_language_model import assert_scores
from tests.llm.test_language_model import reference_scores as plain_backoff
from tests.llm.test_packing import validate_sequences
from tests.llm.test_sharding import (
    assert_balanced_sorted_shards,
    reference_rank_buckets,
    plain_curve_index,
)
from tests.llm.test_simhash import (
    pairs_within_hamming_distance,
    reference_connected_components,
    reference_simhash,
)
from tests.support import read_pandas, setting

FILTERS = [
    stages.reject_toxic,
    stages.keep_one_of_each_group,
    stages.cut_benchmark_passages,
    stages.redact_secrets,
]


@pytest.fixture(scope="module")
def texts(medium_dir):
    return (
        read_pandas(medium_dir, "documents")
        .set_index("doc_id")
        .text.sort_index()
        .to_dict()
    )


@pytest.fixture(scope="module")
def items(medium_dir):
    return list(read_pandas(medium_dir, "benchmark").itertuples(index=False))


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def expected_simhash_groups(texts):
    simhashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        simhashes.values(), pairs_within_hamming_distance(set(simhashes.values()), 3)
    )
    min_doc_ids = {
        roots[simhashes[doc_id]]: doc_id for doc_id in sorted(simhashes, reverse=True)
    }
    return {
        doc_id: (f"{value % 2**64:016x}", min_doc_ids[roots[value]])
        for doc_id, value in simhashes.items()
    }


def copy_with_labels(source_dir, labels, target_dir):
    """Symlink the documents and benchmark into `target_dir`, write `labels` there, and return its path."""
    for name in ("documents.parquet", "benchmark.parquet"):
        os.symlink(os.path.abspath(os.path.join(source_dir, name)), target_dir / name)
    labels.to_parquet(target_dir / "labels.parquet")
    return str(target_dir)


def test_token_file_digests(spark, medium_dir, texts):
    expected, start = Counter(), 0
    for doc_id, text in texts.items():
        ids = np.array([*library_ids(text), 0], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)], start = 1, start + len(ids)
    assert count_rows_by(queries.token_file_digests(spark, medium_dir)) == expected


def test_language_model_scores(spark, small_dir):
    rows = list(
        read_pandas(small_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    assert_scores(
        queries.language_model_scores(spark, small_dir),
        plain_backoff(rows, rows, 3, left_out=1),
    )


def test_packed_piece_digests(spark, medium_dir, texts):
    pieces = queries.packed_piece_digests(spark, medium_dir).collect()
    offsets = Counter()
    for piece in sorted(pieces, key=lambda row: (row.doc_id, row.piece)):
        ids = np.array([*library_ids(texts[piece.doc_id]), 2], "<u4")[
            offsets[piece.doc_id] :
        ][: piece.length]
        assert (piece.start, piece.ids_crc32) == (
            offsets[piece.doc_id],
            zlib.crc32(ids),
        )
        assert piece.piece == 0 or piece.length == 1024
        offsets[piece.doc_id] += piece.length
    assert offsets == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in texts.items()
    }
    assert (
        len(validate_sequences(pieces, queries.SEQUENCE_CAPACITY))
        < 1.02 * offsets.total() / 1024
    )


def test_benchmark_contamination(spark, medium_dir, texts, items):
    reference = {
        doc_id: plain_contamination(text, items) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, words, hits, len(ids), sha256(ids), hits > 0)
        for doc_id, (words, hits, ids, _) in reference.items()
    ]
    assert count_rows_by(queries.benchmark_contamination(spark, medium_dir)) == Counter(
        expected
    )


def test_simhash_groups(spark, medium_dir, texts):
    expected = Counter(
        (doc_id, *group) for doc_id, group in expected_simhash_groups(texts).items()
    )
    assert count_rows_by(queries.simhash_groups(spark, medium_dir)) == expected


def test_hilbert_shards(spark, medium_dir, texts):
    rows = queries.hilbert_shards(spark, medium_dir).collect()
    assert_balanced_sorted_shards(rows, 24)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    docs = read_pandas(medium_dir, "documents")
    points = zip(
        *(
            reference_rank_buckets(docs[column].tolist())
            for column in queries.SHARD_DIMENSIONS
        )
    )
    assert {row.doc_id: row.curve for row in rows} == dict(
        zip(docs.doc_id, map(plain_curve_index, points))
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_predicts_held_out_labels(spark, medium_dir, query, label, fold, folds):
    scores = query(spark, medium_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(read_pandas(medium_dir, "labels"))
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() > 0.9


@pytest.mark.parametrize(
    ("query", "fit", "plain", "fold", "folds"),
    [
        (queries.quality_scores, fit_quality, plain_quality, 2, 4),
        (queries.toxicity_scores, fit_toxicity, plain_toxicity, 0, 5),
    ],
)
def test_scores_match_reference_without_label_leakage(
    spark, small_dir, tmp_path, query, fit, plain, fold, folds
):
    labels = read_pandas(small_dir, "labels")
    held_out_mask = np.array(
        [zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in labels.doc_id]
    )
    docs_df = read_corpus_table(spark, small_dir, "documents")
    model = fit(docs_df, spark.createDataFrame(labels[~held_out_mask]))
    labels.loc[held_out_mask, ["quality", "toxic"]] ^= 1
    scores = dict(
        query(spark, copy_with_labels(small_dir, labels, tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {row.doc_id: plain(model, row.text) for row in docs_df.collect()}, abs=1e-5
    )


def test_pipeline_retains_most_documents_with_few_labels(
    spark, medium_dir, tmp_path, texts
):
    pieces_df = corpus_pipeline.run(
        spark,
        copy_with_labels(medium_dir, read_pandas(medium_dir, "labels")[:45], tmp_path),
    )
    assert pieces_df.sparkSession is spark
    assert len(count_rows_by(pieces_df, "doc_id")) > 0.8 * len(
        {group_id for _, group_id in expected_simhash_groups(texts).values()}
    )


def test_redact_secrets_persists_ledger_when_configured(spark, small_dir, tmp_path):
    with setting(spark, {stages.LEDGER_CONFIG_KEY: str(tmp_path)}):
        for rows in (EDGE_CASE_DOCUMENTS[3:5], EDGE_CASE_DOCUMENTS[3:6]):
            assert collect_retained_documents(
                stages.redact_secrets(spark, table(spark, rows), small_dir)
            ) == Counter(rows)
    assert SecretLedger(spark, str(tmp_path)).entries().count() == 3


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_input(spark, small_dir, rows):
    initial_conf = spark.conf.getAll
    retained = {
        stage: collect_retained_documents(stage(spark, table(spark, rows), small_dir))
        for stage in FILTERS
    }
    pieces_df = stages.pack_sequences(spark, table(spark, rows), small_dir)
    first_piece_counts = count_rows_by(pieces_df.where("piece = 0"), "doc_id")
    assert (
        spark.conf.getAll == initial_conf
        and pieces_df.sparkSession.conf.getAll == initial_conf | SMALL_BATCH_CONF
    )
    assert retained.pop(stages.keep_one_of_each_group) == Counter(
        {row for row in rows if row[0] not in (2, 3, 8)}
    )
    assert all(documents == Counter(rows) for documents in retained.values())
    assert first_piece_counts == Counter((doc_id,) for doc_id, _ in rows)
