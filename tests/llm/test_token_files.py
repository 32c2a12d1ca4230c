"""Test that token files contain exactly the tokenizer's ids, in document order, with the configured Parquet layout."""

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from eventpanel.llm.token_files import FileLayout, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    library_ids,
    get_physical_plan,
    generate_text,
    table,
)


def test_token_ids_round_trip_in_document_order(spark, tmp_path):
    files = write_token_files(
        table(spark, EDGE_CASE_DOCUMENTS), str(tmp_path), end_id=9
    )
    rows = files.with_starts(files.documents()).orderBy("start").collect()

    expected = Counter(
        (doc_id, (*library_ids(text), 9)) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(key for key, _ in EDGE_CASE_DOCUMENTS if key is not None),
    ]
    assert [row.n_tokens for row in rows] == [len(row.token_ids) for row in rows]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )


@pytest.mark.parametrize(
    ("dictionary", "encoding"),
    [(True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")],
)
def test_files_have_configured_encodings_row_groups_and_page_indexes(
    spark, tmp_path, dictionary, encoding
):
    docs_df = table(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(600, 0, -1)]
    )
    layout = FileLayout(
        200_000, row_group_bytes=30_000, documents_per_page=8, dictionary=dictionary
    )
    files = write_token_files(docs_df, str(tmp_path), end_id=0, layout=layout)

    paths = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert len(paths) == files.manifest().count() > 2
    assert [
        doc_id for path in paths for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == list(range(1, 601))
    metadata = pq.read_metadata(paths[0])
    doc_id_chunk, token_ids_chunk = (metadata.row_group(0).column(i) for i in (0, 4))
    assert metadata.num_row_groups > 1
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and encoding in token_ids_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index

    single_doc_df = files.documents().filter("doc_id = 321").select("token_ids")
    assert [row.token_ids for row in single_doc_df.collect()] == [
        [*library_ids(generate_text(321, 200)), 0]
    ]
    assert "EqualTo(doc_id,321)" in get_physical_plan(single_doc_df)
    assert "token_ids" not in get_physical_plan(
        files.with_starts(files.documents()).select("doc_id", "start")
    )


def test_empty_input_produces_empty_token_files(spark, tmp_path):
    files = write_token_files(table(spark, []), str(tmp_path), end_id=0)
    assert files.with_starts(files.documents()).count() == files.manifest().count() == 0
