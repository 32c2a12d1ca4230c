"""Test the content-addressed archive with a reference WARC parser and exact round trips. All pages are synthetic."""

import base64
import gzip
import hashlib
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventpanel.llm import archive as archiving
from eventpanel.llm.archive import WarcArchive, archive_pages, archive_records
from eventpanel.llm.queries import archived_pages
from eventpanel.llm.queries_sql import ARCHIVED_PAGES_SQL
from eventpanel.llm.warc import read_warc_files, write_warc_files
from tests.llm.corpus import (
    count_rows_by,
    get_physical_plan,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_same_rows, setting

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
PAGES = [
    (5, "http://example.org/a", "<p>twice, é😀</p>"),
    (-3, "http://example.org/ü b\r\nWARC-Type: forged", "<p>twice, é😀</p>"),
    (None, "http://example.org/nameless", "<p>twice, é😀</p>"),
    (6, None, None),
    (7, "", ""),
    (8, "http://example.org/repeated", FAKE_WARC_RECORD),
    (8, "http://example.org/repeated", FAKE_WARC_RECORD),
    (9, "http://example.org/z", "tie"),
    (9, "http://example.org/y", "tie"),
    (2**63 - 1, "http://example.org/long", generate_text(1, 200_000)),
]


def to_arrow_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_pages_df(spark, rows):
    conflicting_columns = (
        "payload address head size sha1 first copy copies record identity".split()
    )
    return spark.createDataFrame(to_arrow_table(rows)).withColumns(
        {name: F.lit(name) for name in conflicting_columns}
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_warc_record(record):
    header, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(fields) == len(lines)
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


def expected_index(rows, min_bytes):
    first_ids, index = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_ids[payload])
            if payload in first_ids and len(payload) >= min_bytes
            else ("response", None)
        )
        first_ids.setdefault(payload, page_id)
        index[page_id, len(payload), digest(payload), *type_and_ref] += 1
    return index


def collect_index(archive):
    return count_rows_by(
        archive.index(),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def make_warc_record(record_type, block, content_type=b"application/http"):
    lines = [
        b"WARC/1.0",
        b"warc-type:  " + record_type,
        b"CONTENT-TYPE:" + content_type,
        b"X-Odd: \xff\xe9",
    ]
    return b"\r\n".join(
        [*lines, b"content-length: %d" % len(block), b"", block, b"", b""]
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("pages") / "archive")
    archive_pages(make_pages_df(spark, PAGES), archive_dir)
    return WarcArchive(spark.newSession(), archive_dir)


def test_deduplicates_payloads_by_digest(archive):
    payloads = {(html or "").encode() for *_, html in PAGES}
    assert count_rows_by(archive.payloads) == Counter(
        (hashlib.sha256(payload).digest(), payload) for payload in payloads
    )
    assert collect_index(archive) == expected_index(PAGES, 0)


def test_records_are_valid_and_revisits_resolve_to_payloads(archive):
    parsed = [parse_warc_record(row.record) for row in archive.records().collect()]
    records_by_id = {
        fields["WARC-Record-ID"]: (fields, body) for fields, body in parsed
    }
    actual = Counter()
    for record_id, (fields, body) in records_by_id.items():
        assert uuid.UUID(record_id.strip("<>")).version == 8
        if fields["WARC-Type"] == "revisit":
            assert body == b"" and fields["WARC-Profile"].endswith(
                "identical-payload-digest"
            )
            original, body = records_by_id[fields["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response"
            assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]
            assert body != b"tie" or original["WARC-Target-URI"].endswith("/y")
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(body)}"
        actual[fields["WARC-Target-URI"], body.decode()] += 1
    escapes = str.maketrans({" ": "%20", "\r": "%0D", "\n": "%0A"})
    assert actual == Counter(
        ((url or "about:blank").translate(escapes), html or "")
        for _, url, html in PAGES
    )


def test_records_are_independent_of_row_order_and_partitioning(
    spark, archive, tmp_path
):
    rebuilt_archive = archive_pages(
        make_pages_df(spark, PAGES[::-1]).repartition(3), str(tmp_path)
    )
    assert count_rows_by(rebuilt_archive.records()) == count_rows_by(archive.records())
    assert [
        row.page_id for row in rebuilt_archive.records("page_id = 7").collect()
    ] == [7]


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_handles_skew_and_keeps_small_payloads_as_responses(
    spark, tmp_path, tiny_tasks, min_bytes
):
    rows = PAGES[:-1] + [
        (key, f"http://example.org/{key}", ["hot", "a hot page"][key % 2])
        for key in range(100, 200)
    ]
    archive = archive_pages(make_pages_df(spark, rows), str(tmp_path), min_bytes)
    assert collect_index(archive) == expected_index(rows, min_bytes)
    assert archive.payloads.count() == 6


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        collect_index(archive_pages(make_pages_df(spark, []), str(tmp_path)))
        == Counter()
    )


def test_rebuilding_records_does_not_shuffle_payloads(spark, archive):
    with setting(
        archive.heads.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_physical_plan(archive.records())
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, archive, tmp_path, compression):
    write_warc_files(
        archive.records(), str(tmp_path / "files"), compression, records_per_file=2
    )
    assert count_rows_by(
        read_warc_files(spark, str(tmp_path / "files")), "record"
    ) == count_rows_by(archive.records(), "record")


def test_third_party_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) + FAKE_WARC_RECORD.encode()
    records = [
        make_warc_record(
            b"warcinfo", b"software: made up\r\n", b"application/warc-fields"
        ),
        make_warc_record(b"request", b"GET / HTTP/1.1\r\n\r\n"),
        make_warc_record(b"response", b"HTTP/1.1 200 OK\r\nX: \xf0\r\n\r\n" + image),
        make_warc_record(b"response", b"HTTP/1.0 404 Other\r\n\r\n" + image),
        make_warc_record(b"resource", image, b"image/png"),
        make_warc_record(b"response", b"HTTP/1.1 200 cut short\r\n"),
        *[make_warc_record(b"revisit", b"")] * 2,
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = archive_records(
        read_warc_files(spark, str(tmp_path / "crawl.warc.gz")),
        str(tmp_path / "archive"),
    )
    assert [
        row.record for row in archive.records().orderBy("position").collect()
    ] == records
    assert count_rows_by(archive.payloads, "payload") == Counter(
        [(image,), (b"software: made up\r\n",)]
    )
    assert count_rows_by(
        archive.index().filter("record_type = 'revisit'"), "payload_bytes", "refers_to"
    ) == {(None, None): 2}


def test_rejects_malformed_records_and_files(spark, tmp_path):
    # This record is intentionally truncated.
    truncated = (
        make_warc_record(b"response", b"HTTP/1.1 200 OK\r\n\r\nbody")[:-6] + b"\r\n\r\n"
    )
    (tmp_path / "broken.warc").write_bytes(truncated)
    with pytest.raises(Exception, match="not whole"):
        read_warc_files(spark, str(tmp_path / "broken.warc")).collect()
    with pytest.raises(Exception, match="not a whole WARC record"):
        archive_records(
            spark.createDataFrame([(None,), (truncated,)], "record binary"),
            str(tmp_path / "out"),
            keep=[],
        )


@pytest.mark.parametrize(
    "damage",
    ["IF(payload = binary('tie'), X'00', payload)", "nullif(payload, binary('tie'))"],
)
def test_corrupt_or_missing_payload_raises(archive, monkeypatch, damage):
    monkeypatch.setattr(
        archive,
        "payloads",
        archive.payloads.withColumn("payload", F.expr(damage)).dropna(),
    )
    with pytest.raises(
        Exception,
        match=f"missing or damaged payload {hashlib.sha256(b'tie').hexdigest().upper()}",
    ):
        archive.records().collect()


def test_payload_hash_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archiving, "_address", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(Exception, match="different payloads share an address"):
        archive_pages(
            make_pages_df(spark, [(1, "a", "one"), (2, "b", "own")]), str(tmp_path)
        )


def test_report_matches_reference_sql(spark, medium_dir, tmp_path):
    pq.write_table(
        to_arrow_table((key, *row[1:]) for key, row in enumerate(PAGES)),
        tmp_path / "pages.parquet",
    )
    for data_dir in (medium_dir, str(tmp_path)):
        assert_same_rows(
            archived_pages(spark, data_dir),
            run_duckdb_query(data_dir, "pages", ARCHIVED_PAGES_SQL),
        )
