"""A content-addressed archive of WARC records with deduplicated payloads.

An archive is a directory with two tables. ``payloads`` stores each distinct payload keyed by its *address*, the
SHA-256 of its bytes. ``heads`` stores the exact header bytes of every record and the address of its payload. Joining
them reconstructs the original records and verifies each payload against its address. The SHA-1 in WARC headers is
never used as the deduplication key, because SHA-1 has known collisions.

Payloads are shuffled once, on write, after map-side deduplication. They are bucketed by address, so the join shuffles
only the headers.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.llm import warc
from eventpanel.llm.texts import LARGE_ROW_WRITE_OPTIONS, to_utf8
from eventpanel.operators.skew import (
    deduplicate_with_counts,
    repeat_rows,
    salted_join,
    compute_salts,
)
from eventpanel.runtime import run_concurrently, materialize
from eventpanel.sources.bucketed import read_bucketed, write_bucketed

PAGE_ID_FIELD = "WARC-Page-ID"
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)


class WarcArchive:
    """Reader for an archive written to ``folder`` by :func:`archive_pages` or :func:`archive_records` in any session."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.payloads = read_bucketed(spark, f"{folder}/payloads")
        self.heads = spark.read.parquet(f"{folder}/heads")

    def records(self, where: Column | str | None = None) -> DataFrame:
        """Reconstruct the original bytes of each ``record``, along with its stored metadata columns.

        ``where`` filters :attr:`heads`. The query fails if a payload is missing or does not match its address.
        """
        heads = self.heads if where is None else self.heads.filter(where)
        with_payload = heads.filter("address IS NOT NULL")
        without_payload = heads.filter("address IS NULL")
        joined = salted_join(
            with_payload,
            self.payloads,
            ["address"],
            compute_salts(with_payload, ["address"]),
            "left",
        )
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.hex("address"))
        )
        verified_payload = F.when(
            _address("payload") == F.col("address"), F.col("payload")
        ).otherwise(integrity_error)
        parts = joined.withColumn("payload", verified_payload).unionByName(
            without_payload.withColumn("payload", F.lit(b""))
        )
        return parts.select(
            *heads.drop("head", "address").columns,
            warc.serialize_record("head", "payload").alias("record"),
        )

    def index(self) -> DataFrame:
        """Return one row of metadata per reconstructed record.

        The columns are ``record_id``, ``record_type``, ``url``, ``page_id``, ``payload_bytes``, ``payload_digest``
        (base32 SHA-1) and ``refers_to``. Size and digest are computed from the stored bytes. A revisit takes its size,
        digest and ``refers_to`` page id from the record it references, or nulls if that record is not in the archive.
        """
        header_fields = {
            "record_id": "WARC-Record-ID",
            "record_type": "WARC-Type",
            "url": "WARC-Target-URI",
        }
        metadata = materialize(
            warc.split_records(self.records(), []).select(
                *[
                    warc.get_header_field("head", field).alias(name)
                    for name, field in header_fields.items()
                ],
                warc.get_header_field("head", PAGE_ID_FIELD)
                .try_cast("long")
                .alias("page_id"),
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
                warc.get_header_field("head", "WARC-Refers-To").alias("original"),
            )
        )
        is_revisit = F.col("record_type").eqNullSafe("revisit")
        payload_columns = ["payload_bytes", "payload_digest"]
        non_revisits = metadata.filter(~is_revisit)
        revisits = metadata.filter(is_revisit).drop(*payload_columns)
        original_metadata = F.min(
            F.struct(*payload_columns, F.col("page_id").alias("refers_to"))
        ).alias("known")
        originals = (
            non_revisits.groupBy(F.col("record_id").alias("original"))
            .agg(original_metadata)
            .select("original", "known.*")
        )
        resolved_revisits = salted_join(
            revisits,
            originals,
            ["original"],
            compute_salts(revisits, ["original"]),
            "left",
        )
        rows = non_revisits.unionByName(
            resolved_revisits, allowMissingColumns=True
        ).drop("original")
        return rows.withColumn("payload_digest", warc.hex_to_base32("payload_digest"))


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched: datetime = UNKNOWN_TIME,
) -> WarcArchive:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the full HTML encoded as UTF-8, or empty if null. Among records with identical payloads of at least
    ``min_revisit_bytes``, the one with the lowest ``page_id`` is a response and the rest are revisits referencing it.
    Smaller payloads are always responses. Null ids sort last, ties are broken by lowest URL, and each duplicate row
    gets its own record. A null or empty URL becomes ``about:blank``. Extra columns are ignored, and empty input
    produces an empty archive. The output is deterministic.
    """
    url = warc.escape_uri(F.coalesce(F.nullif("url", F.lit("")), F.lit(UNKNOWN_URL)))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        to_utf8("html").alias("payload"),
    )
    rows = rows.withColumn("address", _address("payload"))

    def write_heads() -> None:
        captures = materialize(
            deduplicate_with_counts(
                rows.select(
                    "page_id", "url", "address", *_payload_check_columns("payload")
                )
            )
        )
        _build_page_headers(captures, min_revisit_bytes, fetched).write.parquet(
            f"{folder}/heads", compression="zstd"
        )

    run_concurrently(
        pages.sparkSession, write_heads, lambda: _write_payloads(rows, folder)
    )
    return WarcArchive(pages.sparkSession, folder)


def archive_records(
    records: DataFrame, folder: str, keep: Sequence[str] = ("file", "position")
) -> WarcArchive:
    """Write each ``record``, e.g. from :func:`~eventpanel.llm.warc.read_warc_files`, to a new archive.

    Records of any type round-trip byte for byte along with the ``keep`` columns, and duplicates are preserved.
    Null records are dropped, and other columns are ignored.
    """
    rows = warc.split_records(records, list(keep))
    rows = rows.withColumn(
        "address", F.when(F.length("payload") > 0, _address("payload"))
    )
    heads = materialize(
        rows.select(*keep, "head", "address", *_payload_check_columns("payload"))
    )
    if (
        not heads.groupBy("address")
        .agg(_payload_checks_match().alias("agree"))
        .filter("NOT agree")
        .isEmpty()
    ):
        raise ValueError("different payloads share an address")
    _write_payloads(rows.filter(F.length("payload") > 0), folder)
    heads.select(*keep, "head", "address").write.parquet(
        f"{folder}/heads", compression="zstd"
    )
    return WarcArchive(records.sparkSession, folder)


def _address(payload_col: str) -> Column:
    return F.unhex(F.sha2(payload_col, 256))


def _payload_check_columns(payload_col: str) -> list[Column]:
    """Return the size and SHA-1 columns used to detect address collisions before deduplicating payloads."""
    return [F.length(payload_col).alias("size"), F.sha1(payload_col).alias("sha1")]


def _payload_checks_match() -> Column:
    return F.min(F.struct("size", "sha1")) == F.max(F.struct("size", "sha1"))


def _write_payloads(rows: DataFrame, folder: str) -> None:
    distinct_payloads = rows.select("address", "payload").dropDuplicates(["address"])
    write_bucketed(
        distinct_payloads,
        f"{folder}/payloads",
        ["address"],
        options=LARGE_ROW_WRITE_OPTIONS,
    )


def _build_page_headers(
    captures: DataFrame, min_revisit_bytes: int, fetched: datetime
) -> DataFrame:
    """Build ``page_id``, ``head`` and ``address`` from deduplicated pages with counts, payload sizes and digests."""

    def identity_hash(copy_index: Column) -> Column:
        return F.sha2(
            F.concat_ws(" ", F.hex("address"), copy_index, "url", "page_id"), 256
        ).alias("identity")

    first_capture = F.min(
        F.struct(F.isnull("page_id"), "page_id", "url", identity_hash(F.lit(0)))
    )
    validated_first = F.when(_payload_checks_match(), first_capture).otherwise(
        F.raise_error("different payloads share an address")
    )
    originals = captures.groupBy("address").agg(validated_first.alias("first"))
    rows = repeat_rows(
        salted_join(
            captures, originals, ["address"], compute_salts(captures, ["address"])
        ),
        index="copy",
    )
    rows = rows.select("*", identity_hash(F.col("copy")))

    is_revisit = (F.col("size") >= min_revisit_bytes) & (
        F.col("identity") != F.col("first.identity")
    )
    warc_date = fetched.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = warc.build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": warc.build_record_id("identity"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), warc.hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, warc.build_record_id("first.identity")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    head = F.concat(
        warc.build_header(warc.VERSION_LINE, warc_fields), http_header
    ).cast("binary")
    return rows.select(
        "page_id",
        head.alias("head"),
        F.when(~is_revisit, F.col("address")).alias("address"),
    )
