"""Predefined corpus reports. Each takes a SparkSession and the data folder read by :mod:`~eventpanel.llm.tables`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.llm.archive import archive_pages
from eventpanel.llm.decontamination import find_contamination
from eventpanel.llm.fill_in_middle import fill_in_middle, restore_text
from eventpanel.llm.language_model import score_corpus
from eventpanel.llm.packing import SequenceCapacity, split_into_pieces, pack_pieces
from eventpanel.llm.quality import QualityModel, fit_quality
from eventpanel.llm.secret_scan import BASE_RULES, SecretLedger
from eventpanel.llm.sharding import shard_by_hilbert_curve
from eventpanel.llm.simhash import near_duplicate_groups
from eventpanel.llm.tables import read_corpus_table
from eventpanel.llm.texts import text_or_empty
from eventpanel.llm.token_files import write_token_files
from eventpanel.llm.toxicity import ToxicityModel, fit_toxicity
from eventpanel.llm.whitening import fit_whitening
from eventpanel.runtime import new_scratch_path

TOKEN_FILE_END_ID = 0
SEQUENCE_END_ID = 2
SEQUENCE_CAPACITY = SequenceCapacity(tokens=1024)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
RECORD_OVERHEAD_BYTES = 8
FILL_IN_MIDDLE_SEED = 42
WHITENED_COMPONENTS = 4


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's location, token count and token id CRC-32."""
    docs = read_corpus_table(spark, folder, "documents")
    return write_token_files(
        docs, new_scratch_path(spark, "token-files"), end_id=TOKEN_FILE_END_ID
    ).checksums()


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and perplexity under the corpus's leave-one-out trigram counts."""
    return score_corpus(read_corpus_table(spark, folder, "documents"), order=3)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token id CRC-32."""
    pieces = split_into_pieces(
        read_corpus_table(spark, folder, "documents"),
        SEQUENCE_CAPACITY,
        end_id=SEQUENCE_END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a quarter of the labels from training."""
    return _score_held_out(
        spark, folder, fit_quality, _in_fold(2, of=4), QUALITY_THRESHOLD
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the base rules, and the spans for all rules."""
    scanned = SecretLedger(spark).scan(read_corpus_table(spark, folder, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        labels = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(labels, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a fifth of the labels from training."""
    return _score_held_out(
        spark, folder, fit_toxicity, _in_fold(0, of=5), TOXICITY_THRESHOLD
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards with balanced row counts, clustered by source, language and length."""
    docs = read_corpus_table(spark, folder, "documents")
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    records = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return shard_by_hilbert_curve(records, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and restored text."""
    return fill_in_middle(
        read_corpus_table(spark, folder, "documents"), FILL_IN_MIDDLE_SEED
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and read back each record's payload size, digest, type and revisit target."""
    archive = archive_pages(
        read_corpus_table(spark, folder, "pages"), new_scratch_path(spark, "archive")
    )
    return archive.index().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid vector's whitened values on the top four principal components, with fit diagnostics."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    model = fit_whitening(embeddings, WHITENED_COMPONENTS)
    # Explode a literal array so that Spark does not re-evaluate the whitening once per component.
    components = F.posexplode(
        F.lit(model.explained.tolist()).cast("array<double>")
    ).alias("place", "explained")
    exploded = model.apply(embeddings).select("*", components)
    return exploded.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", "place").alias("whitened"),
        "explained",
        F.lit(model.identity_error).alias("identity_error"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _score_held_out(
    spark: SparkSession,
    folder: str,
    fit_model: Callable[[DataFrame, DataFrame], QualityModel | ToxicityModel],
    is_held_out: Column,
    threshold: float,
) -> DataFrame:
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = fit_model(docs, labels.filter(~is_held_out))
    scores = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
