"""Pipeline stages that turn raw documents into packed training sequences, and a runner that chains them.

A stage takes a session, the previous stage's output, and the folder containing the other corpus tables.
Every stage except the last preserves its input columns, whatever their names. Empty input produces empty output.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.llm.decontamination import remove_contamination
from eventpanel.llm.packing import split_into_pieces, pack_pieces
from eventpanel.llm.queries import (
    SEQUENCE_CAPACITY,
    SEQUENCE_END_ID,
    TOXICITY_THRESHOLD,
)
from eventpanel.llm.secret_scan import SecretLedger
from eventpanel.llm.simhash import drop_near_duplicates
from eventpanel.llm.tables import read_corpus_table
from eventpanel.llm.texts import SMALL_BATCH_CONF
from eventpanel.llm.toxicity import filter_toxic_documents, fit_toxicity
from eventpanel.runtime import materialize, session_settings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Config key for the folder where secret scan results are persisted across runs.
LEDGER_CONFIG_KEY = "spark.eventpanel.secretLedger"


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to run in a session with smaller batch sizes. Its lazy result is bound to that session."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        session = _with_small_batches(spark)
        return stage(session, _rebind_to_session(session, docs), folder)

    return wrapper


@in_small_batches
def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``folder``, and drop ``docs`` scoring 0.5 or more.

    The full text is scored, and duplicate rows get the same score. Null and empty texts are kept. If training finds
    no predictive features, all documents are kept.
    """
    model = fit_toxicity(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    )
    return filter_toxic_documents(docs, model, TOXICITY_THRESHOLD)


@in_small_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate on the full text, keeping the document with the lowest id in each group of near duplicates.

    Null and empty texts form one group. Ties on id are broken by a text hash, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


@in_small_batches
def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove benchmark passages from texts of any length, and drop documents that have no words left as a result.

    Null and empty texts are unchanged. Ids are ignored, so duplicate rows are edited identically.
    """
    return remove_contamination(docs, read_corpus_table(spark, folder, "benchmark"))


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in texts of any length with a placeholder. All rows are kept, and null texts stay null.

    If ``LEDGER_CONFIG_KEY`` is set to a folder in the session, texts scanned by an earlier run are not rescanned.
    """
    return SecretLedger(spark, spark.conf.get(LEDGER_CONFIG_KEY, None)).redact(docs)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into training sequences, returning each piece's token ids, their checksum, and its position.

    A null or empty text yields only the end id, and a long text is split into pieces. Every row is packed, including
    duplicates.
    """
    pieces_df = split_into_pieces(docs, SEQUENCE_CAPACITY, end_id=SEQUENCE_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    packed_df = pack_pieces(pieces_df, SEQUENCE_CAPACITY)
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], folder: str
) -> DataFrame:
    """Apply the named stages in order to the documents in ``folder``.

    Intermediate results are materialized as Parquet in the shared scratch folder, so losing an executor recomputes at
    most part of one stage. The caller is responsible for writing the final result.
    """
    session = _with_small_batches(spark)
    docs = read_corpus_table(session, folder, "documents")
    for index, (_, stage) in enumerate(stages):
        docs = stage(session, materialize(docs) if index else docs, folder)
    return _rebind_to_session(spark, docs)


def _with_small_batches(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it already uses ``SMALL_BATCH_CONF``, otherwise a copy with those settings applied."""
    settings = spark.conf.getAll
    if SMALL_BATCH_CONF.items() <= settings.items():
        return spark
    session = spark.newSession()
    # A builder can set core configs, such as the checkpoint directory, on a running session. Copy those too.
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    for key, value in (
        settings | SMALL_BATCH_CONF
    ).items() - session.conf.getAll.items():
        with session_settings(
            session, {} if session.conf.isModifiable(key) else allow_core_settings
        ):
            session.conf.set(key, value)
    return session


def _rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the plan of ``df`` to a session in the same application. Changing sessions loses source file metadata."""
    if df.sparkSession is session:
        return df
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
