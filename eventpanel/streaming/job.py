"""Base class for streaming jobs that update stored tables with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventpanel.runtime import scratch_scope, session_settings
from eventpanel.sources.changelog import ChangeLog, ChangeLogTable

# Without a watermark, state is never evicted, so use RocksDB to keep it on executor disks instead of the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates ``tables`` in ``folder``. The first table is the job's result.

    The checkpoint is stored in the same directory, so a restarted job resumes where it stopped.
    No watermarks are used, because late-arriving rows must never be dropped.
    """

    tables: Sequence[ChangeLogTable]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.checkpoint = f"{folder}/checkpoint"
        self.log = ChangeLog(spark, f"{folder}/tables", self.tables)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return each table's upserts for one micro-batch from :meth:`prepare`. Defaults to the batch itself."""
        return {self.tables[0].name: batch}

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` such as '1 minute', process all available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )
        with session_settings(stream.sparkSession, ROCKSDB_STATE_CONFIG):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available files and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the result table as of the last committed batch."""
        return self.log.read(self.tables[0].name)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        commit_note = f"batch{batch_id}"
        if self.log.last_note() == commit_note:
            # This batch was committed but not checkpointed. Replay it to a no-op sink to update Spark's state store.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.log.spark):
                self.log.append(self.changes(batch), commit_note)
