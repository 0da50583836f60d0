"""Run streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from slotcast.sources.folders import ScratchFolder
from slotcast.sources.warehouse import Warehouse

# State never expires and can outgrow memory, so use RocksDB and checkpoint only its changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger settings for a streaming query.

    Attributes:
        max_bytes: Maximum input bytes per micro-batch.
        max_files: Maximum files per micro-batch. Overrides ``max_bytes`` when set.
        every: Trigger interval, such as ``1 minute``, at which to poll for new files until the
            query is stopped. If unset, the job exits after processing all available data.
    """

    max_bytes: int = 256 * 2**30
    max_files: int | None = None
    every: str | None = None

    def read(self, warehouse: Warehouse, table: str) -> DataFrame:
        """Read a warehouse table as a stream with the configured micro-batch size limit."""
        if self.max_files:
            return warehouse.stream(table, maxFilesPerTrigger=self.max_files)
        return warehouse.stream(table, maxBytesPerTrigger=self.max_bytes)

    def run(
        self,
        stream: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, str], None],
    ) -> None:
        """Call ``write_batch(batch_df, label)`` for each micro-batch, checkpointing in ``folder``.

        On restart, Spark replays the uncommitted micro-batch with the same rows and label. A stored
        table skips a write that repeats its latest label, so no data is lost or double-counted.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so it is computed once, however many tables it feeds.
            with closing(ScratchFolder(stream.sparkSession)) as scratch:
                write_batch(scratch.hold(batch_df), f"batch-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        with _QUERY_START_LOCK, _temporary_defaults(
            stream.sparkSession, _STATE_STORE_SETTINGS
        ):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{folder}/checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


CATCH_UP = Pace()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
