"""Incremental updates to the stored ``appointment`` table from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.changes import change_order, is_deletion, get_latest_changes
from slotcast.sources.folders import materialize
from slotcast.sources.partitions import date_partition_expr
from slotcast.sources.schemas import APPOINTMENT_COLUMNS
from slotcast.sources.tables import KeyedTable, StoredTable

_INDEX_COLUMNS = ("appointmentid", "appointmentdate", "changeddatetime", "changeid")


class CurrentAppointments:
    """Current appointment state, stored as three tables in one folder. Reports read only the first.

    - ``appointment``: non-deleted rows with their last applied ``changeid``, partitioned by date.
    - ``appointment_index``: each id's date and latest change, including deletions, partitioned by
      id. Used for partition pruning and to stop late-arriving changes from overwriting newer ones.
    - ``appointment_changes``: a write-ahead log of the latest merge. It is written before the other
      two tables, so the next merge completes an interrupted one regardless of its own input.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(
            spark, f"{folder}/appointment", partitioning=date_partition_expr(spark)
        )
        self._index = KeyedTable(
            spark, f"{folder}/appointment_index", ["appointmentid"]
        )
        self._changes = StoredTable(spark, f"{folder}/appointment_changes")

    def start(self, appointments: DataFrame, change_feed: DataFrame) -> None:
        """Write the initial snapshot with the change feed applied."""
        changes = materialize(get_latest_changes(change_feed))
        merged = _upsert_changes(appointments, changes)
        self._index.replace(merged.select(*_INDEX_COLUMNS))
        self.table.replace(_drop_deleted(merged), self._stamp(self._index.version))

    def merge(self, change_feed: DataFrame) -> None:
        """Apply changes that are newer than the stored records."""
        self._finish()
        if not self.table.holds(self._stamp(self._index.version)):
            self._index_new_copy()
        changes = materialize(get_latest_changes(change_feed))
        existing = self._index.matching(changes.select("appointmentid")).select(
            "appointmentid",
            F.col("appointmentdate").alias("old_date"),
            change_order().alias("old"),
        )
        is_newer = F.isnull("old.changeid") | (change_order() > F.col("old"))
        updates = changes.join(existing, "appointmentid", "left").filter(is_newer)
        old_date = F.when(F.isnull("old"), F.col("appointmentdate")).otherwise(
            F.col("old_date")
        )
        self._changes.replace(
            updates.withColumn("old_date", old_date).drop("old"), self._step()
        )
        self._finish()

    def _finish(self) -> None:
        """Apply the staged changes to the table and the index, skipping completed writes."""
        commit_label = self._stamp(self._index.version + 1)
        if self._changes.holds(self._step()):
            changes = self._changes.read()
            dates = F.explode(F.array("appointmentdate", "old_date")).alias(
                "appointmentdate"
            )
            affected_partitions = self.table.partitions_of(changes.select(dates))
            merged = _upsert_changes(
                self.table.read(partitions=affected_partitions), changes
            )
            self.table.replace_partitions(
                _drop_deleted(merged), affected_partitions, commit_label
            )
        if self.table.holds(commit_label):
            self._index.upsert(self._changes.read().select(*_INDEX_COLUMNS))

    def _index_new_copy(self) -> None:
        """Rebuild the index, using a newly loaded table as the baseline."""
        null_change_cols = {
            "changeddatetime": F.lit(None).cast("timestamp_ntz"),
            "changeid": F.lit(None).cast("long"),
        }
        snapshot = self.table.read()
        self._index.replace(
            snapshot.withColumns(null_change_cols).select(*_INDEX_COLUMNS)
        )
        self.table.replace_partitions(
            snapshot.limit(0), (), self._stamp(self._index.version)
        )

    def _step(self) -> str:
        """Return the commit label for changes staged against the current table version."""
        return f"for-version-{self.table.version}"

    @staticmethod
    def _stamp(index_version: int) -> str:
        """Return the commit label that marks the table as in sync with ``index_version``."""
        return f"index-{index_version}"


def _upsert_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged = target.join(changes, "appointmentid", "left_anti")
    return unchanged.unionByName(changes, allowMissingColumns=True)


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~is_deletion()).select(*APPOINTMENT_COLUMNS, "changeid")
