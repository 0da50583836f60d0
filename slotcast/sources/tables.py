"""Versioned Parquet tables with atomic commits.

Each write goes to new folders, one per partition, and is committed by publishing a small version
manifest that lists them. A job that fails partway therefore leaves the table unchanged and can
safely be rerun. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.session import get_setting
from slotcast.sources.folders import StoragePath, unique_name
from slotcast.sources.partitions import key_partition_expr
from slotcast.sources.small import create_small_dataframe

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata for one table version. The last ``added`` folders were written by this version."""

    number: int = 0
    label: str | None = None
    partitioning: str | None = None
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    added: int = 0


class StoredTable:
    """A table that supports full overwrites, partition overwrites and appends.

    ``partitioning`` is a SQL expression for a row's partition value; an existing table keeps its
    partitioning until it is fully overwritten. A write may carry a ``label``, such as a micro-batch
    ID. A write that repeats the latest label is skipped, which makes retries idempotent. If a
    ``schema`` is given, the table reads as empty until its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partitioning: str | None = None,
    ) -> None:
        self.spark, self.path = spark, str(path)
        self._schema = schema
        self._partitioning = partitioning
        self._root = StoragePath(spark, self.path)
        self._own_folders: set[str] = set()
        manifests = (self._root / "versions").names("*.json")
        self._current = (
            self._load(int(manifests[-1].removesuffix(".json")))
            if manifests
            else _VersionManifest()
        )

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._current.number

    @property
    def label(self) -> str | None:
        """The label of the latest write."""
        return self._current.label

    @property
    def partitioning(self) -> str | None:
        """The partition expression of the current version."""
        return self._current.partitioning

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.version > 0

    def holds(self, label: str | None) -> bool:
        """Return whether the latest write was committed with this label."""
        return label is not None and label == self.label

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current or an earlier version, optionally limited to the given partitions."""
        if not self.exists() and self._schema is None:
            raise FileNotFoundError(f"no table is stored in {self.path}")
        manifest = self._load(version) if version else self._current
        folders = [
            folder
            for folder in manifest.folders
            if partitions is None or _value(folder) in partitions
        ]
        schema = StructType.fromJson(manifest.schema) if self.exists() else self._schema
        return self._scan(schema, folders)

    def stream(self, **options: object) -> DataFrame:
        """Stream the rows committed so far. A restarted stream picks up rows appended since.

        A stream cannot retract rows, so this raises ``ValueError`` if any were overwritten.
        """
        folders = self._current.folders
        if sum(self._load(version + 1).added for version in range(self.version)) > len(
            folders
        ):
            raise ValueError(
                f"rows of {self.path} were replaced; stream the files that feed it"
            )
        commit_folders = sorted({folder.partition("/")[0] for folder in folders}) or [
            unique_name("no-rows")
        ]
        reader = self.spark.readStream.schema(StructType.fromJson(self._current.schema))
        pattern = f"{self.path}/{{{','.join(commit_folders)}}}"
        return reader.options(**options).parquet(pattern, recursiveFileLookup=True)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        if not self.partitioning:
            return {""}
        return {
            name for (name,) in rows.selectExpr(self.partitioning).distinct().collect()
        }

    def partitions_changed_since(self, version: int) -> set[str]:
        """Return the partitions modified after the given version."""
        return set(
            map(_value, set(self._load(version).folders) ^ set(self._current.folders))
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        self._write(rows, [], label, self._partitioning_for(rows))

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], label: str | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, without rewriting the other partitions."""
        retained_folders = [
            folder
            for folder in self._current.folders
            if _value(folder) not in partitions
        ]
        self._write(rows, retained_folders, label, self.partitioning)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return the appended rows, read back from storage."""
        if self.exists():
            self.replace_partitions(rows, (), label)
        else:
            self.replace(rows, label)
        folders = self._current.folders
        return self._scan(rows.schema, folders[len(folders) - self._current.added :])

    def _partitioning_for(self, rows: DataFrame) -> str | None:
        return self._partitioning

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(
        self,
        rows: DataFrame,
        retained_folders: list[str],
        label: str | None,
        partitioning: str | None,
    ) -> None:
        if self.holds(label):
            return
        added_folders = [folder := unique_name("rows")]
        target = self._root / folder
        if partitioning:
            # Rebalance to coalesce small partitions into few files and split large ones across tasks.
            rebalanced = rows.withColumn(_PARTITION_COLUMN, F.expr(partitioning)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(target.path)
            added_folders = [
                f"{folder}/{name}" for name in target.names(f"{_PARTITION_COLUMN}=*")
            ]
        else:
            rows.write.parquet(target.path)
        schema = rows.schema.jsonValue()
        manifest = _VersionManifest(
            self.version + 1,
            label,
            partitioning,
            schema,
            retained_folders + added_folders,
            len(added_folders),
        )
        self._version_file(manifest.number).publish_text(json.dumps(asdict(manifest)))
        previous, self._current = self._current, manifest
        if get_setting(self.spark, "removeSuperseded") == "true":
            # Delete only folders that this instance wrote and the previous version no longer lists.
            for superseded in self._own_folders.difference(previous.folders):
                (self._root / superseded).remove()
            self._own_folders = self._own_folders.intersection(previous.folders).union(
                added_folders
            )

    def _load(self, version: int) -> _VersionManifest:
        return _VersionManifest(**json.loads(self._version_file(version).read_text()))

    def _version_file(self, version: int) -> StoragePath:
        return self._root / f"versions/{version:010d}.json"


class KeyedTable(StoredTable):
    """A table partitioned by key, so a batch reads and writes only the partitions for its keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def near(self, keys: DataFrame) -> DataFrame:
        """Read all rows of the partitions that ``keys`` map to."""
        return self.read(partitions=self.partitions_of(keys))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``keys`` on all of its columns."""
        return _filter_by_keys(self.near(keys), keys, "left_semi")

    def append_new(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Deduplicate ``rows``, then append and return those whose key is not yet in the table.

        Rows with the same key are assumed to be exact duplicates.
        """
        new_rows = rows.distinct()
        if self.exists():
            existing_keys = self.matching(rows.select(self.key)).select(self.key)
            new_rows = _filter_by_keys(new_rows, existing_keys, "left_anti")
        return self.append(new_rows, label)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert ``rows``, replacing any existing rows with the same key."""
        self._rewrite(rows, lambda _: rows, label)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Merge new rows with existing ones. ``merge_fn`` reduces them to at most one per key."""
        self._rewrite(
            rows, lambda existing: merge_fn(rows.unionByName(existing)), label
        )

    def _rewrite(
        self,
        rows: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        label: str | None,
    ) -> None:
        if not self.exists():
            self.replace(update_fn(rows.limit(0)), label)
        elif not self.holds(label):
            keys = rows.select(self.key)
            affected_partitions = self.partitions_of(rows)
            existing = self.read(partitions=affected_partitions)
            updated = update_fn(_filter_by_keys(existing, keys, "left_semi"))
            unchanged = _filter_by_keys(existing, keys, "left_anti")
            self.replace_partitions(
                unchanged.unionByName(updated), affected_partitions, label
            )

    def _partitioning_for(self, rows: DataFrame) -> str:
        return key_partition_expr(rows.select(self.key))


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return them, read back from storage."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the table stored at ``path``."""
    return StoredTable(spark, path).read()


def _value(folder: str) -> str:
    return folder.partition("=")[2]


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = keys.distinct().toDF(*(f"_key_{name}" for name in keys.columns))
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    ]
    return rows.join(distinct_keys, join_condition, how)
