"""Locate input tables and read them with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from slotcast.session import run_concurrently
from slotcast.sources.folders import StoragePath
from slotcast.sources.schemas import SCHEMAS, conform_to_schema
from slotcast.sources.tables import StoredTable

SingleSource = str | PathLike | Mapping[str, str | PathLike | DataFrame]
Source = SingleSource | list[SingleSource]

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"
_STATEMENT_END = re.compile(r";\s*(--[^\n'\"]*\s*)?\Z")


class Warehouse:
    """Access input tables by name, validating each against its schema on first use.

    The source is one of:

    * a folder containing ``<table>.parquet`` or ``<table>``, as Parquet or as a stored table;
    * a catalog namespace such as ``clinic`` or ``lake.clinic``, or ``""`` for the current one;
    * a mapping from table name to a path, qualified name, unqualified name or DataFrame;
    * a list of the above, searched in order.

    A string is treated as a path if it contains a slash, so write a relative folder as ``./extract``.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._sources = source if isinstance(source, list) else [source]
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = conform_to_schema(
                self._read(self._locate(table)), table
            )
        return self._tables[table]

    def __contains__(self, table: str) -> bool:
        return any(self._find(source, table) is not None for source in self._sources)

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with the given tables overridden."""
        return Warehouse(self.spark, [tables, self._tables, *self._sources])

    def check(self, *tables: str) -> None:
        """Load and validate tables concurrently, to fail fast before any processing starts."""
        unloaded = [table for table in tables if table not in self._tables]
        run_concurrently(
            self.spark, (partial(self.__getitem__, table) for table in unloaded)
        )

    def query(self, sql: str, params: Mapping[str, object] | None = None) -> DataFrame:
        """Run a SQL query against the input tables, binding ``:name`` markers to ``params``.

        The tables are injected as common table expressions, so the session's views are
        unaffected and any statement that is not a query is rejected.
        """
        tokens = set(re.findall(r"\w+", sql.lower()))
        tables = {
            name: self[name] for name in SCHEMAS if name in tokens and name in self
        }
        body = f"(\n{_STATEMENT_END.sub('', sql)}\n)"
        if tables:
            ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
            body = f"WITH {ctes} " + body.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(body, dict(params or {}), **tables)

    def stream(self, table: str, **options: object) -> DataFrame:
        """Read a table as a stream of its existing files and any that arrive later."""
        location = self._locate(table)
        reader = self.spark.readStream.options(**options)
        if isinstance(location, DataFrame):
            return conform_to_schema(location, table)
        if isinstance(location, str):
            return conform_to_schema(reader.table(location), table)
        if (stored_table := StoredTable(self.spark, location.path)).exists():
            return conform_to_schema(stored_table.stream(**options), table)
        # Validate the files' actual schema: the declared one would read missing columns as null.
        try:
            file_schema = self.spark.read.parquet(location.path).schema
        except AnalysisException as error:
            if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
                raise
            file_schema = SCHEMAS[table]
        return conform_to_schema(
            reader.schema(file_schema).parquet(_stream_path(location)), table
        )

    def _locate(self, table: str) -> DataFrame | StoragePath | str:
        for source in self._sources:
            if (location := self._find(source, table)) is not None:
                return location
        raise FileNotFoundError(f"there is no table {table} in {self._sources}")

    def _find(
        self, source: SingleSource, table: str
    ) -> DataFrame | StoragePath | str | None:
        if isinstance(source, Mapping):
            location = source.get(table)
            return (
                StoragePath(self.spark, str(location))
                if _is_path(location)
                else location
            )
        if not _is_path(source):
            name = f"{source}.{table}" if source else table
            return name if self.spark.catalog.tableExists(name) else None
        candidates = (
            StoragePath(self.spark, f"{source}/{table}{suffix}")
            for suffix in (".parquet", "")
        )
        return next(filter(StoragePath.exists, candidates), None)

    def _read(self, location: DataFrame | StoragePath | str) -> DataFrame:
        if isinstance(location, DataFrame):
            return location
        if isinstance(location, str):
            return self.spark.read.table(location)
        if (
            not location.is_file()
            and (stored_table := StoredTable(self.spark, location.path)).exists()
        ):
            return stored_table.read()
        return self.spark.read.parquet(location.path)


def _is_path(location: object) -> bool:
    return isinstance(location, PathLike) or (
        isinstance(location, str) and "/" in location
    )


def _stream_path(location: StoragePath) -> str:
    """Return a folder or glob, as file streams require, converting a single file to a glob."""
    if not location.is_file():
        return location.path
    folder, separator, name = location.path.rpartition("/")
    return f"{folder}{separator}{{{name}}}"
