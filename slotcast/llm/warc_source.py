"""Spark Python data source for the ``warc`` format."""

import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from slotcast.llm import files
from slotcast.llm.tasks import ship_library
from slotcast.llm.warc_records import RecordReader, encode_record
from slotcast.sources.folders import unique_name

# Maps each header column to its WARC header name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = StructType(
    [
        StructField("file", StringType()),
        *(StructField(name, StringType()) for name in HEADER_COLUMNS),
        StructField("content_length", LongType()),
        StructField("other_headers", MapType(StringType(), StringType())),
        StructField("http_headers", StringType()),
        StructField("payload", BinaryType()),
    ]
)

_PUSHDOWN_COLUMNS = {"file", "content_length", *HEADER_COLUMNS}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_SUFFIXES = (".warc", ".warc.gz", ".wat.gz", ".wet.gz")
_BATCH_BYTES, _BATCH_RECORDS = 4 << 20, 1000


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(SCHEMA.names),
    partition_bytes: int = 128 << 20,
) -> DataFrame:
    """Read WARC records from a single archive or from all archives under a directory.

    Filters on ``file``, ``content_length`` and the header columns are pushed down, so the reader
    skips the blocks of non-matching records. Blocks are decoded only if ``columns`` includes
    ``payload`` or ``http_headers``. Missing headers are null; corrupt archives raise ``WarcError``.

    Spark caches one reader per loaded source. To combine differently filtered records in one query,
    call this once for each filter.
    """
    _register(spark)
    # Spark refreshes the cached reader only on filter pushdown, so always push down a filter.
    read_schema = StructType(
        [SCHEMA[name] for name in dict.fromkeys(["content_length", *columns])]
    )
    reader = spark.read.format(WarcDataSource.name()).schema(read_schema)
    reader.options(
        partition_bytes=partition_bytes, tasks=spark.sparkContext.defaultParallelism
    )
    return reader.load(str(path)).where("content_length >= 0").select(*columns)


def write_warc(
    df: DataFrame, folder: str, compress: bool = True, file_bytes: int = 1 << 30
) -> None:
    """Append records with any subset of the ``SCHEMA`` columns to a directory of archives.

    Output rolls over to a new file after ``file_bytes``. Files stay hidden until all tasks succeed.
    """
    _register(df.sparkSession)
    columns = [name for name in SCHEMA.names if name in df.columns]
    writer = df.select(*columns).write.format(WarcDataSource.name()).mode("append")
    writer.options(compress=compress, file_bytes=file_bytes).save(str(folder))


class WarcDataSource(ds.DataSource):
    """Data source for plain or gzipped web archives, with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 128 << 20))
        tasks = int(self.options.get("tasks", 1))
        return WarcReader(self.options["path"], schema, partition_bytes, tasks)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; use the mode 'append'"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"], compress, int(self.options.get("file_bytes", 1e9))
        )


class WarcReader(ds.DataSourceReader):
    """Reads all record headers, but only the blocks of records matching the pushed-down filters."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, tasks: int
    ) -> None:
        self._path, self._schema = path, schema
        self._partition_bytes = partition_bytes
        self._tasks = tasks
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            predicate for predicate in filters if _can_push_down(predicate)
        ]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack whole files, largest first, into partitions of roughly equal size."""
        archives = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        target_size = min(
            self._partition_bytes, sum(file.size for file in archives) / self._tasks
        )
        groups, group_size = [[]], 0
        for file in archives:
            if groups[-1] and group_size + file.size > target_size:
                groups.append([])
                group_size = 0
            groups[-1].append(file.path)
            group_size += file.size
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, path = files.resolve_filesystem(self._path)
        archives = [filesystem.get_file_info(path)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            archives = [
                file
                for file in entries
                if file.is_file and file.path.endswith(_SUFFIXES)
            ]
        path_filters = [f for f in self._filters if _get_filter_column(f) == "file"]
        return [
            file
            for file in archives
            if all(_evaluate_filter(f, file.path) for f in path_filters)
        ]

    def _records(self, path: str) -> Iterator[dict]:
        needs_block = not {"payload", "http_headers"}.isdisjoint(self._schema.names)
        predicates = [(f, _get_filter_column(f)) for f in self._filters]
        with files.resolve_filesystem(self._path)[0].open_input_file(path) as stream:
            reader = RecordReader(stream)
            for headers in reader:
                row = {
                    name: headers.pop(key.lower(), None)
                    for name, key in HEADER_COLUMNS.items()
                }
                row |= {
                    "file": path,
                    "content_length": int(headers.pop("content-length")),
                }
                if all(_evaluate_filter(f, row[column]) for f, column in predicates):
                    row["other_headers"] = list(headers.items())
                    if needs_block:
                        row |= _split_block(reader.block(), row["content_type"])
                    yield row


@dataclass
class _StagedFiles(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages files per task attempt, then renames those from successful attempts on commit."""

    def __init__(self, folder: str, compress: bool, file_bytes: int) -> None:
        self._folder = folder
        self._compress = compress
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        records = (
            self._encode(row)
            for batch in iterator
            for start in range(0, len(batch), _BATCH_RECORDS)
            for row in batch[start : start + _BATCH_RECORDS].to_pylist()
        )
        filenames = []
        for first_record in records:
            filenames.append(
                unique_name("part") + (".warc.gz" if self._compress else ".warc")
            )
            with files.create(f"{self._folder}/{_draft(filenames[-1])}") as stream:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += stream.write(record)
                    if bytes_written >= self._file_bytes:
                        break
        return _StagedFiles(filenames)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, folder = files.resolve_filesystem(self._folder)
        filesystem.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{folder}/{_draft(name)}", f"{folder}/{name}")

    def _encode(self, row: dict) -> bytes:
        headers = {key: row.get(name) for name, key in HEADER_COLUMNS.items()}
        headers.update(row.get("other_headers") or ())
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = (
                row["http_headers"].encode("latin-1", "replace") + b"\r\n\r\n" + block
            )
        return encode_record(headers, block, self._compress)


def _register(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python sources through the calling thread's active session, which may be unset.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def _draft(name: str) -> str:
    return f".{name}.draft"


def _split_block(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


def _get_filter_column(filter_: ds.Filter) -> str:
    return (
        _get_filter_column(filter_.child)
        if isinstance(filter_, ds.Not)
        else ".".join(filter_.attribute)
    )


def _can_push_down(filter_: ds.Filter) -> bool:
    if isinstance(filter_, ds.Not):
        return _can_push_down(filter_.child)
    supported_types = (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, ds.In, *_COMPARISONS)
    return (
        isinstance(filter_, supported_types)
        and _get_filter_column(filter_) in _PUSHDOWN_COLUMNS
    )


def _evaluate_filter(filter_: ds.Filter, value: str | int | None) -> bool | None:
    """Evaluate a filter on a value using SQL three-valued logic, returning None for unknown."""
    match filter_:
        case ds.Not():
            child_result = _evaluate_filter(filter_.child, value)
            return None if child_result is None else not child_result
        case ds.IsNull() | ds.IsNotNull():
            return (value is None) == isinstance(filter_, ds.IsNull)
        case ds.EqualNullSafe():
            return value == filter_.value
        case _ if value is None or filter_.value is None:
            return None
        case ds.In():
            return value in filter_.value or (None if None in filter_.value else False)
    return _COMPARISONS[type(filter_)](value, filter_.value)
