"""Running Arrow code inside Spark tasks, a bounded amount of text at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.llm.arrays import find_run_offsets
from slotcast.sources.folders import ScratchFolder, unique_name

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Working arrays are some tens of times the text that they describe.
CHUNK_BYTES = 2 << 20

_shipped_to: set[str] = set()


def text_or_empty(name: str = "text") -> Column:
    """A text column as Arrow needs it: valid UTF-8, and empty where it was null."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields plain columns in the order of ``schema``."""
    ship_library(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        for columns in function(batch for batch in batches if len(batch)):
            yield _to_record_batch(columns, arrow_fields)
        pa.default_memory_pool().release_unused()

    run.__name__ = function.__name__
    return rows.mapInArrow(run, fields)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call a function with the rows of each value of an integer key, which must be few enough."""

    def run(batches: Batches) -> Iterator[Columns]:
        for group in iter_sorted_groups(batches, key):
            yield from function(group)

    run.__name__ = function.__name__
    return map_batches(rows.repartition(key).sortWithinPartitions(key), run, schema)


def add_text_derived_columns(
    rows: DataFrame,
    name: str,
    function: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from the text column ``name``.

    Only that column goes to Python. Input columns named like a new one are replaced.
    """
    ship_library(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def run(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:end] for start, end in _find_chunk_ranges(texts, chunk_bytes)
        )
        parts = [_to_record_batch(function(chunk), arrow_fields) for chunk in chunks]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(parts).to_struct_array()

    run.__name__ = function.__name__
    # Spark would otherwise run the function a second time for a filter on its result.
    once = F.arrow_udf(run, fields).asNondeterministic()
    held = unique_name("result")
    computed = rows.withColumn(held, once(text_or_empty(name)))
    return computed.withColumns(
        {new: computed[held][new] for new in fields.names}
    ).drop(held)


def chunk_text_batches(
    batches: Batches, name: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Cut batches into slices with about ``chunk_bytes`` in one column. No row is cut."""
    for batch in batches:
        for start, end in _find_chunk_ranges(batch[name], chunk_bytes):
            yield batch[start:end]


def iter_sorted_groups(batches: Batches, key: str) -> Batches:
    """Regroup batches that are sorted by an integer key into one batch per key."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(find_run_offsets(keys)):
            if held and keys[start] != held_key:
                yield pa.concat_batches(held)
                held = []
            held.append(batch[start:end])
            held_key = keys[start]
    if held:
        yield pa.concat_batches(held)


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once, so that it need not be installed on them."""
    context = spark.sparkContext
    if context.applicationId in _shipped_to:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zipped:
        for module in package.rglob("*.py"):
            zipped.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    target = ScratchFolder(spark) / f"{unique_name(package.name)}.zip"
    target.write_bytes(archive.getvalue())
    context.addPyFile(target.path)
    _shipped_to.add(context.applicationId)


def _find_chunk_ranges(texts: pa.Array, chunk_bytes: int) -> Iterable[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(find_run_offsets(np.cumsum(sizes, dtype=np.int64) // chunk_bytes))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
