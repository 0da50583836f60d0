"""Sharded binary storage for token ids, with a minimal perfect hash index from document to offset.

A store is a folder with three kinds of files. All binary values are little-endian.

- ``shards/*.bin``: raw token ids only, 16-bit if the vocabulary fits and 32-bit otherwise. Reading
  the shards in manifest order yields the documents in ascending id order.
- ``index/*.mph``: the index for one hash bucket: the perfect hash pilots, followed by one
  ``SLOT_DTYPE`` record per key. Fingerprints are a bijective hash of the key, so lookups never
  return false positives.
- ``manifest.json``: the list of shard and index files. It is written last and references only files
  from successful task attempts, so readers never see partial output from lost executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm import files
from slotcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    find_run_offsets,
    splitmix64,
)
from slotcast.llm.perfect_hash import (
    PILOT_DTYPE,
    pilot_count,
    hash_to_bucket,
    find_pilots,
    hash_to_slot,
)
from slotcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_sorted_groups,
    chunk_text_batches,
    text_or_empty,
)
from slotcast.llm.tokenizing import ENCODE_CHUNK_BYTES, Encoder
from slotcast.session import get_shuffle_partitions
from slotcast.sources.folders import materialize, unique_name

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)

# Adjacent documents are fetched by the same task, in ranges of about this many tokens.
_READ_TOKENS = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    """A committed store: its shards with their token counts and index files with key counts."""

    folder: str
    dtype: str
    shards: list[tuple[str, int]]
    buckets: list[tuple[str, int] | None]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store in ``folder`` by reading its manifest."""
        with files.open_file(f"{folder}/manifest.json") as stream:
            return cls(folder=folder, **json.loads(stream.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes three small reads at any store size."""
        fingerprint = splitmix64(np.array([doc_id], np.int64))
        bucket = self.buckets[int(fingerprint[0]) % len(self.buckets)]
        if bucket is None:
            return None
        name, n_keys = bucket
        with files.open_file(f"{self.folder}/{name}") as index:
            pilot = _read(
                index,
                PILOT_DTYPE,
                hash_to_bucket(fingerprint, n_keys)[0] * PILOT_DTYPE.itemsize,
                1,
            )
            position = hash_to_slot(fingerprint, pilot, n_keys)[0] * SLOT_DTYPE.itemsize
            (slot,) = _read(
                index,
                SLOT_DTYPE,
                pilot_count(n_keys) * PILOT_DTYPE.itemsize + position,
                1,
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        return self._payloads(
            slot["shard"], np.int64([slot["offset"]]), np.int64([slot["length"]])
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up each distinct ``keys_df.doc_id`` in the index and read the matching documents.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
        as little-endian unsigned 32-bit integers. Null and unmatched keys are dropped.
        """
        store_bc = keys_df.sparkSession.sparkContext.broadcast(self)

        def lookup_offsets(batches: Batches) -> Iterator[Columns]:
            shard_starts = sizes_to_offsets(
                np.int64([n_tokens for _, n_tokens in store_bc.value.shards])
            )
            for group in iter_sorted_groups(batches, "bucket"):
                matched_ids, slots = store_bc.value._slots(
                    group["bucket"][0].as_py(), group["doc_id"]
                )
                shard, offset, length = (
                    slots[name].astype(np.int64) for name in SLOT_DTYPE.names[1:]
                )
                yield matched_ids, shard, offset, shard_starts[shard] + offset, length

        def read_tokens(batches: Batches) -> Iterator[Columns]:
            for group in iter_sorted_groups(batches, "stretch"):
                for start, end in pairwise(find_run_offsets(group["shard"].to_numpy())):
                    batch = group[start:end]
                    offsets = batch["offset"].to_numpy()
                    sizes = batch["n_tokens"].to_numpy()
                    token_ids = store_bc.value._payloads(
                        batch["shard"][0].as_py(), offsets, sizes
                    )
                    payloads = to_binary_array(
                        token_ids.astype("<u4"), sizes_to_offsets(sizes)
                    )
                    yield batch["doc_id"], batch["start"], sizes, payloads

        doc_ids_df = keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        locations_df = map_batches(
            _partition_by_bucket(doc_ids_df, len(self.buckets)),
            lookup_offsets,
            "doc_id long, shard long, offset long, start long, n_tokens long",
        )
        sorted_df = (
            locations_df.withColumn("stretch", F.expr(f"start div {_READ_TOKENS}"))
            .repartition(get_shuffle_partitions(keys_df.sparkSession), "stretch")
            .sortWithinPartitions("start")
        )
        return map_batches(
            sorted_df, read_tokens, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _slots(self, bucket: int, doc_ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Look up ``doc_ids`` in a bucket's index and return the matched ids and their slots."""
        if self.buckets[bucket] is None:
            return doc_ids[:0], np.zeros(0, SLOT_DTYPE)
        name, n_keys = self.buckets[bucket]
        with files.open_file(f"{self.folder}/{name}") as index:
            pilots = _read(index, PILOT_DTYPE, 0, pilot_count(n_keys))
            table = _read(index, SLOT_DTYPE, pilots.nbytes, n_keys)
        fingerprints = splitmix64(doc_ids.to_numpy())
        slots = table[
            hash_to_slot(
                fingerprints, pilots[hash_to_bucket(fingerprints, n_keys)], n_keys
            )
        ]
        is_match = slots["fingerprint"] == fingerprints
        return doc_ids.filter(is_match), slots[is_match]

    def _payloads(
        self, shard: int, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Read documents' token ids from one shard, coalescing contiguous ranges into one read."""
        bounds = sizes_to_offsets(sizes)
        dtype = np.dtype(self.dtype)
        with files.open_file(f"{self.folder}/{self.shards[shard][0]}") as stream:
            parts = [
                _read(
                    stream,
                    dtype,
                    offsets[start] * dtype.itemsize,
                    bounds[end] - bounds[start],
                )
                for start, end in pairwise(find_run_offsets(offsets - bounds[:-1]))
            ]
        return np.concatenate(parts)


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
    keys_per_bucket: int = 200_000,
) -> TokenStore:
    """Tokenize ``docs_df`` (doc_id, text), append ``end_id`` to each and write by ascending id.

    A shard is closed once it reaches ``shard_tokens``. Each bucket holds about ``keys_per_bucket``
    keys, and its perfect hash is built by a single task. Only file metadata is collected to the
    driver. ``folder`` must be accessible to all executors and must not already contain a store.

    Null or empty text is stored as just ``end_id``, and long text is never truncated. Rows with a
    null id are dropped. Rows are deduplicated by id, keeping the text that sorts first. An empty
    DataFrame produces an empty store. Other columns are ignored.
    """
    manifest_path = f"{folder}/manifest.json"
    if files.exists(manifest_path):
        raise FileExistsError(f"{folder} already holds a token store")
    encoder = Encoder(tokenizer_path, end_id)
    entries_df = materialize(_write_shards(docs_df, folder, encoder, shard_tokens))
    shard_stats = sorted(
        entries_df.groupBy("shard").agg(F.sum("length"), F.count("*")).collect()
    )
    n_buckets = max(
        1, math.ceil(sum(n_keys for *_, n_keys in shard_stats) / keys_per_bucket)
    )
    index_files_df = _write_index(
        entries_df, folder, [name for name, *_ in shard_stats], n_buckets
    )
    buckets = {
        bucket: (name, n_keys) for bucket, name, n_keys in index_files_df.collect()
    }
    store = TokenStore(
        folder,
        encoder.dtype,
        [(name, n_tokens) for name, n_tokens, _ in shard_stats],
        [buckets.get(bucket) for bucket in range(n_buckets)],
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    with files.create(manifest_path) as stream:
        stream.write(json.dumps(manifest).encode())
    return store


def _write_shards(
    docs_df: DataFrame, folder: str, encoder: Encoder, shard_tokens: int
) -> DataFrame:
    """Write the shards and return each document's location. Shard names sort in document order."""
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        chunks = chunk_text_batches(
            _deduplicate_by_id(batches), chunk_bytes=ENCODE_CHUNK_BYTES
        )
        for shard_idx, first_chunk in enumerate(chunks):
            name = unique_name(f"shards/{partition_id:08d}-{shard_idx:06d}") + ".bin"
            tokens_written = 0
            with files.create(f"{folder}/{name}") as stream:
                for chunk in chain([first_chunk], chunks):
                    token_ids, bounds = encoder_bc.value.encode(chunk["text"])
                    stream.write(token_ids)
                    offsets = tokens_written + bounds[:-1]
                    yield chunk["doc_id"], [name] * len(chunk), offsets, np.diff(bounds)
                    tokens_written += len(token_ids)
                    if tokens_written >= shard_tokens:
                        break

    sorted_df = (
        docs_df.select(F.col("doc_id").cast("long"), text_or_empty())
        .dropna(subset="doc_id")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return map_batches(
        sorted_df,
        write_partition,
        "doc_id long, shard string, offset long, length long",
    )


def _write_index(
    entries_df: DataFrame, folder: str, shard_names: list[str], n_buckets: int
) -> DataFrame:
    shard_ids_bc = entries_df.sparkSession.sparkContext.broadcast(
        {name: shard_id for shard_id, name in enumerate(shard_names)}
    )

    def write_buckets(batches: Batches) -> Iterator[Columns]:
        for group in iter_sorted_groups(batches, "bucket"):
            bucket = group["bucket"][0].as_py()
            n_keys = len(group)
            fingerprints = splitmix64(group["doc_id"].to_numpy())
            pilots = find_pilots(fingerprints)
            slots = hash_to_slot(
                fingerprints, pilots[hash_to_bucket(fingerprints, n_keys)], n_keys
            )
            table = np.zeros(n_keys, SLOT_DTYPE)
            table["fingerprint"][slots] = fingerprints
            table["shard"][slots] = [
                shard_ids_bc.value[name] for name in group["shard"].to_pylist()
            ]
            table["offset"][slots] = group["offset"]
            table["length"][slots] = group["length"]
            name = unique_name(f"index/{bucket:08d}") + ".mph"
            with files.create(f"{folder}/{name}") as stream:
                stream.write(pilots.tobytes() + table.tobytes())
            yield [bucket], [name], [n_keys]

    return map_batches(
        _partition_by_bucket(entries_df, n_buckets),
        write_buckets,
        "bucket long, name string, keys long",
    )


def _partition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add the hash bucket of ``doc_id``, then repartition and sort by bucket."""

    def add_bucket(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, splitmix64(batch["doc_id"].to_numpy()) % n_buckets

    bucketed_df = map_batches(df, add_bucket, f"{df.schema.toDDL()}, bucket long")
    return bucketed_df.repartition("bucket").sortWithinPartitions("bucket")


def _deduplicate_by_id(batches: Batches) -> Batches:
    last_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        first_indices = find_run_offsets(doc_ids)[int(doc_ids[0] == last_id) : -1]
        last_id = doc_ids[-1]
        yield batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _read(
    stream: pa.NativeFile, dtype: np.dtype, position: int, count: int
) -> np.ndarray:
    return np.frombuffer(stream.read_at(count * dtype.itemsize, position), dtype, count)
