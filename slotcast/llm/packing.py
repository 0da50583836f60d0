"""Pack documents into fixed-length training sequences by concatenating and splitting tokens."""

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import to_binary_array, sizes_to_offsets, from_binary_array
from slotcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_text_batches,
    text_or_empty,
)
from slotcast.llm.tokenizing import ENCODE_CHUNK_BYTES, Encoder
from slotcast.sources.folders import materialize

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Concatenate the tokens of ``docs`` (doc_id, text) and split them into fixed-length sequences.

    The first pass materializes each document's token ids and partition-local offset. Prefix sums
    over the partition totals convert these to global offsets, and the second pass splits at every
    multiple of ``sequence_length``. No tokens are shuffled, and only the last sequence can be
    short. The input's partition and row order is preserved.

    Returns one boundary record per document segment: ``doc_id``, ``start`` (token offset in the
    document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``
    as little-endian unsigned 32-bit integers.

    All rows are packed, including duplicates and rows with a null id. A null or empty text encodes
    to just ``end_id``, and a long text spans as many sequences as needed. Empty input returns no
    rows. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    sc = docs.sparkSession.sparkContext
    encoder = Encoder(tokenizer_path, end_id)
    encoder_bc = sc.broadcast(encoder)
    dtype = encoder.dtype

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        local_offset = 0
        for chunk in chunk_text_batches(batches, chunk_bytes=ENCODE_CHUNK_BYTES):
            ids, bounds = encoder_bc.value.encode(chunk["text"])
            partition_ids = np.full(len(chunk), partition_id)
            yield chunk["doc_id"], partition_ids, local_offset + bounds[
                1:
            ], to_binary_array(ids, bounds)
            local_offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    # Materialize so that the totals and the split pass see the same rows even if an executor is lost.
    encoded = materialize(
        map_batches(
            texts,
            encode_partition,
            "doc_id long, partition int, local_end long, ids binary",
        )
    )
    partition_offsets_bc = sc.broadcast(_compute_partition_offsets(encoded))

    def split_documents(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_text_batches(batches, "ids"):
            ids, bounds = from_binary_array(chunk["ids"], dtype)
            doc_lengths = np.diff(bounds)
            doc_ends = (
                partition_offsets_bc.value[chunk["partition"]]
                + chunk["local_end"].to_numpy()
            )
            doc_starts = doc_ends - doc_lengths
            first_seq_ids = doc_starts // sequence_length
            n_segments = (doc_ends - 1) // sequence_length - first_seq_ids + 1
            doc_idx = np.repeat(np.arange(len(chunk)), n_segments)
            seq_ids = (
                first_seq_ids[doc_idx]
                + np.arange(len(doc_idx))
                - sizes_to_offsets(n_segments)[doc_idx]
            )
            segment_starts = np.maximum(doc_starts[doc_idx], seq_ids * sequence_length)
            segment_lengths = (
                np.minimum(doc_ends[doc_idx], (seq_ids + 1) * sequence_length)
                - segment_starts
            )
            yield (
                chunk["doc_id"].take(doc_idx),
                segment_starts - doc_starts[doc_idx],
                segment_lengths,
                doc_lengths[doc_idx],
                seq_ids,
                segment_starts % sequence_length,
                to_binary_array(ids.astype("<u4"), sizes_to_offsets(segment_lengths)),
            )

    return map_batches(
        encoded,
        split_documents,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
        " ids binary",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens`` excluding padding, the ordered segment ``boundaries``,
    and ``ids``. A short sequence is padded unless its length is a power of two.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment)).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, sequence_length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _compute_partition_offsets(encoded: DataFrame) -> np.ndarray:
    """Return each partition's global token offset, collecting only one total per partition."""
    partition_totals = (
        encoded.groupBy("partition").agg(F.max("local_end").alias("total")).toArrow()
    )
    totals = np.zeros(
        partition_totals["partition"].to_numpy().max(initial=0) + 1, np.int64
    )
    totals[partition_totals["partition"].to_numpy()] = partition_totals[
        "total"
    ].to_numpy()
    return sizes_to_offsets(totals)
