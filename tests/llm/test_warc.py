"""Tests for WARC round trips, filter pushdown and block skipping."""

import gzip
import hashlib
import io
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import datasource as ds

from slotcast.llm.page_archive import archive_pages, read_archived_pages
from slotcast.llm.warc_records import RecordReader, WarcError, encode_record
from slotcast.llm.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from slotcast.sources.small import create_small_dataframe

PAGE_SCHEMA = "page_id long, url string, html string, digest string"
BLOCKS = [
    b"",
    b"WARC/1.1\r\n\r\n",
    random.Random(0).randbytes(300_000),
    b"\r\n",
    b"x" * 5000,
]


def build_warc_records(compress):
    return [encode_record({"N": n}, block, compress) for n, block in enumerate(BLOCKS)]


@pytest.mark.parametrize(
    "stored",
    [
        b"".join(build_warc_records(False)),
        b"".join(build_warc_records(True)),
        b"".join(map(gzip.compress, build_warc_records(False))),
        gzip.compress(b"".join(build_warc_records(False))),
    ],
    ids=["plain", "members with lengths", "members", "one member"],
)
@pytest.mark.parametrize("wanted", [range(5), [0, 3], [2, 4]])
def test_blocks_are_read_or_skipped_in_every_layout(stored, wanted):
    reader = RecordReader(io.BytesIO(stored))
    actual = [
        reader.block() if int(headers["n"]) in wanted else None for headers in reader
    ]
    assert actual == [block if n in wanted else None for n, block in enumerate(BLOCKS)]
    with pytest.raises(WarcError):
        list(RecordReader(io.BytesIO(stored[:200_000])))


def test_skipped_block_is_not_decompressed():
    # Deliberately corrupt the middle of the large block.
    corrupted = bytearray(b"".join(build_warc_records(True)))
    corrupted[100_000:200_000] = bytes(100_000)
    assert [headers["n"] for headers in RecordReader(io.BytesIO(corrupted))] == list(
        "01234"
    )


def test_pushes_down_only_header_filters_and_balances_partitions(tmp_path):
    sizes = {"a.warc": 90, "b.warc": 50, "c.warc.gz": 40, "d.warc": 9, "e.txt": 5}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(str(tmp_path), SCHEMA, partition_bytes=95, tasks=1)
    payload_filter = ds.IsNotNull(("payload",))
    pushed_filters = [
        ds.EqualTo(("record_type",), "x"),
        ds.Not(ds.StringEndsWith(("file",), "d.warc")),
    ]
    assert list(reader.pushFilters([*pushed_filters, payload_filter])) == [
        payload_filter
    ]
    file_names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert file_names == [["a.warc"], ["b.warc", "c.warc.gz"]]


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    rows = [
        (record_type, uri, bytes(size))
        for record_type in ("response", "request", None)
        for uri in ("https://a.example/x", "http://b.example/", None)
        for size in (0, 2000)
    ]
    source_df = create_small_dataframe(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(source_df.coalesce(1), str(tmp_path), compress=False, file_bytes=8000)
    assert len(list(tmp_path.glob("*.warc"))) == len(list(tmp_path.iterdir())) > 1
    warc_df = read_warc(spark, str(tmp_path), source_df.columns)
    for condition in (
        "record_type = 'response' AND target_uri LIKE 'https:%' AND length(payload) > 0",
        "record_type NOT IN ('request', 'metadata') AND NOT target_uri <=> 'http://b.example/'",
        "true",
    ):
        assert Counter(warc_df.filter(condition).collect()) == Counter(
            source_df.filter(condition).collect()
        )


def test_deduplicates_large_payloads(at_scale, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    cases = [
        (1, "http://a.example/\r\nWARC-Type: x", large_html, 9),
        (9, None, large_html, None),
        (9, None, large_html, None),
        (None, "http://n.example/", large_html, 9),
        *(
            (page_id, "http://many.example/", large_html, 9)
            for page_id in range(-300, 0)
        ),
        (2, "http://b.example/", small_html, None),
        (3, "http://c.example/", small_html, None),
        (4, "http://d.example/", None, None),
        (5, "http://e.example/", "", None),
        (6, "http://f.example/", "\r\n\r\nWARC/1.1\r\n\r\n" * 100_000, None),
    ]
    archive_pages(
        create_small_dataframe(
            at_scale, [(*c[:3], "extra") for c in cases], PAGE_SCHEMA
        ),
        str(tmp_path),
    )
    actual_df = read_archived_pages(at_scale, str(tmp_path)).select(
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    expected = Counter()
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        digest = hashlib.sha1(payload).hexdigest()
        expected[page_id, payload, len(payload), digest, record_type, original_id] += 1
    assert Counter(map(tuple, actual_df.collect())) == expected
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count(large_html.encode()) == 2


def test_archiving_empty_input_from_new_thread_writes_no_records(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            archive_pages,
            create_small_dataframe(spark, [], PAGE_SCHEMA),
            str(tmp_path / "new"),
        ).result()
    assert read_archived_pages(spark, str(tmp_path / "new")).count() == 0
