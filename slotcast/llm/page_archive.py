"""Read and write pages as WARC archives, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.warc_source import read_warc, write_warc
from slotcast.operators.joins import lookup_join
from slotcast.sources.folders import materialize

_PAGE_ID_HEADER = "x-page-id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html), encoding the html as UTF-8.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response and the rest as revisits that refer to it. All other pages are
    responses. ``captured`` sets the record timestamp and defaults to the current time. ``pages`` is
    read more than once.

    A null html becomes an empty payload, and a null url omits the target URI. A row with a null id
    can be a revisit but is never referenced by one. Rows tied on the largest id are all responses,
    and duplicate rows produce duplicate records. Empty input produces a folder with no archives.
    Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .select("digest", F.struct("page_id", "url").alias("page"))
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1 AND original.page_id IS NOT NULL")
        .drop("pages")
    )
    original_id = F.col("original.page_id")
    original_url = F.col("original.url")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    date = F.lit(
        f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    other_headers = {
        _PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original_url),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    http_header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records = lookup_join(
        hashed_pages, originals, ["digest"], spread_by="page_id"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id"), F.col("url"), date).alias("record_id"),
        date.alias("date"),
        F.col("url").alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id(original_id, original_url, date)).alias(
            "refers_to"
        ),
        F.map_from_arrays(
            F.lit(list(other_headers)), F.array(*other_headers.values())
        ).alias("other_headers"),
        F.concat(F.lit(http_header_prefix), F.length("payload")).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, folder)


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages written by ``archive_pages``, resolving each revisit to its response's payload.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's
    response), and the ``payload`` as read, with its ``payload_bytes`` and hexadecimal SHA-1
    ``payload_digest``.
    """
    page_id = F.try_element_at("other_headers", F.lit(_PAGE_ID_HEADER)).cast("long")

    def read_records(record_type: str, *columns: str) -> DataFrame:
        records = read_warc(
            spark, folder, ["record_type", "target_uri", "other_headers", *columns]
        )
        return records.filter(F.col("record_type") == record_type).select(
            page_id.alias("page_id"),
            F.col("target_uri").alias("url"),
            "record_type",
            *columns,
        )

    def read_responses() -> DataFrame:
        return read_records("response", "record_id", "payload").withColumns(
            {
                "payload_bytes": F.length("payload").cast("long"),
                "payload_digest": F.sha1("payload"),
            }
        )

    revisits = materialize(
        read_records("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    originals = (
        read_responses()
        .join(revisits.select("record_id").distinct(), "record_id")
        .dropDuplicates(["record_id"])
        .drop("url", "record_type")
        .withColumnRenamed("page_id", "refers_to")
    )
    resolved = lookup_join(revisits, originals, ["record_id"], spread_by="page_id")
    return (
        read_responses()
        .unionByName(resolved, allowMissingColumns=True)
        .drop("record_id")
    )


def _record_id(*key_columns: Column) -> Column:
    """Derive a deterministic UUID from the key columns so that task retries write the same id."""
    digest = F.md5(
        F.to_json(F.array(*(column.cast("string") for column in key_columns)))
    )
    uuid_pattern = "(.{8})(.{4}).(...).(...)(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
