"""Write and read web pages as WARC archives, deduplicating identical payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    md5,
    row_number,
    sha1,
    struct,
    to_json,
)

from barloom.llm import warc
from barloom.storage import materialize

# The standard WARC profile for identical-payload revisits, and our custom header for the page id.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "WARC-Page-ID"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = warc.CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per page (page_id, url, html) to a new directory and return the record count.

    The payload is the UTF-8 encoded HTML. Among identical payloads of at least ``min_revisit_bytes``, the page with
    the largest id becomes a response record. The others become revisit records, which refer to it and have no payload.

    Null html is treated as empty, long html is written in chunks, and a null url becomes about:blank. A null id is
    omitted from the headers and sorts first. Every row gets a unique record id; among tied or duplicate rows, exactly
    one is the response. Other columns are ignored, and empty input yields an empty directory.
    """
    keyed_pages = (
        pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
        .withColumn("digest", sha1("payload"))
        .withColumn("key", md5(to_json(struct("page_id", "url", "digest"))))
    )
    large_pages = materialize(
        keyed_pages.filter(length("payload") >= min_revisit_bytes).select(
            "key", "page_id", "digest"
        )
    )
    original_key = F.max(struct("page_id", "key"))["key"].alias("original")
    duplicate_digests = materialize(
        large_pages.groupBy("digest")
        .agg(original_key, count("*").alias("n"))
        .filter("n > 1")
    )
    originals = (
        large_pages.join(duplicate_digests, "digest")
        .groupBy("key")
        .agg(F.max("original").alias("original"))
    )
    numbered = keyed_pages.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    classified = numbered.join(originals, "key", "left").withColumn(
        "is_revisit", expr("original IS NOT NULL AND (original != key OR copy > 1)")
    )
    return warc.write_archives(
        warc.split_into_chunks(
            _build_warc_records(classified, captured_at or datetime.now(UTC)),
            chunk_bytes,
        ),
        output_dir,
    )


def _build_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    def build_record_id_sql(key_sql: str, copy_sql: str) -> str:
        """Build a SQL expression for a name-based UUID."""
        hash_sql = f"md5(concat({key_sql}, {copy_sql}))"
        return f"regexp_replace({hash_sql}, '(.{{8}})(....).(...).(...)(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"

    url_sql = r"replace(replace(replace(coalesce(url, 'about:blank'), ' ', '%20'), '\r', '%0D'), '\n', '%0A')"
    http_headers_sql = r"""binary(concat(
        'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n',
        'Content-Length: ', length(payload), '\r\n\r\n'))"""
    warc_headers_sql = rf"""concat_ws('\r\n',
        'WARC/1.1',
        'WARC-Type: ' || if(is_revisit, 'revisit', 'response'),
        'WARC-Record-ID: ' || record_id,
        'WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}',
        'WARC-Target-URI: ' || {url_sql},
        '{_PAGE_ID_HEADER}: ' || page_id,
        'WARC-Payload-Digest: sha1:' || digest,
        if(is_revisit, 'WARC-Profile: {_REVISIT_PROFILE}', NULL),
        if(is_revisit, 'WARC-Refers-To: ' || {build_record_id_sql("original", "1")}, NULL),
        'Content-Type: application/http; msgtype=response',
        'Content-Length: ' || (length(http_headers) + if(is_revisit, 0L, length(payload))),
        '\r\n')"""
    records = pages.selectExpr(
        "*",
        f"{build_record_id_sql('key', 'copy')} AS record_id",
        f"{http_headers_sql} AS http_headers",
    )
    return records.selectExpr(
        "record_id",
        f"{warc_headers_sql} AS warc_headers",
        "http_headers",
        "if(is_revisit, X'', payload) AS payload",
    )


def read_archived_pages(
    spark: SparkSession, input_dir: str, chunk_bytes: int = warc.CHUNK_BYTES
) -> DataFrame:
    """Read a directory of WARC archives and return one row per response or revisit record.

    Columns: page_id, payload_bytes, payload_digest (SHA-1 in hex), record_type, refers_to (the response's page_id),
    url and is_intact. Size and digest are computed from the bytes read. A revisit takes them from the response it
    refers to; they are null if that response is missing from the directory.
    """
    records = materialize(
        warc.read_chunks(spark, input_dir, chunk_bytes)
        .filter("is_last")
        .select(
            "record_id",
            warc.header(_PAGE_ID_HEADER).try_cast("long").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha1_so_far").alias("payload_digest"),
            warc.header("WARC-Type").alias("record_type"),
            warc.header("WARC-Refers-To").alias("original_id"),
            warc.header("WARC-Target-URI").alias("url"),
            "is_intact",
        )
    )
    responses = records.filter("record_type = 'response'")
    payload_cols = ("payload_bytes", "payload_digest", "is_intact")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_cols
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .drop(*payload_cols)
        .join(originals, "original_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "is_intact",
    )
