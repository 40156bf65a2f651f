"""Write pages as WARC 1.1 archives with a capture index, and read them back by URL.

An archive is a directory containing ``records`` (the WARC files) and ``index``. Each record is a
separate gzip member. Payloads are deduplicated: duplicate captures become revisit records, whose
index entries also hold the location of the original payload. Responses are written first so that
revisits can reference them by record id.
"""

import base64
import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
    struct,
    to_json,
    when,
)

from barflow.llm.capture_index import lookup_captures, write_index
from barflow.llm.frames import (
    to_column_batches,
    map_batches,
    rows_of,
    get_shuffle_partitions,
    materialize,
)
from barflow.llm.members import LOCATION_TYPE, MemberReader, new_member_file
from barflow.operators.joins import lookup_join
from barflow.sources.files import exists, full_uri

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_CAPTURE_SCHEMA = (
    "page_id long, url string, digest string, size long, refers_to long, record_id string,"
    f" record {LOCATION_TYPE}"
)
_INDEX_ENTRY_SCHEMA = (
    f"page_id long, url string, original {LOCATION_TYPE}, record {LOCATION_TYPE}"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string,"
    " payload binary"
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    **index_options: int,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a directory with no existing archive.

    Each row becomes a record whose payload is the UTF-8 encoded HTML, or empty if it is null. Among
    identical payloads of at least ``min_revisit_bytes``, the largest ``page_id`` is written as the
    response and the others as revisits; null ids sort lowest. Duplicate rows are all written, each
    with its own record id. A page without a URL is archived as ``about:blank`` and indexed under
    null. Other columns are ignored.

    A failed task may leave an orphaned file, which the index never references.
    """
    spark = pages.sparkSession
    if exists(spark, f"{archive_dir}/index/shards"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    uri = full_uri(spark, f"{archive_dir}/records")
    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_records(
        df: DataFrame, build_record: Callable[..., tuple], schema: str
    ) -> DataFrame:
        """Write each row's record, if any, and return its metadata with the record's location."""

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            results = (build_record(date, *row) for row in rows_of(batches))
            for first in results:
                with new_member_file(uri, ".warc.gz") as writer:
                    writer.add(_build_warcinfo_record(writer.file, date))
                    for record, *metadata in chain([first], results):
                        location = writer.add(record) if record else None
                        yield *metadata, location
                        if location and location.offset + location.length >= file_bytes:
                            break

        return materialize(
            map_batches(
                df, lambda batches: to_column_batches(write_files(batches)), schema
            )
        )

    captures = write_records(
        _mark_duplicate_payloads(pages, min_revisit_bytes),
        _build_response_record,
        _CAPTURE_SCHEMA,
    )
    responses = captures.filter(isnull("refers_to"))
    revisits = write_records(
        _get_pending_revisits(captures), _build_revisit_record, _INDEX_ENTRY_SCHEMA
    )
    entries = _build_index_entries(responses, "record").unionAll(
        _build_index_entries(revisits, "record", "original")
    )
    write_index(entries, f"{archive_dir}/index", **index_options)


def read_archive(
    urls: DataFrame, archive_dir: str, *, prefix: bool = False
) -> DataFrame:
    """Read every capture of ``urls``, matching them as URL prefixes if ``prefix`` is set.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page of a
    revisit), ``payload_digest`` (base32 SHA-1) and the full ``payload``, which is also resolved for
    revisits. The job fails if a payload does not match its record's digest.
    """
    uri = full_uri(urls.sparkSession, f"{archive_dir}/records")

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        with MemberReader(uri) as record_reader, MemberReader(uri) as original_reader:
            for url, location, original_location in rows_of(batches):
                headers, payload = _parse_record(record_reader.read(**location))
                if original_location:
                    _, payload = _parse_record(
                        original_reader.read(**original_location)
                    )
                digest = _compute_digest(payload)
                if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(
                        f"the payload of the record at {location} has the wrong digest"
                    )
                page_id, refers_to = (
                    int(headers[name]) if name in headers else None
                    for name in ("Page-ID", "Refers-To-Page-ID")
                )
                yield page_id, url, headers["WARC-Type"], refers_to, digest, payload

    matches = lookup_captures(urls, f"{archive_dir}/index", prefix=prefix)
    entries = matches.select(inline(array(from_json("entry", _INDEX_ENTRY_SCHEMA))))
    # Index entries are much smaller than their records, so partition by row count, not by size.
    num_partitions = max(
        get_shuffle_partitions(urls), urls.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = entries.repartition(num_partitions, "record").sortWithinPartitions(
        "record"
    )
    locations = partitioned_df.select("url", "record", "original")
    return map_batches(
        locations,
        lambda batches: to_column_batches(fetch_records(batches), rows=128),
        _RECORD_SCHEMA,
    )


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``digest``, ``page_id``, ``url``, ``payload`` and, for revisits, ``refers_to``."""
    payload = coalesce(col("html"), lit("")).cast("binary")
    pages = pages.select(
        sha1(payload).alias("digest"),
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    original_page_id = F.max(when(length("payload") >= min_bytes, col("page_id")))
    duplicate_digests = materialize(
        pages.groupBy("digest")
        .agg(original_page_id.alias("refers_to"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    digest_counts = duplicate_digests.drop("refers_to")
    originals = duplicate_digests.drop("copies")
    joined_df = lookup_join(
        pages, originals, "digest", "left", spread_by=["page_id"], sizes=digest_counts
    )
    return joined_df.withColumn("refers_to", nullif("refers_to", "page_id"))


def _get_pending_revisits(captures: DataFrame) -> DataFrame:
    """Return the unwritten captures with the location and record id of their original response."""
    responses = captures.filter(isnull("refers_to"))
    revisits = captures.filter(isnotnull("refers_to")).drop("record_id", "record")
    originals = materialize(
        responses.groupBy("digest")
        .agg(F.min(struct("record", "record_id")).alias("original"))
        .join(revisits.select("digest").distinct(), "digest")
    )
    # Duplicate rows differ only by their position in the materialized table, so salt on that.
    row_position = struct("_metadata.file_name", "_metadata.row_index").alias("place")
    resolved_df = lookup_join(
        revisits.select("*", row_position), originals, "digest", spread_by=["place"]
    )
    return resolved_df.select(*revisits.columns, "original.*")


def _build_index_entries(captures: DataFrame, *location_cols: str) -> DataFrame:
    return captures.select(
        "url", to_json(struct("page_id", "url", *location_cols)).alias("entry")
    )


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: barflow\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_response_record(
    date: str,
    digest: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> tuple:
    """Return a page's response record (``None`` for revisits) and ``_CAPTURE_SCHEMA`` fields."""
    page_fields = page_id, url, digest, len(payload)
    if refers_to is not None:
        return None, *page_fields, refers_to, None
    headers, http_headers = _build_page_headers(date, *page_fields)
    return (
        _serialize_record(headers, http_headers + payload),
        *page_fields,
        None,
        headers["WARC-Record-ID"],
    )


def _build_revisit_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    size: int,
    refers_to: int,
    original: dict,
    original_id: str,
) -> tuple:
    """Return a revisit of the payload at ``original`` and its ``_INDEX_ENTRY_SCHEMA`` fields."""
    headers, http_headers = _build_page_headers(date, page_id, url, digest, size)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "Refers-To-Page-ID": refers_to,
    }
    return _serialize_record(headers, http_headers), page_id, url, original


def _build_page_headers(
    date: str, page_id: int | None, url: str | None, digest: str, size: int
) -> tuple[dict, bytes]:
    """Build the WARC and HTTP headers of a new response from its payload size and hex SHA-1."""
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    return headers, _HTTP_HEADER_TEMPLATE % size


def _serialize_record(headers: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return b"".join((header_bytes, _BLANK_LINE, block, _BLANK_LINE))


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP response body."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
