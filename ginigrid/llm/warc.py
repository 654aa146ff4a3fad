"""Write web pages to WARC 1.1 archives and fetch them by URL.

An archive is a folder with WARC files under ``records``, one gzip member per record, and a
:mod:`~ginigrid.llm.capture_index` under ``index``. Identical payloads are deduplicated across
pages.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.errors import LayoutError, SetupError
from ginigrid.limits import shuffle_partitions
from ginigrid.llm.capture_index import search_index, write_index
from ginigrid.llm.columns import text_bytes
from ginigrid.llm.gzip_members import MemberReader, MemberWriter, commit_files
from ginigrid.llm.row_streams import map_rows
from ginigrid.llm.url_keys import target_uri, url_key
from ginigrid.operators.joins import lookup_join
from ginigrid.storage import StoragePath
from ginigrid.workspace import materialize, store

UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_WRITTEN_RECORD_SCHEMA = f"page_id bigint, url string, digest string, is_revisit boolean, record {_LOCATION_TYPE}"
_CAPTURE_SCHEMA = f"{_WRITTEN_RECORD_SCHEMA}, original {_LOCATION_TYPE}"
# Records are grouped into byte ranges of this size so that one task reads adjacent records.
_READ_RANGE_BYTES = 1 << 18


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime = UNKNOWN_TIME,
    max_file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the smallest id is written as a response record and the
    rest as revisit records. Null ids sort last, and rows tied for the smallest id are all
    responses. URLs are percent-encoded as needed for headers, and a missing URL becomes
    ``about:blank``. Other columns are ignored, and empty input produces a valid empty archive.
    ``records`` contains exactly one record per row, even if tasks are retried.
    """
    output_path = StoragePath(pages.sparkSession, folder)
    if output_path.has_files():
        raise SetupError(f"{folder} already holds files; an archive needs a new folder")
    folder = output_path.qualified()
    captured_utc = captured_at.astimezone(timezone.utc)
    write_partition = partial(
        _write_records, folder, f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}", max_file_bytes
    )
    records_df = _with_originals(pages, min_revisit_bytes)
    written_df = store(
        map_rows(
            records_df, write_partition, f"url_key string, {_WRITTEN_RECORD_SCHEMA}"
        ),
        "captures",
    )
    commit_files(written_df.select("record.file"), f"{folder}/records")
    write_index(
        _build_captures(written_df),
        f"{folder}/index",
        f"{captured_utc:%Y%m%d%H%M%S}",
        block_lines,
    )


def fetch_pages(urls: DataFrame, folder: str, match: str = "exact") -> DataFrame:
    """Fetch each archived record matching a ``url`` in ``urls`` once, using byte-range reads.

    ``match`` is ``exact``, ``prefix`` or ``domain``, applied to the
    :func:`~ginigrid.llm.url_keys.url_key`. Returns ``page_id``, ``url``, ``record_type``,
    ``refers_to`` (the original page id for a revisit) and the full ``payload``, verified against
    its digest.
    """
    folder = StoragePath(urls.sparkSession, folder).qualified()
    matches_df = search_index(urls, f"{folder}/index", match, _CAPTURE_SCHEMA)
    locations_df = matches_df.select("capture.record.*", "capture.original")
    # Set the partition count, or Spark would size tasks by the small location rows, not the records.
    n_partitions = shuffle_partitions(urls.sparkSession)
    partitioned_df = locations_df.repartition(
        n_partitions, "file", F.expr(f"offset DIV {_READ_RANGE_BYTES}")
    )
    return map_rows(
        partitioned_df.sortWithinPartitions("file", "offset"),
        partial(_read_records, folder),
        "page_id bigint, url string, record_type string, refers_to bigint, payload binary",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their payload digest and, for revisits, the original page's id and URL."""
    payloads_df = pages.select(
        F.col("page_id").cast("long"), "url", text_bytes("html").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    # Small payloads (e.g. empty ones) are the most common. A null join key lets them skip the join.
    is_large = F.length("payload") >= min_revisit_bytes
    keyed_df = payloads_df.withColumn("key", F.when(is_large, F.col("digest")))
    first_page = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias(
        "original"
    )
    duplicates_df = materialize(
        keyed_df.filter(is_large)
        .groupBy("key")
        .agg(first_page, F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    max_url_bytes = (
        duplicates_df.agg(F.max(F.octet_length("original.url"))).first()[0] or 0
    )
    joined_df = lookup_join(
        keyed_df,
        duplicates_df,
        ["key"],
        matches="n_pages",
        width=2 + max_url_bytes // 100,
    )
    is_revisit = F.expr(
        "original.page_id IS NOT NULL AND original.page_id IS DISTINCT FROM page_id"
    )
    return joined_df.select(
        *payloads_df.columns, F.when(is_revisit, F.col("original")).alias("original")
    )


def _build_captures(written_df: DataFrame) -> DataFrame:
    """Build an index entry per record, including the original payload's location for revisits."""
    originals_df = (
        written_df.groupBy("digest")
        .agg(
            F.min(F.when(~F.col("is_revisit"), F.col("record"))).alias("original"),
            F.count_if("is_revisit").alias("n_revisits"),
        )
        .filter("n_revisits > 0")
    )
    revisits_df = lookup_join(
        written_df.filter("is_revisit"),
        originals_df,
        ["digest"],
        matches="n_revisits",
        width=2,
    )
    records_df = revisits_df.unionByName(
        written_df.filter("NOT is_revisit"), allowMissingColumns=True
    )
    capture = F.struct("url", "page_id", "digest", "is_revisit", "record", "original")
    return records_df.select("url_key", capture.alias("capture"))


def _write_records(
    folder: str, date: str, max_file_bytes: int, pages: Iterator
) -> Iterator[tuple]:
    build_warcinfo = partial(_build_warcinfo, date)
    with MemberWriter(
        f"{folder}/records", ".warc.gz", max_file_bytes, build_warcinfo
    ) as writer:
        for page_id, url, payload, digest, original in pages:
            uri = target_uri(url)
            headers = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": _record_id(date, page_id, uri, digest),
                "WARC-Date": date,
                "WARC-Target-URI": uri,
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Content-Type": "application/http; msgtype=response",
            }
            if original:
                original_id, original_uri = original["page_id"], target_uri(
                    original["url"]
                )
                headers |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": _record_id(
                        date, original_id, original_uri, digest
                    ),
                    "WARC-Refers-To-Target-URI": original_uri,
                    "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Page-ID": original_id,
                }
            block = _HTTP_HEADER_TEMPLATE % len(payload) + (
                b"" if original else payload
            )
            location = writer.append(_record(headers, block))
            yield url_key(uri), page_id, uri, digest, original is not None, location


def _build_warcinfo(date: str, file_name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: ginigrid\r\nformat: WARC File Format 1.1\r\n")


def _record_id(*key_parts: object) -> str:
    """Return a deterministic id, so a revisit can reference an original written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _record(headers: dict, block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP message body."""
    header_bytes, _, content = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, content[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _read_records(folder: str, places: Iterator) -> Iterator[tuple]:
    with MemberReader(f"{folder}/records") as reader, MemberReader(
        f"{folder}/records"
    ) as original_reader:

        @lru_cache(maxsize=8)
        def read_original_payload(file: str, offset: int, length: int) -> bytes:
            return _parse_record(original_reader.read(file, offset, length))[1]

        for file, offset, length, original in places:
            headers, payload = _parse_record(reader.read(file, offset, length))
            if original:
                payload = read_original_payload(**original)
            if (
                headers["WARC-Payload-Digest"]
                != f"sha256:{hashlib.sha256(payload).hexdigest()}"
            ):
                raise LayoutError(
                    f"the record at byte {offset} of {file} does not fit its digest"
                )
            page_id, refers_to = (
                int(headers[name]) if name in headers else None
                for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
            )
            yield page_id, headers["WARC-Target-URI"], headers[
                "WARC-Type"
            ], refers_to, payload
