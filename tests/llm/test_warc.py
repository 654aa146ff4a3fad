"""Tests for writing WARC archives and fetching pages through the capture index."""

import gzip
import hashlib
import io
import json
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

from ginigrid.errors import SetupError
from ginigrid.llm.url_keys import url_key
from ginigrid.llm.warc import fetch_pages, write_archive
from tests.llm.corpus import table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
SHARED_TEXT = "é" * 50
# A synthetic payload that mimics WARC record framing.
HTML_WITH_WARC_HEADERS = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" * 3
HOSTS = [
    "example.org",
    "blog.example.org",
    "example.org:8080",
    "example.organic.test",
    "notexample.org",
]


def make_urls_df(spark, *urls):
    return table(spark, "url string", [(url,) for url in urls])


def read_records_sequentially(archive_dir):
    """Yield each record's headers and block using only gzip and Content-Length, as a generic WARC reader would."""
    for file in sorted(archive_dir.glob("records/*.warc.gz")):
        stream = io.BytesIO(gzip.decompress(file.read_bytes()))
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.decode().rstrip("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def crawl(spark_at_scale, tmp_path_factory):
    """Write an archive with multiple partitions, files and index blocks, where a third of the pages share one URL."""
    archive_dir = tmp_path_factory.mktemp("crawl") / "an archive"
    urls = [
        f"https://{HOSTS[n % 5]}/{n % 2}/{n}" if n % 3 else "http://hot.test/"
        for n in range(300)
    ]
    pages = table(
        spark_at_scale,
        PAGE_SCHEMA,
        [(n, url, f"<p>{n % 200}</p>" * 20) for n, url in enumerate(urls)],
    )
    write_archive(pages, str(archive_dir), max_file_bytes=9000, block_lines=7)
    return archive_dir, urls


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://someone@m.example.org:80", "org,example,m)/"),
        ("example.org:81/é d", "org,example:81)/%c3%a9%20d"),
        ("http://[::1]/", "[::1])/"),
    ],
)
def test_url_key_reverses_host(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(any_scale, tmp_path):
    long_url = "http://example.org/" + "a" * 500
    rows = [
        (7, "http://example.org/b", SHARED_TEXT),
        (3, None, SHARED_TEXT),
        (None, "", SHARED_TEXT),
        (4, long_url + "1", SHARED_TEXT[1:] + "e"),
        (5, long_url + "2", SHARED_TEXT[1:] + "e"),
        (1, "http://example.org/\r\nWARC-Type: x", HTML_WITH_WARC_HEADERS),
        (1, "http://example.org/b", HTML_WITH_WARC_HEADERS),
        (8, "not a url", None),
        (9, "http://example.org/b", ""),
        (9, "http://example.org/b", ""),
        (6, "http://example.org/long", "long " * 2_000_000),
    ]
    pages = with_conflicting_columns(table(any_scale, PAGE_SCHEMA, rows))
    write_archive(pages, str(tmp_path), block_lines=1)
    fetched = fetch_pages(pages, str(tmp_path)).collect()
    assert Counter((r.page_id, bytes(r.payload)) for r in fetched) == Counter(
        (i, (h or "").encode()) for i, _, h in rows
    )
    assert {r.page_id: r.refers_to for r in fetched if r.record_type == "revisit"} == {
        7: 3,
        None: 3,
    }
    assert {r.refers_to for r in fetched if r.record_type == "response"} == {None}


def test_writes_standard_warc_files_with_deduplicated_payloads(crawl):
    records = list(read_records_sequentially(crawl[0]))
    records_by_id = {
        headers["WARC-Record-ID"]: (headers, block) for headers, block in records
    }
    type_counts = Counter(headers["WARC-Type"] for headers, _ in records)
    assert len(records_by_id) == len(records) and (
        type_counts["response"],
        type_counts["revisit"],
    ) == (200, 100)
    assert type_counts["warcinfo"] == len(list(crawl[0].glob("records/*"))) > 8
    for headers, block in records:
        if headers["WARC-Type"] == "revisit":
            original_headers, original_block = records_by_id[headers["WARC-Refers-To"]]
            digest = hashlib.sha256(
                original_block.partition(b"\r\n\r\n")[2]
            ).hexdigest()
            assert (
                headers["WARC-Payload-Digest"] == f"sha256:{digest}"
                and b"<p>" not in block
            )
            assert (
                headers["WARC-Refers-To-Target-URI"]
                == original_headers["WARC-Target-URI"]
            )
    index_parts = sorted(crawl[0].glob("index/*.cdxj.gz"))
    keys = [
        line.split()[0]
        for part in index_parts
        for line in gzip.decompress(part.read_bytes()).splitlines()
    ]
    assert keys == sorted(keys) and len(keys) == 300 and len(index_parts) == 4


@pytest.mark.parametrize(
    ("match", "wanted", "matches"),
    [
        (
            "exact",
            ["https://WWW.hot.test", "hot.test/#a", "absent.test"],
            lambda n: n % 3 == 0,
        ),
        (
            "prefix",
            ["blog.example.org/1/", "blog.example.org/1/1"],
            lambda n: n % 3 and n % 10 == 1,
        ),
        (
            "domain",
            ["example.org", "blog.example.org/x"],
            lambda n: n % 3 and n % 5 < 3,
        ),
    ],
)
def test_lookup_returns_each_match_once(spark, crawl, match, wanted, matches):
    fetched = fetch_pages(make_urls_df(spark, *wanted), str(crawl[0]), match).collect()
    assert sorted(row.page_id for row in fetched) == list(filter(matches, range(300)))


def test_lookup_reads_only_index_block_containing_key(spark, tmp_path):
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://example.org/{n:02d}", str(n)) for n in range(50)],
    )
    write_archive(pages, str(tmp_path), block_lines=10)
    for summary in tmp_path.glob("index/*.idx.gz"):
        for first_key, last_key, file_name, offset, length in map(
            json.loads, gzip.decompress(summary.read_bytes()).splitlines()
        ):
            if not first_key <= "org,example)/25" <= last_key:
                # Deliberately corrupt all blocks whose key range excludes the lookup key.
                with open(tmp_path / "index" / file_name, "r+b") as file:
                    file.seek(offset)
                    file.write(bytes(length))
    # Add an orphan file that the index does not reference.
    (tmp_path / "records" / "000000-000-999999.warc.gz").write_bytes(b"torn")
    assert [
        row.page_id
        for row in fetch_pages(
            make_urls_df(spark, "example.org/25"), str(tmp_path)
        ).collect()
    ] == [25]


def test_revisit_records_match_brute_force_deduplication(any_scale, tmp_path):
    rng = random.Random(8)
    payloads = [
        None,
        "",
        *(letter * size for letter in "xé" for size in (49, 50, 99, 100, 101)),
    ]
    rows = [
        (n, f"http://example.org/{n % 7}", rng.choice(payloads))
        for n in rng.sample(range(-50, 900), 150)
    ]
    write_archive(table(any_scale, PAGE_SCHEMA, rows), str(tmp_path))
    expected = []
    for page_id, _, html in rows:
        original_id = min(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        is_revisit = original_id != page_id and len((html or "").encode()) >= 100
        expected.append(
            (
                str(page_id),
                *(("revisit", str(original_id)) if is_revisit else ("response", None)),
            )
        )
    header_names = ("WARC-Page-ID", "WARC-Type", "WARC-Refers-To-Page-ID")
    records = [
        tuple(map(headers.get, header_names))
        for headers, _ in read_records_sequentially(tmp_path)
    ]
    assert Counter(record for record in records if record[1] != "warcinfo") == Counter(
        expected
    )


def test_task_retries_write_each_page_exactly_once(spark, tmp_path):
    command = [
        sys.executable,
        "-m",
        "tests.llm.archive_with_retries",
        str(tmp_path),
        "100",
    ]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        check=True,
        capture_output=True,
        timeout=600,
    )
    page_ids = [
        headers["WARC-Page-ID"]
        for headers, _ in read_records_sequentially(tmp_path)
        if "WARC-Page-ID" in headers
    ]
    assert sorted(map(int, page_ids)) == list(range(100))
    assert (
        len(list(tmp_path.glob(".records.attempts/*")))
        == len(list(tmp_path.glob("records/*")))
        > 2
    )
    assert (
        sum(
            gzip.decompress(part.read_bytes()).count(b"\n")
            for part in tmp_path.glob("index/*.cdxj.gz")
        )
        == 100
    )
    assert (
        fetch_pages(make_urls_df(spark, "example.org"), str(tmp_path), "domain").count()
        == 100
    )


def test_empty_archive_returns_no_pages_and_rejects_overwrite(spark, tmp_path):
    write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert (
        fetch_pages(make_urls_df(spark, "example.org"), str(tmp_path)).collect() == []
    )
    with pytest.raises(SetupError, match="new folder"):
        write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path))
