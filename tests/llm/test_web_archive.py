"""Round-trip tests for WARC files and their capture index."""

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pytest

from changeflow.llm.blobs import GzipMemberReader
from changeflow.llm.capture_index import IndexReader, read_shards, url_key
from changeflow.llm.warc_records import Capture, CorruptRecordError, Crawl, parse_record
from changeflow.llm.web_archive import WebArchive
from tests.llm.corpora import collect_by_id
from tests.support import setting

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. Some contain text that looks like WARC headers and record delimiters.
PAGES = [
    *(
        (n, f"https://site{n % 7}.example.org/{n}", f"<p>page {n}</p>")
        for n in range(200)
    ),
    *(
        (n, "http://www.busy.example.com/", "<p>always the same</p>")
        for n in range(200, 300)
    ),
    (-1, None, None),
    (300, "", ""),
    (301, "http://[broken/ünï code\r\nWARC-Type: x", "größe\r\n\r\nWARC/1.1\r\n\r\n"),
    (302, "https://example.net/long", "0123456789" * 500_000),
]


@pytest.fixture(scope="module")
def pages(spark):
    edge_cases = [PAGES[0], (None, "https://example.net/no-id", "x")]
    return spark.createDataFrame(PAGES + edge_cases, SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        return WebArchive.write(
            pages,
            archive_dir,
            captured_at=captured_at,
            file_bytes=5_000,
            lines_per_block=8,
        )


def test_payloads_round_trip_and_duplicates_refer_to_max_page_id(archive, pages):
    rows_by_id = collect_by_id(archive.fetch_pages(pages), "page_id")
    assert {page_id: row.payload for page_id, row in rows_by_id.items()} == {
        page_id: (html or "").encode() for page_id, _, html in PAGES
    }
    revisits = {
        page_id: row.refers_to
        for page_id, row in rows_by_id.items()
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(200, 299), 299) | {-1: 300}
    assert rows_by_id[-1].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_warc_files_are_standard_gzip_with_deduplicated_payloads(archive):
    files = list(Path(archive.folder.removeprefix("file:"), "warc").iterdir())
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.count(b"WARC-Type: warcinfo") == len(files) > 10
    assert content.count(b"WARC-Date: 2025-01-02T00:00:00Z") == len(PAGES) + len(files)
    assert content.count(b"always the same") == 1


def test_reopened_archive_supports_url_and_domain_lookups(spark, archive):
    reopened = WebArchive(spark, archive.folder)
    urls_df = spark.createDataFrame(
        [("HTTPS://Busy.example.com:443",), ("http://none",)], ["url"]
    )
    assert sorted(collect_by_id(reopened.fetch_urls(urls_df), "page_id")) == list(
        range(200, 300)
    )
    prefixes_df = spark.createDataFrame(
        [("org,example,",), ("org,example,site3)",)], ["prefix"]
    )
    assert sorted(
        collect_by_id(reopened.fetch_prefixes(prefixes_df), "page_id")
    ) == list(range(200))


def test_index_lookup_reads_one_directory_and_few_blocks(spark, archive, monkeypatch):
    read_calls = []
    original_read = GzipMemberReader.read
    monkeypatch.setattr(
        GzipMemberReader,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    shards = read_shards(spark, f"{archive.folder}/index")
    index = IndexReader(f"{archive.folder}/index", shards)
    assert len(shards) > 1
    assert len(list(index.lines("org,example,site2)/100 "))) == 1
    assert len(read_calls) <= 4
    all_lines = list(index.lines(""))
    assert all_lines == sorted(all_lines) and len(all_lines) == len(PAGES)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "u", "x" * (n // 2 + 1)) for n in range(4)], SCHEMA
    )
    fetched_df = WebArchive.write(
        pages, str(tmp_path), min_revisit_bytes=2
    ).fetch_pages(pages)
    assert dict(fetched_df.select("page_id", "refers_to").collect()) == {
        0: None,
        1: None,
        2: 3,
        3: None,
    }


def test_empty_input_produces_empty_archive(spark, pages, tmp_path):
    empty_archive = WebArchive.write(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert empty_archive.fetch_pages(pages).collect() == []


def test_url_key_reverses_host_labels():
    assert url_key("https://www.Example.org/a?y&x#top") == "org,example)/a?x&y"
    assert url_key("http://me@a.example.org:8080") == "org,example,a:8080)/"


def test_parse_record_rejects_truncated_record():
    record = Crawl("test", "2025-01-02T00:00:00Z").page_record(
        Capture(1, "u"), b"body", None
    )
    assert parse_record(record).payload == b"body"
    with pytest.raises(CorruptRecordError):
        parse_record(record[:-5])
