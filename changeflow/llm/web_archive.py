"""WARC storage for web pages, with payload deduplication and a capture index for lookups."""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import batched, chain
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unhex

from changeflow.llm.blobs import GzipMemberReader, GzipMemberWriter
from changeflow.llm.capture_index import (
    LINES_PER_BLOCK,
    Extent,
    IndexReader,
    read_shards,
    target_uri,
    url_key,
    write_index,
)
from changeflow.llm.corpus import deduplicate_by_key
from changeflow.llm.tasks import (
    BATCH_BYTES,
    OUTPUT_ROWS,
    Arrays,
    rows_to_columns,
    materialize_for_join,
    map_partitions,
    iter_rows,
)
from changeflow.llm.warc_records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    Capture,
    CorruptRecordError,
    Crawl,
    Record,
    parse_record,
    payload_digest,
)
from changeflow.session import materialize
from changeflow.sources.files import FileSystemClient

_PAGE_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "record_type": "string",
    "refers_to": "bigint",
    "payload_digest": "string",
    "payload": "binary",
}


class WebArchive:
    """An archive folder containing ``warc/*.warc.gz`` (one gzip member per record) and ``index/``.

    All fetch methods return one row per matching page: ``page_id``, the escaped ``url``,
    ``record_type``, ``refers_to``, ``payload_digest`` and the full ``payload``. Revisit records
    are resolved to their original response, and every payload is verified against its digest.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = FileSystemClient(spark, folder).qualified(folder)
        self._shards = read_shards(spark, f"{self.folder}/index")

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 2**30,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> Self:
        """Write (``page_id``, ``url``, ``html``) rows to a new archive.

        Among pages with identical payloads, the one with the highest ID is stored as a response
        and the rest as revisits. Null HTML becomes an empty payload and a null URL becomes
        ``about:blank``. Rows with a null ID are dropped and the rest are deduplicated by ID. Empty
        input produces an empty archive.

        Args:
            pages: Pages to archive. Extra columns are ignored.
            folder: New output folder, which must be accessible to all executors.
            min_revisit_bytes: Payloads below this size are always stored in full.
            captured_at: Capture timestamp for the records. Defaults to the current time.
            file_bytes: Size at which the writer rolls over to a new WARC file.
            lines_per_block: Number of captures per compressed index block.
        """
        spark = pages.sparkSession
        folder = FileSystemClient(spark, folder).qualified(folder)
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        write_partition = partial(
            _write_files,
            Crawl(folder, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
            file_bytes,
        )
        index_lines = map_partitions(
            _with_canonical_page(pages, min_revisit_bytes),
            write_partition,
            "line string",
        )
        write_index(materialize(index_lines), f"{folder}/index", lines_per_block)
        return cls(spark, folder)

    def fetch_pages(self, lookup_df: DataFrame) -> DataFrame:
        """Fetch the distinct captures matching the given (``page_id``, ``url``) pairs."""
        keys = lookup_df.select("url", col("page_id").cast("bigint")).filter(
            "page_id IS NOT NULL"
        )
        return self.fetch_prefixes(_build_lookup_prefixes(keys, _capture_key))

    def fetch_urls(self, lookup_df: DataFrame) -> DataFrame:
        """Fetch all captures of each ``url``, ignoring scheme, case and query parameter order."""
        return self.fetch_prefixes(
            _build_lookup_prefixes(
                lookup_df.select("url"), lambda url: f"{url_key(url)} "
            )
        )

    def fetch_prefixes(self, lookup_df: DataFrame) -> DataFrame:
        """Fetch captures whose index key starts with a ``prefix``, such as ``org,example)/blog/``.

        Lookups are sorted by key and reads by file offset, so each task touches few blocks and
        files, while reads for a very large domain are still spread across many tasks.
        """
        prefixes = materialize(lookup_df.select("prefix").dropna())
        find_locations = partial(_find_record_locations, self.folder, self._shards)
        location_schema = "name string, offset bigint, length bigint"
        locations = materialize(
            map_partitions(
                _range_partition_and_sort(prefixes), find_locations, location_schema
            ).distinct()
        )
        read_partition = partial(_read_pages, self.folder, self._shards)
        page_schema = ", ".join(map(" ".join, _PAGE_COLUMNS.items()))
        return map_partitions(
            _range_partition_and_sort(locations, _estimate_read_tasks(locations)),
            read_partition,
            page_schema,
        )


def _with_canonical_page(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the canonical page's ID and URL to each page with a duplicated payload."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    valid_pages = pages.select(col("page_id").cast("bigint"), "url", payload).dropna(
        subset="page_id"
    )
    valid_pages = deduplicate_by_key(valid_pages, "page_id", "payload", "url")
    hashed_pages = valid_pages.withColumn("digest", unhex(sha2("payload", 256)))
    canonical_pages = (
        hashed_pages.filter(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.max(struct("page_id", "url")).alias("original"),
        )
        .filter("copies > 1")
        .selectExpr(
            "digest", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    return hashed_pages.join(
        materialize_for_join(canonical_pages), "digest", "left"
    ).drop("digest")


def _range_partition_and_sort(
    df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    partitioned_df = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *df.columns
    )
    return partitioned_df.sortWithinPartitions(*df.columns)


def _estimate_read_tasks(locations: DataFrame) -> int:
    """Estimate the task count from the bytes to read, as the size of ``locations`` is a poor proxy."""
    compressed_bytes = locations.select(F.sum("length")).first()[0] or 0
    return max(
        locations.sparkSession.sparkContext.defaultParallelism,
        compressed_bytes // 2**27,
    )


def _capture_key(url: str | None, page_id: int) -> str:
    return f"{url_key(url)} {page_id} "


def _build_lookup_prefixes(
    lookup_df: DataFrame, key_fn: Callable[..., str]
) -> DataFrame:
    def build_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        return (
            {"prefix": [key_fn(*row) for row in iter_rows([batch])]}
            for batch in batches
        )

    return map_partitions(lookup_df, build_prefixes, "prefix string")


def _write_files(
    crawl: Crawl, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    def write_and_index(pages: Iterator[tuple]) -> Iterator[str]:
        for first_page in pages:
            with GzipMemberWriter(f"{crawl.name}/warc", ".warc.gz") as writer:
                writer.append(crawl.file_record(writer.name))
                for page_id, url, payload, original_id, original_url in chain(
                    [first_page], pages
                ):
                    is_revisit = original_id not in (None, page_id)
                    original = (
                        Capture(original_id, target_uri(original_url))
                        if is_revisit
                        else None
                    )
                    record = crawl.page_record(
                        Capture(page_id, target_uri(url)), payload, original
                    )
                    offset, length = writer.append(record)
                    yield f"{_capture_key(url, page_id)}{writer.name} {offset} {length}"
                    if writer.size >= limit:
                        break

    return (
        {"line": lines}
        for lines in batched(write_and_index(iter_rows(batches)), OUTPUT_ROWS)
    )


def _location(line: str) -> tuple[str, int, int]:
    _, _, file_name, offset, length = line.split(" ")
    return file_name, int(offset), int(length)


def _find_record_locations(
    folder: str, shards: Sequence[Extent], batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    index = IndexReader(f"{folder}/index", shards)
    locations = (
        _location(line)
        for (prefix,) in iter_rows(batches)
        for line in index.lines(prefix)
    )
    return (
        rows_to_columns(["name", "offset", "length"], rows)
        for rows in batched(locations, OUTPUT_ROWS)
    )


def _read_pages(
    folder: str, shards: Sequence[Extent], batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    index = IndexReader(f"{folder}/index", shards)
    reader = GzipMemberReader(f"{folder}/warc")

    @lru_cache(8)
    def read_response(uri: str, page_id: int) -> Record:
        (line,) = index.lines(_capture_key(uri, page_id))
        return parse_record(reader.read(*_location(line)))

    pages, buffered_bytes = [], 0
    for location in iter_rows(batches):
        fields, payload = parse_record(reader.read(*location))
        record_type, refers_to = fields["WARC-Type"], None
        if record_type == "revisit":
            refers_to = int(fields[REFERS_TO_PAGE_ID])
            payload = read_response(
                fields["WARC-Refers-To-Target-URI"], refers_to
            ).payload
        digest = payload_digest(payload)
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise CorruptRecordError(
                f"the payload at {location} doesn't match its digest"
            )
        page_id, url = int(fields[PAGE_ID]), fields["WARC-Target-URI"]
        pages.append((page_id, url, record_type, refers_to, digest, payload))
        buffered_bytes += len(payload)
        if buffered_bytes >= BATCH_BYTES or len(pages) >= OUTPUT_ROWS:
            yield rows_to_columns(_PAGE_COLUMNS, pages)
            pages, buffered_bytes = [], 0
    if pages:
        yield rows_to_columns(_PAGE_COLUMNS, pages)
