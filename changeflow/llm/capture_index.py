"""A two-level index of web captures, laid out like a ZipNum CDX index.

Each capture is an ASCII line that starts with its URL key. Keys reverse the host labels, so a page,
a path or a whole domain maps to a contiguous range of sorted lines. Spark range-partitions and
sorts the lines into shards. Each shard is a file of compressed blocks followed by a sparse block
directory holding the first line of each block. A lookup binary-searches the directory and reads
only the blocks that may overlap its range.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.blobs import GzipMemberReader, GzipMemberWriter
from changeflow.llm.tasks import Arrays, map_partitions, iter_rows

LINES_PER_BLOCK = 1_000
_SHARD_SCHEMA = "first_line string, name string, offset bigint, length bigint"
_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?(?P<host>[^/?#:]*)(?P<port>[^/?#]*)"
    r"(?P<path>[^?#]*)(?:\?(?P<query>[^#]*))?"
)


class Extent(NamedTuple):
    """The file location of a block or shard directory, and the first line it covers."""

    first_line: str
    name: str
    offset: int
    length: int


def target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII, or return ``about:blank`` if it is missing."""
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``https://www.Example.org/a?y&x#top`` is ``org,example)/a?x&y``."""
    parts = _URL.match(target_uri(url).lower())
    host = ",".join(reversed(parts["host"].strip(".").split(".")))
    port = "" if parts["port"] in (":80", ":443") else parts["port"]
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'] or '/'}{query}"


def write_index(
    lines: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of the ``line`` column to a new folder, one shard per range partition."""
    sorted_df = lines.repartitionByRange("line").sortWithinPartitions("line")
    shards = map_partitions(
        sorted_df, partial(_write_shard, folder, lines_per_block), _SHARD_SCHEMA
    )
    shards.write.parquet(f"{folder}/shards")


def read_shards(spark: SparkSession, folder: str) -> list[Extent]:
    """Return the index's sorted shard extents, at most one per shuffle partition of the writer."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    return sorted(Extent(*shard) for shard in shards.collect())


class IndexReader:
    """A per-task caching index reader. Sorted lookups read each directory and block once."""

    def __init__(self, folder: str, shards: Sequence[Extent]) -> None:
        self._files = GzipMemberReader(folder)
        self._shards = shards
        self._directory = lru_cache(8)(self._read_directory)
        self._block = lru_cache(32)(self._read_block)

    def lines(self, prefix: str) -> Iterator[str]:
        """Yield the lines that start with ``prefix``, in sorted order."""
        for shard in _extents_for_prefix(self._shards, prefix):
            for block in _extents_for_prefix(self._directory(shard), prefix):
                lines = self._block(block)
                yield from lines[
                    bisect_left(lines, prefix) : bisect_left(
                        lines, _prefix_upper_bound(prefix)
                    )
                ]

    def _read_directory(self, shard: Extent) -> list[Extent]:
        blocks = json.loads(self._files.read(shard.name, shard.offset, shard.length))
        return [
            Extent(first_line, shard.name, *byte_range)
            for first_line, *byte_range in blocks
        ]

    def _read_block(self, block: Extent) -> list[str]:
        return (
            self._files.read(block.name, block.offset, block.length)
            .decode()
            .splitlines()
        )


def _extents_for_prefix(extents: Sequence[Extent], prefix: str) -> Sequence[Extent]:
    start = bisect_left(extents, prefix, key=itemgetter(0))
    return extents[
        max(start - 1, 0) : bisect_left(
            extents, _prefix_upper_bound(prefix), key=itemgetter(0)
        )
    ]


def _prefix_upper_bound(prefix: str) -> str:
    return prefix + "\x80"


def _write_shard(
    folder: str, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    blocks = batched((line for (line,) in iter_rows(batches)), block_size)
    if (first := next(blocks, None)) is None:
        return
    with GzipMemberWriter(folder, ".cdx.gz") as writer:
        directory = [
            (block[0], *writer.append("".join(f"{line}\n" for line in block).encode()))
            for block in chain([first], blocks)
        ]
        offset, length = writer.append(json.dumps(directory).encode())
    yield {
        "first_line": first[:1],
        "name": [writer.name],
        "offset": [offset],
        "length": [length],
    }
