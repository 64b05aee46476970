"""Multi-member gzip files that tasks write and read by byte range on the shared file system.

Spark's readers and writers don't expose byte offsets, so this module uses Arrow file systems,
which read their credentials from the executor's environment.
"""

import uuid
import zlib
from functools import lru_cache
from typing import Self

import pyarrow as pa
import pyarrow.fs as pafs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_MAX_OPEN_FILES = 16


class GzipMemberWriter:
    """Writes gzip members to a new file with a random ``name``, so task attempts never collide.

    A file is considered committed only once its task has succeeded and a table references it.
    """

    def __init__(self, folder: str, suffix: str) -> None:
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = fs.open_output_stream(
            f"{path}/{self.name}", None, buffer_size=2**20
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as its own gzip member and return the member's offset and length."""
        length = self._stream.write(
            zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        )
        self.size += length
        return self.size - length, length


class GzipMemberReader:
    """Reads gzip members by byte range from a folder's files, with an LRU cache of open handles."""

    def __init__(self, folder: str) -> None:
        self._system, self._path = _resolve_filesystem(folder)
        self._file = lru_cache(_MAX_OPEN_FILES)(self._open)

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress one gzip member."""
        return zlib.decompress(self._file(name).read_at(length, offset), _GZIP_WBITS)

    def _open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder.removeprefix("file:"))
