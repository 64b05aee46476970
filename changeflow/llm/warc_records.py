"""Serialization and parsing of WARC 1.1 (ISO 28500) records for captured pages."""

import base64
import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# Extension header fields that store page IDs from the source table.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptRecordError(ValueError):
    """Raised when a WARC record is malformed or fails digest verification."""


class Capture(NamedTuple):
    """A captured page's ID and escaped URL."""

    page_id: int
    uri: str


class Record(NamedTuple):
    """A parsed record's WARC header fields and HTTP payload. Revisits have an empty payload."""

    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Crawl:
    """Builds the WARC records for one crawl, using ``name`` to namespace the record IDs."""

    name: str
    date: str

    def file_record(self, file_name: str) -> bytes:
        """Build the ``warcinfo`` record that starts a WARC file."""
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        return self._record(
            "warcinfo", file_name, fields, b"format: WARC File Format 1.1\r\n"
        )

    def page_record(
        self, page: Capture, payload: bytes, original: Capture | None
    ) -> bytes:
        """Build a response record, or a revisit record if ``original`` stores the same payload."""
        fields = {
            "WARC-Target-URI": page.uri,
            PAGE_ID: page.page_id,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        http_header = _encode_header("HTTP/1.1 200 OK", http_fields)
        if original is None:
            return self._record("response", page.page_id, fields, http_header + payload)
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(original.page_id),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": self.date,
            REFERS_TO_PAGE_ID: original.page_id,
        }
        return self._record(
            "revisit", page.page_id, fields | revisit_fields, http_header
        )

    def _record(
        self, record_type: str, key: int | str, fields: dict[str, object], block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": self.date,
        }
        header = _encode_header(
            _VERSION, common_fields | fields | {"Content-Length": len(block)}
        )
        return header + block + _BLANK_LINE

    def _record_id(self, key: int | str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.name}#{key}').urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_record(raw: bytes) -> Record:
    """Parse bytes that contain exactly one WARC record."""
    header, _, rest = raw.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name: value for name, _, value in (line.partition(": ") for line in lines)
    }
    length = int(fields.get("Content-Length", -1))
    if version != _VERSION or rest[length:] != _BLANK_LINE:
        raise CorruptRecordError(f"not a whole WARC record: {raw[:80]!r}")
    return Record(fields, rest[:length].partition(_BLANK_LINE)[2])


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE
