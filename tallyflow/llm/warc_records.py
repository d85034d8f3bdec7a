"""Render, parse and validate single WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

from tallyflow.llm.zstd_frames import InvalidArchive

BLANK_LINE = b"\r\n\r\n"

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
# Fields required exactly once in every record, with the patterns their values must match.
_MANDATORY_FIELDS = {
    "warc-record-id": re.compile(r"<[A-Za-z][A-Za-z0-9+.-]*:[^\s<>]+>"),
    "warc-type": re.compile(r"[A-Za-z0-9_-]+"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
# Additional required fields for each record type.
_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": (
        "warc-target-uri",
        "warc-segment-number",
        "warc-segment-origin-id",
    ),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HTTP_LENGTH = re.compile(rb"\ncontent-length:[ \t]*([0-9]{1,18})\s", re.IGNORECASE)


class Record(NamedTuple):
    """A validated WARC record. For a revisit, the size and digest describe the referenced payload, if declared."""

    headers: dict[str, str]
    payload: bytes
    payload_bytes: int | None
    payload_sha1: str | None


def labelled_sha1(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format commonly used in WARC headers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def render_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a WARC record, adding the length and digest of ``block`` to its headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_sha1(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse and validate bytes that must contain exactly one record. Header names are lowercased."""
    raw_headers, _, rest = data.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    content_length = int(headers["content-length"])
    block = rest[: -len(BLANK_LINE)]
    if not rest.endswith(BLANK_LINE):
        raise InvalidArchive("the record does not end with a blank line")
    if len(block) != content_length:
        raise InvalidArchive(
            f"content-length is {content_length} but the block has {len(block)} bytes"
        )
    _check_digest(headers, "warc-block-digest", block)

    http_headers = b""
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers = (
            block[: separator.end()]
            if (separator := _HTTP_HEAD_END.search(block))
            else block
        )
    payload = block[len(http_headers) :]
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        algorithm, digest = _parse_digest(headers, "warc-payload-digest")
        return Record(
            headers,
            payload,
            length_match and int(length_match[1]),
            digest if algorithm == "sha1" else None,
        )
    # Skip the check for truncated, segmented or transfer-encoded payloads, whose digest is not of the stored bytes.
    if not (
        headers.keys() & {"warc-truncated", "warc-segment-number"}
        or b"\ntransfer-encoding:" in http_headers.lower()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload, len(payload), hashlib.sha1(payload).hexdigest())


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, _, fields = raw_headers.partition(b"\r\n")
    if version not in _VERSIONS:
        raise InvalidArchive("the record does not start with a WARC version")
    headers: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(" ", fields.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (field_match := _FIELD.fullmatch(line)):
            raise InvalidArchive(f"malformed header line {line[:80]!r}")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        # Values of a repeated field are comma-joined, so a repeated mandatory field fails its pattern check.
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (
        *_MANDATORY_FIELDS,
        *_FIELDS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if name not in headers:
            raise InvalidArchive(f"{name} is missing")
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(headers[name]):
            raise InvalidArchive(f"{name} is malformed")
    return headers


def _check_digest(headers: Mapping[str, str], field: str, data: bytes) -> None:
    algorithm, digest = _parse_digest(headers, field)
    if digest is not None and digest != hashlib.new(algorithm, data).hexdigest():
        raise InvalidArchive(f"{field} does not match")


def _parse_digest(headers: Mapping[str, str], field: str) -> tuple[str, str | None]:
    """Parse a Base32 or Base16 digest header into (algorithm, hex digest). The digest is None for unknown algorithms."""
    algorithm, _, value = headers.get(field, "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return algorithm, None
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, value
    try:
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError:
        raise InvalidArchive(f"{field} is malformed") from None
