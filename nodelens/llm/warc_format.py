"""Serialization and parsing of WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa

MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
MALFORMED = "malformed"
TRUNCATED = "truncated"
WRONG_DIGEST = "wrong_digest"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "other_headers": pa.map_(pa.string(), pa.string()),
        "head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

_FIELD = re.compile(r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_BASE32_SHA1 = re.compile("sha1:[A-Z2-7]{32}")


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the encoding used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a complete WARC record. Header values must not contain line breaks."""
    header_lines = "".join([f"\r\n{name}: {value}" for name, value in headers.items()])
    return b"".join(
        [
            MAGIC,
            f"1{header_lines}\r\nContent-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse one file's bytes, split on ``MAGIC``, into ``RECORD_SCHEMA`` rows.

    The delimiter can also occur inside a record, so chunks are rejoined until the declared length is reached.
    Malformed data yields a row with ``problem`` set, and parsing resumes at the next ``MAGIC``.
    """
    chunks = iter(chunks)
    if (preamble := next(chunks, b"")).strip():
        yield {"payload": preamble, "problem": MALFORMED}
    for chunk in chunks:
        buffer = bytearray(MAGIC) + chunk
        while (
            BLANK_LINE not in buffer
            and not buffer.endswith(b"\n")
            and (next_chunk := next(chunks, None)) is not None
        ):
            buffer += MAGIC + next_chunk
        block_start = buffer.find(BLANK_LINE) + len(BLANK_LINE)
        if not (length_match := _CONTENT_LENGTH.search(buffer, 0, block_start)):
            yield {"payload": bytes(buffer), "problem": MALFORMED}
            continue
        block_end = block_start + int(length_match[1])
        while (
            len(buffer) < block_end and (next_chunk := next(chunks, None)) is not None
        ):
            buffer += MAGIC + next_chunk
        record = _parse_record(
            buffer[:block_start].decode(errors="replace"),
            bytes(buffer[block_start:block_end]),
        )
        yield record | {"problem": TRUNCATED} if len(buffer) < block_end else record
        if buffer[block_end:].strip():
            yield {"payload": bytes(buffer[block_end:]), "problem": MALFORMED}


def _parse_record(header: str, block: bytes) -> dict:
    fields = [
        (name.lower(), value.rstrip())
        for name, value in _FIELD.findall(_LINE_FOLD.sub(" ", header))
    ]
    headers = {
        name: value
        for name, value in fields
        if name not in ("warc-concurrent-to", "content-length")
    }
    content_type = headers.get("content-type", "").lower()
    head = b""
    payload = block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    record_type = headers.pop("warc-type", None)
    header_digest = headers.get("warc-payload-digest", "")
    digest = (
        compute_payload_digest(payload)
        if payload or record_type == "response"
        else None
    )
    mismatch = (
        record_type == "response"
        and _BASE32_SHA1.fullmatch(header_digest)
        and header_digest != f"sha1:{digest}"
    )
    return {
        "record_id": headers.pop("warc-record-id", None),
        "record_type": record_type,
        "target_uri": headers.pop("warc-target-uri", None),
        "date": headers.pop("warc-date", None),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.pop("warc-refers-to", None),
        "other_headers": headers,
        "head": head.decode(errors="replace"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "problem": WRONG_DIGEST if mismatch else None,
    }
