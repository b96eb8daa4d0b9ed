"""Derived WARC records: metadata and plain text of captured responses.

Each response gives a metadata record with the source's headers, digests and links, and, if it holds text, a conversion
record with that text. Both refer to the response by its record id and repeat its address and date. Their own ids follow
from the response's id, so building them again gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.template_extraction import blocks

DERIVED = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "source_payload_digest string, source_block_digest string, source_headers map<string,string>, block_digest string, content_length bigint, block string, record binary"
)

_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)')", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_headers(data: bytes) -> tuple[str, dict[str, str], bytes] | None:
    """First line, headers and the rest of a WARC record or HTTP message; None if it has no blank line."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not gap:
        return None
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            key = name.strip().lower()
            headers[key] = f"{headers[key]}, {value.strip()}" if key in headers else value.strip()
    return first, headers, rest


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _unchunked(payload: bytes) -> bytes:
    """The body of a message sent in chunks; what doesn't follow the format is given as it is."""
    parts, at = [], 0
    while True:
        end = payload.find(b"\r\n", at)
        size = payload[at:end].partition(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]{1,12}", size):
            return b"".join(parts) if parts else payload
        if not int(size, 16):
            return b"".join(parts)
        parts.append(payload[end + 2 : end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)


def _inflated(payload: bytes, windows: tuple[int, ...]) -> bytes | None:
    """Undo gzip or deflate, also of a body that is cut off; None if it is neither."""
    for window in windows:
        parts, rest = [], payload
        try:
            while rest:
                unpack = zlib.decompressobj(window)
                parts.append(unpack.decompress(rest))
                rest = unpack.unused_data
        except zlib.error:
            if not parts:
                continue
        return b"".join(parts)
    return None


def plain_body(payload: bytes, http: dict[str, str]) -> bytes | None:
    """The body of an HTTP message without chunk sizes and compression; None if it is compressed in another way.

    Some archives store bodies already decoded but keep their headers, so a body that isn't what they say is left as it is.
    """
    if "chunked" in http.get("transfer-encoding", "").lower():
        payload = _unchunked(payload)
    for coding in reversed([c.strip().lower() for c in http.get("content-encoding", "").split(",")]):
        if coding in ("gzip", "x-gzip", "deflate"):
            unpacked = _inflated(payload, (31,) if "gzip" in coding else (15, -15))
            payload = payload if unpacked is None else unpacked
        elif coding not in ("", "identity") and b"<" not in payload[:200]:
            return None
    return payload


def _decoded(payload: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type.encode()) or _CHARSET.search(payload[:1024])
    try:
        return payload.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive_records(record: bytes) -> Iterator[tuple]:
    """The rows of DERIVED for one WARC record; none unless it is a whole HTTP response with an id."""
    parsed = split_headers(record)
    if not parsed or not parsed[0].startswith("WARC/") or parsed[1].get("warc-type", "").lower() != "response" or "warc-record-id" not in parsed[1]:
        return
    _, source, rest = parsed
    size = source.get("content-length", "")
    block = rest[: int(size)] if size.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    message = split_headers(block)
    if not message:
        return
    status, http, payload = message
    content_type = http.get("content-type", "")
    markup = "html" in content_type.lower() or not content_type
    body = plain_body(payload, http) if markup or content_type.lower().startswith("text/") else None
    text = _decoded(body, content_type) if body else ""
    digests = source.get("warc-payload-digest") or digest(payload), source.get("warc-block-digest") or digest(block)
    fields = [f"source-status: {status}", *(f"source-header-{name}: {value}" for name, value in http.items()), f"source-payload-digest: {digests[0]}", f"source-block-digest: {digests[1]}"]
    fields += [f"outlink: {(a or b).strip()}" for a, b in _LINK.findall(text)] if markup else []
    derived = [("metadata", "application/warc-fields", "\r\n".join([*fields, ""]))]
    if markup and text:
        text = "\n".join(line for _, _, line in blocks(text))
    if text:
        derived.append(("conversion", "text/plain; charset=UTF-8", text))
    for kind, its_type, content in derived:
        own, data = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + kind)}>", content.encode("utf-8", "replace")
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source["warc-record-id"], "WARC-Target-URI": source.get("warc-target-uri"),
            "WARC-Date": source.get("warc-date"), "WARC-Block-Digest": digest(data), "Content-Type": its_type,
        }
        yield (
            own, kind, source["warc-record-id"], source.get("warc-target-uri"), source.get("warc-date"), its_type, *digests,
            list(http.items()), headers["WARC-Block-Digest"], len(data), data.decode(), write_record(headers, data),
        )


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, number = pa.string(), pa.int64()
    types = [*[text] * 8, pa.map_(text, text), text, number, text, pa.binary()]
    names = [column.split()[0] for column in DERIVED.split(", ")]
    for batch in batches:
        for begin in range(0, len(batch), 500):
            rows = [row for record in batch["record"][begin : begin + 500] for row in derive_records(record.as_py())]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def build_derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records for WARC response records, given whole as binary values; columns as in DERIVED.

    `record` is the derived record as bytes, ready to be written to a WARC file, and `block` its content. Digests that
    the source lacks are computed. Null values, records that are no responses or have no id, and cut-off headers give no
    rows; a response without text gives metadata only. Chunked, gzip and deflate bodies are decoded for their text and links,
    while digests are of the body as it was sent; bodies in other encodings give metadata only. Repeated records give repeated rows. Other columns are ignored.
    """
    return records.where(F.col(record_col).isNotNull()).select(F.col(record_col).alias("record")).mapInArrow(_derive, DERIVED)
