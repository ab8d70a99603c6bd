"""Derives metadata and plain-text records from the responses in WARC files.

Each HTTP response gives two records that refer to it: a ``metadata`` record
with the response's own headers and digests as JSON, and a ``conversion`` record
with the plain text of the page.  Their ids follow from the response's id, so a
job that runs again makes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .html import parse, texts
from .storage import written

Headers = list[tuple[str, str]]
RECORD = "type string, record_id string, refers_to string, target_uri string, date string, block_digest string, record binary"
_HEAD_BYTES = 1024


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_head(data: bytes) -> tuple[str, Headers, bytes]:
    """First line, header fields and the rest of a WARC record or an HTTP message."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = [line.partition(":") for line in lines if ":" in line]
    return first, [(name.strip(), value.strip()) for name, _, value in fields], rest


def first_value(headers: Headers, name: str) -> str | None:
    return next((value for key, value in headers if key.lower() == name.lower()), None)


def inflated(body: bytes) -> bytes | None:
    """A body of gzip, zlib or raw deflate data, up to where it breaks off; None if it is neither."""
    for form in (47, -15):  # with a header, or without
        parts, left = [], body
        try:
            while left:  # a body may consist of several gzip members
                member = zlib.decompressobj(form)
                parts.append(member.decompress(left))
                left = member.unused_data
        except zlib.error:  # bytes after the last member are padding
            pass
        if parts or not body:
            return b"".join(parts)
    return None


def payload(headers: Headers, body: bytes) -> tuple[bytes, str | None]:
    """An HTTP body without its transfer and content encodings, and the first encoding that could not be taken off, if any."""
    if "chunked" in (first_value(headers, "Transfer-Encoding") or "").lower():
        parts, left = [], body
        while match := re.match(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n", left):
            size = int(match[1], 16)
            parts.append(left[match.end() : match.end() + size])
            left = left[match.end() + size + 2 :]
            if not size:
                break
        body = b"".join(parts) if parts else body
    encodings = [e.strip() for e in (first_value(headers, "Content-Encoding") or "").lower().split(",")]
    for encoding in reversed([e for e in encodings if e not in ("", "identity", "none")]):  # the last one was put on last
        plain = inflated(body) if encoding in ("gzip", "x-gzip", "deflate") else None
        if plain is None:
            return body, encoding
        body = plain
    return body, None


def decoded(headers: Headers, body: bytes) -> str:
    """A page as text, by the character set that its header or its first bytes name, else UTF-8."""
    named = re.search(r"charset=[\"']?([\w-]+)", first_value(headers, "Content-Type") or "", re.I)
    named = named or re.search(r"charset=[\"']?([\w-]+)", body[:_HEAD_BYTES].decode("ascii", "replace"), re.I)
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, UnicodeError):  # some names stand for no character set at all
        return body.decode("utf-8", "replace")


def build_record(kind: str, record_id: str, fields: Headers, block: bytes) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derivatives(record: bytes) -> Iterator[dict]:
    """The metadata and the conversion record of one response record; nothing for records of other types."""
    first, warc, rest = split_head(record)
    if not first.startswith("WARC/") or first_value(warc, "WARC-Type") != "response":
        return
    length = first_value(warc, "Content-Length") or ""
    block = rest[: int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")
    source, uri = first_value(warc, "WARC-Record-ID") or f"<urn:sha1:{digest(block)[5:]}>", first_value(warc, "WARC-Target-URI")
    date = first_value(warc, "WARC-Date")
    status, http, body = split_head(block)
    body, unknown = payload(http, body)
    about = {
        "warc": warc,
        "http": {"status": status, "headers": http},
        "block_digest": first_value(warc, "WARC-Block-Digest") or digest(block),
        "payload_digest": first_value(warc, "WARC-Payload-Digest") or digest(body),
        "payload_length": len(body),
        "not_decoded": unknown,
    }
    content_type = first_value(http, "Content-Type") or "text/html"
    page = decoded(http, body) if not unknown and content_type.lower().startswith(("text/", "application/xhtml")) else ""
    plain = "\n".join(texts(parse(page))) if "html" in content_type.lower() else page
    for kind, mime, block in (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode()),
        ("conversion", "text/plain; charset=utf-8", plain.encode("utf-8", "replace")),
    ):
        record_id, own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>", digest(block)
        fields = [("WARC-Refers-To", source), ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Block-Digest", own)]
        fields = [(name, value) for name, value in fields if value is not None] + [("Content-Type", mime)]
        yield {
            "type": kind,
            "record_id": record_id,
            "refers_to": source,
            "target_uri": uri,
            "date": date,
            "block_digest": own,
            "record": build_record(kind, record_id, fields, block),
        }


def derive(records: DataFrame) -> DataFrame:
    """The derived records of every response in ``records(record)``, beside the other columns of its row.

    ``record`` holds one whole WARC record.  Records of other types, null and
    unreadable ones give no rows; repeated ones give equal rows.  Responses
    that are not text, or in an encoding that is not gzip or deflate, give an
    empty conversion; the metadata then name that encoding.  Columns that have the name of
    a result column are replaced.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(n, pa.binary() if n == "record" else pa.string()) for n in names]))
        for batch in batches:
            yield pa.array([[*derivatives(record)] if record else [] for record in batch.to_pylist()], kind)

    found = F.arrow_udf(run, f"array<struct<{RECORD.replace(' ', ': ').replace(',:', ',')}>>")("record")
    others = [c for c in records.columns if c.lower() not in names]
    return records.select(*others, F.inline(found))


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records(record)`` to gzipped WARC files, one per task; returns their names and numbers of records.

    Only the returned files count: a task that ran twice has left another one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for record in batch.column(0).to_pylist():
                    out.write(gzip.compress(record, mtime=0))
                    n += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [n]})

    return written(records.select("record").mapInArrow(run, "file string, records long"), "warc_files")
