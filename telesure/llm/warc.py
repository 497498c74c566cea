"""Web pages in WARC archives: one gzip member per record, read in sequence.

Equal payloads are stored once: the page with the largest id is a response
record with the payload, the others are revisit records that point to it.
Writing tasks name their archives themselves, and only the list of archives
that finished tasks return counts, so a lost executor leaves no half archive
in the result.  Readers go through an archive in one pass, inflate it piece
by piece and never hold more than they are asked to return.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import write_stage

_PIECE = 1 << 18
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def page_uri(page_id: int | None) -> str:
    """The URI that names a page's record."""
    return f"{_PAGE}{'' if page_id is None else page_id}"


def payload_digest(digest: "hashlib._Hash") -> str:
    return base64.b32encode(digest.digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> Iterator[bytes]:
    """One record in pieces; with ``refers_to`` a revisit, which holds the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{page_uri(page_id)}>",
        "WARC-Target-URI": quote(url or page_uri(page_id), safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(hashlib.sha1(payload))}",
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    block = len(http) + (0 if refers_to else len(payload))
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(block)}
    yield "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()
    yield http
    if not refers_to:
        yield payload
    yield b"\r\n\r\n"


def write_record(out: BinaryIO, pieces: Iterator[bytes]) -> int:
    """Write a record as a gzip member of its own and return its compressed size."""
    z, size = zlib.compressobj(wbits=31), 0
    for piece in pieces:
        size += out.write(z.compress(piece))
    return size + out.write(z.flush())


class _Member(io.RawIOBase):
    """The inflated content of the next gzip member of a stream."""

    def __init__(self, stream: BinaryIO, rest: bytes):
        self._stream, self._data, self._z = stream, rest, zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._z.eof:
            data = self._data or self._stream.read(_PIECE)
            if not data:
                raise EOFError("the archive ends within a record")
            out = self._z.decompress(data, len(buffer))
            self._data = self._z.unused_data if self._z.eof else self._z.unconsumed_tail
            if out:
                buffer[: len(out)] = out
                return len(out)
        return 0

    @property
    def rest(self) -> bytes:
        """What was read from the stream beyond the end of the member."""
        return self._data


class Record(NamedTuple):
    fields: dict[str, str]  # names in lower case
    payload_bytes: int
    digest: str  # of the payload as read; as stated for a revisit
    intact: bool | None  # whether length and digest are as stated; null for a revisit
    payload: bytes | None


def _fields(member: BinaryIO) -> dict[str, str]:
    """Header lines up to the first empty one."""
    out = {}
    for line in iter(member.readline, b"\r\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon or not line.endswith(b"\r\n"):
            raise ValueError(f"not a header line: {line[:80]!r}")
        out[name.strip().lower()] = value.strip()
    return out


def _read_record(member: BinaryIO, keep_payload: bool) -> Record:
    version = member.readline()
    if not version.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {version[:80]!r}")
    fields = _fields(member)
    left, stated = int(fields["content-length"]), None
    if fields.get("content-type", "").startswith("application/http"):
        status = member.readline()
        start = io.BytesIO()
        for line in iter(member.readline, b"\r\n"):
            start.write(line)
        left -= len(status) + start.tell() + 2
        start.write(b"\r\n")
        start.seek(0)
        stated = _fields(start).get("content-length")
    digest, size, kept = hashlib.sha1(), 0, []
    while left:
        piece = member.read(min(left, _PIECE))
        if not piece:
            raise ValueError("a record is shorter than its content length")
        digest.update(piece)
        left, size = left - len(piece), size + len(piece)
        if keep_payload:
            kept.append(piece)
    if member.read() != b"\r\n\r\n":
        raise ValueError("a record does not end where its content length says")
    named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-type") == "revisit":
        return Record(fields, int(stated or 0), named, None, None)
    found = payload_digest(digest)
    intact = found == (named or found) and size == int(stated or size)
    return Record(fields, size, found, intact, b"".join(kept) if keep_payload else None)


def read_records(stream: BinaryIO, keep_payload: bool = False) -> Iterator[Record]:
    """All records of an archive in order; raises where one is cut off or wrongly framed."""
    rest = stream.read(_PIECE)
    while rest:
        raw = _Member(stream, rest)
        yield _read_record(io.BufferedReader(raw, _PIECE), keep_payload)
        rest = raw.rest or stream.read(_PIECE)


def _file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write every page as a WARC record under ``folder`` and list the archives: path, records, bytes.

    Of pages whose payloads are equal and have ``least_bytes`` or more, the
    one with the largest id holds the payload and the others revisit it.  An
    archive is closed once it has ``archive_bytes``.  Null pages have an empty
    payload; a null url is replaced by the record's own URI.  A null id comes
    after all others; rows that repeat id and payload are all responses.
    Other columns are ignored, and an empty table gives no archive.

    ``folder`` is shared by all executors.  Only listed archives are valid:
    a task that was repeated may have left others beside them.
    """
    stamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    copies = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    # Written, so that Spark knows its size when it chooses and splits the join.
    copies = write_stage(copies.where("n > 1").select("digest", "first"), "equal-pages")
    marked = rows.join(copies, "digest", "left").select("page_id", "url", "html", "first", F.expr("first is not null and not (page_id <=> first)").alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(folder)
        path = out = None
        records = size = 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.record_batch({"path": [f"{folder}/{path}"], "records": [records], "bytes": [size]})

        for b in batches:
            for page_id, url, payload, first, revisit in zip(*(b[c] for c in ("page_id", "url", "html", "first", "revisit"))):
                if out is None:
                    fs.create_dir(root, recursive=True)
                    path, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = fs.open_output_stream(f"{root}/{path}", compression=None)
                refers_to = page_uri(first.as_py()) if revisit.as_py() else None
                size += write_record(out, record_bytes(page_id.as_py(), url.as_py(), payload.as_py(), refers_to, stamp))
                records += 1
                if size >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return write_stage(marked.mapInArrow(write, "path string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per record of the archives listed in ``path``, each read by one task in one pass.

    Returns path, record_type, record_uri, target_uri, payload_bytes,
    payload_digest (SHA-1 in base32), refers_to_uri (null but for revisits),
    intact (whether length and digest are as the record states; null for
    revisits, which hold no payload) and payload (null unless
    ``keep_payload``).  A cut-off or wrongly framed archive fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            fs, name = _file_system(path)
            rows, held = [], 0
            with fs.open_input_stream(name, compression=None) as stream:
                for r in read_records(stream, keep_payload):
                    uris = [r.fields.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-target-uri", "warc-refers-to")]
                    rows.append((path, r.fields.get("warc-type"), *uris[:2], r.payload_bytes, r.digest, uris[2], r.intact, r.payload))
                    held += len(r.payload or b"")
                    if len(rows) == 10_000 or held >= 1 << 24:
                        yield _batch(rows)
                        rows, held = [], 0
            if rows:
                yield _batch(rows)

    paths = archives.select("path")
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(read, _RECORDS)


_RECORDS = (
    "path string, record_type string, record_uri string, target_uri string, payload_bytes long, "
    "payload_digest string, refers_to_uri string, intact boolean, payload binary"
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.binary()]
    names = [c.split()[0] for c in _RECORDS.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
