"""Writing web pages to WARC archives and reading them back as a stream.

Each record is one gzip member. The writer stores equal payloads once: later
copies become ``revisit`` records that refer to the first. The reader takes an
archive in small pieces, decompresses member by member, cuts header and block by
their declared lengths and compares the payload with its digest.

Archives are written through ``pyarrow.fs`` into a folder that all executors
share. A task names its archive anew at every attempt, and only archives of
finished tasks are listed, so a lost executor leaves no half archive behind in
the list.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.session import work_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
GZIP = 16 + zlib.MAX_WBITS
LISTED = "path string, records long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "intact boolean, payload binary")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's head only."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + END + block + END


def members(stream: BinaryIO, piece: int = 1 << 16) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    data = stream.read(piece)
    while data:
        unzip, parts = zlib.decompressobj(GZIP), []
        while not unzip.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unzip.decompress(data))
            data = unzip.unused_data if unzip.eof else stream.read(piece)
        yield b"".join(parts)
        data = data or stream.read(piece)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parse(data: bytes, with_payload: bool = True) -> dict:
    """The fields of one record; ``intact`` is false if its lengths or its digest don't fit."""
    head, _, rest = data.partition(END)
    warc = _fields(head)
    length = int(warc["content-length"])
    http_head, _, payload = rest[:length].partition(END)
    size = int(_fields(http_head)["content-length"])
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    framed = rest[length:] == END
    if warc["warc-type"] == "response":
        found = hashlib.sha256(payload).hexdigest()
        intact, digest, size = framed and found == digest and len(payload) == size, found, len(payload)
    else:
        intact, payload = framed and not payload, None
    return {"page_id": _page_id(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
            "refers_to": _page_id(warc.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest,
            "intact": intact, "payload": payload if with_payload else None}


def _with_first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest id with the same payload, where that is another page's."""
    payload = F.coalesce("html", F.lit(""))
    digests = written(pages.filter(F.octet_length(payload) >= min_bytes)
                      .select("id", F.sha2(payload, 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = written(digests.join(firsts, "digest").filter("id != first")
                     .select(F.col("id").alias("copy_id"), F.col("digest").alias("copy_digest"), F.col("first").alias("refers_to"))
                     .distinct(), "copies")
    return (pages.join(copies, (F.col("id") == F.col("copy_id")) & (F.sha2(payload, 256) == F.col("copy_digest")), "left")
            .select("id", "url", "html", "refers_to"))


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of an address and the path in it. Spark's names for S3 (``s3a``, ``s3n``) are ``s3`` to Arrow."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record and return the list of archives (``path``, ``records``).

    Pages with equal payloads of at least ``min_revisit_bytes`` are stored once,
    under the smallest id; the others become revisits. A null html is an empty
    payload, a null url is left out, a null id stays null and is never referred
    to. Repeated rows give repeated records. An empty table gives no archive.
    Ids are integers. Other columns are not read.
    """
    folder = work_dir(pages.sparkSession, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        out, count, path = None, 0, f"{root}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                zip_ = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                data = record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                out.write(zip_.compress(data) + zip_.flush())
                count += 1
        if out is not None:
            out.close()
            name = f"{folder}/{path.rpartition('/')[2]}"
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})

    pages = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return written(_with_first_copies(pages, min_revisit_bytes).mapInArrow(run, LISTED), "warc-list")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives in column ``path``, one row each; archives are read side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])
        for batch in batches:
            for uri in batch.column(0):
                store, path = file_system(uri.as_py())
                with store.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for data in members(stream):
                        rows.append(parse(data, with_payload))
                        held += len(data) if with_payload else 500
                        if held > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    count = max(1, archives.count())
    return archives.select("path").repartitionByRange(count, "path").mapInArrow(run, RECORD)
