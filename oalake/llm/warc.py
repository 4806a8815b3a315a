"""Web archives: whole-file gzip streams rewritten with one gzip member per record and an index beside them."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oalake.llm.files import create, new_folder, opened
from oalake.llm.tables import partitions, stored

# Smaller payloads are archived in full even if they repeat.
LEAST_REVISIT_BYTES = 100

# A writing task starts a new archive after about this many bytes of payload.
ARCHIVE_BYTES = 128 << 20

RAW_LEVEL, MEMBER_LEVEL = 1, 5
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or with ``refers_to`` a revisit that has HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {RECORD_ID.format('' if page_id is None else page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
               f"WARC-Target-URI: {quote(url or 'urn:unknown', safe='%/:?#[]@!$&()*+,;=~-._')}",
               f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def headers_of(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The header lines up to the empty one, as read and by name; nothing at the end of the stream."""
    raw, found = b"", {}
    while line := stream.readline():
        raw += line
        if line == b"\r\n":
            break
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return raw, found


def normalise(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Rewrite an archive so that every record is a gzip member of its own; returns the number of records.

    The source is inflated once, as a stream; one record is in memory at a time.
    Each index line has a record's id, offset and length in the target.
    """
    offset = records = 0
    with gzip.GzipFile(fileobj=source) as plain:
        stream = io.BufferedReader(plain, 1 << 20)
        while True:
            head, headers = headers_of(stream)
            if not head:
                return records
            length = int(headers["content-length"])
            body = stream.read(length + 4)
            if len(body) != length + 4 or not body.endswith(b"\r\n\r\n"):
                raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
            member = gzip.compress(head + body, MEMBER_LEVEL, mtime=0)
            target.write(member)
            index.write(f"{headers['warc-record-id']} {offset} {len(member)}\n".encode())
            offset += len(member)
            records += 1


def read_record(member: bytes) -> dict:
    """What a response or revisit record says of its page; a response's payload is checked against its digest."""
    stream = io.BytesIO(gzip.decompress(member))
    _, warc = headers_of(stream)
    _, http = headers_of(stream)
    payload = stream.read()[:-4]
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    if warc["warc-type"] == "response" and (len(payload) != int(http["content-length"]) or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {warc['warc-record-id']} is damaged")

    def page(name: str) -> int | None:
        number = warc.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None
    return {"page_id": page("warc-record-id"), "payload_bytes": int(http["content-length"]), "payload_digest": digest,
            "record_type": warc["warc-type"], "refers_to": page("warc-refers-to")}


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one record per page into whole-file gzip archives; returns their addresses (``archive``).

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id
    is archived in full; the others refer to it.
    """
    folder = new_folder(pages.sparkSession, "warc-raw")
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = stored(known.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-repeats")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = known.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, packed, size = [], None, 0
        for batch in batches:
            for page_id, url, text, digest, earlier in zip(*(c.to_pylist() for c in batch.columns)):
                if packed is None:
                    address, file = create(folder, ".warc.gz")
                    packed, size = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=RAW_LEVEL, mtime=0), 0
                payload = text.encode()
                packed.write(record(page_id, url, payload, digest, earlier))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    packed.close(), file.close(), done.append(address)
                    packed = None
        if packed is not None:
            packed.close(), file.close(), done.append(address)
        yield pa.RecordBatch.from_pydict({"archive": pa.array(done, pa.string())})

    return stored(rows.mapInArrow(write, "archive string"), "warc-raw-list")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Give every archive one gzip member per record; returns ``archive`` and ``index`` addresses."""
    folder = new_folder(archives.sparkSession, "warc")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                (archive, target), (index, lines) = create(folder, ".warc.gz"), create(folder, ".idx")
                with opened(raw) as source, target, lines:
                    normalise(source, target, lines)
                yield pa.RecordBatch.from_pydict({"archive": [archive], "index": [index]})

    spread = archives.select("archive").repartition(partitions(archives.sparkSession))
    return stored(spread.mapInArrow(rewrite, "archive string, index string"), "warc-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each read at the place its index names."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for archive, index in zip(*(c.to_pylist() for c in batch.columns)):
                with opened(index) as lines, opened(archive) as file:
                    places = [line.split()[-2:] for line in lines.read().decode().splitlines()]
                    rows = []
                    for offset, length in places:
                        file.seek(int(offset))
                        rows.append(read_record(file.read(int(length))))
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("archive", "index").repartition(partitions(archives.sparkSession))
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive every page, normalise the archives and read them back.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns one
    row per input row: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` (``response`` or ``revisit``) and ``refers_to``.

    NULL html is an empty payload, a NULL url becomes ``urn:unknown``.  Rows that
    repeat the smallest id of equal payloads are all responses.  A page without an
    id refers to the smallest id if there is one.  An empty table gives an empty
    result.
    """
    return read_archives(normalise_archives(write_archives(pages)))
