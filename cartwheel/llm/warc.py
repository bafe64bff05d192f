"""Web pages as WARC archives, and back.

Pages are range-sorted by page_id, each range is written as files that roll
over at a compressed size, and a manifest lists the complete files. Headers,
record ids and digests are computed from the page itself and the capture date
is a parameter, so writing the same pages again gives the same archives.

A payload of at least `min_revisit_bytes` that several pages share is stored
once, with the smallest page_id; the others become revisit records that name
it. Payloads are compared by SHA-256.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.shared_files import committed_file, open_store
from cartwheel.operators.lineage import checkpointed

_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_READ_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Pages with their digest and the page they refer to, range-sorted by page_id."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    page = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = page.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(first, "digest").where("page_id > refers_to").distinct()
    # the notes on revisits are few and narrow; sorted in among the pages, they spare a second shuffle of all payloads
    noted = page.withColumns({"refers_to": F.lit(None).cast("long"), "page": F.lit(True)}).unionByName(
        revisits.withColumn("page", F.lit(False)), allowMissingColumns=True
    )
    same = Window.partitionBy("page_id", "digest")
    return (
        noted.repartitionByRange("page_id")
        .withColumn("refers_to", F.max("refers_to").over(same))
        .where("page")
        .select("page_id", "url", "digest", "refers_to", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), F.octet_length("payload").alias("size"))
        .sortWithinPartitions("page_id", "digest")
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _record(row: dict, date: str) -> bytes:
    """One record: WARC headers, then the HTTP response with or without its payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["page_id"], row["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _record_id(row["refers_to"], row["digest"]) if revisit else None,
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, file_bytes: int = 256 << 20, date: str = "2026-01-01T00:00:00Z", min_revisit_bytes: int = 100) -> DataFrame:
    """Write page_id, url and html (UTF-8; null: empty) of every row as gzipped WARC files below `folder`.

    Returns the manifest: file, records, bytes. Only files in the manifest
    belong to the archive. Copies of the page with the smallest id stay
    responses if they repeat that id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, batch.num_rows, 64) for row in batch.slice(part, 64).to_pylist())
        row, part = next(rows, None), 0
        while row is not None:
            name, records, size = f"pages-{TaskContext.get().partitionId():06d}-{part:04d}.warc.gz", 0, 0
            with committed_file(folder, name) as put:
                while row is not None and size < file_bytes:
                    gzip = zlib.compressobj(6, wbits=31)  # a member for each record, so that readers can seek
                    member = gzip.compress(_record(row, date)) + gzip.flush()
                    put(member)
                    records, size, row = records + 1, size + len(member), next(rows, None)
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records], "bytes": [size]})
            part += 1

    return checkpointed(_with_revisits(pages, min_revisit_bytes).mapInArrow(write, "file string, records long, bytes long"))


def read_warc(manifest: DataFrame) -> DataFrame:
    """Records of the listed files: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Revisits carry size and digest of the payload that they refer to, and no
    payload. A payload that doesn't match its digest is an error.
    """
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(_read_files, _RECORD)


def _members(file: str) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one by one."""
    store, path = open_store(file)
    with store.open_input_stream(path, compression=None) as source:
        data, member, out = source.read(_READ_BYTES), zlib.decompressobj(wbits=31), []
        while data:
            out.append(member.decompress(data))
            data = member.unused_data
            if member.eof:
                yield b"".join(out)
                member, out = zlib.decompressobj(wbits=31), []
            data = data or source.read(_READ_BYTES)
        if out:
            raise ValueError(f"{file} ends within a record")


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for file in batch.column("file").to_pylist():
            rows, size = [], 0
            for record in _members(file):
                rows.append(_parse(record))
                size += len(record)
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
