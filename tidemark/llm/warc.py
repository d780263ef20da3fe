"""Web archives written with an index, and read back through it.

Pages are written as WARC records, one gzip member each, so any record can be
read alone. The index, a table with each record's file, offset, length, URL
and payload digest, comes first in every read: the selected records are
sorted by place, neighbouring ones become one byte-range read, and nothing
else of the archives is touched.

Payloads of at least ``SMALLEST_SHARED`` bytes are stored once: of the pages
with equal payloads the one with the largest ``page_id`` is a response and
the others are revisits that name its record. A record's id holds the page's key and
payload digest. Pages with one key but different payloads have a record each, and so do
repeated rows, whose records are equal. A null page counts as empty; a null URL leaves the
header out. Null keys are written as responses. Further columns are ignored. An empty
table gives an empty index.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import create_folder, new_file, open_input, open_output, qualified
from tidemark.llm.workers import provide_package
from tidemark.sources.tables import ensure_checkpoint_dir

SMALLEST_SHARED = 1000
#: An archive file is closed once it is this long.
FILE_BYTES = 1 << 30
#: Reads are joined over gaps up to this long, and grow no longer than READ_BYTES (a longer record is read whole).
GAP_BYTES = 64 << 10
READ_BYTES = 16 << 20

_INDEX = (
    "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, "
    "file string, offset long, length long"
)
_INDEX_ARROW = pa.schema(
    [(n, {"long": pa.int64(), "string": pa.string()}[t]) for n, t in (c.split() for c in _INDEX.split(", "))]
)


def _payload() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def find_shared_payloads(pages: DataFrame) -> DataFrame:
    """``page_id``, payload ``digest`` and ``refers_to`` for every page whose payload another page's record holds.

    Only keys and digests are shuffled. The responses of shared payloads are
    checkpointed before the join, so that a digest that many pages share can
    be split over tasks.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    keyed = pages.where(F.col("page_id").isNotNull() & (F.octet_length(_payload()) >= SMALLEST_SHARED)).select(
        "page_id", F.unhex(F.sha1(_payload())).alias("digest")
    )
    responses = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    shared = responses.where("n > 1").drop("n").checkpoint()
    return keyed.join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{digest}>"


def _record(kind: str, page: dict, digest: str, written: str, payload: bytes) -> bytes:
    """One record: WARC headers, then the HTTP response (for a revisit, only its headers)."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if kind == "revisit" else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(page['page_id'], digest)}", f"WARC-Date: {written}"]
    if page["url"] is not None:
        headers.append(f"WARC-Target-URI: {quote(page['url'], safe=':/?#[]@!$&()*+,;=%~')}")
    headers.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}")
    if kind == "revisit":
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: {record_id(page['refers_to'], digest)}")
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives below ``folder`` and return their index.

    All records have the time of this call as their date.
    """
    spark = pages.sparkSession
    provide_package(spark)
    folder = qualified(spark, folder)
    create_folder(f"{folder}/archives")
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, file, at = None, "", 0
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                page = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                payload = (page["html"] or "").encode()
                digest = page["digest"].hex()
                kind = "response" if page["refers_to"] is None else "revisit"
                member = gzip.compress(_record(kind, page, digest, written, payload), 6, mtime=0)
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    file, at = new_file(f"{folder}/archives", ".warc.gz"), 0
                    out = open_output(file)
                out.write(member)
                rows.append(
                    {
                        "page_id": page["page_id"],
                        "url": page["url"],
                        "record_type": kind,
                        "refers_to": page["refers_to"],
                        "digest": digest,
                        "payload_bytes": len(payload),
                        "file": file,
                        "offset": at,
                        "length": len(member),
                    }
                )
                at += len(member)
            yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_ARROW)
        if out is not None:
            out.close()

    keyed = pages.select("page_id", "url", "html", F.unhex(F.sha1(_payload())).alias("digest"))
    linked = keyed.join(find_shared_payloads(pages), ["page_id", "digest"], "left")
    linked.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def join_ranges(records: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Turn sorted (offset, length) pairs into reads: (offset, length, number of records)."""
    reads: list[list[int]] = []
    for offset, length in records:
        if reads:
            start, size, _ = reads[-1]
            if offset <= start + size + GAP_BYTES and offset + length - start <= READ_BYTES:
                reads[-1][1] = max(size, offset + length - start)
                reads[-1][2] += 1
                continue
        reads.append([offset, length, 1])
    return [tuple(r) for r in reads]


def parse_record(member: bytes) -> dict:
    """Headers and payload of one compressed record."""
    raw = zlib.decompress(member, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    http_headers = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"headers": headers, "http": http_headers, "payload": payload}


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records an index selects: page_id, record_type, refers_to, payload_digest, payload_bytes, payload.

    A response's digest and length are taken from its payload, a revisit's
    from its headers; its payload is null, as it lies with ``refers_to``.
    """
    provide_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            places = batch.to_pylist()
            at = 0
            while at < len(places):
                file = places[at]["file"]
                end = next((k for k in range(at, len(places)) if places[k]["file"] != file), len(places))
                with open_input(file) as archive:
                    for start, size, count in join_ranges([(p["offset"], p["length"]) for p in places[at:end]]):
                        data = archive.read_at(size, start)
                        rows = []
                        for place in places[at : at + count]:
                            begin = place["offset"] - start
                            record = parse_record(data[begin : begin + place["length"]])
                            headers, payload = record["headers"], record["payload"]
                            revisit = headers["WARC-Type"] == "revisit"
                            stored = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                            rows.append(
                                {
                                    "page_id": place["page_id"],
                                    "record_type": headers["WARC-Type"],
                                    "refers_to": int(headers["WARC-Refers-To"].split(":")[2]) if revisit else None,
                                    "payload_digest": stored if revisit else hashlib.sha1(payload).hexdigest(),
                                    "payload_bytes": int(record["http"]["Content-Length"]) if revisit else len(payload),
                                    "payload": payload if with_payload and not revisit else None,
                                }
                            )
                        at += count
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload", pa.binary()),
        ]
    )
    places = index.select("page_id", "file", "offset", "length")
    tasks = max(1, index.select("file").distinct().count())
    return (
        places.repartitionByRange(tasks, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            read, "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
        )
    )
