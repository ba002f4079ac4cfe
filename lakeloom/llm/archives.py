"""Web archives packed in ZIP files: written per partition, and read by byte ranges.

An archive holds ``archive/data.warc.gz``, one gzip member per record, and
``indexes/index.cdxj`` with the place of each record. Both are stored without further
compression, so a reader finds them through the ZIP directory and fetches single records by
range, without unpacking anything.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import materialize
from lakeloom.session import fresh_path, ship_package

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD_ID = "urn:page:"
_DIRECTORY_END, _LOCATOR, _END_64, _ENTRY = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; every store that Arrow knows will do."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


def zip_members(file: pa.NativeFile, size: int) -> dict[str, tuple[int, int]]:
    """Name, position and length of the data of every member, from the central directory.

    ZIP64 archives are read as well. Members that are compressed cannot be read by range and
    raise an error.
    """
    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(_DIRECTORY_END)
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == _LOCATOR:
        record = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if record[:4] != _END_64:
            raise ValueError("broken ZIP64 directory")
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = read(start, length), 0, {}
    while directory[at:at + 4] == _ENTRY:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:  # 64-bit values stand here, in order, for fields that are full
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method:
            raise ValueError(f"{name} is compressed and cannot be read by range")
        members[name] = (header + 30 + sum(struct.unpack("<HH", read(header + 26, 4))), packed)
        at += 46 + name_length + extra_length + comment_length
    return members


def page_uri(url: str | None) -> str:
    """A URL as one word of ASCII text: what no URI may hold, such as spaces, line breaks and braces, is percent-encoded."""
    return quote(url or "", safe=":/?#[]@!$&'()*+,;=%")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header with the payload's length, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 1000, captured_at: str | None = None) -> DataFrame:
    """Write one archive per partition of ``pages`` (page_id, url, html) and return (archive, records).

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest id is
    written as response and the others as revisits of it; all other pages are responses. A null
    page is an empty payload. Repeated rows of the largest id are all responses, and null ids are
    responses too. Archives of task attempts that failed are left behind but never listed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or fresh_path(spark, "archives")
    date = captured_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Payloads are dealt by page, since very many pages may share one digest.
    revisits = rows.select("page_id", "digest").join(shared, "digest").where("page_id != kept").select("page_id", "digest", F.col("kept").alias("refers_to")).distinct()
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for row in (r for k in range(0, len(batch), 256) for r in batch.slice(k, 256).to_pylist()):
                        packer = zlib.compressobj(1, wbits=31)
                        record = record_bytes(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                        record = packer.compress(record) + packer.flush()
                        data.write(record)
                        place = {"url": row["url"], "digest": f"sha1:{row['digest']}", "filename": DATA, "offset": at, "length": len(record)}
                        index.append(f"{page_uri(row['url']) or '-'} {date} {json.dumps(place)}\n")
                        at += len(record)
            archive.writestr(INDEX, "".join(sorted(index)))
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(index)]})

    columns = rows.select("page_id", "url", "payload", "digest", "refers_to")
    return materialize(columns.mapInArrow(run, "archive string, records bigint"), "archive-list")


def list_records(archives: DataFrame) -> DataFrame:
    """(archive, start, length): the byte range of every record, from the archives' own indexes."""
    ship_package(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = open_folder(path)
                with store.open_input_file(name) as file:
                    members = zip_members(file, file.size())
                    start, length = members[INDEX]
                    file.seek(start)
                    places = [json.loads(line.split(b" ", 2)[2]) for line in file.read(length).split(b"\n") if line]
                places.sort(key=lambda p: p["offset"])
                yield pa.RecordBatch.from_pydict({
                    "archive": pa.array([path] * len(places), pa.string()),
                    "start": pa.array([members[p["filename"]][0] + p["offset"] for p in places], pa.int64()),
                    "length": pa.array([p["length"] for p in places], pa.int64())})

    return archives.select("archive").mapInArrow(run, "archive string, start bigint, length bigint")


def parse_record(data: bytes) -> dict:
    """Fields of one record. The digest of a response is computed and checked against its header."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(text) if (text := fields.get(name, "").strip("<>").removeprefix(RECORD_ID)) else None
    if fields["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload if fields["WARC-Type"] == "response" else None}


def read_records(records: DataFrame) -> DataFrame:
    """The records at the given ranges, each fetched and unpacked on its own.

    ``payload`` is null for revisits; length and digest are always those of the full payload.
    """
    ship_package(records.sparkSession)
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for k in range(0, len(batch), 256):
                found = []
                for row in batch.slice(k, 256).to_pylist():
                    if row["archive"] != path:
                        path = row["archive"]
                        store, name = open_folder(path)
                        file = store.open_input_file(name)
                    file.seek(row["start"])
                    found.append(parse_record(zlib.decompress(file.read(row["length"]), wbits=31)))
                yield pa.RecordBatch.from_pylist(found, types)

    return records.select("archive", "start", "length").mapInArrow(run, schema)
