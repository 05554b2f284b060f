"""Web archives in ZIP packages: written by Spark tasks, read back by byte range.

A package holds one WARC file, each record compressed on its own, and an index of the records. Both are
stored in the ZIP file without further compression, so any record can be read from its place
in the package alone. Reading starts from the ZIP directory, also in its 64-bit form.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.files import open_store
from logmill.llm.text import utf8
from logmill.session import run_folder
from logmill.sinks.staging import stage

MIN_REVISIT_BYTES = 1000
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
DATE = "2024-01-01T00:00:00Z"
RECORDS = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload string"


def _urn(record_id: str) -> str:
    return f"<urn:record:{quote(record_id, safe='')}>"


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record. A revisit keeps the HTTP header, with the length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(record_id), "WARC-Date": DATE,
            "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
            "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(), "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http + (payload if refers_to is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": str(len(block))}).items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple:
    """The fields of RECORDS; fails if a response's payload doesn't match its digest."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:])[b"Content-Length"])
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    name = lambda urn: unquote(urn[1:-1].removeprefix("urn:record:"))
    return (name(fields["WARC-Record-ID"]), fields["WARC-Type"], None if response else name(fields["WARC-Refers-To"]),
            unquote(fields["WARC-Target-URI"]), size, digest, payload.decode("utf-8", "surrogatepass") if response else None)


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Position and length of each stored member, read from the central directory."""
    size = file.size()
    tail_at = max(0, size - 65557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rindex(b"PK\x05\x06")
    count, length, start = struct.unpack("<10xHII", tail[end:end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = tail.rindex(b"PK\x06\x07", 0, end)
        end64, = struct.unpack("<8xQ", tail[locator:locator + 16])
        count, length, start = struct.unpack("<32xQQQ", file.read_at(56, end64))
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, unpacked, n_name, n_extra, n_comment, header = struct.unpack("<10xH8xIIHHH8xI", directory[at:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        at += 46 + n_name + n_extra + n_comment
        extra = directory[at - n_extra - n_comment:at - n_comment]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only of the fields that overflowed
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                unpacked, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (unpacked, packed, header))
            extra = extra[4 + n:]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        local_name, local_extra = struct.unpack("<26xHH", file.read_at(30, header))
        members[name] = (header + 30 + local_name + local_extra, packed)
    return members


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id``, ``url``, ``payload`` and ``refers_to`` as packages; returns their paths.

    Each task writes one package under a name of its own. The paths are stored, so a task that ran twice
    leaves a package that no list names, and reading them again writes nothing.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path, offset, index = f"{root}/{uuid.uuid4().hex}.wacz", 0, []
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as member:
                for batch in batches:
                    for record_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        data = warc_record(record_id or "", url, utf8(payload), refers_to)
                        member.write(data)
                        index.append({"offset": offset, "length": len(data)})
                        offset += len(data)
            with package.open(INDEX, "w", force_zip64=True) as member:
                member.write("".join(json.dumps(x) + "\n" for x in index).encode())
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    return stage(records.select("record_id", "url", "payload", "refers_to").mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records (RECORDS) of the packages in ``archives`` (``path``), spread over tasks by byte range."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_file(path) as file:
                members = zip_members(file)
                start, length = members[INDEX]
                rows = [json.loads(x) for x in file.read_at(length, start).splitlines()]
            first = members[ARCHIVE][0]
            yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(rows), pa.string()),
                                              "start": pa.array([first + r["offset"] for r in rows], pa.int64()),
                                              "length": pa.array([r["length"] for r in rows], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        names = [x.split()[0] for x in RECORDS.split(", ")]
        types = [pa.int64() if x.endswith("long") else pa.string() for x in RECORDS.split(", ")]
        open_path, file = None, None
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = []
                for path, start, length in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns)):
                    if path != open_path:
                        open_path, file = path, store.open_input_file(path)
                    rows.append(parse_record(file.read_at(length, start)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    places = archives.select("path").mapInArrow(ranges, "path string, start long, length long")
    # The places are small and the records behind them aren't: as many tasks read as wrote.
    return places.repartitionByRange(max(archives.count(), 1), "path", "start").sortWithinPartitions("path", "start").mapInArrow(read, RECORDS)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Records of ``pages`` (``page_id``, ``url``, ``html``): of equal long payloads one is kept, others refer to it.

    Among payloads of MIN_REVISIT_BYTES or more that are equal, the largest ``page_id`` keeps its payload (each
    row, if several have it). NULL html is an empty payload; rows without an id refer to one that has one.
    """
    records = pages.select(F.col("page_id").alias("id"), F.col("page_id").cast("string").alias("record_id"), "url",
                           F.coalesce("html", F.lit("")).alias("payload"))
    long = F.octet_length("payload") >= MIN_REVISIT_BYTES
    digest = F.sha1(F.col("payload").cast("binary"))
    kept = (records.where(long).select("id", digest.alias("same")).groupBy("same")
            .agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    other = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    marked = (records.where(long).join(kept, digest == F.col("same"), "left")
              .select("record_id", "url", "payload", F.when(other, F.col("kept").cast("string")).alias("refers_to")))
    return marked.unionByName(records.where(~long).select("record_id", "url", "payload", F.lit(None).cast("string").alias("refers_to")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to packaged archives and read back: type, size and digest of each record."""
    folder = run_folder(spark, "archives")
    archives = write_archives(mark_revisits(spark.read.parquet(f"{data_dir}/pages.parquet")), folder)
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast("long")
    return read_archives(archives, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
