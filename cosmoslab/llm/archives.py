"""Web archives in ZIP packages, written and read by ranges.

A package holds one stored (uncompressed) WARC member with a gzip member for
each record, and an index of the records' offsets. A reader parses the ZIP's
central directory, with its 64-bit extension, to find where both lie, and then
reads single records from the package itself; nothing is unpacked.

Paths are URIs of any file system that pyarrow reaches (file, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.llm.common import read_table, stored
from cosmoslab.session import scratch_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 1 << 30  # of WARC data, after which a task starts its next package
RANGE_BYTES = 2 << 20  # that one read of neighbouring records takes
DATE = "2000-01-01T00:00:00Z"  # of records whose capture time is not known
PAGE = "urn:page:"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def warc_record(page_id: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that keeps the HTTP header and leaves out the payload."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{PAGE}{page_id}>",
            "WARC-Date": DATE, "WARC-Target-URI": " ".join((url or "about:blank").split()),
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block)}
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<{PAGE}{refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header (names in lower case) and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = [{k.lower(): v.strip() for k, _, v in (line.partition(":") for line in part.decode().split("\r\n")[1:])}
               for part in (head, rest.partition(b"\r\n\r\n")[0])]
    block = rest[:int(headers[0]["content-length"])]
    return headers[0], headers[1], block.partition(b"\r\n\r\n")[2]


def _revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Rows (page_id, url, payload, sha1, refers_to); ``refers_to`` is null for responses."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "row": F.monotonically_increasing_id()})
    first = (rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
             .agg(F.max(F.struct("page_id", "row")).alias("first")))
    return rows.join(first, "sha1", "left").select("page_id", "url", "payload", "sha1", F.when(
        F.col("first.row") != F.col("row"), F.col("first.page_id")).alias("refers_to"))


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write all ``pages`` (page_id, url, html) as packages below ``folder``; returns (path, records).

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id becomes a response and the others revisits that refer to it.
    A null payload counts as empty. Rows that repeat an id are written each. The
    files are written when the result is computed, so store it and read it from
    there; a repeated task writes new files, and only those returned count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (dict(zip(batch.schema.names, values)) for batch in batches
                for values in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            files, place = _open(path)
            files.create_dir(place.rpartition("/")[0], recursive=True)
            index, at = [], 0
            with files.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                    while row and at < PACKAGE_BYTES:
                        record = gzip.compress(warc_record(**row), 6, mtime=0)
                        data.write(record)
                        index.append(f"{row['page_id']} {at} {len(record)}\n")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    return _revisits(pages, min_revisit_bytes).mapInArrow(run, "path string, records long")


def stored_members(package: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member, from the ZIP's central directory."""
    tail_at = max(0, size - 22 - 0xFFFF - 20 - 56)
    package.seek(tail_at)
    tail = package.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory")
    length, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":  # a 64-bit directory record
        package.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, at = struct.unpack_from("<QQ", package.read(56), 40)
    package.seek(at)
    directory, found, i = package.read(length), {}, 0
    while directory[i:i + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", directory, i + 10)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, i + 20)
        start, = struct.unpack_from("<I", directory, i + 42)
        j, stop = i + 46 + name, i + 46 + name + extra
        while j + 4 <= stop:
            tag, width = struct.unpack_from("<HH", directory, j)
            if tag == 1:  # 64-bit values of the fields that are full, in this order
                values = iter(struct.unpack_from(f"<{width // 8}Q", directory, j + 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                start = next(values) if start == 0xFFFFFFFF else start
            j += 4 + width
        if method == 0:
            package.seek(start + 26)
            skipped = sum(struct.unpack("<HH", package.read(4)))
            found[directory[i + 46:i + 46 + name].decode()] = (start + 30 + skipped, packed)
        i = stop + comment
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, start, length) of neighbouring records, from each package's index."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, place = _open(path)
            with files.open_input_file(place) as package:
                members = stored_members(package, package.size())
                package.seek(members[INDEX][0])
                index = [tuple(map(int, x.split()[1:])) for x in package.read(members[INDEX][1]).splitlines()]
            base, ranges = members[DATA][0], []
            for at, length in index:
                if not ranges or ranges[-1][1] + length > RANGE_BYTES:
                    ranges.append([base + at, 0])
                ranges[-1][1] += length
            yield pa.RecordBatch.from_pydict({"path": [path] * len(ranges), "start": [r[0] for r in ranges],
                                              "length": [r[1] for r in ranges]})


def _number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").removeprefix(PAGE)
    return int(digits) if digits.removeprefix("-").isdigit() else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, length in zip(*(c.to_pylist() for c in batch.columns)):
            files, place = _open(path)
            with files.open_input_file(place) as package:
                package.seek(start)
                data = package.read(length)
            rows = []
            while data:
                member = zlib.decompressobj(31)
                head, http, payload = parse_record(member.decompress(data))
                data = member.unused_data
                digest = head["warc-payload-digest"].removeprefix("sha1:")
                response = head["warc-type"] == "response"
                if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{path}: {head['warc-record-id']} differs from its digest")
                rows.append({"page_id": _number(head["warc-record-id"]), "url": head["warc-target-uri"],
                             "record_type": head["warc-type"], "refers_to": _number(head.get("warc-refers-to")),
                             "payload_bytes": int(http["content-length"]), "payload_digest": digest,
                             "payload": payload if response else None})
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD)


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages named in the column ``path``.

    Columns: page_id, url, record_type (response or revisit), refers_to,
    payload_bytes, payload_digest (base32 SHA-1) and payload (null for revisits).
    Payloads are checked against their digests; a broken record is an error.
    """
    ranges = packages.select("path").mapInArrow(_ranges, "path string, start long, length long")
    # Ranges are few rows with much to read, so their number of tasks is fixed.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        _records, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in packages below the shared checkpoint folder, then read them back."""
    folder = f"{scratch_path(spark, 'packages')}-{uuid.uuid4().hex}"
    packages = stored(write_packages(read_table(spark, root, "pages"), folder), "package-list")
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
