"""Web archives packed in ZIP files, read record by record in place.

An archive is a ZIP file with two stored (uncompressed) members: the WARC
records and an index with one line for each. A reader finds the members from
the ZIP's central directory, reads the index, and then fetches single records
by their byte ranges, so nothing is extracted and any subset can be read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.store import keep
from sieve.session import scratch_dir, ship_package
from sieve.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc", "indexes/index.cdxj"
PAGE_URN = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _storage(path: str):
    """The file system of a path or URI that every worker sees, and the path on it."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: object, url: str | None, payload: bytes, refers_to: object | None) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of an equal one without its body."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        body += payload
    else:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """(offset of the data, length) of every stored member of a ZIP file, from its directory.

    Values that do not fit the classic fields are taken from the ZIP64
    directory and its extra fields.
    """
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        entries, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(entries):
        method, packed, plain = struct.unpack_from("<10xH8xII", directory, at)
        name_size, extra_size, note_size, offset = struct.unpack_from("<28xHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n :]
        if method == 0:
            file.seek(offset)
            local_name, local_extra = struct.unpack_from("<26xHH", file.read(30))
            found[name] = (offset + 30 + local_name + local_extra, packed)
        at += 46 + name_size + extra_size + note_size
    return found


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, payload, refers_to) as one archive per partition; return their paths.

    A task that runs again writes a new file, and only files of successful
    tasks are returned.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context, index, at = TaskContext.get(), [], 0
        storage, root = _storage(folder)
        storage.create_dir(root, recursive=True)
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}.wacz"
        with storage.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for page_id, url, payload, refers_to in batch.itertuples(index=False):
                        record = warc_record(page_id, url, payload, refers_to)
                        member.write(record)
                        index.append(json.dumps({"page": page_id, "offset": at, "length": len(record)}))
                        at += len(record)
            archive.writestr(INDEX, "\n".join(index))
        if index:
            yield pd.DataFrame({"archive": [f"{folder}/{name}"]})

    as_text = [F.col(c).cast("string").alias(c) for c in ("page_id", "url")]
    rows = pages.select(*as_text, "payload", F.col("refers_to").cast("string").alias("refers_to"))
    return rows.mapInPandas(write, "archive string")


def archive_index(archives: DataFrame) -> DataFrame:
    """(archive, page, offset, length) of every record, offsets counted in the ZIP file."""
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["archive"]):
            storage, name = _storage(path)
            with storage.open_input_file(name) as file:
                members = stored_members(file, file.size())
                file.seek(members[INDEX][0])
                lines = file.read(members[INDEX][1]).splitlines()
            rows = pd.DataFrame([json.loads(line) for line in lines], columns=["page", "offset", "length"])
            yield rows.assign(archive=path, offset=rows["offset"] + members[RECORDS][0])

    return archives.mapInPandas(read, "archive string, page string, offset long, length long")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name, each read by its byte range.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for a revisit, whose ``payload`` is null.
    """
    ship_package(index.sparkSession)
    columns = ["page", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def parsed(record: bytes) -> tuple:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        own = lambda name: fields[name].strip("<>").removeprefix(PAGE_URN) if name in fields else None
        kind, sha1 = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and digest(payload) != sha1:
            raise ValueError(f"record {own('WARC-Record-ID')} is damaged")
        size = int(http.rpartition(b"Content-Length: ")[2])
        return own("WARC-Record-ID"), kind, own("WARC-Refers-To"), size, sha1, payload if kind == "response" else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, rows in batch.groupby("archive", sort=False):
                storage, name = _storage(path)
                with storage.open_input_file(name) as file:
                    found = [parsed(file.read_at(n, at)) for at, n in zip(rows["offset"], rows["length"], strict=True)]
                yield pd.DataFrame(found, columns=columns)

    kinds = "page string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return index.mapInPandas(read, kinds)


def with_revisits(pages: DataFrame, html: str = "html", least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, refers_to): of equal payloads, all but the largest id refer to that one.

    Payloads under ``least_bytes`` are never revisits. A null payload is empty
    and equal to other empty ones.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.sha2("payload", 256))
    equal = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha")
    last = keep(equal.agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n"), "revisits")
    return rows.join(last, "sha", "left").select(
        "page_id", "url", "payload", F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives and read all records back."""
    pages = with_revisits(read_table(spark, folder, "pages"))
    archives = keep(write_archives(pages, scratch_dir(spark, "archives")), "archive-paths")
    return read_records(archive_index(archives)).select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
