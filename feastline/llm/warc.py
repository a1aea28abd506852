"""Write web pages as WARC archives, make the archives seekable, and read them back.

Crawlers often hand over an archive as one gzip stream, which only a reader that
starts at its beginning can use. ``normalise`` inflates such a file once, writes
each record as a gzip member of its own, and puts an index of offsets beside
the archive, so that later jobs can share one file among many tasks.

Files are opened through Arrow's file systems, so archives may lie on any shared
storage that Arrow reaches. A task writes under a name of its own and reports it
only when the file is whole: a lost or repeated attempt leaves a file that no
listing names.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import table, written
from feastline.session import run_dir

# Payloads below this many bytes are stored each time: a revisit record would save nothing.
SMALLEST_SHARED = 1000
LEVEL = 4
CHUNK = 1 << 20
# A reading task gets neighbouring records of about so many compressed bytes at once.
RANGE_BYTES = 4 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def plan_records(pages: DataFrame) -> DataFrame:
    """Decide which page's record holds each payload and which pages refer to it.

    Of pages with equal payloads of at least ``SMALLEST_SHARED`` bytes, the one
    with the largest page_id holds it. Rows that repeat that page_id hold it
    too; rows without a page_id refer to it.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.octet_length("payload") >= SMALLEST_SHARED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1 and holder is not null")
        .select("digest", "holder")
    )
    other = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    return rows.join(shared, "digest", "left").select(
        "page_id", "url", F.when(~other, F.col("payload")).alias("payload"), "digest",
        F.when(other, F.col("holder")).alias("refers_to"), other.alias("revisit"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def record_head(row, date: str) -> tuple[bytes, bytes]:
    """The WARC header of a record and the HTTP header its block begins with."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    sha1 = base64.b32encode(bytes.fromhex(row.digest)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if row.revisit else 'response'}", f"WARC-Record-ID: {page_urn(row.page_id)}"]
    lines += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: application/http;msgtype=response"]
    if row.url is not None:
        # Control characters would end the header line.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f%]", lambda m: f"%{ord(m[0]):02X}", row.url))
    if row.revisit:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {page_urn(row.refers_to)}"]
    length = len(http) + (0 if row.revisit else row.payload_bytes)
    return "\r\n".join([*lines, f"Content-Length: {length}", "", ""]).encode(), http


def page_urn(page_id) -> str:
    return f"<urn:page:{'unknown' if pd.isna(page_id) else int(page_id)}>"


def page_of(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:") : -1]
    return int(number) if number.lstrip("-").isdigit() else None


def write_streams(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write planned records as archives of one gzip stream each, one per partition; list their paths."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = None
        for rows in batches:
            if path is None:
                path = f"{folder}/{uuid.uuid4().hex}.stream.warc.gz"
                store, name = fs.FileSystem.from_uri(path)
                raw = store.open_output_stream(name, compression=None)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL, mtime=0)
            for row in rows.itertuples(index=False):
                head, http = record_head(row, date)
                out.write(head + http)
                if not row.revisit:
                    out.write(row.payload)
                out.write(b"\r\n\r\n")
        if path is not None:
            out.close()
            raw.close()
            yield pd.DataFrame({"path": [path]})

    make_folder(folder)
    return records.mapInPandas(run, "path string")


def make_folder(folder: str) -> None:
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)


def read_head(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]]:
    """The next record's header as it stands and its fields by lower-case name; empty at the end."""
    raw, fields = b"", {}
    while line := stream.readline():
        raw += line
        if line in (b"\r\n", b"\n"):
            if fields or raw.strip():
                break
            raw = b""
        elif b":" in line:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
    return raw, fields


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive named in ``path`` with one gzip member per record.

    Beside each new archive lies ``<archive>.idx``, a line of JSON for every
    record with its offset, length, type and id. The old file is inflated once,
    from start to end, a chunk at a time, whether it is one gzip stream or
    several. Returns the new archives' paths and record counts; files without
    records give an archive without members.
    """

    def rewrite(path: str) -> tuple[str, int]:
        store, name = fs.FileSystem.from_uri(path)
        new = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        target, new_name = fs.FileSystem.from_uri(new)
        count = offset = 0
        with (
            store.open_input_stream(name, compression=None) as raw,
            io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK) as old,
            target.open_output_stream(new_name, compression=None) as out,
            target.open_output_stream(f"{new_name}.idx", compression=None) as index,
        ):
            while (head := read_head(old))[1]:
                member, size = zlib.compressobj(LEVEL, wbits=31), 0
                left = int(head[1].get("content-length", 0))
                for part in (head[0], *chunks(old, left), b"\r\n\r\n"):
                    size += out.write(data) if (data := member.compress(part)) else 0
                size += out.write(member.flush())
                entry = {"offset": offset, "length": size, "type": head[1].get("warc-type"), "id": head[1].get("warc-record-id")}
                index.write(json.dumps(entry).encode() + b"\n")
                offset, count = offset + size, count + 1
        return new, count

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path in rows["path"]:
                yield pd.DataFrame([rewrite(path)], columns=["path", "records"])

    make_folder(folder)
    return archives.select("path").mapInPandas(run, "path string, records bigint")


def chunks(stream: io.BufferedIOBase, length: int) -> Iterator[bytes]:
    while length > 0 and (part := stream.read(min(length, CHUNK))):
        length -= len(part)
        yield part


def read_records(archives: DataFrame) -> DataFrame:
    """The records of seekable archives, found through their indexes.

    Neighbouring records are read together, and the ranges of one large archive
    are dealt over many tasks. ``payload`` is null for revisits.
    """

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path in rows["path"]:
                store, name = fs.FileSystem.from_uri(path)
                found, begin, end = [], 0, 0
                with store.open_input_stream(f"{name}.idx", compression=None) as f:
                    for line in io.BufferedReader(f):
                        entry = json.loads(line)
                        end = entry["offset"] + entry["length"]
                        if end - begin >= RANGE_BYTES:
                            found.append((path, begin, end))
                            begin = end
                if end > begin:
                    found.append((path, begin, end))
                yield pd.DataFrame(found, columns=["path", "begin", "end"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, begin, end in rows.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    f.seek(begin)
                    members = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(f.read(end - begin))), CHUNK)
                    found, size = [], 0
                    while (head := read_head(members)[1]):
                        found.append(parse(head, members.read(int(head["content-length"]))))
                        size += found[-1][4]
                        if size > 4 * RANGE_BYTES:
                            yield frame(found)
                            found, size = [], 0
                    yield frame(found)

    parts = archives.select("path").mapInPandas(ranges, "path string, begin bigint, end bigint")
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks).mapInPandas(records, RECORD)


def frame(found: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORD.split(", ")]
    return pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def parse(head: dict[str, str], block: bytes) -> tuple:
    """A record's columns; what the header says of the payload stands for payloads kept elsewhere."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = head["warc-type"] == "revisit"
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
    url = head.get("warc-target-uri")
    url = url and re.sub("%([01][0-9A-F]|25)", lambda m: chr(int(m[1], 16)), url)
    holder = page_of(head.get("warc-refers-to")) if revisit else None
    return page_of(head["warc-record-id"]), url, head["warc-type"], holder, size, digest, None if revisit else payload


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as seekable archives below ``folder`` and list them.

    One record is written per row given. A null html is an empty payload; a null
    url leaves the record without a target; rows without a page_id get an unknown
    record id. Other columns are ignored, and an empty table writes no archive.
    """
    spark = pages.sparkSession
    streams = written(write_streams(plan_records(pages), f"{folder}/streams"), spark, "warc-streams")
    return written(normalise(streams, f"{folder}/archives"), spark, "warc-archives")


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    archives = archive_pages(table(spark, folder, "pages"), run_dir(spark, "warc"))
    whole = F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(F.col("payload_digest"))
    size = F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes")
    return read_records(archives).select(
        "page_id", size.alias("payload_bytes"), whole.alias("payload_digest"), "record_type", "refers_to"
    )
