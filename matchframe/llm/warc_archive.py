"""WARC archives: a writer with revisit records and a reader that salvages damaged files.

Archives hold one gzip member for each record. The reader checks every record (gzip
checksum, version line, length, payload digest). Where a check fails it searches for the
next gzip member or version line that starts a valid record, goes on from there, and
reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import fresh_dir, written

GZIP_START = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"
RECORDS = (
    "file string, start long, end long, record_type string, page_id long, refers_to long, url string, "
    "payload_bytes long, payload_digest string, payload binary, gap string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as WARC text. With ``refers_to`` it is a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class DamagedRecord(ValueError):
    """The bytes at a position are not a valid record."""


class ArchiveFile:
    """Random access to an archive through a small window, so that memory stays bounded by one record."""

    def __init__(self, file) -> None:
        self.file, self.size = file, file.size()
        self.start, self.window = 0, b""

    def read(self, at: int, n: int) -> bytes:
        if not (self.start <= at and at + n <= self.start + len(self.window)):
            self.file.seek(at)
            self.start, self.window = at, self.file.read(max(n, CHUNK))
        return self.window[at - self.start : at - self.start + n]

    def member(self, at: int) -> tuple[bytes, int]:
        """The content and the end of the gzip member at ``at``."""
        gunzip, parts = zlib.decompressobj(31), []
        while not gunzip.eof:
            data = self.read(at, CHUNK) if at < self.size else b""
            if not data:
                raise DamagedRecord("gzip member is cut off")
            try:
                parts.append(gunzip.decompress(data))
            except zlib.error as error:
                raise DamagedRecord("gzip member is damaged") from error
            if not parts[0].startswith(VERSION[: len(parts[0])]):
                raise DamagedRecord("gzip member holds no record")
            at += len(data)
        return b"".join(parts), at - len(gunzip.unused_data)

    def record(self, at: int) -> tuple[dict[str, str], bytes, int]:
        """The fields, the block and the end of the record at ``at``."""
        if self.read(at, 3) == GZIP_START:
            content, end = self.member(at)
            fields, start = parse_fields(content)
            stop = start + int(fields["content-length"])
            if content[stop:] != b"\r\n\r\n":
                raise DamagedRecord("record length is wrong")
            return fields, content[start:stop], end
        if self.read(at, len(VERSION)) != VERSION:
            raise DamagedRecord("no record starts here")
        size = 1 << 12
        head = self.read(at, size)
        # Headers may be long. They end at the latest where the next record or the file does.
        while b"\r\n\r\n" not in head and b"\r\n" + VERSION not in head and len(head) == size:
            size *= 4
            head = self.read(at, size)
        fields, start = parse_fields(head)
        length = int(fields["content-length"])
        if at + start + length + 4 > self.size:
            raise DamagedRecord("record is cut off")
        block = self.read(at + start, length + 4)
        if block[length:] != b"\r\n\r\n":
            raise DamagedRecord("record length is wrong")
        return fields, block[:length], at + start + length + 4

    def next_start(self, at: int) -> int:
        """The next position from ``at`` on where a gzip member or a version line may start, or the end."""
        while at < self.size:
            data = self.read(at, CHUNK)
            found = [i for i in (data.find(GZIP_START), data.find(VERSION)) if i >= 0]
            if found:
                return at + min(found)
            if at + len(data) >= self.size:
                break
            at += len(data) - len(VERSION) + 1  # a mark may lie across two reads
        return self.size


def _holds_another(lines: list[bytes]) -> bool:
    """Whether the header ``lines`` of a record were cut off and run on into those of the next one.

    The next version line then ends a line, as a url may too, but only after a cut do
    fields that a record has once come again.
    """
    names = [line.partition(b":")[0].strip().lower() if b":" in line else None for line in lines]
    for i, line in enumerate(lines):
        if re.search(rb"WARC/1\.\d$", line):
            again = set(names[: i + 1]) & set(names[i + 1 :]) - {None, b"warc-concurrent-to"}
            if names[i] is None or again:
                return True
    return False


def parse_fields(content: bytes) -> tuple[dict[str, str], int]:
    """The named fields of a record, in lower case, and where its block starts."""
    end = content.find(b"\r\n\r\n")
    version, *lines = content[: max(end, 0)].split(b"\r\n")
    fields = {k.strip().lower(): v.strip() for k, colon, v in (line.decode("utf-8", "replace").partition(":") for line in lines) if colon}
    if end < 0 or _holds_another(lines) or not re.fullmatch(rb"WARC/1\.\d", version) or not re.fullmatch(r"\d{1,15}", fields.get("content-length", "")):
        raise DamagedRecord("record header is damaged")
    return fields, end + 4


def _checked(fields: dict[str, str], block: bytes) -> dict:
    """What a record says, once its payload is found to match its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    length = re.search(rb"(?im)^Content-Length: *(\d+)", http)
    if kind == "response" and digest and payload_digest(payload) != digest:
        raise DamagedRecord("payload digest is wrong")
    number = lambda name: int(m[1]) if (m := re.search(rf"{RECORD_ID}(-?\d+)", fields.get(name, ""))) else None
    return {
        "record_type": kind,
        "page_id": number("warc-record-id"),
        "refers_to": number("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
        "payload_digest": digest or None,
        "payload": payload,
    }


def salvage(file) -> Iterator[dict]:
    """The records of an open archive file, and its gaps, in order."""
    archive = ArchiveFile(file)
    at, broken, reason = 0, None, ""
    while at < archive.size:
        try:
            fields, block, end = archive.record(at)
            found = _checked(fields, block)
        except DamagedRecord as error:
            if broken is None:
                broken, reason = at, str(error)
            at = archive.next_start(at + 1)
            continue
        if broken is not None:
            yield {"start": broken, "end": at, "gap": reason}
            broken = None
        yield {"start": at, "end": end, **found}
        at = end
    if broken is not None:
        yield {"start": broken, "end": archive.size, "gap": reason}


def write_archives(pages: DataFrame, date: str | None = None, file_bytes: int = 1 << 28) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record; returns the archives' ``file`` paths.

    Of rows with equal payloads, that with the largest page_id is a response and the
    others are revisits of it. A null html is an empty payload. Rows without a page_id
    can't be referred to and are responses, as are rows that repeat the largest id.
    Files go to the shared folder under names of their own for each attempt of a task,
    and only those of successful tasks are returned.
    """
    folder = fresh_dir(pages.sparkSession, "warc")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    latest = pages.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    latest = written(latest.select("digest", "latest"), "payloads")
    pages = pages.join(latest, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("latest"), F.col("latest")).alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, names, size = None, [], 0
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False, name=None):
                if out is None or size >= file_bytes:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                number = lambda x: None if pd.isna(x) else int(x)
                record = encode_record(number(page_id), url, bytes(payload), number(refers_to), date)
                gzip = zlib.compressobj(3, wbits=31)
                size += out.write(gzip.compress(record) + gzip.flush())
        if out is not None:
            out.close()
        yield pd.DataFrame({"file": [f"{folder}/{name}" for name in names]}, dtype="object")

    exact = pages.select("page_id", "url", "payload", "refers_to").withColumns(
        {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}  # pandas would turn longs with nulls into doubles
    )
    return written(exact.mapInPandas(write, "file string"), "archives")


def read_archives(spark: SparkSession, files: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records and gaps of the archives named in ``files`` (file), one task for each few files.

    A gap has only file, start, end and, in ``gap``, the check that failed first. A file
    of no bytes gives no row. payload_bytes and payload_digest are those of the full
    payload for revisits too.
    """
    count = files.count()
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["file"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    rows, size = [], 0
                    for row in salvage(file):
                        size += len(row.get("payload", b""))
                        if not with_payload:
                            row.pop("payload", None)
                        rows.append(row | {"file": path})
                        if len(rows) >= 10_000 or with_payload and size >= 1 << 24:
                            yield pd.DataFrame(rows, columns=columns, dtype="object")
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=columns, dtype="object")

    return files.select("file").repartition(max(1, count)).mapInPandas(read, RECORDS)


def salvaged_records(spark: SparkSession, files: DataFrame, quarantine: str, with_payload: bool = False) -> DataFrame:
    """The valid records of the archives named in ``files``; their gaps are appended to the table ``quarantine``.

    The table has file, start, end and gap (the check that failed first), so that the bytes between
    can be looked into or fetched again. It is written even if there is no gap.
    """
    found = written(read_archives(spark, files, with_payload), "records")
    found.where("gap is not null").select("file", "start", "end", "gap").write.mode("append").parquet(quarantine)
    return found.where("gap is null").drop("start", "end", "gap")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and read them back: one row for each page.

    New archives have no gaps; if one is found all the same, writing failed, and so does this.
    """
    spark = pages.sparkSession
    quarantine = fresh_dir(spark, "warc-gaps")
    records = salvaged_records(spark, write_archives(pages.select("page_id", "url", "html")), quarantine)
    gap = spark.read.parquet(quarantine).first()
    if gap is not None:
        raise DamagedRecord(f"{gap['file']} is damaged from byte {gap['start']} to {gap['end']}: {gap['gap']}")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
