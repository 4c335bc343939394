"""Web archives (WARC): writing pages, and reading archives that may be damaged.

Every record is a gzip member of its own. Of pages with the same content one is stored as
``response``, the others as ``revisit`` records that refer to it.

The reader takes files as a stream. Where a record fails a check (its gzip member, version
line, length or digest), it looks for the next place where a whole valid record begins and
goes on from there. The bytes between are reported as a gap, so that nothing gets lost
without a trace. Files without compression are read in the same way, by version lines.

A file's name is new in each attempt of a task, and the table written in the end names the
files that count. What a lost task left behind is never read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.files import file_system
from sessionflow.llm.texts import text_slices
from sessionflow.sources.tables import read_table, work_dir

FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
#: Names a page in record ids.
PAGE = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = """file string, offset long, length long, problem string, record_type string, record_id string, refers_to string,
    uri string, payload_digest string, payload_bytes long, payload binary"""


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, is_copy: bool, date: str) -> bytes:
    """One record: an HTTP response, without its payload if that is a copy of another page's."""
    name = lambda page: f"<{PAGE}{'' if page is None else page}>"
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if is_copy else 'response'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"\s", lambda x: f"%{ord(x[0]):02X}", url or ""), f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"] if is_copy else []),
        "Content-Type: application/http; msgtype=response",
    ]
    if not is_copy:
        block += payload
    return "\r\n".join([*header, f"Content-Length: {len(block)}\r\n\r\n"]).encode() + block + b"\r\n\r\n"


class DamagedRecord(ValueError):
    """What stands here is no whole, valid record."""


def decode_record(data: bytes) -> tuple[dict, int]:
    """The record at the start of ``data`` (columns of ``RECORDS`` from ``record_type`` on) and its length."""
    if not VERSION_LINE.match(data):
        raise DamagedRecord("no version line")
    end = data.find(b"\r\n\r\n")
    fields = {}
    for line in data[:end].decode("utf-8", "replace").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        fields[key.strip().lower()] = value.strip()
    if end < 0 or not fields.get("content-length", "").isdecimal():
        raise DamagedRecord("no length")
    start, end = end + 4, end + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise DamagedRecord("wrong length")
    payload, size, kind = data[start:end], None, fields.get("warc-type")
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
    stated = fields.get("warc-payload-digest", "")
    if kind != "revisit" and stated.startswith("sha1:") and stated != f"sha1:{digest(payload)}":
        raise DamagedRecord("wrong digest")
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "uri": fields.get("warc-target-uri"), "payload_digest": stated.removeprefix("sha1:") or None,
        "payload_bytes": int(size[1]) if kind == "revisit" and size else len(payload), "payload": payload,
    }, end + 4


class ArchiveReader:
    """The records of one file in order, and the gaps between them."""

    def __init__(self, source):
        self.source, self.buffer, self.offset, self.ended = source, bytearray(), 0, False

    def _more(self) -> bool:
        """Read on; false at the end of the file."""
        data = b"" if self.ended else self.source.read(READ_BYTES)
        self.buffer += data
        self.ended = not data
        return not self.ended

    def _member(self, at: int) -> tuple[dict, int]:
        """The record in the gzip member at ``at`` of the buffer, and the member's length."""
        inflate, data, fed = zlib.decompressobj(31), bytearray(), at
        try:
            while not inflate.eof:
                if fed == len(self.buffer) and not self._more():
                    raise DamagedRecord("cut off")
                part = bytes(self.buffer[fed : fed + READ_BYTES])
                data += inflate.decompress(part)
                fed += len(part)
                if len(data) >= 10 and not VERSION_LINE.match(data):
                    raise DamagedRecord("no version line")
        except zlib.error as error:
            raise DamagedRecord("damaged gzip member") from error
        record, length = decode_record(bytes(data))
        if length != len(data):
            raise DamagedRecord("more than one record in a gzip member")
        return record, fed - len(inflate.unused_data) - at

    def _plain(self, at: int) -> tuple[dict, int]:
        """The record without compression at ``at`` of the buffer, and its length."""
        while (end := self.buffer.find(b"\r\n\r\n", at)) < 0 and len(self.buffer) - at < READ_BYTES and self._more():
            pass
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", self.buffer[at : max(end, at)])
        need = end + 8 + int(length[1]) if length else 0
        while len(self.buffer) < need and self._more():
            pass
        return decode_record(bytes(self.buffer[at : max(need, at + 10)]))

    def _record(self, at: int) -> tuple[dict, int]:
        while len(self.buffer) < at + 10 and self._more():
            pass
        if self.buffer.startswith(MEMBER, at):
            return self._member(at)
        return self._plain(at)

    def _next(self, at: int) -> int:
        """The next place from ``at`` on where a record may begin; the end of the file if there is none."""
        while True:
            places = [x for x in (self.buffer.find(MEMBER, at), self.buffer.find(VERSION, at)) if x >= 0]
            if places:
                return min(places)
            at = max(at, len(self.buffer) - len(VERSION) + 1)
            if not self._more():
                return len(self.buffer)

    def __iter__(self) -> Iterator[dict]:
        while self.buffer or self._more():
            problem, at = None, 0
            while at < len(self.buffer):
                try:
                    record, length = self._record(at)
                    break
                except DamagedRecord as error:
                    problem = problem or str(error)
                    at = self._next(at + 1)
            else:
                record = None
            if at:
                yield {"offset": self.offset, "length": at, "problem": problem}
            if record is not None:
                yield {"offset": self.offset + at, "length": length, **record}
                at += length
            del self.buffer[:at]
            self.offset += at


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with ``is_copy`` and ``refers_to``: of pages with the same html, all but the
    one with the largest ``page_id`` are copies of that one. Null html counts as empty."""
    sums = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("sum"))
    originals = sums.groupBy("sum").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    copies = sums.join(originals, "sum").filter("not page_id <=> refers_to").select(F.col("page_id").alias("copy_id"), "sum", "refers_to").distinct()
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("own_sum"))
    same = rows["page_id"].eqNullSafe(copies["copy_id"]) & (rows["own_sum"] == copies["sum"])
    return rows.join(copies, same, "left").select("page_id", "url", "refers_to", F.col("sum").isNotNull().alias("is_copy"), "html")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: datetime.datetime | None = None) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id, url, html``) to files in ``folder``; returns the files.

    The result has ``file``, ``records`` and ``bytes``. A file ends with the record that takes it
    to ``file_bytes``. Null html is empty, null ids and addresses are left empty, and other
    columns are left out. All executors must reach ``folder``.
    """
    stamp = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, name, records, size = None, None, 0, 0
        done = lambda: pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})
        for batch in batches:
            for part in text_slices(batch):
                for page_id, url, refers_to, is_copy, html in zip(*(column.to_pylist() for column in part.columns)):
                    if sink is None:
                        name = f"{folder}/archives/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                        system, path = file_system(name)
                        system.create_dir(path.rpartition("/")[0], recursive=True)
                        sink, records, size = system.open_output_stream(path, compression=None), 0, 0
                    deflate = zlib.compressobj(wbits=31)
                    member = deflate.compress(encode_record(page_id, url, html, refers_to, is_copy, stamp)) + deflate.flush()
                    sink.write(member)
                    records, size = records + 1, size + len(member)
                    if size >= file_bytes:
                        sink.close()
                        sink = None
                        yield done()
        if sink is not None:
            sink.close()
            yield done()

    with_originals(pages).mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in the column ``file``, and the gaps between them.

    Gaps have a ``problem``, records don't. Both have their place in the file (``offset``,
    ``length``). Each file is read by one task, a record at a time. ``payloads=False`` checks
    the payloads but leaves them out.
    """
    names = files.select("file").repartition(max(1, files.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in
                            (column.split() for column in RECORDS.split(","))])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, path = file_system(name)
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as source:
                    for row in ArchiveReader(source):
                        rows.append({**row, "file": name, "payload": row.get("payload") if payloads else None})
                        size += len(row.get("payload") or b"") * payloads + 500
                        if size >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return names.mapInArrow(read, RECORDS)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: how each page is stored."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), work_dir(spark, "web-archives")), payloads=False)
    page = lambda column: F.regexp_extract(column, f"{PAGE}(-?[0-9]+)", 1).try_cast("long")
    return records.filter("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
    )
