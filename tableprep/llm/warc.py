"""Reading and writing web archives (WARC) as a Spark data source.

``register(spark)`` makes the format ``warc`` known.  Reading plans a partition
for each group of files of about ``partitionBytes``.  Each record's headers are
parsed first; equality, membership, prefix and null tests on header columns
are decided there, and the payload of a record that is not wanted is neither
decompressed to the end nor decoded.  The option ``payload=false`` leaves the
payload column out altogether.

Archives are gzip files with one member a record (plain ``.warc`` files can be
read too).  Members written here state their length in the gzip extra field
``sl``, so that a reader can go straight to the next; without it, it inflates
the member piece by piece and drops the pieces.

A write lists its files when all tasks have succeeded, and readers of such a
folder take only listed files: what lost or repeated tasks leave is not read.
Files are reached through pyarrow's file systems, by any path these support.

Rows: a null payload is written as an empty one, a null record id gets a new
one, other null headers are left out and read back as null.  An empty table
gives a readable empty archive.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Column: WARC header.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length bigint, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30
_PIECE = 1 << 16


def register(spark: SparkSession) -> None:
    """Make ``warc`` a format of this session, with filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _reach(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA if self.options.get("payload", "true").lower() == "true" else SCHEMA.removesuffix(", payload binary")

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], int(self.options.get("partitionBytes", PARTITION_BYTES)), "payload" in schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options["path"])


@dataclass
class Archives(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, partition_bytes: int, payload: bool):
        self.path, self.partition_bytes, self.payload = path, partition_bytes, payload
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for x in filters:
            if isinstance(x, (EqualTo, In, IsNotNull, IsNull, StringStartsWith)) and x.attribute[0] in HEADERS:
                self.tests.append(x)
            else:
                yield x

    def partitions(self) -> list[Archives]:
        store, root = _reach(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        lists = [x.path for x in found if x.base_name.startswith("_written-")]
        listed = {name for path in lists for name in store.open_input_file(path).read().decode().split()}
        files = [x for x in found if re.search(r"\.warc(\.gz)?$", x.path) and (not lists or x.base_name in listed)]
        parts: list[Archives] = []
        size = 0
        for x in sorted(files, key=lambda x: x.path):
            if not parts or size + x.size > self.partition_bytes:
                parts.append(Archives([]))
                size = 0
            parts[-1].paths.append(x.path)
            size += x.size
        return parts or [Archives([])]

    def wanted(self, headers: dict[str, str | None]) -> bool:
        for x in self.tests:
            value = headers[x.attribute[0]]
            if isinstance(x, (IsNull, IsNotNull)):
                fits = (value is None) == isinstance(x, IsNull)
            elif isinstance(x, StringStartsWith):
                fits = value is not None and value.startswith(x.value)
            else:
                fits = value is not None and value in (x.value if isinstance(x, In) else (x.value,))
            if not fits:
                return False
        return True

    def read(self, partition: Archives) -> Iterator[tuple]:
        store, _ = _reach(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as file:
                size, at = file.size(), 0
                while at < size:
                    record = (Member if path.endswith(".gz") else Plain)(file, at)
                    head = record.until(b"\r\n\r\n")
                    if not head.strip():
                        break
                    fields = _fields(head)
                    headers = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
                    headers["payload_digest"] = _from_base32(headers["payload_digest"])
                    length = int(fields["content-length"])
                    if self.wanted(headers):
                        yield (*headers.values(), *self.content(record, fields, length))
                    at = record.end(len(head) + length + 4)

    def content(self, record: Member | Plain, fields: dict[str, str], length: int) -> tuple:
        """The payload's length, and the payload where it is asked for: what follows the HTTP headers, if there are any."""
        if fields.get("content-type", "").startswith("application/http"):
            http = record.until(b"\r\n\r\n")
            stated = _fields(http).get("content-length")
            length -= len(http)
            full = int(stated) if stated and stated.isdigit() else length
        else:
            full = length
        if not self.payload:
            return (full,)
        return full, None if fields.get("warc-type") == "revisit" else record.take(length)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}


def _from_base32(digest: str | None) -> str | None:
    """A SHA-1 digest in hex; any other is left as it is."""
    if digest and re.fullmatch(r"sha1:[A-Z2-7]{32}", digest):
        return base64.b32decode(digest[5:]).hex()
    return digest


class Plain:
    """A record of an archive that is not compressed."""

    def __init__(self, file, at: int):
        self.file, self.at, self.held, self.read = file, at, b"", at

    def more(self) -> bytes:
        self.file.seek(self.read)
        piece = self.file.read(_PIECE)
        self.read += len(piece)
        return piece

    def until(self, mark: bytes) -> bytes:
        while mark not in self.held and (piece := self.more()):
            self.held += piece
        found = self.held.find(mark)
        return self.take(found + len(mark) if found >= 0 else len(self.held))

    def take(self, length: int) -> bytes:
        pieces, held = [self.held], len(self.held)
        while held < length and (piece := self.more()):
            pieces.append(piece)
            held += len(piece)
        whole = b"".join(pieces)
        self.held = whole[length:]
        return whole[:length]

    def end(self, length: int) -> int:
        return self.at + length


class Member(Plain):
    """A record that is one gzip member; inflated only as far as it is read."""

    def __init__(self, file, at: int):
        super().__init__(file, at)
        self.inflate, self.length = zlib.decompressobj(31), None

    def more(self) -> bytes:
        while not self.inflate.eof:
            fed = self.inflate.unconsumed_tail
            if not fed:
                fed = super().more()
                if not fed:
                    raise EOFError(f"an archive ends within the record at byte {self.at}")
                if self.read - len(fed) == self.at:
                    self.length = _stated_length(fed)
            if out := self.inflate.decompress(fed, _PIECE):
                return out
        return b""

    def end(self, length: int) -> int:
        if self.length:
            return self.at + self.length
        while self.more():
            pass
        return self.read - len(self.inflate.unused_data)


def _stated_length(start: bytes) -> int | None:
    """The member's length by the extra field ``sl``, if it has one."""
    if len(start) >= 24 and start[3] & 4 and start[12:16] == b"sl\x08\x00":
        return struct.unpack("<I", start[16:20])[0]
    return None


def gzip_member(content: bytes) -> bytes:
    """Content as a gzip member that states its length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    length = 24 + len(body) + 8
    if max(length, len(content)) >= 1 << 32:
        return zlib.compress(content, 6, 31)
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + b"sl\x08\x00" + struct.pack("<II", length, len(content))
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def warc_record(row) -> bytes:
    """The bytes of a record from a row of the format's columns."""
    payload = bytes(row.payload or b"")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row.payload_length
    headers = {name: getattr(row, name) for name in HEADERS}
    headers["record_id"] = headers["record_id"] or f"<{uuid.uuid4().urn}>"
    if headers["payload_digest"]:
        headers["payload_digest"] = "sha1:" + base64.b32encode(bytes.fromhex(headers["payload_digest"])).decode()
    lines = ["WARC/1.1"]
    # Control characters and spaces would end or split a header, so they are percent-encoded.
    lines += [f"{HEADERS[name]}: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value) for name, value in headers.items() if value is not None]
    if row.record_type == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> Written:
        store, root = _reach(self.path)
        store.create_dir(root, recursive=True)
        names: list[str] = []
        file, size = None, 0
        try:
            for row in rows:
                if file is None or size >= FILE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file, size = store.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                member = gzip_member(warc_record(row))
                file.write(member)
                size += len(member)
        finally:
            if file is not None:
                file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _reach(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/_written-{uuid.uuid4().hex}") as file:
            file.write("\n".join(name for m in messages if m for name in m.names).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, root = _reach(self.path)
        for name in (name for m in messages if m for name in m.names):
            store.delete_file(f"{root}/{name}")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each page as a record of the archives in ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id holds the payload; the others are revisits that refer to it.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    records = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    records = records.withColumns({"payload_digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("bigint")})
    held = (
        records.filter(F.col("payload_length") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("held_by"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    revisit = F.coalesce(F.col("page_id") != F.col("held_by"), F.lit(False))
    records.join(held, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        record_id(F.col("page_id")).alias("record_id"),
        "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        "payload_digest",
        F.when(revisit, record_id(F.col("held_by"))).alias("refers_to"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def page_of(record_id):
    """The page id in a record id that ``archive_pages`` has given."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
