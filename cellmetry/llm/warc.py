"""WARC archives as a Spark data source, with payloads stored once.

``register(spark)`` makes the format ``warc`` known. Reading plans one partition per archive file.
Conditions on record type and headers reach the reader; each record's headers are parsed first, and
the payloads of other records are skipped, not decoded. A read schema without ``payload`` skips
them all.

Archives are reached through ``pyarrow.fs``, so they can lie on a shared disk or in an object store.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from cellmetry.sources.sinks import shared_dir

#: Columns of a record and the header each is stored under.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
           "payload_bytes": "X-Payload-Length"}
HEADER_SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
                 "refers_to string, payload_bytes long")
SCHEMA = f"{HEADER_SCHEMA}, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
_END = b"\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def _header_lines(stream) -> dict[str, str]:
    """The named fields up to the empty line, by lower-case name."""
    fields: dict[str, str] = {}
    while (line := stream.readline()) not in (b"", _END, b"\n"):
        name, found, value = line.decode("utf-8", "replace").partition(":")
        if found:
            fields[name.strip().lower()] = value.strip()
    return fields


class _Partition(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path, self.names = options["path"], schema.names
        self.schema = schema
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS and f.attribute[0] != "payload_bytes":
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                name = HEADERS[f.attribute[0]].lower()
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, top = _open(self.path)
        infos = store.get_file_info(fs.FileSelector(top, recursive=True)) \
            if store.get_file_info(top).type == fs.FileType.Directory else [store.get_file_info(top)]
        files = [i.path for i in infos if i.is_file]
        lists = [f for f in files if f.rsplit("/", 1)[-1].startswith("_written-")]
        if lists:  # archives written by this source: what lost or repeated tasks left behind isn't listed
            files = [f"{top.rstrip('/')}/{name}" for f in lists for name in json.loads(store.open_input_stream(f).read())]
        return [_Partition(f) for f in sorted(files) if f.endswith((".warc", ".warc.gz"))] or [_Partition("")]

    def read(self, partition: _Partition) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        for row in self._records(partition.path) if partition.path else ():
            rows.append(row)
            size += 200 + len(row.get("payload") or b"")
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, path: str) -> Iterator[dict]:
        store, _ = _open(self.path)
        with store.open_input_file(path) as raw:
            packed = raw.read(2) == b"\x1f\x8b"
            raw.seek(0)
            stream = gzip.GzipFile(fileobj=raw) if packed else _Lines(raw)
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue  # the empty lines between records
                fields = _header_lines(stream)
                length = int(fields.get("content-length", 0))
                skip = any(fields.get(k) not in v for k, v in self.wanted.items())
                if skip or "payload" not in self.names and fields.get("x-payload-length"):
                    stream.seek(stream.tell() + length)
                    if skip:
                        continue
                    body = None
                else:
                    body = self._payload(stream.read(length), fields)
                row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
                count = row["payload_bytes"]
                row["payload_bytes"] = int(count) if count else None if body is None else len(body)
                yield {k: v for k, v in (row | {"payload": body}).items() if k in self.names}

    @staticmethod
    def _payload(block: bytes, fields: dict) -> bytes | None:
        """The document in a record's block, without its HTTP headers and encoding; none for revisits."""
        if fields.get("warc-type") == "revisit":
            return None
        if not fields.get("content-type", "").startswith("application/http"):
            return block
        head, _, body = block.partition(_END + _END)
        if b"\r\ncontent-encoding: gzip" in head.lower():
            body = zlib.decompress(body, wbits=31)
        return body


class _Lines:
    """A seekable file read in large pieces."""

    def __init__(self, raw, piece: int = 1 << 20):
        self.raw, self.piece, self.begin, self.data, self.at = raw, piece, 0, b"", 0

    def tell(self) -> int:
        return self.begin + self.at

    def seek(self, place: int) -> None:
        if self.begin <= place <= self.begin + len(self.data):
            self.at = place - self.begin
        else:
            self.raw.seek(place)
            self.begin, self.data, self.at = place, b"", 0

    def _more(self, size: int) -> bool:
        new = self.raw.read(max(size, self.piece))
        self.begin, self.data, self.at = self.tell(), self.data[self.at:] + new, 0
        return bool(new)

    def readline(self) -> bytes:
        while (end := self.data.find(b"\n", self.at)) < 0:
            if not self._more(0):
                end = len(self.data) - 1
                break
        line, self.at = self.data[self.at:end + 1], end + 1
        return line

    def read(self, size: int) -> bytes:
        while len(self.data) - self.at < size and self._more(size):
            pass
        out = self.data[self.at:self.at + size]
        self.at += len(out)
        return out


class _Written(WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class WarcWriter(DataSourceArrowWriter):
    """One or more archive files per task; only those of successful tasks are listed for readers."""

    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, top = _open(self.path)
        store.create_dir(top, recursive=True)
        files, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > MAX_FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"records-{uuid.uuid4().hex}.warc")
                    out, size = store.open_output_stream(f"{top.rstrip('/')}/{files[-1]}"), 0
                data = record_bytes(row)
                out.write(data)
                size += len(data)
        if out:
            out.close()
        return _Written(files)

    def commit(self, messages: list) -> None:
        store, top = _open(self.path)
        store.create_dir(top, recursive=True)
        with store.open_output_stream(f"{top.rstrip('/')}/_written-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())

    def abort(self, messages: list) -> None:
        store, top = _open(self.path)
        for name in (f for m in messages if m for f in m.files):
            store.delete_file(f"{top.rstrip('/')}/{name}")


def record_bytes(row: dict) -> bytes:
    """One record: headers, then an HTTP response whose body is compressed, or its headers alone for a revisit."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if row["record_type"] == "revisit":
        block += _END
    else:
        packer = zlib.compressobj(4, wbits=31)
        block += b"Content-Encoding: gzip\r\n\r\n" + packer.compress(row.get("payload") or b"") + packer.flush()
    fields = {h: row.get(c) for c, h in HEADERS.items()} | {
        "WARC-Profile": SAME_PAYLOAD if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    clean = lambda v: " ".join(str(v).splitlines())  # a header is one line
    head = "WARC/1.1\r\n" + "".join(f"{k}: {clean(v)}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + _END + block + _END + _END


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder instead of overwriting one")
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make ``warc`` a format of this session, and let conditions reach its reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                    min_shared_bytes: int = 1000) -> DataFrame:
    """WARC records for pages, in which payloads of at least ``min_shared_bytes`` are stored once.

    Of pages with equal payloads the one with the largest id is the ``response`` and the others are
    ``revisit`` records that refer to it. Smaller payloads are always stored. A null page is an empty
    payload; a null url is left out of the record. Ids must be unique and not null. Other columns are ignored.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    each = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"),
                        F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    shared = (each.where(F.col("payload_bytes") >= min_shared_bytes).groupBy("payload_digest")
              .agg(F.max("id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    revisit = F.coalesce(F.col("id") < F.col("latest"), F.lit(False))
    return each.join(shared, "payload_digest", "left").select(
        name(F.col("id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
        F.when(revisit, name(F.col("latest"))).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: what each page's record holds."""
    register(spark)
    folder = shared_dir(spark, "archives")
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    archive_records(pages).write.format("warc").mode("append").save(folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    stored = spark.read.format("warc").load(folder).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = spark.read.format("warc").schema(HEADER_SCHEMA).load(folder).where("record_type = 'revisit'")
    return stored.unionByName(again.select(
        page("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to")))
