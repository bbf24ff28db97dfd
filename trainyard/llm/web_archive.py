"""Web pages in seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress on their own. A bundle ends with the seek
table of the Zstandard seekable format, in a frame that ordinary readers skip. An index maps
each record to its bundle, its frame and its place in the decompressed frame, so one record
is read without the rest of its bundle.

A payload that many pages share is stored once; the others point to it as revisits.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.session import output_path
from trainyard.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
REVISIT_BYTES = 100
# Zstandard's magic numbers: a skippable frame, and the end of a seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, start long, size long"


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                  refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head of its page but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    url = " ".join((url or "").split())
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", url), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of a record that ``format_record`` wrote, with its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2])}


class BundleWriter:
    """Writes records to bundles in one folder and says where each record went."""

    def __init__(self, folder: str):
        import zstandard
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._files.create_dir(self._folder, recursive=True)
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._out, self._frame, self._held, self._sizes, self.written = None, [], 0, [], 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """(bundle, frame, start, size) of the record."""
        if self._out is None:
            self.name = f"{uuid.uuid4().hex}.warc.zst"
            self._out = self._files.open_output_stream(f"{self._folder}/{self.name}", compression=None)
            self._sizes, self.written = [], 0
        place = (self.name, len(self._sizes), self._held, len(record))
        self._frame.append(record)
        self._held += len(record)
        if self._held >= FRAME_BYTES:
            self._end_frame()
            if self.written >= BUNDLE_BYTES:
                self.close()
        return place

    def _end_frame(self) -> None:
        if self._frame:
            packed = self._compress(b"".join(self._frame))
            self._out.write(packed)
            self._sizes.append((len(packed), self._held))
            self.written += len(packed)
            self._frame, self._held = [], 0

    def close(self) -> None:
        if self._out is not None:
            self._end_frame()
            table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
            table += struct.pack("<IBI", len(self._sizes), 0, SEEKABLE)
            self._out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            self._out.close()
            self._out = None


class BundleReader:
    """Decompresses single frames of one bundle."""

    def __init__(self, folder: str, name: str):
        import zstandard
        files, path = fs.FileSystem.from_uri(folder)
        self._file = files.open_input_file(f"{path}/{name}")
        size = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self._file.read_at(8 * frames, size - 9 - 8 * frames)
        self._frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self._frames.append((at, packed, full))
            at += packed
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._last = (None, b"")

    def record(self, frame: int, start: int, size: int) -> bytes:
        if self._last[0] != frame:
            at, packed, full = self._frames[frame]
            self._last = (frame, self._decompress(self._file.read_at(packed, at), max_output_size=full))
        return self._last[1][start:start + size]

    def close(self) -> None:
        self._file.close()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to bundles under ``folder``; return their index.

    Of pages with equal payloads of at least 100 bytes, the one of least id is stored and the
    others are revisits of it; smaller payloads are stored each time. A null page is an empty
    payload, a null url an empty one. Rows that repeat an id are written each; rows with a null
    id are written too, but are never pointed to. ``folder`` is new and reached by all executors. A task that runs
    again writes bundles of new names; the index, kept in ``folder`` as well, names only whole
    ones.
    """
    spark = pages.sparkSession
    texts = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    texts = texts.withColumn("digest", F.sha2("html", 256))
    shared = (texts.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    ready = texts.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    bundles = f"{folder}/bundles"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, ids, places = BundleWriter(bundles), [], []
        for batch in batches:
            for page_id, url, html, digest, first in zip(*batch.columns, strict=True):
                ids.append(page_id.as_py())
                places.append(writer.add(format_record(
                    ids[-1], url.as_py(), html.as_py().encode(), digest.as_py(), first.as_py(), date)))
        writer.close()
        columns = list(zip(*places, strict=True)) or [[]] * 4
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["page_id", "bundle", "frame", "start", "size"])

    ready.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` names, a frame at a time.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and, unless
    ``with_payload`` is false, payload (null for a revisit). A stored payload is hashed and
    checked against its record.
    """
    bundles = f"{folder}/bundles"
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long" + (", payload binary" if with_payload else ""))
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, name = None, None
        for batch in batches:
            records, held = [], 0
            for bundle, frame, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != name:
                    if reader:
                        reader.close()
                    reader, name = BundleReader(bundles, bundle), bundle
                record = parse_record(reader.record(frame, start, size))
                payload = record["payload"]
                if record["record_type"] == "revisit":
                    record["payload"] = None
                elif hashlib.sha256(payload).hexdigest() != record["payload_digest"]:
                    raise ValueError(f"page {record['page_id']} in {bundle} is damaged")
                if not with_payload:
                    del record["payload"]
                records.append(record)
                held += size if with_payload else 0
                if held > 32 << 20:
                    yield _table(records, names, types)
                    records, held = [], 0
            yield _table(records, names, types)
        if reader:
            reader.close()

    return (index.select("bundle", "frame", "start", "size")
            .repartition("bundle").sortWithinPartitions("bundle", "frame", "start").mapInArrow(read, schema))


def _table(records: list[dict], names: list[str], types: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[n] for r in records], types.get(n, pa.string())) for n in names], names)


def page_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read all records back and report what they hold."""
    folder = output_path(spark, "web_archive", uuid.uuid4().hex)
    if ":" not in folder.split("/")[0]:
        folder = f"file://{folder}"
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(index, folder, with_payload=False).drop("url")
