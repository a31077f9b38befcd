"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file compressed in independent frames of whole records, so a
reader can decompress one frame alone.  After the data come two skippable
frames, which ordinary decoders pass over: the record map, which gives for each
record identifier its frame and its place inside that frame, and the seek table
of the Zstandard seekable format, which gives the size of every frame.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.locations import new_location

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 8 << 20
MIN_REVISIT = 100

# Magic numbers of the Zstandard format: a frame to skip, the frame of the seek table, and the table's last four bytes.
MAP_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1

# The last three bytes of every bundle, as the character they spell in UTF-8.  Spark's text
# writer ends each row with a line separator; with this one it writes a complete bundle.
TAIL = "꒏"

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of one."""
    kind, block = ("response", HTTP + payload) if refers_to is None else ("revisit", HTTP)
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(quote(c) if ord(c) < 33 or ord(c) == 127 else c for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Collects records into frames and puts the tables after them."""

    def __init__(self) -> None:
        self.packer = zstandard.ZstdCompressor(level=3)
        self.done: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.names: list[str] = []
        self.held = self.stored = 0

    def add(self, name: str, data: bytes) -> None:
        self.names.append(f"{name}\t{len(self.done)}\t{self.held}\t{len(data)}")
        self.open.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self._close()

    def _close(self) -> None:
        if self.open:
            self.done.append(self.packer.compress(b"".join(self.open)))
            self.sizes.append((len(self.done[-1]), self.held))
            self.stored += len(self.done[-1])
            self.open, self.held = [], 0

    def finish(self) -> bytes:
        self._close()
        names = self.packer.compress("\n".join(self.names).encode())
        names = struct.pack("<II", MAP_MAGIC, len(names)) + names
        sizes = [*self.sizes, (len(names), 0)]
        table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, FOOTER_MAGIC)
        return b"".join([*self.done, names, struct.pack("<II", TABLE_MAGIC, len(table)), table])


@dataclass
class Reader:
    """Random access to the records of one bundle."""

    data: bytes

    def __post_init__(self) -> None:
        frames, _, magic = struct.unpack("<IBI", self.data[-9:])
        if magic != FOOTER_MAGIC:
            raise ValueError("not a seekable Zstandard file")
        sizes = struct.iter_unpack("<II", self.data[-9 - 8 * frames : -9])
        self.frames, at = [], 0
        for stored, size in sizes:
            self.frames.append((at, stored, size))
            at += stored

    def frame(self, k: int) -> bytes:
        at, stored, size = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self.data[at : at + stored], max_output_size=size)

    def index(self) -> Iterator[tuple[str, int, int, int]]:
        """Identifier, frame, offset in the frame and length of every record."""
        at, stored, _ = self.frames[-1]
        names = zstandard.ZstdDecompressor().decompress(self.data[at + 8 : at + stored])
        for line in names.decode().splitlines():
            name, *where = line.split("\t")
            yield name, *map(int, where)

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        """Headers and payload of every record, a frame at a time."""
        last, frame = -1, b""
        for _, k, at, length in self.index():
            if k != last:
                last, frame = k, self.frame(k)
            yield parse(frame[at : at + length])


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of a WARC record, and its payload without the HTTP head."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _first_copies(pages: DataFrame, spark: SparkSession) -> DataFrame:
    """``(digest, first)`` of payloads that several pages share: the smallest id."""
    at = new_location(spark, "payloads")
    keys = pages.where(F.octet_length("payload") >= MIN_REVISIT).groupBy("digest")
    keys.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(at)
    return spark.read.parquet(at)


def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> str:
    """Write one record per page and return the folder of the bundles.

    Of pages with equal payloads of at least ``MIN_REVISIT`` bytes, the one with
    the smallest id is stored and the others only refer to it; rows that repeat
    that id are stored again.  A NULL payload is empty.  A page without an id is
    stored, or refers to a copy that has one.  ``date`` is the capture date to
    state for the pages.  Every task bundles the pages it reads, holding one
    bundle at a time, and Spark's own writer puts the files where they belong,
    so repeated tasks and lost executors leave no partial archive.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    first = _first_copies(rows, spark)
    other = F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first").cast("string"))
    marked = rows.join(first, "digest", "left").select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", other.alias("refers_to"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Bundle()
        done = lambda: pa.record_batch([pa.array([out.finish()[: -len(TAIL.encode())]], pa.binary())], names=["bundle"])
        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                name = "" if page.as_py() is None else quote(page.as_py(), safe="")
                to = refers_to.as_py() and quote(refers_to.as_py(), safe="")
                out.add(name, record(name, url.as_py(), payload.as_py().encode(), digest.as_py(), to, date))
                if out.stored >= BUNDLE_BYTES:
                    yield done()
                    out = Bundle()
        if out.names:
            yield done()

    at = new_location(spark, "warc")
    bundles = marked.mapInArrow(bundle, "bundle binary").select(F.col("bundle").cast("string").alias("value"))
    bundles.write.option("lineSep", TAIL).option("maxRecordsPerFile", 1).text(at)
    return at


def _bundles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies: bundle, frame, offset in the frame, and length."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                found = [(unquote(n), path.as_py(), *where) for n, *where in Reader(content.as_py()).index()]
                yield pa.RecordBatch.from_pylist([dict(zip(names, f, strict=True)) for f in found])

    names = ["record_id", "bundle", "frame", "offset", "length"]
    return _bundles(spark, folder).mapInArrow(entries, "record_id string, bundle string, frame long, offset long, length long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: identifier, URL, type, reference, and the digest and
    size of the full payload.  Stored payloads are hashed again and compared."""
    kind = pa.schema(
        [("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]
    )

    def name(uri: str | None) -> str | None:
        return unquote(uri.removeprefix("<urn:page:").removesuffix(">")) or None if uri else None

    def rows(content: bytes) -> Iterator[dict]:
        for head, payload in Reader(content).records():
            digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
            if head["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            yield {
                "record_id": name(head["WARC-Record-ID"]),
                "url": head.get("WARC-Target-URI"),
                "record_type": head["WARC-Type"],
                "refers_to": name(head.get("WARC-Refers-To")),
                "payload_digest": digest,
                "payload_bytes": int(head["X-Payload-Length"]),
            }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(list(rows(content.as_py())), schema=kind)

    schema = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    return _bundles(spark, folder).select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages, written to archives and read back from them."""
    found = read_archives(spark, write_archives(spark.read.parquet(f"{tables}/pages.parquet")))
    return found.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
