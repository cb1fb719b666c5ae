"""Web archives in seekable Zstandard bundles.

A bundle is a complete .warc.zst file. Its records are grouped into frames that
are compressed on their own, and a footer, itself a frame that decoders skip,
lists the frames' sizes. A record is therefore read by decompressing one frame:
the bundle's row in the archive table maps each record's id to its frame and
place there.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.llm.batches import read_table
from tokodata.sources.files import new_run_dir, write_table

LEAST_SHARED = 1000  # bytes; smaller payloads are stored again rather than referred to
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 8 << 20
UNDATED = "1970-01-01T00:00:00Z"
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format's footer
PLACE = "record_id long, frame int, offset long, length long"
_PLACE = pa.list_(pa.struct([("record_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Name each page's payload digest and, if another page with the same payload stands for it, that page.

    Of equal payloads of at least `least` bytes, the one with the largest
    page_id is stored; the others refer to it. A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    stored = (
        pages.where(F.col("bytes") >= least)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id"))
    return pages.join(stored, "digest", "left").select("page_id", "url", "payload", "digest", "bytes", refers.alias("refers_to"))


def build_record(page: dict) -> bytes:
    """One WARC record: an HTTP response, or a reference to the record that holds the same payload."""
    revisit = page["refers_to"] is not None
    body = b"" if revisit else page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Date": UNDATED,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", http, body, b"\r\n\r\n"])


def parse_record(record: bytes) -> dict:
    """Read a record made by build_record; a stored payload must fit its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block.partition(b"\r\n\r\n")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[: int(fields["Content-Length"]) - len(http) - 4]
        if hashlib.sha1(payload).hexdigest() != fields["WARC-Payload-Digest"][5:]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields and "None" not in fields[name] else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"][5:],
        "payload": payload,
    }


class Bundle:
    """A bundle being written: frames so far, and where each record lies."""

    def __init__(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: list[dict] = []
        self.open: list[bytes] = []
        self.length = self.total = 0

    def add(self, record_id: int | None, record: bytes) -> None:
        self.places.append({"record_id": record_id, "frame": len(self.frames), "offset": self.length, "length": len(record)})
        self.open.append(record)
        self.length += len(record)
        self.total += len(record)
        if self.length >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(zstandard.ZstdCompressor(level=3).compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.length))
            self.open, self.length = [], 0

    def finish(self) -> bytes:
        self.close_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        return b"".join([*self.frames, struct.pack("<II", _SKIPPABLE, len(table)), table])


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Each frame's start and end in a bundle, from its footer."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("a bundle without a seek table")
    out, at = [], 0
    for size, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        out.append((at, at + size))
        at += size
    return out


def write_archives(pages: DataFrame) -> DataFrame:
    """Archive rows of mark_revisits: one row per bundle, with the file's bytes and its records' places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(bundle: Bundle) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([bundle.finish()]), pa.array([bundle.places], _PLACE)], ["bundle", "records"])

        bundle = Bundle()
        for batch in batches:
            for k in range(batch.num_rows):
                page = {name: batch[name][k].as_py() for name in batch.schema.names}
                bundle.add(page["page_id"], build_record(page))
                if bundle.total >= BUNDLE_BYTES:
                    yield row(bundle)
                    bundle = Bundle()
        if bundle.places:
            yield row(bundle)

    return pages.mapInArrow(run, f"bundle binary, records array<struct<{PLACE.replace(' ', ':').replace(',:', ',')}>>")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the bundles, one frame in memory at a time."""
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, places in zip(batch["bundle"], batch["records"], strict=True):
                data, frames = bundle.as_py(), {}
                for place in places.as_py():
                    frames.setdefault(place["frame"], []).append(place)
                for frame, (begin, end) in enumerate(frame_places(data)):
                    text = zstandard.ZstdDecompressor().decompress(data[begin:end])
                    rows = [parse_record(text[p["offset"] : p["offset"] + p["length"]]) for p in frames[frame]]
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return archives.select("bundle", "records").mapInArrow(run, RECORD)


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record."""
    pages = mark_revisits(read_table(spark, folder, "pages"))
    target = write_table(write_archives(pages), f"{new_run_dir(spark, 'archives')}/bundles")
    return read_archives(spark.read.parquet(target)).drop("payload", "url")
