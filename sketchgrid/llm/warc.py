"""Write pages into Zstandard-compressed WARC archives and read them back.

An archive is a row of Zstandard frames, one per record, so any record can be
decoded alone.  Records are short and alike, so all share a dictionary, which
the archive carries in a skippable frame at its start.  Readers take it from
there, plain or compressed; an archive without one is read too.

A page whose payload equals that of a page of smaller page_id is stored as a
*revisit*, which refers to that page's *response* and keeps only its headers.
Payloads shorter than ``shortest_revisit`` are always stored in full.

Archives are written under a passing name and then renamed, so a task that runs
again replaces its archives by the same ones.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.llm.files import open_input, output_file

VERSION = b"WARC/1.1"
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "archive string, offset long")


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="!#$&'()*+,/:;=?@[]~")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _page(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode()
    return VERSION + b"\r\n" + lines + b"\r\n" + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    out = {}
    for line in lines:
        name, colon, value = line.decode("utf-8").partition(":")
        if not colon:
            raise ArchiveError(f"no header line: {name[:80]!r}")
        out[name.strip().lower()] = value.strip()
    return out


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record, after checks of its form, lengths and digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ArchiveError("a record does not start with WARC headers")
    warc = _headers(lines)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - warc.keys():
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    length = int(warc["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"{warc['warc-record-id']}: its block is not as long as its header says")
    head, found, payload = rest[:length].partition(b"\r\n\r\n")
    http = _headers(head.split(b"\r\n")[1:])
    if not found or "content-length" not in http:
        raise ArchiveError(f"{warc['warc-record-id']}: no HTTP headers")
    if warc["warc-type"] == "response":
        if len(payload) != int(http["content-length"]):
            raise ArchiveError(f"{warc['warc-record-id']}: its payload is not as long as its header says")
        if warc.get("warc-payload-digest") != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ArchiveError(f"{warc['warc-record-id']}: its payload does not match its digest")
    return warc, http, payload


def train_dictionary(samples: list[bytes], size: int = 32_768) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``, none where these are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples) if len(samples) >= 16 else None
    except zstandard.ZstdError:
        return None


def read_archive(stream: BinaryIO, chunk: int = 1 << 16) -> Iterator[tuple[int, bytes]]:
    """The offset and the content of each record of an archive, one frame at a time."""
    start = stream.read(8)
    offset, data, dictionary = 0, start, None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", start[4:])[0]
        content = stream.read(size)
        if len(content) != size:
            raise ArchiveError("the dictionary frame is cut short")
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        offset, data, dictionary = 8 + size, b"", zstandard.ZstdCompressionDict(content)
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data := data or stream.read(chunk):
        frame, parts, taken = decoder.decompressobj(), [], 0
        while True:
            parts.append(frame.decompress(data))
            taken += len(data)
            if frame.eof:
                data = frame.unused_data
                break
            data = stream.read(chunk)
            if not data:
                raise ArchiveError("the last frame is cut short")
        yield offset, b"".join(parts)
        offset += taken - len(data)


def revisits(pages: DataFrame, shortest_revisit: int) -> DataFrame:
    """page_id, digest and refers_to of every page that repeats the payload of an earlier one."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.where((F.octet_length("html") >= shortest_revisit) & F.col("page_id").isNotNull())
    digests = paths.save_table(digests.select("page_id", F.sha2(payload, 256).alias("digest")), "page-digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written out, so that the join can split a payload that very many pages share.
    first = paths.save_table(first.drop("n"), "page-responses")
    return digests.join(first, "digest").where(F.col("page_id") != F.col("refers_to")).distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shortest_revisit: int = 100,
                   archive_bytes: int = 1 << 30) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into archives under ``folder``.

    The payload is the html in UTF-8; null counts as empty.  Pages without an id
    are stored in full and never referred to.  Of rows that share both page_id
    and payload none revisits the other.  ``date`` is the records' capture time.
    """
    known = paths.save_table(revisits(pages, shortest_revisit), "page-revisits")
    known = known.select(F.col("page_id").alias("revisit_id"), "digest", "refers_to")
    html = pages.select("page_id", "url", "html")
    same = (html["page_id"] == known["revisit_id"]) & (F.sha2(html["html"].cast("binary"), 256) == known["digest"])
    rows = html.join(known, same, "left").select("page_id", "url", F.col("html").cast("binary").alias("html"), "refers_to")

    def records(batches):
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                payload = payload or b""
                yield build_record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), refers_to, date)

    def write(batches):
        part, number, source = TaskContext.get().partitionId(), 0, records(batches)
        while record := next(source, None):
            first, size = [record], len(record)
            while len(first) < 1000 and size < 1 << 23 and (record := next(source, None)):
                first.append(record)
                size += len(record)
            dictionary = train_dictionary([r[:8192] for r in first])
            encoder = zstandard.ZstdCompressor(level=3, dict_data=dictionary) if dictionary else zstandard.ZstdCompressor(level=3)
            name, written, count = f"{part:06d}-{number:06d}.warc.zst", 0, 0
            with output_file(f"{folder}/archives/{name}") as out:
                if dictionary:
                    content = dictionary.as_bytes()
                    written += out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
                for record in chain(first, source):
                    written += out.write(encoder.compress(record))
                    count += 1
                    if count >= len(first) and written >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64()), "bytes": pa.array([written], pa.int64())})
            number += 1

    rows.mapInArrow(write, "archive string, records long, bytes long").write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives under ``folder``, each decoded and checked.

    payload_bytes and payload_digest are those of the full payload, for revisits
    too; archive and offset say where the record lies.  An archive that breaks
    the format raises ArchiveError.
    """
    manifest = spark.read.schema("archive string, records long, bytes long").parquet(f"{folder}/manifest")

    def read(batches):
        for archive in (a for b in batches for a in b.column("archive").to_pylist()):
            rows = []
            with open_input(f"{folder}/archives/{archive}") as stream:
                for offset, data in read_archive(stream):
                    warc, http, _ = parse_record(data)
                    url = warc.get("warc-target-uri")
                    rows.append((_page_id(warc["warc-record-id"]), None if url is None else unquote(url), int(http["content-length"]),
                                 warc["warc-payload-digest"].removeprefix("sha256:"), warc["warc-type"],
                                 _page_id(warc.get("warc-refers-to")), archive, offset))
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
            yield _batch(rows)

    return manifest.select("archive").repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(fields)], [n for n, _ in fields])
