from __future__ import annotations

import hashlib
import io

import pytest
import zstandard
from pyarrow import fs

from sketchgrid.llm import warc

PAGES = "page_id long, url string, html string, refers_to string"
LONG = "<p>" + "text " * 40


def test_round_trip_and_revisits(spark, rows, scratch):
    data = [(5, "http://a.example/\r\nx y?é%20#f", LONG), (3, None, LONG), (9, "", LONG), (1, "u", "short"), (2, "u", "short"), (4, "u", None),
            (None, "u", LONG), (7, "u", "é" * 50), (8, "u", "é" * 50), (6, "u", "é" * 49), (10, "u", "é" * 49), (11, "u", "x" * 3_000_000)]
    data += [(100 + i, f"http://b.example/{i}", f"<html><body>Page {i} of many</body></html>") for i in range(60)]
    data += [(3, None, LONG)]
    warc.write_archives(rows(PAGES, *[(*d, None) for d in data]).repartition(3), scratch, archive_bytes=3000)
    got = warc.read_archives(spark, scratch).collect()
    assert len({r["archive"] for r in got}) >= 3
    want = []
    for page_id, url, html in data:
        payload = (html or "").encode()
        same = [i for i, _, h in data if i is not None and h == html]
        first = min(same) if page_id is not None and len(payload) >= 100 and min(same) != page_id else None
        want.append((page_id, url, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response", first))
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(want, key=key)


def test_records_can_be_read_alone_and_damage_is_found(spark, rows, scratch):
    warc.write_archives(rows(PAGES, *[(i, "u", f"page {i} " * 9, None) for i in range(50)]).coalesce(1), scratch)
    row = warc.read_archives(spark, scratch).where("page_id = 31").first()
    store, path = fs.FileSystem.from_uri(scratch)
    data = store.open_input_file(f"{path}/archives/{row['archive']}").read()
    dictionary = zstandard.ZstdCompressionDict(data[8:8 + int.from_bytes(data[4:8], "little")])
    record = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj().decompress(data[row["offset"]:])
    assert warc.parse_record(record)[2] == b"page 31 " * 9
    for broken in (record.replace(b"page 31 page", b"page 32 page"), record[:-5] + b"\r\n\r\n", record.replace(b"WARC-Date", b"X-Date"), b"junk"):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(broken)
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(io.BytesIO(data[:-3])))


def test_a_compressed_dictionary_is_read_too(rows, scratch):
    warc.write_archives(rows(PAGES, *[(i, "u", f"page {i} " * 9, None) for i in range(50)]).coalesce(1), scratch)
    store, path = fs.FileSystem.from_uri(scratch)
    data = store.open_input_file(f"{path}/archives/000000-000000.warc.zst").read()
    end = 8 + int.from_bytes(data[4:8], "little")
    packed = zstandard.compress(data[8:end])
    other = data[:4] + len(packed).to_bytes(4, "little") + packed + data[end:]
    read = lambda archive: [record for _, record in warc.read_archive(io.BytesIO(archive))]
    assert read(other) == read(data) and len(read(data)) == 50


def test_no_pages(spark, rows, scratch):
    warc.write_archives(rows(PAGES), scratch)
    assert warc.read_archives(spark, scratch).collect() == []
