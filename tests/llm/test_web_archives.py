"""Web archives: what is written comes back, also from damaged files."""

import base64
import gzip
import hashlib
import io

import pytest

from sessionflow.llm.web_archives import ArchiveReader, encode_record, read_archives, write_archives


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back(spark, scratch):
    # Made-up pages: copies, nothing, a record inside a page, odd addresses.
    inner = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    htmls = ["<p>é</p>", None, "", "a" * 3_000_000, "<p>é</p>", inner, "<p>é</p>", "\r\n\r\n", "last"]
    pages = [(i, f"http://x/{i} b\r\nX: y" if i else None, html, "kept") for i, html in enumerate(htmls)]
    files = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, file string").repartition(2), scratch, file_bytes=1)
    assert [r.records for r in files.collect()] == [1] * len(pages)
    got = {r.record_id: r for r in read_archives(files).collect()}
    name = lambda i: f"<urn:page:{i}>"
    last = {html or "": i for i, html in enumerate(htmls)}
    for i, html in enumerate(htmls):
        row, keep = got[name(i)], last[html or ""]
        assert row.problem is None and (row.payload_bytes, row.payload_digest) == (len((html or "").encode()), _digest(html))
        assert (row.record_type, row.refers_to) == (("response", None) if keep == i else ("revisit", name(keep)))
        assert bytes(row.payload).decode() == ((html or "") if keep == i else "")


def test_no_pages_and_pages_without_ids(spark, scratch):
    schema = "page_id long, url string, html string"
    assert read_archives(write_archives(spark.createDataFrame([], schema), f"{scratch}/a")).count() == 0
    rows = [(None, None, None), (None, None, None), (None, "u", "x"), (1, "u", "x"), (1, "u", "x")]
    got = read_archives(write_archives(spark.createDataFrame(rows, schema), f"{scratch}/b"), payloads=False).collect()
    assert sorted((r.record_type, r.record_id, r.refers_to or "") for r in got) == [
        *[("response", "<urn:page:1>", "")] * 2, *[("response", "<urn:page:>", "")] * 2, ("revisit", "<urn:page:>", "<urn:page:1>")]


def _records(compressed):
    made = [encode_record(i, f"http://x/{i}", f"page {i} " * 50, None, False, "2026-01-01T00:00:00Z") for i in range(6)]
    return [gzip.compress(x) for x in made] if compressed else made


@pytest.mark.parametrize("compressed", [True, False])
def test_damage_costs_only_what_it_hits(compressed):
    # Deliberately corrupted: noise between records, a flipped byte, a cut record, a cut end.
    a, b, c, d, e, f = _records(compressed)
    flipped = bytearray(b)
    flipped[len(b) // 2] ^= 1
    parts = [a, b"noise WARC/1.1 \x1f\x8b\x08 noise", c, bytes(flipped), d[: len(d) // 2], e, f[:-9]]
    got = list(ArchiveReader(io.BytesIO(b"".join(parts))))
    starts = [sum(map(len, parts[:i])) for i in range(8)]
    assert [(x["offset"], x["offset"] + x["length"], x.get("record_id")) for x in got] == [
        (0, starts[1], "<urn:page:0>"), (starts[1], starts[2], None), (starts[2], starts[3], "<urn:page:2>"),
        (starts[3], starts[5], None), (starts[5], starts[6], "<urn:page:4>"), (starts[6], starts[7], None)]
    assert all(bool(x.get("problem")) == ("record_id" not in x) for x in got)


@pytest.mark.parametrize("data", [b"", b"\0" * 3_000_000, b"WARC/1.1\r\n", b"\x1f\x8b\x08" * 1000])
def test_files_without_records(data):
    assert [(x["offset"], x["length"]) for x in ArchiveReader(io.BytesIO(data))] == ([(0, len(data))] if data else [])
