"""Archives: what is written comes back, and damage is noticed."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from orderflow.llm import warc

PAGES = [
    (5, "http://a.example/5", "<p>same</p>"), (3, "http://a.example/3", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "http://a.example/1", None),
    (2, "http://a.example/ 2\r\nX: y", ""), (4, "u", "é中\r\n\r\nWARC/1.1\r\n" * 9000), (6, "u", "é中\r\n\r\nWARC/1.1\r\n" * 9000),
    (7, "u", "x" * 70_000), (8, "u", "0\r\n\r\n"), (10, "u", "y" * 4096), (11, "u", "z" * 4097),
]


def expected(pages, least):
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = min(i for i, _, other in pages if (other or "") == (html or ""))
        again = len(data) >= least and page_id != first
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None))
    return Counter(out)


@pytest.mark.parametrize("least", [0, 1, 100_000])
def test_pages_come_back_from_archives(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "warc"), least)
    got = warc.read_archives(spark, str(tmp_path / "warc")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected(PAGES, least)
    texts = {i: (html or "").encode() for i, _, html in PAGES}
    assert all(r.intact and (r.record_type == "revisit" or r.payload == texts[r.page_id]) for r in got)


def test_missing_segment_is_noticed(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(7, "u", "x" * 70_000)], "page_id long, url string, html string"), str(tmp_path / "warc"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "warc").glob("*.gz"))
    parts = data.split(b"WARC/1.1\r\n")
    assert len(parts) == 4
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc").write_bytes(b"WARC/1.1\r\n".join([*parts[:2], parts[3]]))
    got = warc.read_archives(spark, str(tmp_path / "cut")).collect()
    assert [(r.page_id, r.intact) for r in got] == [(7, False)]


def test_odd_pages(spark, tmp_path):
    odd = [(1, "u", "a"), (1, "u", "a"), (1, "v", "b"), (None, "u", "a"), (None, None, None)]
    warc.write_archives(spark.createDataFrame(odd, "page_id long, url string, html string"), str(tmp_path / "odd"))
    got = warc.read_archives(spark, str(tmp_path / "odd")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type) for r in got) == Counter((i, len(t or ""), "response") for i, _, t in odd)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_chunked_framing():
    for size in (0, 1, 9, 10, 11, 25):
        assert warc.chunk_decode(warc.chunk_encode(b"\r\n0" * size, 10)) == b"\r\n0" * size
    with pytest.raises(ValueError):
        warc.chunk_decode(b"a\r\n12345")
