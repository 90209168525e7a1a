"""Archives written and read back."""

from __future__ import annotations

import hashlib
import io
import zlib

import pytest

from shoplens.llm import warc
from tests.llm.texts import ODD_TEXTS


def test_pages_come_back(spark):
    """Made-up pages: copies of long and short payloads, odd urls, nulls and repeated rows."""
    long, other = "<p>é</p>\r\n\r\n" * 20, "x" * 100
    rows = [(5, "http://a/b c?d=é\r\nX: y", long), (3, None, long), (9, "u", long), (1, "u", "short"), (2, "u", "short"),
            (7, "u", other), (8, "u", other), (8, "u", other), (None, "u", long), (20, "u", "y" * 99), (21, "u", "y" * 99)]
    rows += [(100 + i, f"http://odd/{i}", t) for i, t in enumerate(ODD_TEXTS)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, refers_to string").repartition(3)
    archives = warc.write_archives(pages)
    found = warc.read_archives(archives).collect()
    assert len(found) == len(rows) == archives.agg({"records": "sum"}).first()[0]
    assert all(r.intact for r in found)
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        firsts = [r[0] for r in rows if r[2] == html and r[0] is not None]
        first = min(firsts) if len(data) >= 100 and page_id is not None else page_id
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), first if first != page_id else None))
    key = lambda r: tuple((v is None, v or 0) for v in (r[0], r[1]))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found), key=key) == sorted(expected, key=key)
    assert {r.page_id: bytes(r.payload) for r in found if r.record_type == "response"}[3] == long.encode()
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)


def test_damaged_and_cut_archives():
    """Made-up damage: a changed byte is reported, a cut archive raises."""
    good = warc.record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")
    assert warc.parse(good)["intact"] and not warc.parse(good.replace(b"payload", b"pay1oad"))["intact"]
    zipped = b"".join(z.compress(good) + z.flush() for z in (zlib.compressobj(6, zlib.DEFLATED, warc.GZIP) for _ in range(3)))
    assert list(warc.members(io.BytesIO(zipped), piece=7)) == [good] * 3
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(zipped[:-5])))


def test_empty_table(spark):
    archives = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archives(archives).count() == 0


def test_addresses_as_spark_writes_them():
    for scheme in ("s3", "s3a", "s3n"):
        store, path = warc.file_system(f"{scheme}://bucket/archives?region=eu-west-1")
        assert (store.type_name, path) == ("s3", "bucket/archives")
    assert warc.file_system("file:///data/archives")[1] == "/data/archives"
