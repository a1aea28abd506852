import gzip
import hashlib
import os
import zlib

from feastline.llm import warc

BIG, OTHER = "ä" * 600, "b" * 5000
PAGES = [
    (1, "http://a/?x=%25", BIG), (7, None, BIG), (5, "http://b", BIG), (2, "u\nv", OTHER), (3, "u", "short"), (4, "u", "short"),
    (6, "u", None), (8, "u", ""), (9, "u", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"), (None, "u", BIG), (2, "u\nv", OTHER),
    (10, "u", "<p>x</p>\r\n" * 400_000),
]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int").repartition(3)
    archives = warc.archive_pages(pages, str(tmp_path))
    got = {(r.page_id, r.record_type): r for r in warc.read_records(archives).collect()}
    assert warc.read_records(archives).count() == len(PAGES)
    for i, url, html in PAGES:
        data = (html or "").encode()
        revisit = html == BIG and i != 7
        r = got[i, "revisit" if revisit else "response"]
        assert r.url == url and r.payload_bytes == len(data) and r.payload_digest == hashlib.sha1(data).hexdigest()
        assert r.refers_to == (7 if revisit else None)
        assert r.payload is None if revisit else bytes(r.payload) == data


def test_each_record_is_a_member_at_its_offset(spark, tmp_path):
    import json

    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    (archive,) = warc.archive_pages(pages, str(tmp_path)).collect()
    assert archive.records == len(PAGES)
    data = open(archive.path, "rb").read()
    entries = [json.loads(line) for line in open(archive.path + ".idx")]
    assert sum(e["length"] for e in entries) == len(data)
    for e in entries:
        member = zlib.decompressobj(31)
        record = member.decompress(data[e["offset"] : e["offset"] + e["length"]])
        assert member.eof and not member.unused_data and record.startswith(b"WARC/1.1\r\n")
    (stream,) = [f for f in os.listdir(tmp_path / "streams") if f.endswith(".gz")]
    assert gzip.open(tmp_path / "streams" / stream).read() == gzip.decompress(data)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.archive_pages(pages, str(tmp_path))).count() == 0
