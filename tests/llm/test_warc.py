import gzip
import hashlib
from pathlib import Path

from grosz.llm.warc import MAX_GAP_BYTES, read_records, write_archives

SCHEMA = "page_id long, url string, html string"


def test_archives_read_back(spark, scratch):
    shared, odd = "ż" * 600, "x\r\n\r\nWARC/1.1\r\n" * 100
    rows = [
        (1, "http://a.example/1", shared), (2, None, shared), (7, "http://a.example/7", shared), (3, "u\r\nv", odd),
        (4, "", None), (5, "e", ""), (6, "s", "short"), (8, "s", "short"), (None, "n", odd), (9, "l", "long " * 500_000),
    ]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS digest", "2 AS refers_to")
    index = write_archives(pages, f"file:{scratch}/archives", archive_bytes=1000)
    got = sorted(map(tuple, read_records(index).collect()), key=str)
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        refers_to = {1: 7, 2: 7, None: 3}.get(page_id)
        kind = "revisit" if refers_to else "response"
        url = url and url.replace("\r\n", "")
        digest = hashlib.sha1(payload).hexdigest()
        expected.append((page_id, url, kind, refers_to, digest, len(payload), None if refers_to else html or ""))
    assert got == sorted(expected, key=str)

    # The archives are plain gzip files of records, and the index knows each record's place.
    files = {str(p): p.read_bytes() for p in Path(scratch, "archives").glob("*.warc.gz")}
    text = b"".join(gzip.decompress(data) for data in files.values())
    assert text.count(b"WARC-Type: response") == 7 and text.count(b"WARC-Type: revisit") == 3
    for row in index.collect():
        data = files[row.archive.removeprefix("file:")][row.offset : row.offset + row.length]
        assert f"sha1:{row.payload_digest}".encode() in gzip.decompress(data)


def test_selected_records_only(spark, scratch):
    rows = [(k, f"http://a.example/{k}", "".join(hashlib.sha1(b"%d %d" % (k, j)).hexdigest() for j in range(100))) for k in range(60)]
    index = write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{scratch}/archives")
    assert index.agg({"length": "sum"}).first()[0] > MAX_GAP_BYTES
    got = read_records(index.where("page_id IN (3, 4, 59)")).collect()
    assert sorted((r.page_id, r.url, r.payload) for r in got) == [rows[3], rows[4], rows[59]]


def test_no_pages(spark, scratch):
    assert read_records(write_archives(spark.createDataFrame([], SCHEMA), scratch)).count() == 0
