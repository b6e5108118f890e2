from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from logtiming.llm.warc import archive_pages, register


def test_pages_come_back_and_repeats_are_stored_once(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(5, "http://a/\r\nX: y %41", long), (3, "u", long), (9, None, long), (3, "u", long), (1, "u", "x"), (2, "u", "x"), (4, "u", None), (6, "", ""), (None, "u", long), (7, "u", "y" * 300000)]
    rows = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string")
    got = archive_pages(spark, rows, str(tmp_path / "a")).collect()
    expected = []
    for i, _, html in pages:
        data = (html or "").encode()
        again = html == long and i != 3
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 3 if again else None))
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))
    records = spark.read.format("warc").load(str(tmp_path / "a"))
    assert {r.target_uri for r in records.collect()} == {url and url.replace("\r\n", "%0D%0A") for _, url, _ in pages}
    assert archive_pages(spark, rows.limit(0)).count() == 0


def test_addresses_of_archives_from_elsewhere_stay_as_they_are(spark, tmp_path):
    register(spark)
    address = "http://a/x%20y%26z ü"
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: {address}\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "one.warc").write_bytes(head.encode())
    found = spark.read.format("warc").load(str(tmp_path)).where(F.col("target_uri") == address)
    assert [bytes(r.payload) for r in found.collect()] == [b"hi"]
    found.write.format("warc").mode("append").save(str(tmp_path / "copy"))
    written = b"".join(path.read_bytes() for path in (tmp_path / "copy").glob("*.warc"))
    assert f"WARC-Target-URI: {address}\r\n".encode() in written
    assert spark.read.format("warc").load(str(tmp_path / "copy")).where(F.col("target_uri") == address).count() == 1


def test_filters_and_skipped_payloads(spark, tmp_path):
    register(spark)
    other = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a\r\nContent-Type: application/http\r\nContent-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
    (tmp_path / "one.warc").write_bytes(other + page * 2)
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(page) + gzip.compress(other))
    records = spark.read.format("warc").load(str(tmp_path))
    assert records.count() == 5
    assert [bytes(r.payload) for r in records.where("record_type = 'response'").collect()] == [b"body"] * 3
    assert records.where("target_uri in ('http://b') or record_type is null").count() == 0
    assert records.where("target_uri = 'http://a'").count() == 3 and records.where("target_uri is null").count() == 2
    light = spark.read.format("warc").option("payload", "false").load(str(tmp_path))
    assert sorted((r.payload_bytes, r.payload) for r in light.collect()) == [(4, None)] * 3 + [(5, None)] * 2
