import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import warc
from tallyloom.session import fresh_path


def archive(spark, rows):
    path = fresh_path(spark, "warc-test")
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    return spark.read.format("warc").load(path)


def test_round_trip_with_revisits_and_odd_rows(spark):
    long, short = "é<p>" * 400, "tiny"
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (2, "http://a/2", long), (3, "http://a/3\nX: y", short),
            (4, "http://a/4", short), (5, None, None), (None, "http://a/6", long), (6, "http://a/7", "x" * 9000)]
    read = archive(spark, rows)
    got = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_digest, r.payload_bytes, r.payload and r.payload.decode())
                 for r in read.collect())

    def row(name, kind, to, html):
        raw = html.encode()
        return f"urn:page:{name}", kind, to, hashlib.sha1(raw).hexdigest(), len(raw), html if kind == "response" else None

    expected = [row(1, "revisit", "urn:page:2", long), row(2, "response", "", long), row(2, "revisit", "urn:page:2", long),
                row(3, "response", "", short), row(4, "response", "", short), row(5, "response", "", ""),
                row("null", "revisit", "urn:page:2", long), row(6, "response", "", "x" * 9000)]
    def key(r):
        return tuple(str(x) for x in r)

    assert [(*r[:5], r[5] or None) for r in sorted(got, key=key)] == [(*r[:5], r[5] or None) for r in sorted(expected, key=key)]


def test_filters_are_pushed_down_and_an_empty_table_has_no_records(spark):
    read = archive(spark, [(1, "http://a/1", "one"), (2, "http://b/2", "two")])
    some = read.where(F.col("target_uri").startswith("http://b") & (F.col("record_type") == "response"))
    assert [r.payload for r in some.collect()] == [b"two"]
    assert archive(spark, []).count() == 0


@pytest.mark.parametrize("form", ["by record", "as a whole", "plain"])
def test_archives_from_elsewhere(spark, tmp_path, form):
    # Made-up records in the forms that crawlers write.
    def record(kind, name, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *fields, f"Content-Length: {len(block)}"]
        return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"

    http, is_http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", "Content-Type: application/http; msgtype=response"
    large, long = b"<p>\r\n\r\n" * 3000, "X-Note: " + "n" * 9000
    sha = hashlib.sha1(large)
    records = [
        record("warcinfo", 1, b"software: made up\r\n", "Content-Type: application/warc-fields"),
        record("request", 2, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "WARC-Target-URI: http://a/", "Content-Type: application/http; msgtype=request"),
        record("response", 3, http + large, "WARC-Target-URI: http://a/", is_http, "WARC-Payload-Digest: sha1:" + base64.b32encode(sha.digest()).decode()),
        record("response", 4, http + b"small", long, "WARC-Target-URI: http://b/", is_http, "WARC-Payload-Digest: sha1:" + sha.hexdigest().upper()),
        record("revisit", 5, http, "WARC-Target-URI: http://a/", is_http, "WARC-Refers-To: <urn:uuid:3>", "WARC-Payload-Digest: md5:00"),
        record("response", 6, b"HTTP/1.1 204 No Content", is_http),
        record("resource", 7, b"", "WARC-Target-URI: http://c/")]
    if form == "plain":
        (tmp_path / "a.warc").write_bytes(b"".join(records))
    else:
        packed = b"".join(map(gzip.compress, records)) if form == "by record" else gzip.compress(b"".join(records))
        (tmp_path / "a.warc.gz").write_bytes(packed)
    (tmp_path / "notes.txt").write_text("not an archive")
    warc.register(spark)
    expected = {
        "1": ("warcinfo", None, None, 19, b"software: made up\r\n"), "2": ("request", None, None, 0, b""),
        "3": ("response", None, sha.hexdigest(), len(large), large), "4": ("response", None, sha.hexdigest(), 5, b"small"),
        "5": ("revisit", "urn:uuid:3", None, None, None), "6": ("response", None, None, 0, b""), "7": ("resource", None, None, 0, b"")}
    for path in (tmp_path, next(tmp_path.glob("a.*"))):
        read = spark.read.format("warc").load(str(path))
        got = {r.record_id.split(":")[-1]: (r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload) or r.payload)
               for r in read.collect()}
        assert got == expected
        some = spark.read.format("warc").schema("record_id string, payload_bytes long, target_uri string, record_type string").load(str(path))
        assert [r.payload_bytes for r in some.where("target_uri = 'http://a/' AND record_type = 'response'").collect()] == [len(large)]


def test_archives_grow_by_appending(spark):
    path = fresh_path(spark, "warc-test")
    for i in (1, 2):
        warc.archive_pages(spark.createDataFrame([(i, "http://a", "one")], "page_id long, url string, html string"), path)
    assert sorted(r.record_id for r in spark.read.format("warc").load(path).collect()) == ["urn:page:1", "urn:page:2"]
