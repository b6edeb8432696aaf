import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from reelflow.llm import archives
from reelflow.session import new_run_dir

VERSION_1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
VERSION_2 = (b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
             b"Archive-length\n")


def arc(version, captures):
    """An archive with made-up captures (url, payload)."""
    described = VERSION_1 if version == 1 else VERSION_2
    out = b"filedesc://a.arc 0.0.0.0 20010909014640 text/plain %d\n%s\n" % (len(described), described)
    for url, payload in captures:
        block = b"HTTP/1.1 200 OK\r\nX-Name: %s\r\n\r\n" % url + payload
        extra = b"" if version == 1 else b"200 - - 0 a.arc "
        out += b"%s 192.0.2.1 20010909014640 text/html %s%d\n%s\n" % (url, extra, len(block), block)
    return out


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


PAYLOADS = [b"same", b"", b"\r\n\r\nWARC/1.1\r\n\r\n", "é".encode() * 50000, b"same", b"", b"\xff\xfe\x00", b"same"]


def test_both_versions_are_parsed_by_declared_length():
    for version in (1, 2):
        data = arc(version, [(b"u%d" % i, p) for i, p in enumerate(PAYLOADS)])
        for content in (data, gzip.compress(data)):
            found = list(archives.captures_in(content))
            assert [(f[1], f[6], f[7]) for f in found] == [(f"u{i}", p, False) for i, p in enumerate(PAYLOADS)]
    assert next(archives.captures_in(arc(2, [(b"u", b"cut")])[:-3]))[-1]
    with pytest.raises(ValueError):
        list(archives.captures_in(b"no header\n"))


def converted(spark, least=0):
    folder, out = new_run_dir(spark, "arc"), new_run_dir(spark, "warc")
    files = [arc(v, [(b"u%d" % i, p) for i, p in enumerate(PAYLOADS) if i % 2 == v - 1]) for v in (1, 2)]
    captures = spark.createDataFrame([(f"{folder}/{i}", f) for i, f in enumerate(files)], "path string, content binary")
    rows = [(r.path, *c) for r in captures.collect() for c in archives.captures_in(bytes(r.content))]
    archives.convert(spark.createDataFrame(rows, archives.CAPTURES), out,
                     F.substring("url", 2, 9).cast("int"), least_revisit_bytes=least)
    return out, {r.url: r for r in archives.read_warc(spark, out).collect()}


def test_round_trip_with_revisits(spark):
    out, found = converted(spark)
    assert len(found) == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        r, first = found[f"u{i}"], PAYLOADS.index(payload)
        assert (r.payload_bytes, r.payload_digest, r.captured) == (len(payload), sha1(payload), "2001-09-09T01:46:40Z")
        assert r.record_type == ("response" if i == first else "revisit") and r.complete
        assert r.refers_to_id == (None if i == first else found[f"u{first}"].record_id)
        assert f"X-Name: u{i}" in r.http_head
    assert {u: r.record_id for u, r in found.items()}.keys() == found.keys()


def test_small_payloads_are_always_stored(spark):
    _, found = converted(spark, least=5)
    assert {r.record_type for r in found.values()} == {"response"}


@pytest.mark.parametrize("date", ["00000000000000", "200109090146", "", "20019999999999"])
def test_unusable_dates_do_not_stop_the_conversion(spark, date):
    rows = [("a", *c) for c in archives.captures_in(arc(1, [(b"u", b"text")]))]
    out = new_run_dir(spark, "warc")
    archives.convert(spark.createDataFrame(rows, archives.CAPTURES).withColumn("captured", F.lit(date)), out, F.lit(1))
    assert [(r.url, r.captured, r.payload_bytes) for r in archives.read_warc(spark, out).collect()] == [("u", "1970-01-01T00:00:00Z", 4)]
