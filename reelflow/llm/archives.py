"""Conversion of legacy ARC archives to WARC, with repeated payloads stored once.

ARC files hold one header line and a declared number of bytes per capture; the
file's version block says which fields the line has.  Each capture becomes a
WARC record with a record id, timestamp, type and digests derived from its
content, so converting an archive again gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.tables import written

#: Fields of a capture's header line by the version named in the version block.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
CAPTURES = ("archive string, position long, url string, ip string, captured string, content_type string, "
            "http_head string, payload binary, truncated boolean")
RECORDS = ("record_id string, record_type string, url string, captured string, refers_to_id string, http_head string, "
           "payload_bytes long, payload_digest string, complete boolean")
CRLF = "\r\n"
BATCH_BYTES = 8 << 20


def _stream(content: bytes) -> io.BufferedIOBase:
    plain = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=plain), 1 << 20) if content[:2] == b"\x1f\x8b" else plain


def _split_http(block: bytes, is_http: bool) -> tuple[bytes, bytes]:
    """Status line and headers with their blank line, and the payload."""
    end = block.find(b"\r\n\r\n") if is_http else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def captures_in(content: bytes) -> Iterator[tuple]:
    """The captures of one ARC file, compressed or not: position and the fields of ``CAPTURES`` after it."""
    stream, version, position = _stream(content), "1", 0
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        fields = ARC_FIELDS[version]
        if line.startswith(b"filedesc:"):  # its line may have either form; both end in the length
            length = int(line.rsplit(b" ", 1)[1])
            described = stream.read(length).split(b" ", 1)[0].decode()
            if described not in ARC_FIELDS:
                raise ValueError(f"ARC version {described} is not known")
            version = described
            continue
        values = [v.decode("utf-8", "replace") for v in line.rsplit(b" ", len(fields) - 1)]
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"not an ARC version {version} header line: {line[:200]!r}")
        head = dict(zip(fields, values))
        block = stream.read(int(head["length"]))
        http, payload = _split_http(block, block.startswith(b"HTTP/"))
        yield (position, head["url"], head["ip"], head["date"], head["type"], http.decode("latin-1"), payload,
               len(block) < int(head["length"]))
        position += 1


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + (len(row[size_of]) if size_of is not None else 0)
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every capture of the ARC files under ``path`` (see ``CAPTURES``).

    A file is one task's work and is held in memory as stored.  A last capture
    cut short by the end of its file is kept and marked as truncated.
    """
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.binary(), pa.bool_()]
    schema = pa.schema([(c.split()[0], k) for c, k in zip(CAPTURES.split(", "), kinds)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((name.as_py(), *row) for name, content in zip(*batch.columns) for row in captures_in(content.as_py()))
            yield from _batches(rows, schema, 7)

    return _files(spark, path).mapInArrow(parse, CAPTURES)


def digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, the form WARC digests take."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uuid(*parts: Column) -> Column:
    """A name-based id in UUID form."""
    h = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-3"), F.substring(h, 14, 3),
                    F.lit("-a"), F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12))


def convert(captures: DataFrame, path: str, rank: Column, least_revisit_bytes: int = 0) -> None:
    """Write ``captures`` as gzip-compressed WARC files to the new folder ``path``.

    Of captures with equal payloads the one with the lowest ``rank`` (then
    record id) becomes a response; the others become revisits that refer to it
    and store only their HTTP head.  Payloads below ``least_revisit_bytes`` are
    always stored.  Captures without an HTTP head become resource records.
    """
    name = F.element_at(F.split("archive", "/"), -1)
    records = captures.withColumns({
        "record_id": _uuid(name, F.col("position").cast("string"), "url", "captured"),
        "size": F.octet_length("payload").cast("long"), "payload_digest": digest(F.col("payload")), "rank": rank})
    keys = written(records.select("record_id", "payload_digest", "size", "rank", "url", "captured"), "capture-digests")
    first = keys.where(F.col("size") >= least_revisit_bytes).groupBy("payload_digest").agg(
        F.min(F.struct(F.col("rank").isNull().alias("last"), "rank", "record_id", "url", "captured")).alias("first"),
        F.count("*").alias("n")).where("n > 1")
    # Only revisits are listed, so archives with few of them are converted without moving a payload.
    revisits = written(keys.where(F.col("size") >= least_revisit_bytes).select("record_id", "payload_digest").join(
        first, "payload_digest").where("record_id <> first.record_id").select(
        F.col("record_id").alias("revisit_id"), "first"), "revisits")
    records = records.join(revisits, records["record_id"] == revisits["revisit_id"], "left")
    again = F.col("revisit_id").isNotNull()
    block = F.when(again, F.col("http_head")).otherwise(F.concat("http_head", F.col("payload").cast("string")))
    stamp = F.date_format(F.try_to_timestamp("captured", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def field(label: str, value: Column | str, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{label}: "), value, F.lit(CRLF))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    urn = lambda c: F.concat(F.lit("<urn:uuid:"), c, F.lit(">"))
    http = F.col("http_head") != ""
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.when(again, "revisit").when(http, "response").otherwise("resource")),
        field("WARC-Record-ID", urn(F.col("record_id"))), field("WARC-Date", F.coalesce(stamp, F.lit("1970-01-01T00:00:00Z"))),
        field("WARC-Target-URI", "url"), field("WARC-IP-Address", "ip", F.col("ip") != "0.0.0.0"),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Block-Digest", F.concat(F.lit("sha1:"), digest(block))),
        field("WARC-Payload-Length", F.col("size").cast("string")),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), again),
        field("WARC-Refers-To", urn(F.col("first.record_id")), again),
        field("WARC-Refers-To-Target-URI", F.col("first.url"), again),
        field("WARC-Truncated", F.lit("unspecified"), F.col("truncated")),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit(CRLF), block)
    # A record ends in two line breaks, which the text writer puts after each row.
    records.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def records_in(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file with the fields of ``RECORDS``; digests and sizes of stored payloads are recomputed."""
    stream = _stream(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        head = {}
        while (line := stream.readline()).strip():
            label, _, value = line.decode("utf-8", "replace").partition(":")
            head[label.lower()] = value.strip()
        block = stream.read(length := int(head["content-length"]))
        http, payload = _split_http(block, head.get("content-type", "").startswith("application/http"))
        size, sha1 = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if head["warc-type"] == "revisit":
            size, sha1 = int(head["warc-payload-length"]), head["warc-payload-digest"].removeprefix("sha1:")
        named = lambda v: v and v.removeprefix("<urn:uuid:").removesuffix(">")
        yield (named(head["warc-record-id"]), head["warc-type"], head.get("warc-target-uri"), head["warc-date"],
               named(head.get("warc-refers-to")), http.decode("latin-1"), size, sha1, len(block) == length)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path`` (see ``RECORDS``)."""
    kinds = [*[pa.string()] * 6, pa.int64(), pa.string(), pa.bool_()]
    schema = pa.schema([(c.split()[0], k) for c, k in zip(RECORDS.split(", "), kinds)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches((row for content in batch.column(1) for row in records_in(content.as_py())), schema)

    return _files(spark, path).mapInArrow(parse, RECORDS)
