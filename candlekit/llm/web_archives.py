"""Web pages stored as WARC archives and read back.

Each page becomes an HTTP response record; a page with the payload of another one becomes a short
revisit record that refers to it. Bodies are stored in chunked transfer framing, as a server sends
them. A record longer than a segment is cut: its first part is followed by continuation records that
name it as their origin and may lie in the next archive. Reading groups them by origin, orders them
by segment number, verifies the total length and takes the chunks apart.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.session import scratch_path

#: An archive is closed at this size, so a task can hold it; longer records are cut into segments.
ARCHIVE_BYTES = 32 << 20
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 14
#: Rows of one payload are dealt over this many keys before they meet its first page.
SALTS = 16

BREAK = b"\r\n\r\n"
RECORD = ("record_type string, record_id string, target_uri string, refers_to string, payload binary, "
          "payload_bytes long, payload_digest string, problem string")
PIECE = "origin string, segment int, total_length long, target_uri string, digest string, block binary"


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``body`` in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(body[i:i + size]), body[i:i + size]) for i in range(0, len(body), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(framed: bytes) -> bytes:
    """The body in chunked transfer framing; raises ValueError if a chunk is cut or has no size."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + size])
        at = end + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("cut chunk")
        at += 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the line breaks that end it; fields that are None are left out."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + BREAK + block


def page_records(name: str, url: str | None, digest: str, first: str | None, first_url: str | None, body: bytes,
                 date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit of ``first`` if that is given, else a response in one or more segments."""
    def uri(x):
        return x and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", x)

    fields = {"WARC-Type": "revisit" if first else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "WARC-Target-URI": uri(url), "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{digest}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{first}>", "WARC-Refers-To-Target-URI": uri(first_url)}
        yield record(fields, head + b"Content-Length: %d" % len(body) + BREAK)
        return
    block = head + b"Transfer-Encoding: chunked" + BREAK + chunked(body)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{n}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": n,
                      "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part)


def write_archives(pages: DataFrame, path: str | None = None, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES,
                   segment_bytes: int = SEGMENT_BYTES) -> str:
    """Write ``pages`` as gzipped WARC archives to the new folder ``path`` and return it.

    Reads ``page_id``, ``url`` and ``html`` (NULL counts as empty) and ignores other columns. Of equal
    payloads of ``least_bytes`` or more, the one with the smallest ``page_id`` is stored and the others
    refer to it; repeated rows of that page are each stored, and pages without an id refer to it too.
    A record is named ``urn:page:<page_id>:<payload digest>``. No rows give a folder without archives.
    """
    path = path or scratch_path(pages.sparkSession, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    firsts = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first"),
        F.count("*").alias("n")).where("n > 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    is_first = F.col("first").isNull() | F.col("first.page_id").eqNullSafe(F.col("page_id"))
    dealt = salted.join(firsts, ["digest", "salt"], "left").select(
        "page_id", "url", "digest", F.when(~is_first, F.col("first.page_id")).alias("first_id"),
        F.when(~is_first, F.col("first.url")).alias("first_url"), F.col("html").cast("binary").alias("html"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, total = [], 0
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, sha1, first, first_url, body = (c[i].as_py() for c in batch.columns)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                first = None if first is None else f"urn:page:{first}:{digest}"
                name = f"urn:page:{'' if page_id is None else page_id}:{digest}"
                for one in page_records(name, url, digest, first, first_url, body, date, segment_bytes):
                    if records and total + len(one) > archive_bytes:
                        yield pa.record_batch([pa.array([BREAK.join(records)], pa.binary())], names=["value"])
                        records, total = [], 0
                    records.append(one)
                    total += len(one) + len(BREAK)
        if records:
            yield pa.record_batch([pa.array([BREAK.join(records)], pa.binary())], names=["value"])

    # One row is one archive: Spark's text writer ends it with the line break that ends its last record.
    dealt.mapInArrow(archives, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", BREAK.decode()).option("maxRecordsPerFile", 1).option("compression", "gzip").text(path)
    return path


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], int, int]]:
    """Fields of each record (names in lower case) and where its block begins and ends."""
    if archive[:2] == b"\x1f\x8b":
        raise ValueError("unpack the archive first")
    at = 0
    while (end := archive.find(BREAK, at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + len(BREAK)
        at = start + int(fields["content-length"])
        yield fields, start, at
        at += len(BREAK)


def decode(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an HTTP response; takes chunked framing apart."""
    head, _, body = block.partition(BREAK)
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    return fields, unchunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body


def _found(kind: str, name: str, uri: str | None, refers_to: str | None, stated: str | None, block: bytes,
           with_payload: bool, problem: str | None = None) -> dict:
    """One row of the result; ``stated`` is the payload digest that the record gives."""
    row = {"record_type": kind, "record_id": name, "target_uri": uri, "refers_to": refers_to, "payload": None,
           "payload_bytes": None, "payload_digest": stated, "problem": problem}
    if problem:
        return row
    try:
        http, payload = decode(block)
    except ValueError:
        return row | {"problem": "broken chunk"}
    if kind == "revisit":
        size = http.get("content-length")
        return row | {"payload_bytes": size and int(size)}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return row | {"payload": payload if with_payload else None, "payload_bytes": len(payload), "payload_digest": digest,
                  "problem": "digest differs" if stated and stated != digest else None}


def _name(x: str | None) -> str | None:
    return x and x.strip("<>")


def _digest(fields: dict[str, str]) -> str | None:
    return fields.get("warc-payload-digest", "").rpartition(":")[2] or None


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for content in batch.column(0):
            data = content.as_py()
            yield gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _as_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_RECORD = pa.schema([(n, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[t])
                     for n, t in (f.split(" ") for f in RECORD.split(", "))])
_PIECE = pa.schema([(n, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "int": pa.int32()}[t]) for n, t in (f.split(" ") for f in PIECE.split(", "))])


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The response and revisit records of the WARC archives in ``path``, plain or gzipped.

    Columns: ``record_type``, ``record_id``, ``target_uri``, ``refers_to`` (the record that a revisit
    repeats), ``payload`` (NULL for revisits and without ``with_payload``), ``payload_bytes``,
    ``payload_digest`` (SHA-1 in base 32) and ``problem``. Size and digest of a response are those of
    the payload as read, those of a revisit are the ones it states. A record with a missing segment, a
    wrong total length, a broken chunk or another digest than stated says so in ``problem``. Records
    stored several times under one name are each returned.
    """
    def whole(batches):
        for archive in _unpacked(batches):
            rows, size = [], 0
            for fields, start, end in parse(archive):
                kind = fields.get("warc-type")
                if kind in ("response", "revisit") and "warc-segment-number" not in fields:
                    rows.append(_found(kind, _name(fields.get("warc-record-id")), fields.get("warc-target-uri"),
                                       _name(fields.get("warc-refers-to")), _digest(fields), archive[start:end], with_payload,
                                       "cut archive" if end > len(archive) else None))
                    size += end - start
                    if size > ARCHIVE_BYTES // 4:
                        yield _as_batch(rows, _RECORD)
                        rows, size = [], 0
            yield _as_batch(rows, _RECORD)

    def pieces(batches):
        for archive in _unpacked(batches):
            yield _as_batch([{
                "origin": _name(f.get("warc-segment-origin-id") or f.get("warc-record-id")),
                "segment": int(f["warc-segment-number"]),
                "total_length": (n := f.get("warc-segment-total-length")) and int(n), "target_uri": f.get("warc-target-uri"),
                "digest": _digest(f), "block": archive[start:end]}
                for f, start, end in parse(archive) if "warc-segment-number" in f], _PIECE)

    def reassemble(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["segment"])
        segments = {r["segment"]: r for r in rows}
        last, block, problem = rows[-1], b"".join(r["block"] for r in segments.values()), None
        if list(segments) != list(range(1, len(segments) + 1)) or last["total_length"] is None:
            problem = "missing segment"
        elif len(block) != last["total_length"]:
            problem = "wrong total length"
        heads = [r for r in rows if r["segment"] == 1] or rows[:1]
        return pa.Table.from_pylist([_found("response", r["origin"], r["target_uri"], None, r["digest"], block, with_payload,
                                            problem) for r in heads], _RECORD)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(whole, RECORD).unionByName(
        files.mapInArrow(pieces, PIECE).groupBy("origin").applyInArrow(reassemble, RECORD))


def store_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives and describe each page from what was written.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    ``page_id`` of the response that a revisit repeats) and ``problem`` (NULL if the page reads back whole).
    """
    spark = pages.sparkSession
    path = write_archives(pages, path)

    def page(c):
        return F.regexp_extract(c, r"^urn:page:(-?\d*):", 1).try_cast("long")

    return read_archives(spark, path, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
