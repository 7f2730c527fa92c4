"""WARC archives: exact round trips of small invented pages."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import pytest

from candlekit.llm import web_archives
from candlekit.session import scratch_path

FIELDS = "page_id long, url string, html string, digest string, first string, salt int"


def _pages():
    rng = random.Random(8)
    pages = [(i, f"http://x.example/{i}", "".join(rng.choices("<p>aé\r\n0", k=rng.choice([3, 90, 5000, 70000]))), "d", "f", 1)
             for i in range(30)]
    inner = "HTTP/1.1 200 OK\r\n\r\n0\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    return pages + [(40, None, None, None, None, None), (41, "u", "", None, None, None), (42, "u v\r\nX: 1", inner, None, None, None),
                    (None, "u", inner, None, None, None), (50, "u", pages[3][2], None, None, None), pages[3], pages[3],
                    *[(i, "copy", "<p>same</p>" * 9000, None, None, None) for i in range(60, 100)]]


@pytest.mark.parametrize("archive, segment", [(web_archives.ARCHIVE_BYTES, web_archives.SEGMENT_BYTES), (30_000, 7_000)])
def test_pages_read_back_whole(spark, archive, segment):
    rows = _pages()
    path = web_archives.write_archives(spark.createDataFrame(rows, FIELDS).repartition(5), archive_bytes=archive, segment_bytes=segment)
    got = web_archives.read_archives(spark, path).collect()
    assert {r.problem for r in got} == {None}
    sha = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    first = {}
    for i, _, html, *_ in rows:
        body = (html or "").encode()
        first[body] = min((x for x in (first.get(body), i) if x is not None), default=None)
    expected = Counter()
    for i, _, html, *_ in rows:
        body = (html or "").encode()
        name = f"urn:page:{'' if i is None else i}:{sha(body)}"
        again = first[body] != i
        expected[name, "revisit" if again else "response", f"urn:page:{first[body]}:{sha(body)}" if again else None,
                 None if again else body, len(body), sha(body)] += 1
    assert Counter((r.record_id, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload), r.payload_bytes,
                    r.payload_digest) for r in got) == expected


def test_small_payloads_are_always_stored(spark):
    rows = [(i, "u", "tiny", None, None, None) for i in range(5)]
    path = web_archives.write_archives(spark.createDataFrame(rows, FIELDS), least_bytes=5)
    assert {r.record_type for r in web_archives.read_archives(spark, path).collect()} == {"response"}


def test_no_pages_give_no_records(spark):
    assert web_archives.store_pages(spark.createDataFrame([], FIELDS)).count() == 0


def test_damage_is_told(spark):
    """Archives deliberately damaged here: a lost segment, a wrong total, a broken chunk, another digest."""
    body = b"x" * 3000
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def records(name, stated=digest):
        return list(web_archives.page_records(name, "u", stated, None, None, body, "2024-01-01T00:00:00Z", 1000))

    lost, short, broken, other = records("lost"), records("short"), records("broken"), records("other", "AAAA")
    short[1] = short[1].replace(b"Content-Length: 1000", b"Content-Length: 999")[:-1]
    broken[0] = broken[0].replace(b"\r\nbb8\r\n", b"\r\nzzz\r\n")
    kept = [*lost[:1], *lost[2:], *short, *broken, *reversed(other), *records("good")]
    path = scratch_path(spark, "damaged")
    spark.createDataFrame([(r.decode(),) for r in kept], "value string").coalesce(1).write.option(
        "lineSep", web_archives.BREAK.decode()).text(path)
    got = {r.record_id: r.problem for r in web_archives.read_archives(spark, path).collect()}
    assert got == {"lost": "missing segment", "short": "wrong total length", "broken": "broken chunk", "other": "digest differs", "good": None}
