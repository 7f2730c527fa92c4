"""Secrets in texts: fixed patterns, and other strings that pass tests of randomness.

Keys and passwords that no pattern names are recognised by looking random. Every long unbroken
string gets an alphabet inferred from its characters, and three tests ask whether it could be
drawn evenly from that alphabet: chi-squared on character classes, the number of runs above and
below the middle, and the correlation of neighbours. Short names and paths can pass all three, so
each string that does is weighed: how many times likelier is it as a random draw than as words
glued together, by the order of its kinds of characters and its letters? For ordinary strings that
ratio exceeds x with a chance of at most 1/x. Within each length class, the Benjamini-Hochberg
rule for such ratios picks the ``random`` spans, of which a stated share at most is ordinary.

A string of letters of one case is never picked: nothing tells a short one from a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ASSIGN_LENGTH, ACCESS_LENGTH = 8, 16

ALPHABETS = {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"}
_SETS = {name: set(alphabet) for name, alphabet in ALPHABETS.items()}
#: The share of picked strings that may be ordinary, and the p-value under which a string isn't random.
FALSE_RATE = 0.05
LEAST_P = 0.001
#: Weights are counted by steps of a quarter of their natural logarithm, up to this step.
STEPS_PER_UNIT, TOP_STEP = 4, 400

#: In words glued together: chances of the next lower-case letter, capital, digit and mark after each of them.
_FOLLOWS = np.array([[0.80, 0.12, 0.04, 0.04], [0.80, 0.15, 0.03, 0.02], [0.20, 0.20, 0.50, 0.10], [0.60, 0.20, 0.15, 0.05]])
_FIRST = np.array([0.55, 0.30, 0.10, 0.05])
#: Per cent of each letter from a to z in English text.
_LETTERS = np.array([8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1,
                     2.8, 0.98, 2.4, 0.15, 2.0, 0.07])
_LETTERS = 0.8 * _LETTERS / _LETTERS.sum() + 0.2 / 26  # other languages and abbreviations


def _chi_squared_tail(x: float, degrees: int) -> float:
    """P(chi-squared >= x), by the Wilson-Hilferty cube-root approximation."""
    z = ((x / degrees) ** (1 / 3) - (1 - 2 / (9 * degrees))) / sqrt(2 / (9 * degrees))
    return 0.5 * erfc(z / sqrt(2))


def randomness(string: str) -> float:
    """The p-value of "drawn evenly from its alphabet": the least of three, times three.

    0 for strings that use under three kinds of characters where their alphabet has them all.
    """
    string = string.rstrip("=")
    name = next((n for n, s in _SETS.items() if s.issuperset(string)), "base64")
    alphabet = ALPHABETS[name]
    size, n = len(alphabet), len(string)
    codes = np.array([alphabet.index(c) for c in string])
    # equal parts of the alphabet keep five or more characters expected in each
    parts = int(min(size, max(2, n // 5)))
    part = codes * parts // size
    width = np.bincount(np.arange(size) * parts // size, minlength=parts) / size
    spread = float((((np.bincount(part, minlength=parts) - n * width) ** 2) / (n * width)).sum())
    kinds = np.array([c.isdigit() * 1 + c.isupper() * 2 + c.islower() * 4 for c in alphabet])
    used = np.bincount(kinds[codes], minlength=8)[[1, 2, 4]]
    there = np.bincount(kinds, minlength=8)[[1, 2, 4]]
    expected = n * there[there > 0] / there.sum()
    classes = float(((used[there > 0] - expected) ** 2 / expected).sum())
    p_even = min(1.0, 2 * min(_chi_squared_tail(spread, parts - 1),
                              _chi_squared_tail(classes, len(expected) - 1) if len(expected) > 1 else 1.0))
    high = codes >= size / 2
    ones = int(high.sum())
    if ones in (0, n):
        return 0.0
    mean = 2 * ones * (n - ones) / n + 1
    deviation = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 1 + int((high[1:] != high[:-1]).sum())
    p_runs = erfc(max(0.0, abs(runs - mean) - 0.5) / deviation / sqrt(2))
    centred = codes - codes.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9))
    p_serial = erfc(abs(serial + 1 / n) * sqrt(n) / sqrt(2))
    return min(1.0, 3 * min(p_even, p_runs, p_serial))


def weight(string: str) -> float:
    """Natural logarithm of how many times likelier a random draw gives ``string`` than glued words do."""
    string = string.rstrip("=")
    name = next((n for n, s in _SETS.items() if s.issuperset(string)), "base64")
    kinds = np.array([0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in string])
    if kinds.max() < 2 and kinds.min() == kinds.max():
        return -1.0
    letters = np.array([ord(c) - 97 for c in string.lower() if c.isalpha()], np.int64)
    marks = int((kinds == 3).sum())
    glued = np.log(_FIRST[kinds[0]]) + np.log(_FOLLOWS[kinds[:-1], kinds[1:]]).sum() + np.log(_LETTERS[letters]).sum() - (
        int((kinds == 2).sum()) * np.log(10) + marks * np.log(4))
    # a draw from base64 knows two marks: + and / or - and _
    size = 64 if name == "base64" else len(ALPHABETS[name])
    return float(-len(string) * np.log(size) - glued)


def length_class(n: int) -> int:
    """Strings are compared with those of a like length: 20-31, 32-47, 48-95, 96 and more."""
    return int(np.searchsorted([32, 48, 96], n, "right"))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the fixed patterns, leftmost and non-overlapping within a kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_LENGTH]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """(start, end, weight) of long strings with letters outside ``taken``; -1 where a test fails."""
    found = []
    for m in _CANDIDATE.finditer(text):
        s = m.group()
        if any(map(str.isalpha, s)) and not any(a < m.end() and m.start() < b for a, b, _ in taken):
            likelier = weight(s)
            found.append((m.start(), m.end(), likelier if likelier > 0 and randomness(s) >= LEAST_P else -1.0))
    return found


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())])
_GUESS = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("class", pa.int32()), ("step", pa.int32())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, guesses = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            base = base_spans(text)
            spans.append([{"start": a, "end": b, "kind": k} for a, b, k in base])
            guesses.append([{"start": a, "end": b, "class": length_class(b - a),
                             "step": min(int(max(x, 0.0) * STEPS_PER_UNIT), TOP_STEP)} for a, b, x in candidates(text, base)])
        yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(_SPAN)), pa.array(guesses, pa.list_(_GUESS))],
                              names=["doc_id", "spans", "guesses"])


def least_steps(counts: dict[tuple[int, int], int]) -> dict[int, int]:
    """For each length class, the least step of weight that makes a string a secret.

    Of ``n`` strings, the ``k`` heaviest are picked if each is at least ``n / (rate * k)`` times likelier
    as a random draw; that holds the expected share of ordinary ones among them under the rate.
    """
    limits = {}
    for c in {c for c, _ in counts}:
        own = np.array([counts.get((c, step), 0) for step in range(TOP_STEP + 1)])
        heavier = own[::-1].cumsum()[::-1]
        needed = np.log(own.sum() / (FALSE_RATE * np.maximum(heavier, 1)))
        passed = np.flatnonzero((np.arange(TOP_STEP + 1) / STEPS_PER_UNIT >= needed) & (heavier > 0))
        limits[c] = int(passed[0]) if len(passed) else TOP_STEP + 1
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) with each text's secrets as (start, end, kind) in code points.

    ``kind`` is an index into ``KINDS``; spans are ordered by start, then kind, and ends are
    exclusive. Reads ``doc_id`` and ``text`` of every row and ignores other columns; a NULL or
    empty text has no spans, repeated rows are returned as often, and no rows give no rows.
    """
    found = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan, "doc_id long, spans array<struct<start:long,end:long,kind:int>>, "
               "guesses array<struct<start:long,end:long,class:int,step:int>>"), "secrets")
    tally = found.select(F.explode("guesses").alias("g")).groupBy("g.class", "g.step").count().collect()
    limits = least_steps({(r["class"], r["step"]): r["count"] for r in tally})
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.create_map(
        F.lit(0), F.lit(1))
    secret = F.transform(F.filter("guesses", lambda g: g["step"] >= limit[g["class"]]), lambda g: F.struct(
        g["start"].alias("start"), g["end"].alias("end"), F.lit(3).alias("kind")))
    ordered = F.transform(F.array_sort(F.transform(F.concat("spans", secret), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", ordered.alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each fixed kind, a digest of those, and all spans as text."""
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), count(3).alias("n_random"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark`` (overlapping spans by one mark).

    Columns, their order and all other characters stay; ``n_chars`` follows the new text if
    there is such a column. Needs one row per ``doc_id``.
    """
    spans = find_secrets(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), "spans")
    at = F.aggregate("spans", F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("end")), lambda acc, s: F.struct(
        F.when(s["start"] >= acc["end"], F.concat(acc["out"], F.substring(
            F.col("text"), (acc["end"] + 1).cast("int"), (s["start"] - acc["end"]).cast("int")), F.lit(mark))).otherwise(
            acc["out"]).alias("out"), F.greatest(acc["end"], s["end"]).alias("end")))
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        F.concat(F.col("_cut.out"), F.expr("substring(text, cast(_cut.end + 1 as int))")))
    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left").withColumn("_cut", at).withColumn("text", clean)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)
