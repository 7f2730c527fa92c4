"""Removes text that occurs earlier in the corpus, by suffix arrays over places that may repeat.

A byte is removed if a string of 100 bytes covers it that also starts earlier: in a document with
a smaller id, or earlier in the same one. Suffix arrays need the strings to compare in one place, so
texts are anchored by their own content: in every window of 100 bytes, the short gram with the least
hash is an anchor. Equal windows have equal anchors at equal distances, however far apart they are.
Anchors that occur once can't lie in a repeated window. Where the whole surroundings of an anchor
equal earlier ones, all its windows repeat. The surroundings that are left, the edges of repeated
passages, go to shards by anchor, and each shard is sorted as one text by its suffix array.

An anchor with more surroundings than a shard holds grows: its windows are cut into ranges by where
they begin, and all windows of a range share a longer piece of text, which is the new anchor. At the
edge of a passage all ranges but one are then either copies or single, and that one is cut again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.llm import words
from candlekit.llm.storage import stored
from candlekit.llm.suffix_array import common_prefix_of, suffix_array

LENGTH = 100
GRAM = 36
#: Grams that begin in one window, and how far a window may reach to each side of its anchor.
REACH = LENGTH - GRAM
#: Text that one suffix array covers; anchors with more surroundings grow into this many ranges.
SHARD_BYTES = 1 << 19
RANGES = 4


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` keys in a row."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:])


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, position in the slice, gram hash, hash of the surroundings) of every anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    power, inverse = words._power(words._BASE, len(data) + 1), words._power(words._BASE_INVERSE, len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words._BYTE_ALL[data] * power[:-1])])
    grams = words.mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    place = np.arange(len(grams), dtype=np.uint64)
    # the high bits order grams by hash, the low ones name the place and prefer the first
    least = _least(grams & ~np.uint64((1 << 31) - 1) | place, REACH + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:len(data) - LENGTH + 1] == text[LENGTH - 1:]
    at = np.unique((least[inside] & np.uint64((1 << 31) - 1)).astype(np.int64))
    own = text[at]
    left, right = np.maximum(at - REACH, bounds[own]), np.minimum(at + LENGTH, bounds[own + 1])
    around = words.mix((sums[right] - sums[left]) * inverse[left] ^ words.mix(((at - left) * 1000 + right - at).astype(np.uint64)))
    return own, at, grams[at], around


def _anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for start, _, texts in words.slices(batch.column(1)):
            own, at, gram, around = anchors(texts.data, texts.bounds)
            yield pa.record_batch([pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)),
                                   pa.array(ids[start + own].astype(np.int64)),
                                   pa.array((at - texts.bounds[own]).astype(np.int32))],
                                  names=["gram", "around", "id", "at"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each anchor; ``low`` is where its first window would begin, perhaps before the text."""
    for batch in batches:
        grams, ids, lows, parts = [], [], [], []
        for i, text, open_at, open_gram in zip(*(batch.column(k) for k in range(4))):
            raw, i = memoryview(text.as_buffer()), i.as_py()
            for at, gram in zip(open_at.as_py(), open_gram.as_py()):
                grams.append(gram)
                ids.append(i)
                lows.append(at - REACH)
                parts.append(bytes(raw[max(at - REACH, 0):at + LENGTH]))
        yield pa.record_batch([pa.array(grams, pa.int64()), pa.array(ids, pa.int64()), pa.array(lows, pa.int32()),
                               pa.array(parts, pa.binary())], names=["gram", "id", "low", "part"])


def _hash(*parts: bytes | int) -> int:
    digest = blake2b(digest_size=8)
    for part in parts:
        digest.update(part if isinstance(part, bytes) else part.to_bytes(8, "little", signed=True))
    return int.from_bytes(digest.digest(), "little", signed=True)


def _grow(width: int, step: int):
    """Cut surroundings of ``width`` windows into ranges of ``step``, each with its own longer anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            for gram, i, low, part in zip(*(c.to_pylist() for c in batch.columns)):
                start = max(low, 0)
                for shift in range(0, width, step):
                    first, last = low + shift, low + min(shift + step, width) - 1
                    begin, end = max(first, start), min(last + LENGTH, start + len(part))
                    if end - begin < LENGTH:
                        continue  # the text has no whole window in this range
                    own = part[begin - start:end - start]
                    row = (_hash(gram, shift, part[last - start:first + LENGTH - start]), _hash(begin - first, own), i, first, own)
                    for column, value in zip(out, row):
                        column.append(value)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, (
                pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names=["gram", "around", "id", "low", "part"])
    return cut


def _compared(found: DataFrame, place: str) -> DataFrame:
    """Leave out anchors that can't repeat, and mark the others.

    ``copy``: equal surroundings occur earlier. ``many``: the anchor has more than a shard holds.
    """
    same_gram, same_around = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    return found.repartition("gram").withColumn(
        "varied", F.min("around").over(same_gram) != F.max("around").over(same_gram)).withColumn(
        "many", F.count("*").over(same_gram) > SHARD_BYTES // (LENGTH + REACH)).withColumn(
        "copy", F.min(F.struct("id", place)).over(same_around) != F.struct("id", place)).where("copy or varied")


def _grown(pieces: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """Surroundings of frequent anchors, cut until each anchor fits a shard.

    Returns the runs (id, a, b) found on the way and the surroundings that are left to sort.
    """
    runs = rest = None
    width = REACH + 1
    while width > 1 and not pieces.isEmpty():
        step = -(-width // RANGES)
        found = stored(_compared(pieces.mapInArrow(
            _grow(width, step), "gram long, around long, id long, low int, part binary"), "low"), "ranges")
        start = F.greatest("low", F.lit(0)).cast("long")
        copies = found.where("copy").select("id", start.alias("a"), (start + F.length("part")).alias("b"))
        few = found.where("not copy and not many").select("gram", "id", "low", "part")
        runs, rest = (copies, few) if runs is None else (runs.unionByName(copies), rest.unionByName(few))
        pieces, width = found.where("not copy and many").select("gram", "id", "low", "part"), step
    return runs, rest


def repeated_windows(ids: np.ndarray, starts: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(part, offset) of every window of ``LENGTH`` bytes in ``parts`` that also starts earlier."""
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(parts) + bytes(8), np.uint8)
    order = suffix_array(text)
    part = np.repeat(np.arange(len(parts)), sizes)
    part = np.append(part, np.full(8, -1))
    offset = np.arange(len(text)) - begins[part]
    order = order[(part[order] >= 0) & (offset[order] + LENGTH <= sizes[part[order]])]
    if not len(order):
        return order, order
    # windows with equal text are neighbours; the earliest of them stays
    place = np.rec.fromarrays([ids[part[order]], starts[part[order]] + offset[order]])
    rank = np.unique(place, return_inverse=True)[1].ravel()
    new = np.flatnonzero(~common_prefix_of(text, order, LENGTH))
    first = np.repeat(np.minimum.reduceat(rank, new), np.diff(np.append(new, len(order))))
    again = order[rank > first]
    return part[again], offset[again]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as separate ones in order; those that touch become one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    cut = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return starts[np.append(0, cut)], reach[np.append(cut - 1, len(reach) - 1)]


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expects rows in the order of their anchors."""
    def solve(grams: list, ids: list, starts: list, parts: list) -> pa.RecordBatch:
        i, s = np.array(ids, np.int64), np.array(starts, np.int64)
        part, offset = repeated_windows(i, s, parts)
        order = np.lexsort((offset, part))
        part, offset = part[order], offset[order]
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (offset[1:] != offset[:-1] + 1)])[:len(part)])
        last = np.append(first[1:], len(part)) - 1 if len(first) else first
        return pa.record_batch([pa.array(i[part[first]]), pa.array(s[part[first]] + offset[first]),
                                pa.array(s[part[first]] + offset[last] + LENGTH)], names=["id", "a", "b"])

    held: tuple[list, list, list, list] = ([], [], [], [])
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > SHARD_BYTES and row[0] != held[0][-1]:
                yield solve(*held)
                held, size = ([], [], [], []), 0
            for column, value in zip(held, row):
                column.append(value)
            size += len(row[3])
    if held[0]:
        yield solve(*held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "starts", "ends")}
        for text, copies, edges in zip(batch.column(1), batch.column(2), batch.column(3)):
            raw = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
            at = np.array(copies.as_py() or [], np.int64)
            more = np.array([(e["a"], e["b"]) for e in edges.as_py() or []], np.int64).reshape(-1, 2)
            starts, ends = merged(np.concatenate([np.maximum(at - REACH, 0), more[:, 0]]),
                                  np.concatenate([np.minimum(at + LENGTH, len(raw)), more[:, 1]]))
            digest, done = sha256(), 0
            for a, b in zip(starts.tolist(), ends.tolist()):
                digest.update(raw[done:a])
                done = b
            digest.update(raw[done:])
            for key, value in zip(out, (len(raw), int((ends - starts).sum()), len(starts), digest.hexdigest(),
                                        starts.tolist(), ends.tolist())):
                out[key].append(value)
        yield pa.record_batch([batch.column(0), *(pa.array(v, t) for v, t in zip(out.values(), (
            pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))))],
            names=["doc_id", *out])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What each document loses when strings of ``LENGTH`` bytes that occur earlier are removed.

    Reads ``doc_id`` and ``text`` and ignores other columns. Texts are UTF-8 bytes, NULL is empty.
    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` (of the remaining bytes) and the runs' ``starts`` and ``ends`` in bytes. Rows
    without an id keep everything. Equal rows of one id count as one document; ids must not have
    several texts. No rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.where("id is not null").mapInArrow(_anchor, "gram long, around long, id long, at int")
    places = stored(_compared(found, "at").groupBy("id").agg(
        F.collect_list(F.when(F.col("copy"), F.col("at"))).alias("copies"),
        F.collect_list(F.when(~F.col("copy") & ~F.col("many"), F.struct("at", "gram"))).alias("few"),
        F.collect_list(F.when(~F.col("copy") & F.col("many"), F.struct("at", "gram"))).alias("many")), "anchors")

    def surroundings(kind: str) -> DataFrame:
        edges = places.where(F.size(kind) > 0).select("id", F.col(f"{kind}.at").alias("at"), F.col(f"{kind}.gram").alias("gram"))
        return texts.join(edges, "id").select("id", "text", "at", "gram").mapInArrow(
            _surroundings, "gram long, id long, low int, part binary")

    edges, (copies, rest) = surroundings("few"), _grown(surroundings("many"))
    if rest is not None:
        edges = edges.unionByName(rest)
    repeats = edges.select("gram", "id", F.greatest("low", F.lit(0)).alias("start"), "part").repartition(
        "gram").sortWithinPartitions("gram").mapInArrow(_sort_shards, "id long, a long, b long")
    if copies is not None:
        repeats = repeats.unionByName(copies)
    runs = stored(repeats.groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("edges")), "edges")
    spans = places.select("id", "copies").join(runs, "id", "full")
    return texts.join(spans, "id", "left").select("id", "text", "copies", "edges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, starts array<long>, ends array<long>")
