"""Frequent phrases and how much more often their words meet than chance would have it.

Phrases are mined as Toivonen does. A sample of sentence pieces proposes phrases, with a threshold set
so low that few frequent ones escape. One full pass then counts each phrase whose two shorter parts (all
words but the last, all but the first) are proposed: these are the proposals and their negative border.
If a border phrase turns out frequent, longer phrases around it were never counted. The next pass counts
all of those; nothing frequent can be left then, since the shortest unproposed part of a phrase lies on
the border. Phrases are counted by hash; the sample spells out nearly all frequent ones, and the last
pass those that it lacks.

Sets of phrases travel to the tasks as bit tables of fixed size, indexed by phrase hashes. A clash there
only lets another phrase be counted. Counts are kept by 61 bits of the hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit.llm import words
from candlekit.llm.storage import stored

LONGEST = 5
#: One piece in this many enters the sample.
SAMPLE_EVERY = 10
#: A phrase is proposed if the sample holds it at this share of the count expected at the threshold.
LOWERED = 0.3
#: The bit table has 2**27 bits (16 MB), in blocks of 2**16 bits.
TABLE_BITS, BLOCK_BITS = 27, 16
#: Texts are counted in slices of about this many bytes.
SLICE_BYTES = 1 << 20
#: Phrases of each width that a task remembers having spelled out, 8 bytes each.
KNOWN_NAMES = 1 << 20

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
PIECE_PATTERN = r"[.,;:!?\x0A-\x0D]"

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_IS_GAP = _ENDS_PIECE.copy()
_IS_GAP[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = words.constants(256, 17)[_LOWER]
_VALUE[_IS_GAP] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POSITION = words.constants(LONGEST + 1, 23)
_NAMED = pa.schema([("key", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class Pieces:
    """The words of some texts, the piece that each stands in, and hashes of runs of words."""

    def __init__(self, texts: words.Texts, langs: np.ndarray):
        data, bounds = texts.data, texts.bounds
        gap = _IS_GAP[data]
        opens = np.ones(len(data) + 1, bool)
        opens[1:] = gap
        opens[bounds] = True
        closes = opens.copy()
        closes[:-1] = gap
        closes[bounds] = True
        self.starts = np.flatnonzero(opens[:-1] & ~gap)
        stops = np.flatnonzero(closes[1:] & ~gap) + 1
        self.text = np.searchsorted(bounds, self.starts, "right") - 1
        self.piece = np.cumsum(_ENDS_PIECE[data])[self.starts] + self.text
        powers = np.full(len(data), _BASE, np.uint64)
        powers[:1] = 1
        powers = np.multiply.accumulate(powers)
        inverse = np.full(len(data), _BASE_INVERSE, np.uint64)
        inverse[:1] = 1
        inverse = np.multiply.accumulate(inverse)[self.starts]
        total = np.add.reduceat(_VALUE[data] * powers, self.starts) if len(self.starts) else np.zeros(0, np.uint64)
        self.hashes = words.mix(total * inverse)
        self.lang = langs[self.text]
        # Lower-cased text with one space after each word, so that a phrase is one stretch of it.
        keep = ~gap
        after = stops[stops < len(data)]
        keep[after] = True
        self.data = np.where(gap, np.uint8(32), _LOWER[data])[keep]
        at = np.concatenate([[0], np.cumsum(keep)])
        self.begin, self.end = at[self.starts], at[stops]

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, a key of it and the words after it, and whether all stand in one piece.

        The last three bits of a key are the width, the others a hash of language and words.
        """
        n = len(self.starts)
        total, inside = self.lang * _POSITION[-1] + np.uint64(width), np.zeros(n, bool)
        last = np.minimum(np.arange(n) + width - 1, max(n - 1, 0))
        for k in range(width):
            total = total + self.hashes[np.minimum(np.arange(n) + k, max(n - 1, 0))] * _POSITION[k]
        inside[:max(n - width + 1, 0)] = True
        keys = words.mix(total) & ~np.uint64(7) | np.uint64(width)
        return keys, inside & (self.piece[last] == self.piece)

    def phrases(self, at: np.ndarray, width: int) -> pa.Array:
        """The ``width`` words from each of the words ``at``, joined by single spaces."""
        first, sizes = self.begin[at], self.end[at + width - 1] - self.begin[at]
        ends = np.cumsum(sizes)
        index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(self.data[index]))


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - TABLE_BITS)
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _either(flags: np.ndarray) -> np.ndarray:
    """For each run one word longer, whether its first or its last part is flagged."""
    out = flags.copy()
    out[:-1] |= flags[1:]
    return out


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """Bits set at the keys of ``phrases``; Spark builds its blocks, of a fixed total size."""
    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << BLOCK_BITS, np.uint8)
        bits[table["place"].to_numpy()] = 1
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    place = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    blocks = phrases.select(F.shiftright(place, BLOCK_BITS).cast("int").alias("block"),
                            place.bitwiseAND((1 << BLOCK_BITS) - 1).cast("int").alias("place")).distinct().groupBy(
        "block").applyInArrow(fill, "block int, bits binary")
    out = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for block, bits in blocks.toLocalIterator():
        out[block * size:(block + 1) * size] = np.frombuffer(bits, np.uint8)
    return out


def _sent(texts: DataFrame, *tables: np.ndarray):
    """A function that gives tasks the ``tables``; most of their bits are unset as long as phrases are few."""
    sent = texts.sparkSession.sparkContext.broadcast([zstandard.ZstdCompressor(level=1).compress(t) for t in tables])
    return lambda: [np.frombuffer(zstandard.ZstdDecompressor().decompress(t), np.uint8) for t in sent.value]


def _count(texts: DataFrame, widths: range, proposed: np.ndarray) -> DataFrame:
    """Key and count ``n`` of each phrase of ``widths`` words, if ``proposed`` holds both its shorter parts."""
    tables = _sent(texts, proposed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, = tables()
        for batch in batches:
            langs = words.string_hashes(batch.column(0))
            for first, last, texts in words.slices(batch.column(1), SLICE_BYTES):
                pieces = Pieces(texts, langs[first:last])
                shorter, found = pieces.runs(widths[0] - 1)[0] if widths[0] > 1 else None, []
                for width in widths:
                    keys, inside = pieces.runs(width)
                    found.append(keys[inside if width == 1 else inside & ~_either(~_holds(proposed, shorter))])
                    shorter = keys
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([keys.view(np.int64), n], names=["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _name(texts: DataFrame, frequent: np.ndarray, proposed: np.ndarray, missed: np.ndarray) -> DataFrame:
    """Language and text of the ``frequent`` phrases, with ``n`` = 0, and further phrases with their counts.

    These are the phrases around ``missed`` ones that ``_count`` left out for want of a proposed part,
    and an empty phrase for each language that counts its words.
    """
    tables = _sent(texts, frequent, proposed, missed)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, proposed, missed = tables()
        named = [np.zeros(0, np.uint64)] * (LONGEST + 1)
        for batch in batches:
            names = batch.column(0)
            langs = words.string_hashes(names)
            for first, last, texts in words.slices(batch.column(1), SLICE_BYTES):
                pieces = Pieces(texts, langs[first:last])
                _, own, n = np.unique(pieces.lang, return_index=True, return_counts=True)
                yield pa.record_batch([np.zeros(len(own), np.int64), names.take(pa.array(pieces.text[own] + first)),
                                       pa.array([""] * len(own), pa.string()), n], schema=_NAMED)
                shorter = around = None
                for width in range(1, LONGEST + 1):
                    keys, inside = pieces.runs(width)
                    new = np.zeros(len(keys), bool)
                    if width > 1:
                        around = _either(around)
                        new = inside & around & _either(~_holds(proposed, shorter))
                    old = np.flatnonzero(inside & ~new & _holds(frequent, keys))
                    old_keys, some = np.unique(keys[old], return_index=True)
                    fresh = ~np.isin(old_keys, named[width])
                    named[width] = np.concatenate([named[width], old_keys[fresh]])[-KNOWN_NAMES:]
                    new = np.flatnonzero(new)
                    new_keys, start, n = np.unique(keys[new], return_index=True, return_counts=True)
                    at = np.concatenate([old[some[fresh]], new[start]])
                    yield pa.record_batch([
                        np.concatenate([old_keys[fresh], new_keys]).view(np.int64), names.take(pa.array(pieces.text[at] + first)),
                        pieces.phrases(at, width), np.concatenate([np.zeros(fresh.sum(), np.int64), n])], schema=_NAMED)
                    around = inside & _holds(missed, keys) if width == 1 else around | (inside & _holds(missed, keys))
                    shorter = keys

    return texts.mapInArrow(name, "key long, lang string, phrase string, n long").groupBy("key", "lang", "phrase").agg(
        F.sum("n").alias("n"))


def _propose(sample: DataFrame, least: int) -> np.ndarray:
    """The phrases that a sample of pieces holds often enough, found width by width."""
    lowered = max(2, int(LOWERED * least / SAMPLE_EVERY))
    proposed = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for width in range(1, LONGEST + 1):
        proposed |= _bit_table(_count(sample, range(width, width + 1), proposed).where(F.col("n") >= lowered))
    return proposed


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """Every phrase of 1 to 5 words that a language holds ``least`` times or more, with its exact count.

    Reads ``doc_id``, ``lang`` (NULL counts as ``und``) and ``text`` (NULL counts as empty). Returns
    ``lang``, ``phrase``, ``width`` and ``n``, and per language a row of width 0 that counts all words.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = F.filter(F.split("text", PIECE_PATTERN), lambda _, i: F.pmod(F.xxhash64("doc_id", i), F.lit(SAMPLE_EVERY)) == 0)
    sample = stored(texts.select("lang", F.array_join(pieces, "\n").alias("text")), "phrase-sample")
    proposed = _propose(sample, least)
    texts = texts.select("lang", "text")
    counts = stored(_count(texts, range(1, LONGEST + 1), proposed).where(F.col("n") >= least), "phrase-counts")
    frequent = _bit_table(counts)
    named = stored(_name(sample, frequent, proposed, np.zeros_like(frequent)).where("phrase <> ''"), "phrases")
    nameless = _bit_table(counts.join(named, "key", "left_anti"))
    rest = stored(_name(texts, nameless, proposed, frequent & ~proposed), "phrases")
    found = named.unionByName(rest).groupBy("key", "lang", "phrase").agg(F.max("n").alias("n")).join(
        counts.withColumnRenamed("n", "counted"), "key", "left").withColumn("n", F.coalesce("counted", "n"))
    width = F.col("key").bitwiseAND(7).cast("int")
    return found.where((F.col("n") >= least) | (width == 0)).select("lang", "phrase", width.alias("width"), "n")


def _words(first: Column, n: Column) -> Column:
    return F.array_join(F.slice("words", first, n), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, inside_share: int = 100) -> DataFrame:
    """The phrases of 2 to 5 words in each language whose parts meet most often beyond chance.

    A phrase that occurs ``a`` times is cut in two where ``1000 * a * n / (l * r)``, rounded down, is
    least (``l`` and ``r`` count its parts, ``n`` all words; of equal cuts the first). A phrase is left
    out if a longer frequent one contains it and occurs at least ``inside_share`` percent as often.
    Returns the first ``top`` phrases of each language by score, count and text: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Words are lower-cased from A to Z and don't
    reach over punctuation or line ends. Repeated rows count each time; no rows give no phrases.
    """
    counts = stored(frequent_phrases(docs, least), "phrase-counts")
    parts = counts.where("width > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    long = counts.where("width > 1").select("lang", "phrase", "width", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    one, k, width = F.lit(1), F.col("k"), F.col("width")
    cuts = long.withColumn("k", F.explode(F.sequence(one, width - 1))).select(
        "lang", "phrase", "a", "k", _words(one, k).alias("left"), _words(k + 1, width - k).alias("right"))
    cuts = cuts.join(parts.withColumnsRenamed({"part": "left", "part_n": "l"}), ["lang", "left"]).join(
        parts.withColumnsRenamed({"part": "right", "part_n": "r"}), ["lang", "right"])
    totals = F.broadcast(counts.where("width = 0").select("lang", F.col("n").alias("n")))  # one row a language
    score = F.expr("(1000BD * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(15, 0)))"
                   " div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    best = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase two words longer is never more frequent than the one between, so one word more is enough.
    around = long.where("width > 2").select("lang", "a", F.explode(F.array(
        _words(one, width - 1), _words(F.lit(2), width - 1))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_share * F.col("a")))
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
