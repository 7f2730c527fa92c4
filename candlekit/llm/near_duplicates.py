"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles (A-Z lower-cased). Each of 128 hash
functions keeps the smallest hash of the set in one compressed 16-bit register: the number of
leading zeros and the ten bits after the first one. Bands of four registers propose
candidates, the share of equal registers (corrected for chance collisions of the compressed
values) estimates their similarity, and what may reach the threshold is compared in full.

Documents with equal sets are one class from the start. The others are linked in four passes,
and each pass looks only between the groups that the ones before it left apart:

1. Each document meets one centre: of the members that stand for its buckets, the one that
   shares most buckets with it. Groups of copies, however large, close here.
2. Each document meets the other centres of its buckets.
3. Documents whose buckets still hold several groups are searched through their rarest
   shingles. Two texts that reach the threshold must share one of them, or consist mostly of
   frequent shingles (a template); texts with the same frequent part meet the shortest of them,
   which is linked with every one that has a link there.
4. Texts of different groups whose first common shingle is a frequent one are all compared, save
   those whose frequent parts are too small for a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.llm import words
from candlekit.llm.storage import connected_components, stored

SHINGLE_WORDS = 5
REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
#: How far an estimate may lie below the threshold: five standard errors of 128 registers.
MARGIN = 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
#: Up to so many candidate ids (8 bytes each) go to every executor to pick their texts; beyond, texts are shuffled.
SENT_IDS = 2_000_000
#: A shingle in more of the texts that are still apart than this is frequent, part of a template.
RARE_TEXTS = 64
#: Texts with a frequent shingle are paired in blocks of so many by so many.
BLOCK_TEXTS = 1024

_FACTORS = (words.constants(REGISTERS, 101) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHORT = words.constants(SHINGLE_WORDS, 107)
_OFFSETS = (words.constants(REGISTERS, 103) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text of one to four words is one shingle; NULL and texts without words give an empty set.
    """
    for start, end, texts in words.slices(column):
        w = words.Words(texts, lower=True)
        hashes, at = w.windows(SHINGLE_WORDS)
        first = np.searchsorted(at, w.first)
        for i in range(end - start):
            own = w.hashes[w.first[i]:w.first[i + 1]]
            if 0 < len(own) < SHINGLE_WORDS:
                total = (own * _SHORT[:len(own)]).sum(dtype=np.uint64, keepdims=True)
                yield words.mix(total ^ np.uint64(len(own)))
            else:
                yield np.unique(hashes[first[i]:first[i + 1]])


def compress(least: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa bits of 32-bit minima, packed into 16 bits."""
    bits = (least.astype(np.float64) + 1).view(np.uint64)
    zeros = np.uint64(32 + 1023) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), REGISTERS), np.uint32)
    for k in range(REGISTERS):
        least[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _OFFSETS[k], starts)
    return compress(least)


def estimate(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less what collides by chance.

    Unrelated minima of sets of a and b shingles fall into the same register cell with a
    chance of about 0.72 * 2**-bits * ab / (a + b)**2.
    """
    chance = 0.7213 * 2.0 ** -MANTISSA_BITS * size_a * size_b / (size_a + size_b) ** 2
    return (equal - chance) / (1 - chance)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sets = batch.column(0), list(shingle_sets(batch.column(1)))
        for start in range(0, len(sets), 512):
            part = sets[start:start + 512]
            full = [i for i, s in enumerate(part) if len(s)]
            sketch: list[bytes | None] = [None] * len(part)
            low, high = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
            if full:
                rows = registers([part[i] for i in full])
                for i, row in zip(full, rows):
                    sketch[i] = row.tobytes()
                    low[i] = part[i].sum(dtype=np.uint64).astype(np.int64)
                    high[i] = words.mix(part[i] ^ np.uint64(77)).sum(dtype=np.uint64).astype(np.int64)
            yield pa.record_batch([ids.slice(start, len(part)), pa.array([len(s) for s in part], pa.int64()),
                                   pa.array(low), pa.array(high), pa.array(sketch, pa.binary())],
                                  names=["doc_id", "n_shingles", "set_low", "set_high", "sketch"])


def _likely(threshold: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = (np.frombuffer(b"".join(b.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for i in (4, 5))
            near = estimate((x == y).mean(1), b.column(2).to_numpy(), b.column(3).to_numpy())
            pairs = pa.record_batch([b.column(0), b.column(1), pa.array(near)], names=["a", "b", "near"])
            yield pairs.filter(pa.array(near >= threshold - MARGIN))
    return keep


def _confirm(threshold_percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good = []
            for x, y in zip(shingle_sets(b.column(2)), shingle_sets(b.column(3))):
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= threshold_percent * (len(both) - shared))
            yield b.filter(pa.array(good, pa.bool_())).select(["a", "b"])
    return keep


def confirmed(pairs: DataFrame, docs: DataFrame, threshold_percent: int) -> DataFrame:
    """The pairs (a, b) whose texts have a shingle similarity of ``threshold_percent`` or more."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    side = lambda k, name: texts.select(F.col("id").alias(k), F.col("text").alias(name))
    return pairs.select("a", "b").join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(
        _confirm(threshold_percent), "a long, b long")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, own in enumerate(shingle_sets(batch.column(1))):
            yield pa.record_batch([batch.column(0).slice(row, 1), pa.array([len(own)], pa.int64()),
                                   pa.array([own.sum(dtype=np.uint64).astype(np.int64)]), pa.array([own.view(np.int64)])],
                                  names=["id", "n", "text_key", "shingles"])


def first_shingles(texts: DataFrame, threshold_percent: int) -> DataFrame:
    """The shingles by which each of ``texts`` (id, text) can meet similar ones, with the number of texts that have them.

    The first common shingle of two similar sets, in any order of all shingles, is among the first
    ``n - threshold * n + 1`` of each (``first``). In order of frequency most of those are rare.
    """
    sets = texts.select("id", "text").mapInArrow(_sets, "id long, n long, text_key long, shingles array<long>")
    rows = stored(sets.select("id", "n", "text_key", F.explode("shingles").alias("shingle")), "shingles")
    often = rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("id", "text_key")
    # shingles of one text only come first in the order, but nothing meets there
    rows = rows.join(often, "shingle").withColumn("place", F.col("n") - F.count("*").over(own) + F.row_number().over(
        own.orderBy("texts", "shingle")))
    return stored(rows.withColumn("first", F.col("place") <= F.col("n") - F.ceil(F.col("n") * threshold_percent / 100) + 1),
                  "shared-shingles")


def rare_partners(rows: DataFrame, groups: DataFrame, threshold_percent: int) -> DataFrame:
    """Pairs (a, b) that meet at a rare one of the ``first_shingles`` or have the same frequent part; ``groups``
    has the component of each id."""
    first = rows.where(F.col("first") & (F.col("texts") <= RARE_TEXTS)).join(groups, "id")
    met = first.groupBy("shingle").agg(F.collect_set(F.struct("id", "n", "component")).alias("met")).where(F.size("met") > 1)
    x, y = F.col("x"), F.col("y")
    rare = met.select("met", F.explode("met").alias("x")).select("x", F.explode(F.filter("met", lambda m: (
        m["id"] > F.col("x.id")) & (m["component"] != F.col("x.component")) & (100 * F.least(m["n"], F.col("x.n"))
                                                                             >= threshold_percent * F.greatest(m["n"], F.col("x.n"))))).alias("y"))
    templates = rows.where(F.col("texts") > RARE_TEXTS).groupBy("id", "text_key", "n").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("shingle").cast("decimal(38,0)")).alias("part")).where(
        100 * F.col("size") >= threshold_percent * F.col("n"))
    shortest = templates.groupBy("size", "part").agg(F.min(F.struct("n", "id"))["id"].alias("c"))
    same = templates.join(shortest, ["size", "part"]).where("id <> c").select(
        F.least("id", "c").alias("a"), F.greatest("id", "c").alias("b"))
    return rare.select(x["id"].alias("a"), y["id"].alias("b")).unionByName(same).distinct()


def frequent_partners(rows: DataFrame, groups: DataFrame, threshold_percent: int) -> DataFrame:
    """All pairs (a, b) of different components that may be similar and whose first common shingle is frequent.

    Of two texts in different components, one is outside the largest component of their shingle. So those
    outside meet all others, in blocks of bounded size. What two sets share lies behind their first common
    shingle, which leaves out most pairs.
    """
    first = stored(rows.where(F.col("first") & (F.col("texts") > RARE_TEXTS)).join(groups, F.col("id") == F.col("node"), "left").select(
        "shingle", "id", "n", (F.col("n") - F.col("place") + 1).alias("rest"), F.coalesce("component", "id").alias("component")), "frequent")
    sizes = first.groupBy("shingle", "component").agg(F.count("*").alias("texts")).groupBy("shingle").agg(
        F.sum("texts").alias("all"), F.max(F.struct("texts", "component")).alias("largest")).where("all > largest.texts")
    blocks = lambda texts: F.ceil(texts / BLOCK_TEXTS).cast("int")
    first = first.join(sizes.select("shingle", F.col("largest.component").alias("largest"), blocks(F.col("all")).alias("across"),
                                    blocks(F.col("all") - F.col("largest.texts")).alias("down")), "shingle")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    values = ["id", "n", "rest", "component"]
    x = first.where("component <> largest").withColumn("i", own("down")).select(
        "shingle", "i", each("across").alias("j"), *[F.col(c).alias(f"x_{c}") for c in values])
    y = first.withColumn("j", own("across")).select("shingle", "j", each("down").alias("i"), *values)
    enough = (100 + threshold_percent) * F.least("rest", "x_rest") >= threshold_percent * (F.col("n") + F.col("x_n"))
    return x.join(y, ["shingle", "i", "j"]).where((F.col("component") != F.col("x_component")) & enough).select(
        F.least("id", "x_id").alias("a"), F.greatest("id", "x_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, threshold_percent: int = 75) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``threshold_percent`` or more.

    Reads ``doc_id`` (integer) and ``text`` and ignores other columns. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links)
    and ``kept`` (true for that document). NULL, empty and wordless texts have no shingles and
    link with nothing. Repeated ids are one document with several texts: each row is returned,
    all with the id's component. An empty table gives an empty result.
    """
    sketches = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_low long, set_high long, sketch binary"), "sketches")
    full = sketches.where("n_shingles > 0")
    same = ["set_low", "set_high", "n_shingles"]
    classes = full.groupBy(*same).agg(F.min("doc_id").alias("id"))
    equal = full.select("doc_id", *same).join(classes, same).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    leaders = full.join(classes, same, "left_semi").join(
        classes.select(F.col("id").alias("doc_id"), *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"])
    leaders = stored(leaders.select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "leaders")

    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("sketch"), i * (2 * BAND) + 1, F.lit(2 * BAND))))
    members = leaders.select("id", "n_shingles", F.explode(bands).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    members = stored(members.join(weight, "id"), "weighted")
    pair = [F.least("id", "c").alias("a"), F.greatest("id", "c").alias("b")]

    def meetings(members: DataFrame) -> DataFrame:
        """(id, c) for members and the centres of their buckets that belong to other components."""
        centre = F.struct("id", "n_shingles", "component")
        order = [F.struct("weight", centre.alias("m")), F.struct(F.xxhash64("bucket", "id"), centre.alias("m")),
                 F.struct(F.xxhash64("id", "bucket", F.lit(1)), centre.alias("m"))]
        centres = members.groupBy("bucket").agg(F.array_distinct(F.array(*[F.max(o)["m"] for o in order])).alias("centres"))
        # Sets of very different size can't reach the threshold.
        return members.join(centres, "bucket").select("id", F.explode(F.filter("centres", lambda m: (
            m["component"] != F.col("component")) & (100 * F.least("n_shingles", m["n_shingles"])
                                                     >= threshold_percent * F.greatest("n_shingles", m["n_shingles"])))).alias("m")).select(
            "id", F.col("m.id").alias("c"))

    def still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
        """The members, with their components, of buckets that hold several."""
        now = members.join(groups, F.col("id") == F.col("node"), "left").select(
            "id", "n_shingles", "weight", "bucket", F.coalesce("component", "id").alias("component"))
        mixed = now.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        return now.join(mixed, "bucket", "left_semi")

    side = lambda k, n: leaders.select(F.col("id").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("sketch").alias(f"s_{k}"))

    def links(pairs: DataFrame) -> DataFrame:
        likely = pairs.join(side("a", 0), "a").join(side("b", 1), "b").select(
            "a", "b", "n_a", "n_b", "s_a", "s_b").mapInArrow(_likely(threshold_percent / 100), "a long, b long, near double")
        return confirmed(stored(likely, "candidates"), docs, threshold_percent)

    def grown(groups: DataFrame, found: DataFrame) -> DataFrame:
        return stored(connected_components(found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))),
                      "groups")

    nearest = meetings(members.withColumn("component", F.col("id"))).groupBy("id", "c").agg(F.count("*").alias("buckets")).groupBy(
        "id").agg(F.max(F.struct("buckets", "c"))["c"].alias("c"))
    groups = stored(connected_components(links(nearest.select(*pair).distinct())), "groups")
    groups = grown(groups, links(meetings(stored(still_apart(members, groups), "apart")).select(*pair).distinct()))
    left = stored(still_apart(members.where("n > 2"), groups).select("id", "component").distinct(), "left-apart")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(left, "id")
    shingles = first_shingles(texts, threshold_percent)
    groups = grown(groups, links(rare_partners(shingles, left, threshold_percent)))
    groups = grown(groups, links(frequent_partners(shingles, groups, threshold_percent)).unionByName(equal))
    return sketches.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))
