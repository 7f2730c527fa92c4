"""Scores texts with a probabilistic suffix tree learned from the corpus itself.

A text is read as symbols: the bytes of its words (A-Z lower-cased), one space before each word
and an end mark. The tree holds every context of one to six symbols that occurs ``LEAST_COUNT``
times or more and whose next-symbol distribution differs from its parent's (the context without its
first symbol) by more than it costs to store. Each distribution is smoothed with its parent's. A
symbol is scored by the longest context of the tree that ends right before it.

The tree grows with the corpus, so it stays in Spark: a table with one row for each distinct run of
six symbols and the next one, and the probability that its longest context gives. The most frequent
runs are sent to the workers, up to a fixed number; the others are joined. Words are counted and
looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.llm import words
from candlekit.llm.storage import stored

#: Longest context in symbols, and how often a context must occur to have a distribution of its own.
DEPTH = 6
LEAST_COUNT = 10
#: Most runs of symbols that are looked up in the worker; the others are joined.
SENT_RUNS = 1 << 21
#: Words with at least this share of all tokens are looked up in the worker; there are at most 2**17.
FREQUENT_SHARE = 2.0 ** -17
#: Distinct keys that a worker gathers before it passes them on.
HELD_KEYS = 1_500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[0] = 1


def symbols(texts: words.Texts, w: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, ``DEPTH`` end marks before each, and where each text's begin.

    Text ``i`` has the symbols ``at[i] + DEPTH : at[i + 1]``, its own end mark included.
    """
    solid = ~words._IS_SPACE[texts.data]
    n = len(texts)
    before = np.concatenate([[0], np.cumsum(solid)])
    at = before[texts.bounds] + w.first + np.arange(n + 1) * (DEPTH + 1)
    out = np.zeros(at[-1], np.uint8)
    where = np.flatnonzero(solid)
    begins = np.zeros(len(texts.data) + 1, np.int64)
    begins[w.starts] = 1
    lead = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(lead, texts.bounds[:-1], 1)
    shift = np.cumsum(begins)[where] + np.cumsum(lead)[where] * (DEPTH + 1) - 1
    place = before[where] + shift
    out[place] = _LOWER[texts.data[where]]
    out[place[begins[where] == 1] - 1] = 32
    return out, at


def _real(at: np.ndarray) -> np.ndarray:
    """Marks the symbols that belong to texts, not to the marks before them."""
    real = np.ones(at[-1], bool)
    real[(at[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return real


def _tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _packed(stream: np.ndarray) -> np.ndarray:
    """Every run of ``DEPTH`` + 1 symbols as one number, the last symbol in the lowest byte."""
    n = len(stream) - DEPTH
    out = np.zeros(n, np.uint64)
    for k in range(DEPTH + 1):
        out = out << np.uint64(8) | stream[k:n + k]
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words (kind 0) and of runs of symbols (kind 1) in (text, learn).

    ``n`` counts what is learned from, ``uses`` everything; words are counted only to learn.
    """
    def rows(held: dict[tuple[int, bool], list]) -> Iterator[pa.RecordBatch]:
        for (kind, learn), parts in held.items():
            if parts:
                keys, counts = _tally(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
                for s in range(0, len(keys), 1 << 16):
                    part, uses = keys[s:s + (1 << 16)], counts[s:s + (1 << 16)].astype(np.int64)
                    yield pa.record_batch([pa.array(np.full(len(part), kind, np.int32)), pa.array(part.view(np.int64)),
                                           pa.array(uses * learn), pa.array(uses)], names=["kind", "key", "n", "uses"])

    def empty() -> dict[tuple[int, bool], list]:
        return {(0, True): [], (1, True): [], (1, False): []}

    held, size = empty(), 0
    for batch in batches:
        for learn in (True, False):
            for _, _, texts in words.slices(batch.column(0).filter(pc.equal(batch.column(1), learn))):
                w = words.Words(texts, lower=True)
                stream, at = symbols(texts, w)
                held[1, learn].append(_tally(_packed(stream)[_real(at)[DEPTH:]]))
                size += len(held[1, learn][-1][0])
                if learn:
                    held[0, True].append(_tally(w.hashes))
                    size += len(held[0, True][-1][0])
                if size > HELD_KEYS:
                    yield from rows(held)
                    held, size = empty(), 0
    yield from rows(held)


def fit_suffix_tree(runs: DataFrame) -> DataFrame:
    """(key, uses, log): log10 probability of each run's last symbol after the symbols before it.

    ``runs`` has one row per packed run of ``DEPTH`` + 1 symbols: ``key``, ``n`` (how often it was
    seen in training, 0 if never) and ``uses``, which is passed on. Level by level, every context
    keeps or drops its own distribution; a context has at most 256 rows, so no group grows.
    """
    total = max(2, runs.agg(F.sum("n")).first()[0] or 0)
    tree = None
    for k in range(DEPTH + 1):
        level = runs if k == DEPTH else runs.groupBy(F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")).agg(
            F.sum("n").alias("n"), F.sum("uses").alias("uses"))
        if tree is None:
            level = level.withColumn("parent", F.lit(1 / 256))
        else:
            level = level.withColumn("tail", F.col("key").bitwiseAND((1 << 8 * k) - 1)).join(
                tree.select(F.col("key").alias("tail"), F.col("p").alias("parent")), "tail")
        context = Window.partitionBy("context")
        level = level.withColumn("context", F.shiftrightunsigned("key", 8)).withColumn(
            "kinds", F.count(F.when(F.col("n") > 0, 1)).over(context)).withColumn("seen", F.sum("n").over(context)).withColumn(
            "own", (F.col("n") + F.col("kinds") * F.col("parent")) / F.greatest(F.col("seen") + F.col("kinds"), F.lit(1))).withColumn(
            "gain", F.sum(F.when(F.col("n") > 0, F.col("n") * F.log(F.col("own") / F.col("parent")))).over(context))
        differs = (F.col("seen") >= LEAST_COUNT) & (F.col("gain") > F.col("kinds") * (0.5 * np.log(total))) if k else F.col("seen") > 0
        tree = level.select("key", "uses", F.when(differs, F.col("own")).otherwise(F.col("parent")).alias("p"))
    return tree.select("key", "uses", F.log10("p").alias("log"))


class FrequentRuns:
    """Log probabilities of some runs in two hash tables; a run that finds both places taken is left out."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        """Of runs that share a place, the later ones come first."""
        self.tables = []
        for seed in (1, 2):
            bits = max(4, int(2 * len(keys)).bit_length())
            slots, values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
            at = self._place(keys, seed, bits)
            slots[at] = keys
            kept = slots[at] == keys
            values[at[kept]] = logs[kept]
            self.tables.append((seed, bits, slots, values))
            keys, logs = keys[~kept], logs[~kept]

    @staticmethod
    def _place(keys: np.ndarray, seed: int, bits: int) -> np.ndarray:
        factor = words.constants(2, 47)[seed - 1]
        return (keys.view(np.uint64) * factor >> np.uint64(64 - bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log of each run (0 where it isn't here), and which runs aren't here."""
        out, left = np.zeros(len(keys), np.float32), np.arange(len(keys))
        for seed, bits, slots, values in self.tables:
            own = keys[left]
            at = self._place(own, seed, bits)
            hit = slots[at] == own
            out[left[hit]] = values[at[hit]]
            left = left[~hit]
        return out, left


def frequent_runs(tree: DataFrame) -> FrequentRuns:
    """The most used runs of ``tree``, at most ``SENT_RUNS``."""
    size = F.floor(F.log2("uses") * 8)
    least, sent = None, 0
    for row in tree.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        sent += row["count"]
        if sent > SENT_RUNS:
            break
        least = row["size"]
    table = tree.where(size >= least if least is not None else F.lit(False)).toArrow().sort_by("uses")
    return FrequentRuns(table["key"].to_numpy(), table["log"].to_numpy())


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document by the suffix tree and by smoothed word counts.

    Learns from documents whose CRC-32 of the id, written as text, isn't divisible by 10; the
    others are held out. Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens met in training), ``train_tokens``, ``base_score``
    (log10 probability by word counts plus 0.1) and ``score`` (by the tree). Reads ``doc_id`` and
    ``text`` and ignores other columns. A NULL or empty text is its end alone; a NULL id counts
    as held out; without training texts all symbols are equally likely; no rows give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    counts = stored(docs.select("text", (~held_out).alias("learn")).mapInArrow(
        _count, "kind int, key long, n long, uses long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses")), "counts")
    tree = stored(fit_suffix_tree(counts.where("kind = 1").select("key", "n", "uses")), "suffix-tree")
    vocabulary = counts.where("kind = 0").select("key", "n")
    words_seen, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = docs.where(~held_out).count()
    tokens, types = words_seen + ends, distinct + (ends > 0)
    often = vocabulary.where(F.col("n") >= max(1, tokens * FREQUENT_SHARE)).toArrow()
    keys = often["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((frequent_runs(tree), keys[order], np.log10(often["n"].to_numpy()[order] + 0.1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, keys, logs = shared.value
        for batch in batches:
            for start, end, texts in words.slices(batch.column(1)):
                w = words.Words(texts, lower=True)
                stream, at = symbols(texts, w)
                i = np.minimum(np.searchsorted(keys, w.hashes), max(len(keys) - 1, 0))
                hit = keys[i] == w.hashes if len(keys) else np.zeros(len(w.hashes), bool)
                known = np.concatenate([[0], np.cumsum(hit)])[w.first]
                sums = np.concatenate([[0.0], np.cumsum(np.where(hit, logs[i] if len(keys) else 0.0, 0.0))])[w.first]
                rest = pa.ListArray.from_arrays(pa.array((w.first - known).astype(np.int32)),
                                                pa.array(w.hashes[~hit].view(np.int64)))
                real = np.flatnonzero(_real(at)[DEPTH:])
                packed = _packed(stream)[real].view(np.int64)
                first = np.append(0, np.cumsum(np.diff(at) - DEPTH))
                found, left = runs.find(packed)
                rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(left, first).astype(np.int32)), pa.array(packed[left]))
                yield pa.record_batch([batch.column(0).slice(start, end - start), pa.array(w.counts + 1, pa.int64()),
                                       pa.array(np.diff(known), pa.int64()), pa.array(np.diff(sums)), rest,
                                       pa.array(np.add.reduceat(found.astype(np.float64), first[:-1])), rare],
                                      names=["doc_id", "n_tokens", "known", "logs", "rest", "score", "runs"])

    scored = stored(docs.mapInArrow(
        score, "doc_id long, n_tokens long, known long, logs double, rest array<long>, score double, runs array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rest").alias("key")).join(vocabulary, "key").groupBy("row").agg(
        F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + 0.1)).alias("rare_logs"))
    runs = scored.select("row", F.explode("runs").alias("key")).join(tree, "key").groupBy("row").agg(F.sum("log").alias("run_logs"))
    found = F.col("known") + F.coalesce("rare", F.lit(0))
    # unseen words count 0.1 each; the end has been seen once for every training text
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - (F.col("n_tokens") - 1 - found) + F.log10(F.lit(ends + 0.1))
    return scored.join(rare, "row", "left").join(runs, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (found + (1 if ends else 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(tokens + 0.1 * (types + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("run_logs", F.lit(0.0))).alias("score"))
