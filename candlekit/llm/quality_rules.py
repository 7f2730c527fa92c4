"""Document quality: rule statistics of whole texts, judged by an isolation forest.

Fixed rules reject very short and very repetitive texts. Every other text is described by its
share of symbols, its share of words without a letter or digit and its mean word length; an isolation forest splits these at random, and
a text that few splits set apart from the rest is anomalous. How short a path is too short is
read from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm import words
from candlekit.llm.storage import stored

#: Fixed rules: fewest words, and the greatest share (%) of words inside repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

TREES = 200
TREE_ROWS = 64
#: The forest is fitted on at most this many documents, those with the smallest id hashes.
FIT_ROWS = 20_000
#: Losing a good document weighs as much as keeping this many bad ones.
GOOD_WEIGHT = 5
#: Path-length score above which a text counts as anomalous when no labels are given.
DEFAULT_THRESHOLD = 0.65

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["symbol_share", "bare_mark_share", "word_length"]


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOLS = _table(b"#*$%&|<>")
_SOLID = _table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def repeated_words(w: words.Words, width: int) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words that the text has twice or more."""
    hashes, at = w.windows(width)
    text = np.searchsorted(w.first, at, "right") - 1
    key = words.mix(hashes ^ words.mix(text.astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(key)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(w.first) - 1, np.int64)
    hit = at[np.isin(key, again)]
    change = np.zeros(len(w.hashes) + 1, np.int64)
    np.add.at(change, hit, 1)
    np.add.at(change, hit + width, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[w.first[1:]] - covered[w.first[:-1]]


def duplicate_lines(text: bytes) -> int:
    """How many lines have a word and equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(words.SEPARATORS)]
    return len(lines) - len(set(lines))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in words.slices(batch.column(1)):
            data, w = texts.data, words.Words(texts, lower=False)
            n = w.counts
            chars = texts.per_text(~words._IS_SPACE[data] & ((data & 0xC0) != 0x80))
            symbols = texts.per_text(_SYMBOLS[data])
            raw = data.tobytes()
            lines = np.array([duplicate_lines(raw[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:])])
            repeats = repeated_words(w, WINDOW_WORDS)
            solid = np.concatenate([[0], np.cumsum(_SOLID[data])])
            ends = np.append(w.starts[1:], len(data))
            bare = np.concatenate([[0], np.cumsum(solid[ends] == solid[w.starts])])
            features = [symbols / np.maximum(chars, 1), (bare[w.first[1:]] - bare[w.first[:-1]]) / np.maximum(n, 1),
                        np.log1p(chars / np.maximum(n, 1))]
            yield pa.record_batch([batch.column(0).slice(start, end - start),
                                   *(pa.array(x, pa.int64()) for x in (n, chars, symbols, lines, repeats)),
                                   *(pa.array(x, pa.float64()) for x in features)],
                                  names=["doc_id", *COUNTS, *FEATURES])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Counts and shares of each whole text; NULL counts as an empty text."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _describe, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in FEATURES)]))


def _mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search among ``n`` rows of a random binary tree."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), n > 1)


class IsolationForest:
    """Random axis-parallel splits of small row samples; anomalies end after few splits."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.size = min(TREE_ROWS, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.size, 2)))))
        nodes = 2 ** (self.depth + 1)
        self.feature = np.full((TREES, nodes), -1)
        self.cut, self.path = np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
        for t in range(TREES if len(rows) else 0):
            todo = [(1, 0, rows[rng.choice(len(rows), self.size, replace=False)])]
            while todo:
                node, depth, own = todo.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if depth == self.depth or not len(varied):
                    self.path[t, node] = depth + _mean_path(len(own))
                    continue
                f = rng.choice(varied)
                cut = rng.uniform(low[f], high[f])
                self.feature[t, node], self.cut[t, node] = f, cut
                left = own[:, f] <= cut
                todo += [(2 * node, depth + 1, own[left]), (2 * node + 1, depth + 1, own[~left])]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Near 1 for rows that are isolated at once, about 0.5 and less for ordinary ones."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + (rows[every, f] > cut[node]))
            total += path[node]
        return 2.0 ** (-total / TREES / max(float(_mean_path(self.size)), 1e-9))


def _threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score that parts documents labelled good and bad at the least cost.

    The cost is the number of bad documents kept plus ``GOOD_WEIGHT`` times that of good ones
    lost, so a few labels can't cost clean documents. Only a histogram of 1,000 bins reaches the driver.
    """
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("q")).where(
        "q in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("q").alias("q"))
    bins = scored.where(~F.col("base_failed")).join(marks, "doc_id").groupBy(
        F.floor(F.col("anomaly") * 1000).cast("int").alias("bin"), "q").count().collect()
    good, bad = np.zeros(1002), np.zeros(1002)
    for b in bins:
        (good if b["q"] else bad)[b["bin"] + 1] += b["count"]
    if not good.sum() or not bad.sum():
        return DEFAULT_THRESHOLD
    cost = bad.cumsum() + GOOD_WEIGHT * (good.sum() - good.cumsum())
    return float(np.flatnonzero(cost <= cost.min() + 1e-12).mean()) / 1000


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``anomaly`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (1 good,
    0 bad; other values are ignored); other columns play no part. A NULL or empty text has no
    words and fails the fixed rules. With no usable labels the default threshold holds; an empty
    table gives an empty result. Repeated rows are judged alike.
    """
    stats = stored(rule_statistics(docs), "statistics").withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))
    passed = stats.where(~F.col("base_failed"))
    # Twice the rows needed have a hash this low; without the limit, every task would send its own first ones.
    low = -(1 << 63) + int(min(1.0, 2 * FIT_ROWS / max(passed.count(), 1)) * ((1 << 64) - 1))
    sample = passed.where(F.xxhash64("doc_id") <= F.lit(min(low, (1 << 63) - 1))).orderBy(F.xxhash64("doc_id"), *FEATURES).limit(FIT_ROWS)
    forest = IsolationForest(np.array(sample.select(*FEATURES).collect(), float).reshape(-1, len(FEATURES)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = np.column_stack([b.column(f).to_numpy() for f in FEATURES])
            yield pa.record_batch([*b.columns, pa.array(forest.scores(rows))], names=[*b.schema.names, "anomaly"])

    fields = ", ".join(f"{n} {t}" for n, t in stats.dtypes)
    scored = stored(stats.mapInArrow(score, f"{fields}, anomaly double"), "scores")
    limit = _threshold(scored, labels)
    return scored.select("doc_id", *COUNTS, "base_failed",
                         (~F.col("base_failed") & (F.col("anomaly") <= limit)).alias("kept"), "anomaly")
