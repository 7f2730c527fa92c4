"""Hard negatives for contrastive training, by an inverted multi-index.

Vectors are dealt over shards of bounded size. In a shard, each half of the components has its own
code book; a pair of code words, one per half, names a cell. No vector of a cell can score higher with
an anchor than the sum of two half scores: code word times half anchor, plus the code word's radius
times the half anchor's length. Cells are visited in the order of that bound. The visit ends when
every wanted window of scores is certified: it is full with scores above the next bound, or lies
above that bound. The result is exact. The anchors meet the shards in blocks, and those of a block with
the same best cell visit the cells together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.llm.storage import stored

#: Vectors in a shard and anchors in a block, on average.
SHARD, BLOCK = 4096, 8192
#: Anchors that visit the cells of a shard together, at most.
TOGETHER = 128
#: Code words for each half, and passes of k-means over a shard to place them.
CODE_WORDS, PASSES = 16, 5

_INDEX = ("size int, shard int, ids binary, labels binary, vectors binary, ends binary, "
          "first binary, second binary, radii binary")


def code_book(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words of ``rows`` by k-means, each row's code word, and each code word's radius."""
    centres = rows[np.linspace(0, len(rows) - 1, min(CODE_WORDS, len(rows))).astype(int)].copy()
    for again in range(PASSES + 1):
        nearest = ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)
        if again < PASSES:
            for k in np.unique(nearest):
                centres[k] = rows[nearest == k].mean(0)
    radii = np.zeros(len(centres))
    np.maximum.at(radii, nearest, np.linalg.norm(rows - centres[nearest], axis=1))
    return centres, nearest, radii


def _build(table: pa.Table) -> pa.Table:
    """One row that holds a whole shard in the order of its cells, with both code books."""
    table = table.sort_by("id")
    size = table["size"][0].as_py()
    rows = np.array(table["vector"].combine_chunks().flatten(), np.float64).reshape(len(table), size)
    first, a, near = code_book(rows[:, :size // 2])
    second, b, far = code_book(rows[:, size // 2:])
    cell = a * len(second) + b
    order = np.argsort(cell, kind="stable")
    ends = np.cumsum(np.bincount(cell, minlength=len(first) * len(second)))
    cast = {"ids": table["id"].to_numpy()[order], "labels": table["label"].to_numpy()[order], "vectors": rows[order],
            "ends": ends, "first": first, "second": second, "radii": np.concatenate([near, far])}
    return pa.table({"size": table["size"][:1], "shard": table["shard"][:1],
                     **{k: pa.array([np.ascontiguousarray(v).tobytes()], pa.binary()) for k, v in cast.items()}})


class Shard:
    """A shard's vectors in cells, searched best cells first."""

    def __init__(self, row: dict):
        size = row["size"]
        self.ids, self.labels, ends = (np.frombuffer(row[k], np.int64) for k in ("ids", "labels", "ends"))
        self.vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
        self.first = np.frombuffer(row["first"]).reshape(-1, size // 2) if size > 1 else np.zeros((1, 0))
        self.second = np.frombuffer(row["second"]).reshape(-1, size - size // 2)
        radii = np.frombuffer(row["radii"])
        self.near, self.far = radii[:len(self.first)], radii[len(self.first):]
        self.starts, self.ends = np.concatenate([[0], ends[:-1]]), ends

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """What no vector of a cell (columns) can pass with an anchor (rows); an empty cell has none."""
        half = self.first.shape[1]
        a = anchors[:, :half] @ self.first.T + np.linalg.norm(anchors[:, :half], axis=1)[:, None] * self.near
        b = anchors[:, half:] @ self.second.T + np.linalg.norm(anchors[:, half:], axis=1)[:, None] * self.far
        return np.where(self.starts < self.ends, (a[:, :, None] + b[:, None, :]).reshape(len(anchors), -1), -math.inf)

    def search(self, anchors: np.ndarray, own_ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
               most: int, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best scores and ids in each window (columns of ``low`` and ``high``) of each anchor, ties by
        id. Places that stay free have the score minus infinity."""
        scores = np.full((*low.shape, most), -math.inf)
        ids = np.full(scores.shape, np.iinfo(np.int64).max)
        bounds = self.bounds(anchors)
        alike = np.argsort(bounds.argmax(1), kind="stable")
        for start in range(0, len(alike), TOGETHER):
            left = alike[start:start + TOGETHER]
            order = np.argsort(-bounds[left].max(0), kind="stable")
            done, taken = 0, 8
            while len(left) and done < len(order):
                at = np.concatenate([np.arange(self.starts[c], self.ends[c]) for c in order[done:done + taken]])
                done, taken = done + taken, 2 * taken
                found = anchors[left] @ self.vectors[at].T
                found[((self.labels[at] == labels[left, None]) != same_label) | (self.ids[at] == own_ids[left, None])] = math.nan
                for w in range(low.shape[1]):
                    least = np.maximum(low[left, w], scores[left, w, -1])
                    row, column = np.nonzero((found >= least[:, None]) & (found <= high[left, w, None]))
                    if len(row):
                        self._merge(scores, ids, left, w, row, found[row, column], self.ids[at[column]])
                # Scores are whole numbers; 1 covers rounding.
                ahead = bounds[np.ix_(left, order[done:])].max(1, initial=-math.inf)[:, None] + 1
                left = left[~((ahead < low[left]) | (scores[left, :, -1] > ahead)).all(1)]
        return scores, ids

    @staticmethod
    def _merge(scores: np.ndarray, ids: np.ndarray, anchors: np.ndarray, w: int, row: np.ndarray, score: np.ndarray,
               found: np.ndarray) -> None:
        """Put newly found rows in their places among the best of window ``w``."""
        most, changed = scores.shape[2], np.unique(row)
        row = np.concatenate([row, np.repeat(changed, most)])
        score = np.concatenate([score, scores[anchors[changed], w].ravel()])
        found = np.concatenate([found, ids[anchors[changed], w].ravel()])
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < most
        scores[anchors[row[best]], w, place[best]], ids[anchors[row[best]], w, place[best]] = score[best], found[best]


def _anchors(packed: pa.ListArray, size: int) -> tuple[np.ndarray, ...]:
    """Ids, labels, vectors and windows (ids, low and high ends, one row per anchor) of one packed block."""
    own_ids, labels, vectors, windows = packed.flatten().flatten()
    counts = windows.value_lengths().to_numpy()
    there = np.arange(counts.max()) < counts[:, None]
    # a window that an anchor lacks holds no score
    ends = [np.full(there.shape, fill) for fill in (0, math.inf, -math.inf)]
    for values, own in zip(ends, windows.flatten().flatten()):
        values[there] = own.to_numpy()
    return own_ids.to_numpy(), labels.to_numpy(), vectors.flatten().to_numpy().reshape(-1, size).astype(np.float64), *ends


def _search(index: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """Each window's best rows over all shards: anchor_id, window, id and score.

    ``anchors`` has id, label, size, vector and windows (id, low, high).
    """
    blocks = max(1, math.ceil(anchors.count() / BLOCK))
    shards = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0] + 1
    packed = anchors.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors"))
    # A shard is a lot of work on few bytes, so the number of tasks follows from the shards, not from their size.
    tasks = 4 * shards
    dealt = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).repartition(tasks, "size", "shard").join(
        index.repartition(tasks, "size", "shard").hint("merge"), ["size", "shard"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "window", "id", "score"]
        for batch in batches:
            packed = batch.column("anchors")
            rest = batch.select([n for n in batch.schema.names if n != "anchors"])
            for n in range(len(batch)):
                row = rest.slice(n, 1).to_pylist()[0]
                own_ids, labels, vectors, windows, low, high = _anchors(packed.slice(n, 1), row["size"])
                scores, ids = Shard(row).search(vectors, own_ids, labels, low, high, most, same_label)
                a, w, k = np.nonzero(scores > -math.inf)
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in (own_ids[a], windows[a, w], ids[a, w, k], scores[a, w, k])],
                                      names=names)

    found = dealt.mapInArrow(visit, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, scale: int = 256) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    Reads ``vec_id``, ``embedding``, ``label`` (an integer) and ``is_anchor`` and ignores other columns.
    Each component becomes ``floor(scale * x)``; a score is the inner product with the anchor, higher
    ones first, ties by smaller id. An anchor's positives are its first other rows of the same label.
    For each, the first rows of other labels that score ``least_percent`` to ``most_percent`` of the
    positive are returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Rows without an id, a label or a vector, or with a NULL, NaN or infinite
    component, take no part. Of rows that share an id, the one with the smallest label, then vector, counts.
    Vectors of different lengths don't meet. Without anchors or fitting rows there are no results.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0) & ~bad
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct(
        F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"),
        F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"))).alias("row")).select("id", "row.*")
    rows = stored(rows.withColumn("size", F.size("vector")), "vectors")
    shards = max(1, math.ceil(rows.count() / SHARD))
    index = stored(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).select(
        "size", "shard", "id", "label", "vector").groupBy("size", "shard").applyInArrow(_build, _INDEX), "multi-index")

    anchors = rows.where("is_anchor").select("id", "label", "size", "vector")
    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    best = stored(_search(index, anchors.withColumn("windows", anywhere), positives, True).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    p = F.col("positive_score")
    window = F.struct(F.col("positive_id").alias("id"), F.ceil(least_percent * p / 100).cast("double").alias("low"),
                      F.floor(most_percent * p / 100).cast("double").alias("high"))
    wanted = best.where(least_percent * p <= most_percent * p).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = _search(index, anchors.join(wanted, "id"), negatives, False)
    return found.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
