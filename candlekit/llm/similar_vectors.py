"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it if it lies in the cap around that direction. The
directions are a random product code: every pair of a code word for the first half of the components
and one for the second, so a few hundred code words give tens of thousands of filters, and a vector
is decoded to all filters it passes from two short lists of inner products. Vectors with a small
angle pass common filters with high probability. They meet there and are compared exactly; a pair
counts at its lowest common filter only, so no list of pairs is ever written or shuffled.

More vectors get more filters with smaller caps, so that a filter holds about as many vectors at any
size and the work grows nearly in step with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.storage import connected_components, stored

#: Fewest code words for each half, and the vectors of one label for which a filter is added.
CODE_WORDS = 64
ROWS_PER_FILTER = 5
#: Caps are as large as lets a random vector pass this many filters.
PASSED = 14
#: A vector that passes fewer filters is decoded to this many of its best ones; smaller caps take slightly more.
LEAST_FILTERS = 20
#: Vectors compared at once; fuller filters are compared in blocks of this size.
BLOCK = 1000


@lru_cache(maxsize=8)
def code_words(dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` unit code words for each half of the components."""
    rng = np.random.default_rng(dimensions)
    halves = [rng.standard_normal((count, n)) for n in (dimensions - dimensions // 2, dimensions // 2)]
    return tuple(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves)


def passed_filters(unit: np.ndarray, count: int = CODE_WORDS) -> list[np.ndarray]:
    """The numbers of the filters that each row passes, in order; at least its best ones.

    ``count`` code words for each half make ``count`` squared filters.
    """
    first, second = code_words(unit.shape[1], count)
    x, y = unit[:, :first.shape[1]] @ first.T, unit[:, first.shape[1]:] @ second.T
    cap, found = NormalDist().inv_cdf(1 - PASSED / count ** 2) * (2 / unit.shape[1]) ** 0.5, []
    least = ceil(LEAST_FILTERS * (count / CODE_WORDS) ** 0.2)
    # the best sums are made of the best terms, so only those are added up
    best = count - min(least, count)
    x_least = np.minimum(np.partition(x, best, 1)[:, best], cap - y.max(1))
    y_least = np.minimum(np.partition(y, best, 1)[:, best], cap - x.max(1))
    for a, b, a_least, b_least in zip(x, y, x_least, y_least):
        i, j = np.flatnonzero(a >= a_least), np.flatnonzero(b >= b_least)
        inner = (a[i][:, None] + b[j]).ravel()
        passed = np.flatnonzero(inner >= cap)
        if len(passed) < least:
            passed = np.argpartition(-inner, least)[:least]
        found.append(np.sort(i[passed // len(j)] * count + j[passed % len(j)]))
    return found


def _decode(count: int):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, np.float64) for v in batch.column(1).to_pylist()]
            filters: list = [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                rows = np.array([vectors[i] for i in at])
                rows /= np.abs(rows).max(1, keepdims=True)
                for i, found in zip(at, passed_filters(rows / np.linalg.norm(rows, axis=1, keepdims=True), count)):
                    filters[i] = found.astype("<i4")
            yield pa.record_batch([batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary()),
                                   pa.array([f.tobytes() for f in filters], pa.binary()),
                                   pa.array([f.tolist() for f in filters], pa.list_(pa.int32()))],
                                  names=["id", "vector", "passed", "filters"])
    return decode


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row that it reaches over links."""
    reach = np.arange(len(linked))
    near = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(near, reach, len(reach)).min(1, initial=len(reach))
        least = least[least]
        if (least == reach).all():
            return reach
        reach = least


def _compare(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        rows = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
        rows = rows / np.abs(rows).max(1, keepdims=True)
        rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        low, high, here = (table[c][0].as_py() for c in ("low", "high", "filter"))
        linked = rows @ rows.T >= threshold
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block
        busy = np.flatnonzero(linked.any(1))
        ids, copies, linked = ids[busy], copies[busy], linked[np.ix_(busy, busy)]
        passed = [np.frombuffer(p, "<i4") for p in table["passed"].take(pa.array(busy)).to_pylist()]
        earlier = [p[p < here] for p in passed]
        names = np.unique(np.concatenate(earlier)) if earlier else np.zeros(0, int)
        member = np.zeros((len(ids), len(names)), np.float32)
        for row, own in zip(member, earlier):
            row[np.searchsorted(names, own)] = 1
        new = linked & (member @ member.T == 0)
        return pa.table({"id": pa.array(ids, pa.int64()), "n": pa.array((new * copies).sum(1), pa.int64()),
                         "root": pa.array(ids[_groups(linked)], pa.int64())})
    return links


def similar_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Reads ``vec_id``, ``embedding`` (an array of numbers) and ``label`` and ignores other columns.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable over links) and ``kept`` (true for that
    vector). Vectors that are NULL, empty or zero or hold a NULL, NaN or infinite component, and
    those without a label, link with nothing; so do vectors of different lengths. Equal vectors
    are compared once. No rows give no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = rows.where(usable & F.col("vec_id").isNotNull())
    classes = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn(
        "size", F.size("embedding")), "classes")
    largest = classes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    count = max(CODE_WORDS, ceil((largest / ROWS_PER_FILTER) ** 0.5))
    decoded = classes.select("id", "embedding").mapInArrow(_decode(count), "id long, vector binary, passed binary, filters array<int>")
    # an id repeated with several vectors stands for each of them
    named = stored(decoded, "filters").withColumn("size", (F.length("vector") / 8).cast("int")).join(
        classes.select("id", "label", "copies", "size").dropDuplicates(["id", "size"]), ["id", "size"])
    members = named.select("label", "size", "id", "copies", "vector", "passed", F.explode("filters").alias("filter"))
    key = ["label", "size", "filter"]
    full = members.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    dealt = members.join(full, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = stored(pairs.select(*key, "low", "high", "block", "id", "copies", "vector", "passed").groupBy(
        *key, "low", "high").applyInArrow(_compare(threshold), "id long, n long, root long"), "links")
    copies = good.join(classes, ["label", "embedding"]).select("vec_id", "id", "copies")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(
        copies.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))))
    counts = copies.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", usable.alias("usable")).join(counts, "vec_id", "left").join(
        groups, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.when(F.col("usable"), F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
