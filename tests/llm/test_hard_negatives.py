"""Hard negatives against a full comparison on small invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from candlekit.llm import hard_negatives

FIELDS = "vec_id long, embedding array<float>, label int, is_anchor boolean, size int, id string"


def _vectors():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 12))
    rows = []
    for i in range(700):
        v = centres[rng.integers(6)] + rng.standard_normal(12) * rng.choice([0.1, 0.6])
        rows.append((i, [float(np.float32(x)) for x in v / np.linalg.norm(v)], int(rng.integers(3)), i % 9 == 0, 1, "clash"))
    same = rows[18][1]  # one vector that many rows share
    rows += [(i, same, i % 3, i % 50 == 0, 1, None) for i in range(700, 900)]
    return rows + [rows[5], rows[9], (None, same, 1, True, 1, None), (900, None, 1, True, 1, None), (901, same, None, True, 1, None),
                   (902, [math.nan] * 12, 1, True, 1, None), (903, [None] + same[1:], 1, True, 1, None), (904, [], 1, True, 1, None),
                   (905, [0.5, 0.25, 1.0], 1, True, 1, None), (906, [0.5, 0.5, 1.0], 1, None, 1, None),
                   (907, [0.5, 0.0, 0.7], 2, False, 1, None), (908, [1.0], 0, True, 1, None), (909, [0.0] * 12, 0, True, 1, None)]


def _plain(rows):
    good = {}
    for i, v, label, anchor, *_ in rows:
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v):
            good[i] = ([math.floor(256 * x) for x in v], label, anchor)
    out = []
    for a, (v, label, anchor) in good.items():
        if not anchor:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, own) for i, (w, own, _) in good.items() if len(w) == len(v) and i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            hits = [(s, j) for s, j, own in scores if own != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(a, i, n, j, -p, -s) for n, (s, j) in enumerate(hits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, block", [(4096, 8192), (100, 20)])
def test_negatives_equal_full_comparison(spark, monkeypatch, shard, block):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = _vectors()
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, FIELDS).repartition(4))
    assert sorted(map(tuple, got.collect())) == _plain(rows)


def test_no_rows_give_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], FIELDS)).count() == 0


def test_small_shards_are_searched_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD", 100)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(_vectors(), FIELDS))
    # a number of tasks that is asked for is not reduced because the rows are few bytes
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 2
