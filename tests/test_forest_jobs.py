"""Forests per ticker, yearly refits, stored advice and the resumed search."""

from __future__ import annotations

import numpy as np
import pytest
from candlekit.plans import models
from candlekit.session import scratch_path

INPUTS = ["a", "b"]


def _rows(spark, symbols, seed=1):
    out = []
    for s in symbols:
        rng = np.random.default_rng([seed, ord(s)])
        for i in range(300):
            a, b = rng.random(2)
            out.append((s, i, float(a), float(b), 1 if (a > 0.5) == (b > 0.3) else -1))
    return spark.createDataFrame(out, "symbol string, date int, a double, b double, label int")


def _candidate(n, trees, depth):
    return {"candidate": n, "trees": trees, "max_features": "sqrt", "max_depth": depth, "min_split": 2, "min_leaf": 1, "bootstrap": True}


def test_search_resumes_and_budget_changes_only_rounds(spark, small):
    wanted = [_candidate(1, 2, 3), _candidate(2, 1, 1), _candidate(3, 3, 2)]
    assert [c["candidate"] for c in models.next_round(wanted, set(), 9)] == [1, 2]
    assert [c["candidate"] for c in models.next_round(wanted, {1, 2}, 1)] == [3]
    rows = models.staged(models.forest_rows(models.bars(spark, small, ["high", "low", "volume"]), folds=3), "rows")
    log = scratch_path(spark, "log")
    assert models.search_round(rows, log, wanted, 6) is None  # as an earlier application would leave it
    one = {r.candidate: r for r in models.search_round(rows, log, wanted, 100).collect()}
    assert [one[c].round for c in (1, 2, 3)] == [1, 2, 2] and [one[c].trees_fitted for c in (1, 2, 3)] == [6, 3, 9]
    whole = {r.candidate: r for r in models.tune_forest_budget(spark, small, 1000, wanted).collect()}
    assert {c: r.cv_accuracy for c, r in whole.items()} == {c: r.cv_accuracy for c, r in one.items()}
    best = max(whole.values(), key=lambda r: (r.cv_accuracy, -r.candidate))
    assert [c for c, r in whole.items() if r.is_best] == [best.candidate]
