"""The blocked adjusted EMA against a direct recursion, across block edges and with gaps."""

import math
import random

import pytest

from candlekit.functions import ewm


def reference(values, span):
    """sum_k r^k x[t-k] / sum_k r^k over non-missing values, as a running recursion."""
    r = 1 - 2 / (span + 1)
    num = den = 0.0
    out = []
    for v in values:
        num, den = num * r, den * r
        if v is not None:
            num, den = num + v, den + 1.0
        out.append(num / den if den > 0 else None)
    return out


@pytest.mark.parametrize("span", [3, 14, 26])
def test_long_series_matches_recursion(spark, span):
    rnd = random.Random(span)
    n = 30000
    price, values = 100.0, []
    for i in range(n):
        price *= math.exp(rnd.gauss(0, 0.01))
        values.append(None if i % 997 == 5 else price)
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(values)], "symbol string, t long, x double")
    got = [r.e for r in ewm.with_ema(df, {"e": ("x", span)}, "symbol", "t").orderBy("t").collect()]
    want = reference(values, span)
    assert all(math.isfinite(g) for g in got)
    worst = max(abs(g - w) / abs(w) for g, w in zip(got, want))
    assert worst < 1e-12


def test_leading_nulls_and_two_series(spark):
    rows = [("A", 0, None), ("A", 1, 2.0), ("A", 2, 4.0), ("B", 0, 1.0), ("B", 1, None), ("B", 2, 3.0)]
    df = spark.createDataFrame(rows, "symbol string, t long, x double")
    got = {(r.symbol, r.t): r.e for r in ewm.with_ema(df, {"e": ("x", 3)}, "symbol", "t").collect()}
    assert got[("A", 0)] is None
    for sym in "AB":
        vals = [x for s, _, x in rows if s == sym]
        for t, w in enumerate(reference(vals, 3)):
            assert (got[(sym, t)] is None and w is None) or got[(sym, t)] == pytest.approx(w)


def test_input_order_does_not_matter(spark):
    rows = [("A", i, float((i * 37) % 11)) for i in range(50)] + [("B", i, float(i)) for i in range(20)]
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    a = spark.createDataFrame(rows, "symbol string, t long, x double")
    b = spark.createDataFrame(shuffled, "symbol string, t long, x double").repartition(5)
    ea = {(r.symbol, r.t): r.e for r in ewm.with_ema(a, {"e": ("x", 9)}, "symbol", "t").collect()}
    eb = {(r.symbol, r.t): r.e for r in ewm.with_ema(b, {"e": ("x", 9)}, "symbol", "t").collect()}
    assert ea == pytest.approx(eb)


def test_mean_outlasts_a_long_gap(spark):
    values = [float(i) for i in range(10)] + [None] * 1400 + [50.0, 60.0]
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(values)], "symbol string, t long, x double")
    got = [r.e for r in ewm.with_ema(df, {"e": ("x", 30)}, "symbol", "t").orderBy("t").collect()]
    assert got == pytest.approx(reference(values, 30))
