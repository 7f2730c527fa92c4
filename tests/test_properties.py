"""Edge cases and laws of the indicator, split and scaling operators."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candlekit.operators import features as feat, forecasts as fc, indicators as ind, labels

SCHEMA = "symbol string, date date, high double, low double, close double, volume long"


def bars(spark, series):
    """series: {symbol: [close, ...]}; highs/lows straddle the close."""
    rows = []
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            rows.append((sym, dt.date(2020, 1, 1) + dt.timedelta(days=i), c + 1.0, c - 1.0, c, 100 * (i + 1)))
    return spark.createDataFrame(rows, SCHEMA)


def test_single_row_and_short_series(spark):
    df = feat.features_ohlc(bars(spark, {"A": [10.0]})).first()
    assert df.delta is None and df.rsi is None and df.stochastic_k is None and df.roc is None
    assert df.macd == 0.0 and df.macd_signal == 0.0 and df.obv == 0 and df.direction == 1


def test_constant_price_gives_nulls_not_errors(spark):
    df = bars(spark, {"A": [5.0] * 40})
    rows = feat.features_close(df).collect()
    assert all(r.rsi is None and r.stochastic_k is None and r.williams_r is None for r in rows)
    assert all(r.rsi is None for r in ind.rsi_ewm(df).collect())


def test_monotone_series(spark):
    up = ind.rsi_sma(bars(spark, {"A": [float(i) for i in range(1, 40)]})).where(F.col("rsi").isNotNull())
    assert {r.rsi for r in up.collect()} == {100.0}
    down = ind.rsi_ewm(bars(spark, {"A": [float(50 - i) for i in range(40)]})).where(F.col("rsi").isNotNull())
    assert {r.rsi for r in down.collect()} == {0.0}


def test_ranges_and_williams_law(spark):
    rnd = random.Random(3)
    closes = [100.0]
    for _ in range(300):
        closes.append(max(1.0, closes[-1] + rnd.gauss(0, 2)))
    df = feat.features_ohlc(bars(spark, {"A": closes})).collect()
    for r in df:
        if r.rsi is not None:
            assert 0 <= r.rsi <= 100
        if r.stochastic_k is not None:
            assert 0 <= r.stochastic_k <= 100
            assert r.williams_r == pytest.approx(r.stochastic_k - 100)


def same(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return x == pytest.approx(y, rel=1e-12, abs=1e-12)
    return x == y


def test_symbols_do_not_affect_each_other_and_order_is_irrelevant(spark):
    rnd = random.Random(5)
    a = [100 + rnd.gauss(0, 3) for _ in range(120)]
    b = [50 + rnd.gauss(0, 1) for _ in range(70)]
    alone = {(r.symbol, r.date): r for r in feat.features_ohlc(bars(spark, {"A": a})).collect()}
    both = bars(spark, {"A": a, "B": b})
    shuffled = both.orderBy(F.rand(7)).repartition(3)
    mixed = {(r.symbol, r.date): r for r in feat.features_ohlc(shuffled).collect()}
    for key, row in alone.items():
        other = mixed[key]
        for name in feat.FEATURES_OHLC:
            x, y = row[name], other[name]
            assert same(x, y), name


def test_appending_rows_keeps_earlier_features(spark):
    rnd = random.Random(9)
    closes = [100 + rnd.gauss(0, 3) for _ in range(80)]
    short = {r.date: r for r in feat.features_ohlc(bars(spark, {"A": closes[:50]})).collect()}
    long = {r.date: r for r in feat.features_ohlc(bars(spark, {"A": closes})).collect()}
    for d, row in short.items():
        for name in feat.FEATURES_OHLC:
            x, y = row[name], long[d][name]
            assert same(x, y), name


def test_split_random_sizes_and_stability(spark):
    df = bars(spark, {"A": [1.0] * 10, "B": [1.0] * 7, "C": [2.0]})
    one = {(r.symbol, r.date): r.split for r in labels.split_random(df, 0.25, 0).collect()}
    two = {(r.symbol, r.date): r.split for r in labels.split_random(df.repartition(4).orderBy(F.rand()), 0.25, 0).collect()}
    assert one == two
    counts = {}
    for (sym, _), s in one.items():
        counts[sym] = counts.get(sym, 0) + (s == "test")
    assert counts == {"A": 3, "B": 2, "C": 1}


def test_folds_are_balanced_blocks(spark):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), 1 if i % 3 else -1) for i in range(31)]
    df = spark.createDataFrame(rows, "symbol string, date date, label int")
    out = labels.assign_folds(df, 3).collect()
    for lab in (1, -1):
        sizes = [sum(1 for r in out if r.label == lab and r.fold == f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        dates = [max(r.date for r in out if r.label == lab and r.fold == f) for f in range(3)]
        assert dates == sorted(dates)


def test_split_by_date_drops_only_the_crossing_row(spark):
    df = spark.createDataFrame([("A", dt.date(2022, 12, 29)), ("A", dt.date(2022, 12, 30)), ("A", dt.date(2023, 1, 3)),
                                ("B", dt.date(2022, 5, 1))], "symbol string, date date")
    out = {(r.symbol, r.date): r.split for r in labels.split_by_date(df, "2023-01-01").collect()}
    assert out == {("A", dt.date(2022, 12, 29)): "train", ("A", dt.date(2023, 1, 3)): "test",
                   ("B", dt.date(2022, 5, 1)): "train"}


def test_scaling_round_trip_and_test_values_unclipped(spark):
    df = spark.createDataFrame([("A", dt.date(2022, 1, i + 1), float(c)) for i, c in enumerate([10, 20, 15])]
                               + [("A", dt.date(2023, 1, 2), 30.0), ("F", dt.date(2022, 1, 1), 5.0),
                                  ("F", dt.date(2023, 1, 2), 7.0), ("N", dt.date(2023, 1, 2), 1.0)],
                               "symbol string, date date, close double")
    out = fc.invert_minmax(fc.minmax_in_place(df, "close", F.col("date") < F.lit("2023-01-01").cast("date")))
    got = {(r.symbol, r.date): r for r in out.collect()}
    assert got[("A", dt.date(2023, 1, 2))].scaled == pytest.approx(2.0)
    assert got[("F", dt.date(2023, 1, 2))].scaled == pytest.approx(2.0)
    assert got[("N", dt.date(2023, 1, 2))].scaled is None
    for r in out.collect():
        if r.scaled is not None:
            assert r.restored == pytest.approx(r.close)


def test_lookback_windows(spark):
    df = spark.createDataFrame([("A", i, float(i)) for i in range(30)], "symbol string, t long, v double")
    out = fc.lookback(df, "v", 26, "symbol", "t").where(F.col("_k") == 26).orderBy("t").collect()
    assert len(out) == 4
    assert out[0].x == [float(i) for i in range(26)] and out[0].y == 26.0
    latest = fc.latest_values(df.withColumnRenamed("t", "date"), "v", 26).first()
    assert latest.x == [float(i) for i in range(4, 30)] and latest.last_date == 29
