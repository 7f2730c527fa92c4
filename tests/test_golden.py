"""Small hand-worked cases for the indicators, labels, backtest and metrics."""

import datetime as dt

import pytest

from candlekit.functions import ewm
from candlekit.operators import indicators as ind, labels

HIGH = [11, 12, 12, 11, 13, 14]
LOW = [9, 10, 10, 8, 9, 12]
CLOSE = [10, 11, 11, 9, 12, 13]
VOLUME = [100, 200, 300, 400, 500, 600]


@pytest.fixture(scope="module")
def six(spark):
    rows = [("AAA", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(HIGH[i]), float(LOW[i]), float(CLOSE[i]),
             VOLUME[i]) for i in range(6)]
    return spark.createDataFrame(rows, "symbol string, date date, high double, low double, close double, volume long")


def column(df, name):
    return [r[0] for r in df.orderBy("date").select(name).collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None, (values, expected)
        else:
            assert v == pytest.approx(e, abs=tol), (values, expected)


def test_daily_changes(six):
    df = ind.daily_changes(six)
    approx(column(df, "delta"), [None, 1, 0, -2, 3, 1])
    approx(column(df, "gain"), [None, 1, 0, 0, 3, 1])
    approx(column(df, "loss"), [None, 0, 0, 2, 0, 0])


def test_moving_average(six):
    approx(column(ind.moving_averages(six, (3,)), "ma_3"), [None, None, 10.666667, 10.333333, 10.666667, 11.333333])


def test_adjusted_ema(six):
    approx(column(ind.ema(six, spans=(3,)), "ema_3"), [10, 10.666667, 10.857143, 9.866667, 10.967742, 12])


def test_rsi_ewm(six):
    approx(column(ind.rsi_ewm(six, span=3), "rsi"), [None, 100, 100, 11.111111, 75.757576, 83.673469])


def test_rsi_sma(six):
    approx(column(ind.rsi_sma(six, n=3), "rsi"), [None, None, 100, 33.333333, 60, 66.666667])


def test_stochastic_and_williams(six):
    approx(column(ind.stochastic(six, 3, "high_low"), "stochastic_k"), [None, None, 66.666667, 25, 80, 83.333333])
    approx(column(ind.stochastic(six, 3, "close"), "stochastic_k"), [None, None, 100, 0, 100, 100])
    k = column(ind.stochastic(six, 3, "high_low"), "stochastic_k")
    r = column(ind.williams_r(six, 3, "high_low"), "williams_r")
    approx(r, [None if x is None else x - 100 for x in k])


def test_macd(six):
    df = ind.macd(six, fast=2, slow=3, signal=2)
    approx(column(df, "macd"), [0, 0.083333, 0.065934, -0.241667, 0.247134, 0.406593])
    approx(column(df, "macd_signal"), [0, 0.0625, 0.064877, -0.142040, 0.118482, 0.310820])


def test_rate_of_change_and_obv(six):
    approx(column(ind.rate_of_change(six, (2,)), "roc_2"), [None, None, 0.1, -0.181818, 0.090909, 0.444444])
    assert column(ind.on_balance_volume(six), "obv") == [0, 200, 200, -200, 300, 900]


def test_labels(six):
    assert column(labels.direction_binary(six), "direction_same_day") == [1, 1, 1, -1, 1, 1]
    assert column(labels.direction_binary(six), "direction_next_day") == [1, 1, -1, 1, 1, None]
    assert column(labels.direction_ternary(six), "class_same_day") == [1, 2, 1, 0, 2, 2]


@pytest.fixture(scope="module")
def five(spark):
    rows = [("m", "S", l, p, s) for l, p, s in zip([1, 1, 1, -1, -1], [1, 1, -1, 1, -1], [0.9, 0.8, 0.4, 0.6, 0.1])]
    return spark.createDataFrame(rows, "model string, symbol string, label int, prediction int, score double")


def test_block_length_groups_are_finite():
    for span in (1.5, 2, 3, 9, 12, 14, 26, 30, 200, 1000):
        groups = ewm.block_groups([ewm.decay(span)])
        assert groups and groups[0][0] >= 1
