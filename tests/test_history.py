"""Versions of bars, returns with dividends and longer candles: hand-worked cases and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.operators import history
from candlekit.plans import bars
from candlekit.session import scratch_path
from candlekit.sources import landed
from candlekit.tables import read_table


def at(d):
    return dt.datetime(2024, 3, d)


def _land(spark, rows):
    """Rows of (run, day, close, adjusted close, fetched day, landed day) of one ticker."""
    full = [(run, f"{run}/ticker_A.csv", None, f"2024-03-{day:02d}", close, close, close, close, adj, 10, at(fetched), at(landing))
            for run, day, close, adj, fetched, landing in rows]
    folder = scratch_path(spark, "landed")
    spark.createDataFrame(full, schemas.LANDED_BARS).write.parquet(f"{folder}/landed_bars.parquet")
    return folder


def test_versions_of_a_bar(spark):
    folder = _land(spark, [(1, 4, 10.0, 10.0, 4, 4), (2, 4, 11.0, 11.0, 6, 6), (1, 4, 10.0, 10.0, 4, 8), (0, 4, 9.0, 9.0, 5, 9),
                           (3, 4, 11.0, 10.5, 10, 10)])
    got = bars.bar_history_job(spark, folder).orderBy("version").collect()
    assert [(r.version, r.known_from, r.known_to, r.close, r.run_id) for r in got] == [
        (1, at(4), at(6), 10.0, 1), (2, at(6), at(10), 11.0, 2), (3, at(10), None, 11.0, 3)]


def test_history_gives_each_earlier_state(spark, small):
    rows = read_table(spark, small, "landed_bars")
    versions = bars.bar_history_job(spark, small).cache()
    times = [r[0] for r in rows.select("landed_at").distinct().orderBy("landed_at").collect()][::40]
    for t in times[1:4] + times[-1:]:
        want = landed.ingest_bars(rows.where(F.col("landed_at") <= F.lit(t)))
        assert sorted(map(str, history.known_at(versions, t).select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_dividends_are_no_falls(spark):
    # A dividend of 1 on the 6th: the later fetch lowers the adjusted closes before it.
    folder = _land(spark, [(1, 4, 10.0, 10.0, 5, 5), (1, 5, 10.0, 10.0, 5, 5), (2, 5, 10.0, 9.0, 7, 7), (2, 6, 9.0, 9.0, 7, 7),
                           (3, 7, 18.0, 18.0, 8, 8)])
    got = bars.total_return_job(spark, folder).orderBy("date").collect()
    assert [r.price_return for r in got] == [None, 0.0, pytest.approx(-0.1), 1.0]
    assert [r.total_return for r in got] == [None, 0.0, 0.0, 1.0]  # no fetch holds both the 6th and the 7th
    assert [r.adjusted_close for r in got] == [10.0, 10.0, 10.0, 20.0]


def test_price_files_in_any_layout(spark):
    path = scratch_path(spark, "files")
    texts = {"x/ticker_LOW.csv": ["Symbol,Date,Close,High,Low,Open,Volume", "LOW,2024-03-04,0.1,2,1,,7", "LOW,,5,5,5,5,5"],
             "x/ticker_^I.csv": ["date,open,high,low,close,volume", "2024-03-05 00:00:00-05:00,1,2,0.5,1.5,"]}
    for i, (name, lines) in enumerate(texts.items()):
        rows = [(i, name, 1000 * i, 2000, line) for line in lines]
        spark.createDataFrame(rows, "run_id long, file_name string, fetched_at long, landed_at long, value string").coalesce(1).write.mode(
            "append").partitionBy("run_id", "file_name", "fetched_at", "landed_at").text(path)
    target = scratch_path(spark, "loaded")
    got = {r.symbol: r for r in bars.load_price_files(spark, [path], target).collect()}
    low, index = got["LOW"], got["^I"]
    assert (low.date, low.close, low.open, low.adj_close, low.volume, low.run_id) == (dt.date(2024, 3, 4), 0.1, None, None, 7, 0)
    assert (index.date, index.close, index.low, index.run_id, index.fetched_at) == (dt.date(2024, 3, 5), 1.5, 0.5, 1, dt.datetime(1970, 1, 1, 0, 0, 0, 1000))
    assert [r.reason for r in spark.read.parquet(f"{target}/quarantine").collect()] == ["bad_date"]
