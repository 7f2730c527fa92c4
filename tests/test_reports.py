"""Hand-worked cases of the trade report, missing bars, revision impact and text files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.plans import bars, cross
from candlekit.session import scratch_path


def test_a_revised_close_moves_the_features_from_its_day_on(spark):
    at = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "x/ticker_A.csv", s, f"2024-01-{d:02d}", 5.0, 12.0, 4.0, 5.0 + d % 3, 5.0, 100, at(20), at(20))
            for d in range(1, 16) for s in ("A", "B")]
    # First fetched on the day itself: a fall that turned out to be a rise, with less volume.
    rows.append((0, "x/ticker_A.csv", "A", "2024-01-14", 5.0, 12.0, 4.0, 5.5, 5.0, 40, at(14), at(14)))
    folder = scratch_path(spark, "revised")
    spark.createDataFrame(rows, schemas.LANDED_BARS).write.parquet(f"{folder}/landed_bars.parquet")
    a, b = sorted(bars.revision_impact(spark, folder).collect())
    assert (a.bars, a.revised_bars, a.first_revised, a.direction_flips) == (15, 1, dt.date(2024, 1, 14), 1)
    # Closes repeat 6, 7, 5. From day 13 (6) to 14 (7) volume 100 was added; at 5.5 it would have been 40 less.
    # Day 15 closes at 5, a fall either way.
    assert a.obv_move == 140 and a.stochastic_k_move == pytest.approx(100 * 1.5 / 8)
    assert (b.bars, b.revised_bars, b.first_revised, b.direction_flips, b.rsi_move, b.obv_move) == (15, 0, None, 0, None, None)


def test_correlations_of_a_matrix_file(spark):
    path = scratch_path(spark, "matrix")
    lines = ["Date,LOW,A.B,UP,FLAT,GONE", "2024-01-01,1,10,1,4,9", "2024-01-02,2,9,2,4,", "2024-01-03,,8,3,4,", "2024-01-04,,,,,"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    got = {(r.symbol_a, r.symbol_b): (r.n_dates, r.corr and round(r.corr, 9), r.correlated)
           for r in cross.correlate_matrix_file(spark, path, k=3).collect()}
    assert got == {("A.B", "FLAT"): (3, None, None), ("A.B", "UP"): (3, -1.0, True), ("FLAT", "UP"): (3, None, None)}
    got = {(r.symbol_a, r.symbol_b): r.n_dates for r in cross.correlate_matrix_file(spark, path, ["UP", "LOW", "UP", "GONE", "NONE"]).collect()}
    assert got == {("GONE", "LOW"): 1, ("GONE", "UP"): 1, ("LOW", "UP"): 2}
