"""Landed-file cleaning, export layouts, the wide matrix and storage round trips, on made-up rows."""

import datetime as dt

import pytest

from candlekit import schemas
from candlekit.operators import cross_section as cs
from candlekit.sources import landed, wide

T0 = dt.datetime(2024, 1, 5, 21, 0, 0)
NAN = float("nan")


def landed_rows(spark, rows):
    """rows: (run, file, symbol, date, close, fetched_at offset hours, landed offset hours)."""
    full = [(run, f, sym, d, c, c, c, c, c, 10, T0 + dt.timedelta(hours=fh), T0 + dt.timedelta(hours=lh))
            for run, f, sym, d, c, fh, lh in rows]
    return spark.createDataFrame(full, schemas.LANDED_BARS)


def test_cleaning_and_latest_fetch_wins(spark):
    df = landed_rows(spark, [
        (1, "land/run_1/ticker_ABC.B.csv", None, "2024-01-02", 10.0, 0, 0),      # symbol from the path
        (1, "land/run_1/ticker_ABC.B.csv", " abc.b ", "2024-01-03", 11.0, 0, 0),  # lower case, blanks
        (2, "land/run_2/ticker_ABC.B.csv", "ABC.B", "2024-01-02 00:00:00-05:00", 10.5, 5, 5),
        (3, "land/run_3/ticker_ABC.B.csv", "ABC.B", "2024-01-02", 9.0, 1, 9),     # lands late, older fetch
        (3, "land/run_3/ticker_ABC.B.csv", "ABC.B", "2024-01-04", NAN, 1, 9),     # no close
        (3, "land/run_3/ticker_ABC.B.csv", "ABC.B", None, 12.0, 1, 9),            # no date
        (3, "land/run_3/ticker_ABC.B.csv", "ABC.B", "2024-13-40", 12.0, 1, 9),    # not a date
    ])
    bars = {(r.symbol, r.date): r.close for r in landed.ingest_bars(df).collect()}
    assert bars == {("ABC.B", dt.date(2024, 1, 2)): 10.5, ("ABC.B", dt.date(2024, 1, 3)): 11.0}
    rejected = sorted((r.reason, r.date or "") for r in landed.rejected_rows(df).collect())
    assert rejected == [("bad_date", ""), ("bad_date", "2024-13-40"), ("no_close", "2024-01-04")]


def test_repeated_files_change_nothing(spark):
    base = [(1, "l/ticker_X.csv", "X", "2024-01-02", 10.0, 0, 0), (2, "l/ticker_X.csv", "X", "2024-01-02", 10.1, 1, 1)]
    once = landed.ingest_bars(landed_rows(spark, base)).collect()
    twice = landed.ingest_bars(landed_rows(spark, base + base + base[::-1])).collect()
    assert once == twice


def test_wide_prices_unpivot(spark):
    df = spark.createDataFrame([("2024-01-02", 1.0, None), ("2024-01-03", NAN, 4.0)],
                               "date string, close_abcd double, close_abcd_b double")
    got = sorted((r.symbol, str(r.date), r.price) for r in wide.read_wide_prices(df).collect())
    assert got == [("ABCD", "2024-01-02", 1.0), ("ABCD.B", "2024-01-03", 4.0)]


def test_wide_correlation_pairs(spark):
    import numpy as np
    rng = np.random.default_rng(0)
    a = rng.normal(100, 5, 60)
    b = a * 2 + rng.normal(0, 1, 60)
    c = np.full(60, 3.0)
    rows = [(f"d{i}", float(a[i]), None if i % 7 == 0 else float(b[i]), float(c[i])) for i in range(60)]
    df = spark.createDataFrame(rows, "date string, close_aa double, close_bb double, close_cc double").repartition(4)
    out = {(r.symbol_a, r.symbol_b): r for r in cs.wide_correlation_matrix(
        df, ["close_aa", "close_bb", "close_cc"], ["AA", "BB", "CC"]).collect()}
    keep = [i for i in range(60) if i % 7 != 0]
    assert out[("AA", "BB")].n_dates == len(keep)
    assert out[("AA", "BB")].corr == pytest.approx(np.corrcoef(a[keep], b[keep])[0, 1], rel=1e-9)
    assert out[("AA", "CC")].corr is None and out[("BB", "CC")].corr is None


def test_top_k_ties_and_short_dates(spark):
    rows = [("2024-01-02", s, p) for s, p in [("B", 5.0), ("A", 5.0), ("C", 1.0)]] + [("2024-01-03", "A", 2.0)]
    df = spark.createDataFrame(rows, "date string, symbol string, close double")
    got = sorted((r.date, r.rank, r.symbol) for r in cs.top_k_per_date(df, k=2).collect())
    assert got == [("2024-01-02", 1, "A"), ("2024-01-02", 2, "B"), ("2024-01-03", 1, "A")]
