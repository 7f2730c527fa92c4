"""Landed per-ticker candle files -> the clean daily bars table.

A download run lands one file per ticker; runs re-fetch history, so one (symbol, trading
day) arrives many times with equal or revised values, sometimes late. Cleaning rules:

* symbol: the symbol column, trimmed and upper-cased; when that is NULL or empty, the text
  between the last ``ticker_`` and the final ``.csv`` of the file name (it may hold a dot).
* date: the first ten characters read as an ISO date; a time-zone suffix is ignored.
* rejected: rows with a NULL or invalid date (``bad_date``), else a NULL or NaN close
  (``no_close``). NaN in the other prices becomes NULL.
* one bar per (symbol, date): the greatest ``fetched_at``, then ``landed_at``, then ``run_id``.
  This is an order-independent maximum, so late files and repeated files never change it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.functions.windows import nan_to_null

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "run_id", "fetched_at"]
PRICE_COLUMNS = ["open", "high", "low", "adj_close"]
# Which landed copy of a bar wins, most significant first.
RECENCY = ["fetched_at", "landed_at", "run_id"]
# Copies tied on all of RECENCY should be repeated lines; if their values differ anyway, the
# more complete copy wins, then the larger values, so the choice never depends on order.
TIE_BREAK = ["close", "open", "high", "low", "adj_close", "volume"]

# The symbol as written in the landing path: text between the last 'ticker_' and the final '.csv'.
FILE_SYMBOL_PATTERN = r".*ticker_(.*)\.csv"


def clean_symbol(symbol: Column, file_name: Column) -> Column:
    """Ticker from the symbol column, or from the landing path when the column is blank."""
    written = F.upper(F.trim(symbol))
    from_path = F.upper(F.regexp_extract(file_name, FILE_SYMBOL_PATTERN, 1))
    return F.coalesce(F.when(written != "", written), F.when(from_path != "", from_path))


def trading_day(raw: Column) -> Column:
    """The trading day in the first ten characters of a landed date; NULL when not a date."""
    return F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd")


def rejection_reason(raw_date: Column, close: Column) -> Column:
    """Why validation rejects a landed row, or NULL when it is accepted."""
    return (F.when(trading_day(raw_date).isNull(), F.lit("bad_date"))
            .when(close.isNull() | F.isnan(close), F.lit("no_close")))


def annotate(landed: DataFrame) -> DataFrame:
    """Landed rows with the cleaned symbol and day and the rejection reason (NULL if accepted)."""
    return landed.select(
        "*",
        clean_symbol(F.col("symbol"), F.col("file_name")).alias("clean_symbol"),
        trading_day(F.col("date")).alias("day"),
        rejection_reason(F.col("date"), F.col("close")).alias("reason"),
    )


def accepted_rows(landed: DataFrame, columns: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Landed rows that pass validation, in bar columns plus the recency keys.

    ``columns`` limits the value columns carried along (symbol, date, close and the recency
    keys always come), so the Parquet scan reads only what the caller needs. ``extra`` names
    further landed columns to keep.
    """
    wanted = BAR_COLUMNS[2:] if columns is None else [c for c in BAR_COLUMNS[2:] if c in set(columns) | {"close"}]
    rows = annotate(landed).where(F.col("reason").isNull())
    cols = [F.col("clean_symbol").alias("symbol"), F.col("day").alias("date")]
    for c in wanted:
        cols.append(nan_to_null(F.col(c)).alias(c) if c in PRICE_COLUMNS else F.col(c))
    cols += [F.col(c) for c in (*RECENCY, *extra) if c not in wanted]
    return rows.select(*cols)


def recency(rows: DataFrame, first: bool = False) -> Column:
    """The order in which copies of a bar count; the greatest wins. See RECENCY and TIE_BREAK.

    With ``first``, earlier fetches are greater; full ties are still broken alike.
    """
    ties = [c for c in TIE_BREAK if c in rows.columns]
    filled = sum((F.col(c).isNotNull().cast("int") for c in ties), F.lit(0))
    keys = [F.bitwise_not(F.col(c) if c == "run_id" else F.unix_micros(c)) if first else F.col(c) for c in RECENCY]
    return F.struct(*keys, filled, *[F.col(c) for c in ties])


def latest_per_bar(rows: DataFrame, first: bool = False) -> DataFrame:
    """Keep the most recent copy of each (symbol, date), or with ``first`` the earliest; all other
    columns come from that copy.

    A maximum on a struct key: it combines map-side before the shuffle, so a ticker re-fetched by
    every run (the benchmark index) shrinks to one row per day in each task before anything moves.
    The key itself holds all columns of a bar, so they are carried a second time only if ``rows`` has
    others. The maximum is order-independent and idempotent, so late files, repeated files and
    replayed batches never change it.
    """
    others = [c for c in rows.columns if c not in ("symbol", "date")]
    order = recency(rows, first)
    in_order = not first and set(others) <= {*RECENCY, *TIE_BREAK}
    bar = F.max(order) if in_order else F.max_by(F.struct(*[F.col(c) for c in others]), order)
    best = rows.groupBy("symbol", "date").agg(bar.alias("_bar"))
    return best.select("symbol", "date", *[F.col(f"_bar.{c}").alias(c) for c in others])


def with_first_fetch(rows: DataFrame) -> DataFrame:
    """Each bar as it is now (``bar``) and as it was first fetched (``first_bar``), with the number of copies."""
    values = F.struct(*[F.col(c) for c in rows.columns if c not in ("symbol", "date")])
    return rows.groupBy("symbol", "date").agg(F.max_by(values, recency(rows)).alias("bar"),
                                              F.max_by(values, recency(rows, True)).alias("first_bar"),
                                              F.count("*").alias("copies"), F.min("close").alias("low_close"),
                                              F.max("close").alias("high_close"))


def ingest_bars(landed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean daily bars: one row per (symbol, date), latest fetch winning.

    With ``columns``, only those bar columns (plus symbol, date and close) are produced.
    """
    out = [c for c in BAR_COLUMNS if columns is None or c in ("symbol", "date", "close") or c in columns]
    return latest_per_bar(accepted_rows(landed, columns)).select(*out)


def rejected_rows(landed: DataFrame) -> DataFrame:
    """Every landed row that validation rejects, with its reason, for the quarantine table."""
    return (annotate(landed).where(F.col("reason").isNotNull())
            .select("run_id", "file_name", F.col("clean_symbol").alias("symbol"), "date", "reason"))
