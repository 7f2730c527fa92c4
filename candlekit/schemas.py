"""Explicit schemas of the stored input tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LANDED_BARS = _struct(
    ("run_id", LongType()), ("file_name", StringType()), ("symbol", StringType()),
    ("date", StringType()), ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("adj_close", DoubleType()), ("volume", LongType()),
    ("fetched_at", TimestampType()), ("landed_at", TimestampType()),
)

FETCH_RUNS = _struct(
    ("run_id", LongType()), ("started_at", TimestampType()), ("finished_at", TimestampType()),
    ("status", StringType()), ("period", StringType()), ("interval", StringType()),
    ("tickers", ArrayType(StringType())), ("client_version", StringType()), ("restart_of", LongType()),
)

SYMBOLS = _struct(
    ("symbol", StringType()), ("name", StringType()), ("kind", StringType()), ("exchange", StringType()),
    ("sector", StringType()), ("currency", StringType()), ("listed_on", DateType()),
    ("delisted_on", DateType()),
)

MODEL_SIGNALS = _struct(
    ("model", StringType()), ("file_name", StringType()), ("row_index", LongType()),
    ("date", StringType()), ("symbol", StringType()), ("close", DoubleType()),
    ("direction_prediction", DoubleType()), ("class_label", DoubleType()),
    ("exported_at", TimestampType()),
)

# wide_prices has one column per ticker, so its schema is read from the files.
STORED = {
    "landed_bars": LANDED_BARS,
    "fetch_runs": FETCH_RUNS,
    "symbols": SYMBOLS,
    "model_signals": MODEL_SIGNALS,
}

BARS = _struct(
    ("symbol", StringType()), ("date", DateType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("adj_close", DoubleType()),
    ("volume", LongType()), ("run_id", LongType()), ("fetched_at", TimestampType()),
)

SIGNALS = _struct(
    ("model", StringType()), ("symbol", StringType()), ("date", DateType()), ("seq", LongType()),
    ("close", DoubleType()), ("signal", IntegerType()),
)

PREDICTIONS = _struct(
    ("model", StringType()), ("symbol", StringType()), ("date", DateType()), ("label", IntegerType()),
    ("prediction", IntegerType()), ("score", DoubleType()),
)

FORECASTS = _struct(
    ("model", StringType()), ("symbol", StringType()), ("date", DateType()), ("close", DoubleType()),
    ("forecast", DoubleType()),
)
