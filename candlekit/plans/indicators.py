"""Named indicator jobs: each reads the landed candles, cleans them into bars and adds one
family of indicators per symbol series. Reference SQL for each sits beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekit.operators import features, indicators as ind, labels
from candlekit.plans.common import bars, ema_sql, with_bars

KEY = ["symbol", "date"]


def daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change of close from the previous bar, with its gain and loss parts."""
    return ind.daily_changes(bars(spark, folder, ["close"])).select(*KEY, "close", "delta", "gain", "loss")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 10, 30, 50 and 200-bar means of close."""
    return ind.moving_averages(bars(spark, folder, ["close"])).select(*KEY, "close", "ma_10", "ma_30", "ma_50", "ma_200")


def rolling_extrema(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest low and highest high of the last 14 bars."""
    return ind.rolling_extrema(bars(spark, folder, ["high", "low"])).select(*KEY, "lowest_low", "highest_high")


def ema_close(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted exponential means of close, spans 12 and 26."""
    return ind.ema(bars(spark, folder, ["close"]).select(*KEY, "close")).select(*KEY, "ema_12", "ema_26")


def rsi_ewm(spark: SparkSession, folder: str) -> DataFrame:
    """RSI from exponentially weighted gains and losses, span 14."""
    return ind.rsi_ewm(bars(spark, folder, ["close"]).select(*KEY, "close")).select(*KEY, "rsi")


def rsi_sma(spark: SparkSession, folder: str) -> DataFrame:
    """RSI from simple 14-bar means of gains and losses."""
    return ind.rsi_sma(bars(spark, folder, ["close"]).select(*KEY, "close")).select(*KEY, "rsi")


def stochastic_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Stochastic %K over 14 bars on the high/low range."""
    return ind.stochastic(bars(spark, folder, ["high", "low"]), basis="high_low").select(*KEY, "stochastic_k")


def stochastic_close(spark: SparkSession, folder: str) -> DataFrame:
    """Stochastic %K over 14 bars on the range of closes."""
    return ind.stochastic(bars(spark, folder, ["close"]), basis="close").select(*KEY, "stochastic_k")


def williams_r_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Williams %R over 14 bars on the high/low range."""
    return ind.williams_r(bars(spark, folder, ["high", "low"]), basis="high_low").select(*KEY, "williams_r")


def williams_r_close(spark: SparkSession, folder: str) -> DataFrame:
    """Williams %R over 14 bars on the range of closes."""
    return ind.williams_r(bars(spark, folder, ["close"]), basis="close").select(*KEY, "williams_r")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """MACD (12, 26) and its span-9 signal line."""
    return ind.macd(bars(spark, folder, ["close"]).select(*KEY, "close")).select(*KEY, "macd", "macd_signal")


def rate_of_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of change over 9 and 13 bars, as fractions."""
    return ind.rate_of_change(bars(spark, folder, ["close"])).select(*KEY, "roc_9", "roc_13")


def on_balance_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Running volume signed by the direction of each close change."""
    return ind.on_balance_volume(bars(spark, folder, ["volume"])).select(*KEY, "obv")


def smooth_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low, close and volume replaced by their span-30 adjusted EMAs."""
    cols = ["open", "high", "low", "close", "volume"]
    return ind.smooth_ohlcv(bars(spark, folder).select(*KEY, *cols)).select(*KEY, *cols)


def indicator_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Buy/hold/sell from the RSI, Williams %R and MACD rules."""
    df = features.signal_inputs(bars(spark, folder, ["high", "low"]))
    return ind.indicator_signals(df).select(*KEY, "close", "rsi_signal", "williams_signal", "macd_rule")


def obv_signal(spark: SparkSession, folder: str) -> DataFrame:
    """OBV trend signal and whether the 14-bar price trend confirms it."""
    df = ind.on_balance_volume(bars(spark, folder, ["volume"]))
    return ind.obv_signal(df).select(*KEY, "obv_trend", "price_trend", "signal", "confirmed")


def features_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Feature set 1 (momentum on high/low, same-day direction) for every bar."""
    return features.features_ohlc(bars(spark, folder, ["high", "low", "volume"]))


def features_close(spark: SparkSession, folder: str) -> DataFrame:
    """Feature set 2 (close-only indicators, down/flat/up class) for every bar."""
    return features.features_close(bars(spark, folder, ["volume"]))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, quarter, month and day of each bar's date."""
    return ind.calendar_parts(bars(spark, folder, [])).select(*KEY, "year", "quarter", "month", "day")


def direction_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day and next-day up/down labels."""
    return labels.direction_binary(bars(spark, folder, [])).select(*KEY, "direction_same_day", "direction_next_day")


def direction_ternary(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day and next-day down/flat/up classes."""
    return labels.direction_ternary(bars(spark, folder, [])).select(*KEY, "class_same_day", "class_next_day")


def horizon_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Sign of the close change over the past 30 bars."""
    return ind.horizon_flag(bars(spark, folder, [])).select(*KEY, "flag_30")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). ``base`` numbers each series and adds the first difference; the
# other CTEs follow the definitions above in their plainest form.

_S = "PARTITION BY symbol ORDER BY date"


def _frame(n: int) -> str:
    return f"({_S} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _full(agg: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) OVER {_frame(n)} = {n} THEN {agg}({x}) OVER {_frame(n)} END"


_BASE = f"""base AS (
  SELECT symbol, date, open, high, low, close, volume,
         row_number() OVER ({_S}) - 1 AS pos,
         close - lag(close) OVER ({_S}) AS delta
  FROM bars)"""
_GAINS = """gl AS (
  SELECT *, CASE WHEN delta > 0 THEN delta WHEN delta IS NOT NULL THEN 0.0 END AS gain,
            CASE WHEN delta < 0 THEN -delta WHEN delta IS NOT NULL THEN 0.0 END AS loss
  FROM base)"""
_RSI_EWM = f"""rsi_e AS (
  SELECT symbol, date, CASE WHEN g + l > 0 THEN 100 * g / (g + l) END AS rsi
  FROM (SELECT symbol, date, {ema_sql('gain', 14)} AS g, {ema_sql('loss', 14)} AS l FROM gl))"""
_MACD = f"""macd_l AS (
  SELECT symbol, date, pos, {ema_sql('close', 12)} - {ema_sql('close', 26)} AS macd FROM base),
macd_s AS (
  SELECT symbol, date, macd, {ema_sql('macd', 9)} AS macd_signal FROM macd_l)"""
_RANGE_HL = f"""rng AS (
  SELECT symbol, date, close, {_full('min', 'low', 14)} AS lo, {_full('max', 'high', 14)} AS hi FROM base)"""
_RANGE_C = f"""rngc AS (
  SELECT symbol, date, close, {_full('min', 'close', 14)} AS lo, {_full('max', 'close', 14)} AS hi FROM base)"""
_OBV = f"""obv_t AS (
  SELECT symbol, date, CAST(sum(CASE WHEN delta > 0 THEN coalesce(volume, 0)
                                     WHEN delta < 0 THEN -coalesce(volume, 0) ELSE 0 END)
                        OVER ({_S} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS obv
  FROM base)"""
_K = "CASE WHEN hi <> lo THEN 100 * (close - lo) / (hi - lo) END"
_R = "CASE WHEN hi <> lo THEN -100 * (hi - close) / (hi - lo) END"
_ROC = "CASE WHEN lag(close, {n}) OVER ({s}) <> 0 THEN close / lag(close, {n}) OVER ({s}) - 1 END"

DAILY_CHANGES_SQL = with_bars(f"WITH {_BASE}, {_GAINS} SELECT symbol, date, close, delta, gain, loss FROM gl")

MOVING_AVERAGES_SQL = with_bars(
    "SELECT symbol, date, close, "
    + ", ".join(f"{_full('avg', 'close', n)} AS ma_{n}" for n in (10, 30, 50, 200))
    + " FROM bars")

ROLLING_EXTREMA_SQL = with_bars(
    f"SELECT symbol, date, {_full('min', 'low', 14)} AS lowest_low, {_full('max', 'high', 14)} AS highest_high FROM bars")

EMA_CLOSE_SQL = with_bars(
    f"WITH {_BASE} SELECT symbol, date, {ema_sql('close', 12)} AS ema_12, {ema_sql('close', 26)} AS ema_26 FROM base")

RSI_EWM_SQL = with_bars(f"WITH {_BASE}, {_GAINS}, {_RSI_EWM} SELECT symbol, date, rsi FROM rsi_e")

RSI_SMA_SQL = with_bars(f"""WITH {_BASE}, {_GAINS},
g0 AS (SELECT symbol, date, coalesce(gain, 0.0) AS g, coalesce(loss, 0.0) AS l FROM gl),
m AS (SELECT symbol, date, {_full('avg', 'g', 14)} AS ag, {_full('avg', 'l', 14)} AS al FROM g0)
SELECT symbol, date, CASE WHEN ag + al > 0 THEN 100 * ag / (ag + al) END AS rsi FROM m""")

STOCHASTIC_HIGH_LOW_SQL = with_bars(f"WITH {_BASE}, {_RANGE_HL} SELECT symbol, date, {_K} AS stochastic_k FROM rng")
STOCHASTIC_CLOSE_SQL = with_bars(f"WITH {_BASE}, {_RANGE_C} SELECT symbol, date, {_K} AS stochastic_k FROM rngc")
WILLIAMS_R_HIGH_LOW_SQL = with_bars(f"WITH {_BASE}, {_RANGE_HL} SELECT symbol, date, {_R} AS williams_r FROM rng")
WILLIAMS_R_CLOSE_SQL = with_bars(f"WITH {_BASE}, {_RANGE_C} SELECT symbol, date, {_R} AS williams_r FROM rngc")

MACD_SQL = with_bars(f"WITH {_BASE}, {_MACD} SELECT symbol, date, macd, macd_signal FROM macd_s")

RATE_OF_CHANGE_SQL = with_bars(
    f"SELECT symbol, date, {_ROC.format(n=9, s=_S)} AS roc_9, {_ROC.format(n=13, s=_S)} AS roc_13 FROM bars")

ON_BALANCE_VOLUME_SQL = with_bars(f"WITH {_BASE}, {_OBV} SELECT symbol, date, obv FROM obv_t")

SMOOTH_OHLCV_SQL = with_bars(
    f"WITH {_BASE} SELECT symbol, date, "
    + ", ".join(f"{ema_sql(f'CAST({c} AS DOUBLE)', 30)} AS {c}" for c in ("open", "high", "low", "close", "volume"))
    + " FROM base")

INDICATOR_SIGNALS_SQL = with_bars(f"""WITH {_BASE}, {_GAINS}, {_RSI_EWM}, {_MACD}, {_RANGE_HL},
j AS (SELECT b.symbol, b.date, b.close, r.rsi, {_K.replace('close', 'b.close')} AS k,
             {_R.replace('close', 'b.close')} AS wr, m.macd - m.macd_signal AS gap
      FROM base b JOIN rsi_e r USING (symbol, date) JOIN macd_s m USING (symbol, date)
      JOIN rng USING (symbol, date))
SELECT symbol, date, close,
  CAST(CASE WHEN rsi > 70 THEN -1 WHEN rsi < 30 THEN 1 ELSE 0 END AS INTEGER) AS rsi_signal,
  CAST(CASE WHEN wr > -20 THEN -1 WHEN wr < -80 THEN 1 ELSE 0 END AS INTEGER) AS williams_signal,
  CAST(CASE WHEN gap > 1e-9 THEN 1 WHEN gap < -1e-9 THEN -1 ELSE 0 END AS INTEGER) AS macd_rule
FROM j""")

OBV_SIGNAL_SQL = with_bars(f"""WITH {_BASE}, {_OBV},
t AS (SELECT b.symbol, b.date,
             CAST(sign(o.obv - lag(o.obv, 14) OVER ({_S.replace('symbol', 'b.symbol').replace('date', 'b.date')})) AS INTEGER) AS obv_trend,
             CAST(sign(b.close - lag(b.close, 14) OVER ({_S.replace('symbol', 'b.symbol').replace('date', 'b.date')})) AS INTEGER) AS price_trend
      FROM base b JOIN obv_t o USING (symbol, date))
SELECT symbol, date, obv_trend, price_trend, CAST(coalesce(obv_trend, 0) AS INTEGER) AS signal,
       obv_trend = price_trend AS confirmed
FROM t""")

FEATURES_OHLC_SQL = with_bars(f"""WITH {_BASE}, {_GAINS}, {_RSI_EWM}, {_MACD}, {_RANGE_HL}, {_OBV}
SELECT b.symbol, b.date, b.close, b.delta, r.rsi,
       {_K.replace('close', 'b.close')} AS stochastic_k, {_R.replace('close', 'b.close')} AS williams_r,
       m.macd, m.macd_signal,
       {_ROC.format(n=9, s=_S.replace('symbol', 'b.symbol').replace('date', 'b.date')).replace('close', 'b.close')} AS roc,
       o.obv, CAST(CASE WHEN b.delta < 0 THEN -1 ELSE 1 END AS INTEGER) AS direction
FROM base b JOIN rsi_e r USING (symbol, date) JOIN macd_s m USING (symbol, date)
JOIN rng USING (symbol, date) JOIN obv_t o USING (symbol, date)""")

FEATURES_CLOSE_SQL = with_bars(f"""WITH {_BASE}, {_GAINS}, {_MACD}, {_RANGE_C}, {_OBV},
g0 AS (SELECT symbol, date, coalesce(gain, 0.0) AS gain, coalesce(loss, 0.0) AS loss FROM gl),
rs AS (SELECT symbol, date, gain, loss, {_full('avg', 'gain', 14)} AS ag, {_full('avg', 'loss', 14)} AS al FROM g0)
SELECT b.symbol, b.date, b.close, b.volume, rs.gain, rs.loss,
       CASE WHEN ag + al > 0 THEN 100 * ag / (ag + al) END AS rsi,
       {_K.replace('close', 'b.close')} AS stochastic_k, {_R.replace('close', 'b.close')} AS williams_r,
       {_ROC.format(n=13, s=_S.replace('symbol', 'b.symbol').replace('date', 'b.date')).replace('close', 'b.close')} AS roc,
       o.obv, m.macd, m.macd_signal,
       CAST(coalesce(sign(b.delta), 0) + 1 AS INTEGER) AS class
FROM base b JOIN rs USING (symbol, date) JOIN macd_s m USING (symbol, date)
JOIN rngc USING (symbol, date) JOIN obv_t o USING (symbol, date)""")

CALENDAR_PARTS_SQL = with_bars(
    "SELECT symbol, date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, "
    "CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day FROM bars")

DIRECTION_BINARY_SQL = with_bars(f"""
SELECT symbol, date,
  CAST(CASE WHEN close < lag(close) OVER ({_S}) THEN -1 ELSE 1 END AS INTEGER) AS direction_same_day,
  CAST(CASE WHEN lead(close) OVER ({_S}) IS NULL THEN NULL
            WHEN lead(close) OVER ({_S}) < close THEN -1 ELSE 1 END AS INTEGER) AS direction_next_day
FROM bars""")

DIRECTION_TERNARY_SQL = with_bars(f"""
SELECT symbol, date,
  CAST(coalesce(sign(close - lag(close) OVER ({_S})), 0) + 1 AS INTEGER) AS class_same_day,
  CAST(sign(lead(close) OVER ({_S}) - close) + 1 AS INTEGER) AS class_next_day
FROM bars""")

HORIZON_FLAG_SQL = with_bars(
    f"SELECT symbol, date, CAST(sign(close - lag(close, 30) OVER ({_S})) AS INTEGER) AS flag_30 FROM bars")
