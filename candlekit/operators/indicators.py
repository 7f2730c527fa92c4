"""Technical indicators over daily bars, as window queries on one series per symbol.

Every function takes a DataFrame holding at least ``by`` keys, ``order`` and the price
columns it reads, and returns it with new columns added. Periods count rows. Warm-up rows
hold NULL, never NaN (Spark orders NaN above every number, which would corrupt the
signal rules). Ratios use ``try_divide`` so a flat range gives NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.functions import ewm
from candlekit.functions import windows as w

Keys = str | Sequence[str]


def daily_changes(df: DataFrame, col: str = "close", by: Keys = "symbol", order: Keys = "date",
                  fill_first: bool = False) -> DataFrame:
    """``delta`` = change from the previous row; ``gain``/``loss`` = its positive/negative parts.

    Row 1 has no previous row: its delta is NULL, and gain/loss are NULL too, or 0 when
    ``fill_first`` (the convention of the simple-mean RSI and feature set 2).
    """
    delta = F.col(col) - F.lag(col).over(w.series(by, order))
    df = df.withColumn("delta", delta)
    gain = F.when(F.col("delta") > 0, F.col("delta")).when(F.col("delta").isNotNull(), F.lit(0.0))
    loss = F.when(F.col("delta") < 0, -F.col("delta")).when(F.col("delta").isNotNull(), F.lit(0.0))
    if fill_first:
        gain, loss = F.coalesce(gain, F.lit(0.0)), F.coalesce(loss, F.lit(0.0))
    return df.withColumns({"gain": gain, "loss": loss})


def moving_averages(df: DataFrame, windows: Iterable[int] = (10, 30, 50, 200), col: str = "close",
                    by: Keys = "symbol", order: Keys = "date", prefix: str = "ma_") -> DataFrame:
    """Trailing simple means ``ma_N`` over N rows, NULL until N rows exist."""
    return df.withColumns({f"{prefix}{n}": w.rolling_mean(F.col(col), n, by, order) for n in windows})


def rolling_extrema(df: DataFrame, n: int = 14, low: str = "low", high: str = "high", by: Keys = "symbol",
                    order: Keys = "date", names: tuple[str, str] = ("lowest_low", "highest_high")) -> DataFrame:
    """Lowest ``low`` and highest ``high`` of the last ``n`` rows, NULL unless all n are present."""
    return df.withColumns({
        names[0]: w.rolling_min(F.col(low), n, by, order),
        names[1]: w.rolling_max(F.col(high), n, by, order),
    })


def ema(df: DataFrame, col: str = "close", spans: Iterable[int] = (12, 26), by: Keys = "symbol",
        order: Keys = "date", prefix: str = "ema_") -> DataFrame:
    """Adjusted exponential means ``ema_<span>`` of ``col`` over each series' whole history."""
    return ewm.with_ema(df, {f"{prefix}{s}": (col, s) for s in spans}, by, order)


def _ratio_pct(num: Column, den: Column) -> Column:
    return 100.0 * F.try_divide(num, den)


def rsi_ewm(df: DataFrame, span: int = 14, col: str = "close", by: Keys = "symbol",
            order: Keys = "date") -> DataFrame:
    """RSI from adjusted exponential means of gains and losses (from row 2 on).

    ``100 * G / (G + L)``: 100 when only gains, 0 when only losses, NULL when both are 0.
    """
    df = daily_changes(df, col, by, order)
    df = ewm.with_ema(df, {"_g": ("gain", span), "_l": ("loss", span)}, by, order)
    return df.withColumn("rsi", _ratio_pct(F.col("_g"), F.col("_g") + F.col("_l"))).drop("_g", "_l")


def rsi_sma(df: DataFrame, n: int = 14, col: str = "close", by: Keys = "symbol",
            order: Keys = "date") -> DataFrame:
    """RSI from simple n-row means of gains and losses, row 1 counting as no change."""
    df = daily_changes(df, col, by, order, fill_first=True)
    ag = w.rolling_mean(F.col("gain"), n, by, order)
    al = w.rolling_mean(F.col("loss"), n, by, order)
    return df.withColumns({"_ag": ag, "_al": al}).withColumn(
        "rsi", _ratio_pct(F.col("_ag"), F.col("_ag") + F.col("_al"))).drop("_ag", "_al")


def _range_columns(df: DataFrame, n: int, basis: str, by: Keys, order: Keys) -> DataFrame:
    if basis == "high_low":
        return rolling_extrema(df, n, "low", "high", by, order, ("_lo", "_hi"))
    if basis == "close":
        return rolling_extrema(df, n, "close", "close", by, order, ("_lo", "_hi"))
    raise ValueError(f"basis must be 'high_low' or 'close', got {basis!r}")


def stochastic(df: DataFrame, n: int = 14, basis: str = "high_low", by: Keys = "symbol",
               order: Keys = "date") -> DataFrame:
    """Stochastic %K: where the close sits in the n-row range, 0 to 100; NULL on a flat range."""
    df = _range_columns(df, n, basis, by, order)
    k = _ratio_pct(F.col("close") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    return df.withColumn("stochastic_k", k).drop("_lo", "_hi")


def williams_r(df: DataFrame, n: int = 14, basis: str = "high_low", by: Keys = "symbol",
               order: Keys = "date") -> DataFrame:
    """Williams %R: ``-100 * (hi - close) / (hi - lo)``, -100 to 0; NULL on a flat range."""
    df = _range_columns(df, n, basis, by, order)
    r = -_ratio_pct(F.col("_hi") - F.col("close"), F.col("_hi") - F.col("_lo"))
    return df.withColumn("williams_r", r).drop("_lo", "_hi")


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, col: str = "close",
         by: Keys = "symbol", order: Keys = "date") -> DataFrame:
    """MACD line (fast EMA minus slow EMA) and its signal line (EMA of the line); 0 on row 1."""
    block = ewm.shared_block([fast, slow, signal])
    df = ewm.with_ema(df, {"_fast": (col, fast), "_slow": (col, slow)}, by, order, keep_position=True, block=block)
    df = df.withColumn("macd", F.col("_fast") - F.col("_slow")).drop("_fast", "_slow")
    df = ewm.with_ema(df, {"macd_signal": ("macd", signal)}, by, order, keep_position=True, block=block)
    return ewm.drop_helpers(df)


def rate_of_change(df: DataFrame, periods: Iterable[int] = (9, 13), col: str = "close", by: Keys = "symbol",
                   order: Keys = "date", prefix: str = "roc_") -> DataFrame:
    """``close / close n rows earlier - 1`` as a fraction; NULL during warm-up or on a zero base."""
    s = w.series(by, order)
    return df.withColumns({f"{prefix}{n}": F.try_divide(F.col(col), F.lag(col, n).over(s)) - 1.0
                           for n in periods})


def on_balance_volume(df: DataFrame, col: str = "close", volume: str = "volume", by: Keys = "symbol",
                      order: Keys = "date") -> DataFrame:
    """Running sum of volume signed by the day's close change; row 1, flat days and NULL volume add 0."""
    delta = F.col(col) - F.lag(col).over(w.series(by, order))
    df = df.withColumn("_dir", w.sign(delta))
    v = F.coalesce(F.col(volume), F.lit(0)).cast("long")
    step = F.when(F.col("_dir") > 0, v).when(F.col("_dir") < 0, -v).otherwise(F.lit(0).cast("long"))
    return df.withColumn("obv", F.sum(step).over(w.running(by, order)).cast("long")).drop("_dir")


def smooth_ohlcv(df: DataFrame, span: int = 30, columns: Sequence[str] = ("open", "high", "low", "close", "volume"),
                 by: Keys = "symbol", order: Keys = "date") -> DataFrame:
    """Replace each price and volume column by its adjusted exponential mean (NULLs skipped)."""
    tmp = {f"_s_{c}": (F.col(c).cast("double"), span) for c in columns}
    df = ewm.with_ema(df, tmp, by, order)
    return df.withColumns({c: F.col(f"_s_{c}") for c in columns}).drop(*tmp)


def horizon_flag(df: DataFrame, n: int = 30, col: str = "close", by: Keys = "symbol",
                 order: Keys = "date") -> DataFrame:
    """Sign of the change over the past ``n`` rows: -1, 0 or 1; NULL on the first n rows."""
    return df.withColumn(f"flag_{n}", w.sign(F.col(col) - F.lag(col, n).over(w.series(by, order))))


def calendar_parts(df: DataFrame, col: str = "date") -> DataFrame:
    """Year, quarter, month and day of month of the trading date."""
    d = F.col(col)
    return df.withColumns({"year": F.year(d), "quarter": F.quarter(d), "month": F.month(d),
                           "day": F.dayofmonth(d)})


# Signal thresholds of the classic indicator rules (overbought/oversold levels).
RSI_SELL_ABOVE, RSI_BUY_BELOW = 70.0, 30.0
WILLIAMS_SELL_ABOVE, WILLIAMS_BUY_BELOW = -20.0, -80.0
# MACD crossings inside this band count as no crossing (floating-point noise on row 1).
MACD_DEAD_BAND = 1e-9


def _rule(x: Column, sell_above: float, buy_below: float) -> Column:
    return (F.when(x > sell_above, F.lit(-1)).when(x < buy_below, F.lit(1)).otherwise(F.lit(0))).cast("int")


def indicator_signals(df: DataFrame) -> DataFrame:
    """Buy (1), hold (0) and sell (-1) from RSI, Williams %R and the MACD crossing.

    Needs ``rsi``, ``williams_r``, ``macd`` and ``macd_signal``; a NULL input gives hold and
    the exact threshold values are hold.
    """
    gap = F.col("macd") - F.col("macd_signal")
    return df.withColumns({
        "rsi_signal": _rule(F.col("rsi"), RSI_SELL_ABOVE, RSI_BUY_BELOW),
        "williams_signal": _rule(F.col("williams_r"), WILLIAMS_SELL_ABOVE, WILLIAMS_BUY_BELOW),
        "macd_rule": (F.when(gap > MACD_DEAD_BAND, F.lit(1)).when(gap < -MACD_DEAD_BAND, F.lit(-1))
                      .otherwise(F.lit(0))).cast("int"),
    })


def obv_signal(df: DataFrame, n: int = 14, col: str = "close", by: Keys = "symbol",
               order: Keys = "date") -> DataFrame:
    """Trend of OBV and of price over ``n`` rows; trade with OBV, flag whether price confirms it.

    Needs ``obv``.
    """
    s = w.series(by, order)
    df = df.withColumns({
        "obv_trend": w.sign(F.col("obv") - F.lag("obv", n).over(s)),
        "price_trend": w.sign(F.col(col) - F.lag(col, n).over(s)),
    })
    return df.withColumns({
        "signal": F.coalesce(F.col("obv_trend"), F.lit(0)).cast("int"),
        "confirmed": F.col("obv_trend") == F.col("price_trend"),
    })
