"""The two model feature sets, each built in one pass of stacked windows per symbol.

Both sets share one exchange on the series key: every window below partitions by the
same key, so Spark sorts within the partitions it already has instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.functions import ewm
from candlekit.functions import windows as w
from candlekit.operators import indicators as ind

Keys = str | Sequence[str]

FEATURES_OHLC = ["symbol", "date", "close", "delta", "rsi", "stochastic_k", "williams_r", "macd",
                 "macd_signal", "roc", "obv", "direction"]
FEATURES_CLOSE = ["symbol", "date", "close", "volume", "gain", "loss", "rsi", "stochastic_k", "williams_r",
                  "roc", "obv", "macd", "macd_signal", "class"]
# EMA spans used by the feature sets (MACD fast, slow and signal; EMA RSI).
EMA_SPANS = (12, 26, 9, 14)
# Rows of history that fully determine feature set 1 at a row, to double precision: two EMA
# blocks (older rows weigh less than e^-74) plus the longest row lookback (14-row range,
# 9-row change) with margin. OBV, a running sum, is carried separately.
_BLOCK = ewm.shared_block(EMA_SPANS)
if _BLOCK is None:
    raise ValueError(f"the spans {EMA_SPANS} share no block length; state how much history they need")
CONTEXT_ROWS = 2 * _BLOCK + 30

# The six model inputs of each feature set (the MACD signal line is not an input).
OHLC_INPUTS = ["rsi", "stochastic_k", "williams_r", "macd", "roc", "obv"]
CLOSE_INPUTS = ["rsi", "stochastic_k", "williams_r", "roc", "obv", "macd"]


def _momentum(df: DataFrame, rsi_span: int | None, by: Keys, order: Keys) -> DataFrame:
    """Adjusted EMAs needed by the MACD (and by the EMA RSI when ``rsi_span`` is set), then MACD."""
    specs = {"_fast": ("close", 12), "_slow": ("close", 26)}
    if rsi_span is not None:
        specs.update({"_g": ("gain", rsi_span), "_l": ("loss", rsi_span)})
    # One block length for every span, so both EMA passes share one sort of each series.
    block = ewm.shared_block(EMA_SPANS)
    df = ewm.with_ema(df, specs, by, order, keep_position=True, block=block)
    df = df.withColumn("macd", F.col("_fast") - F.col("_slow"))
    if rsi_span is not None:
        df = df.withColumn("rsi", 100.0 * F.try_divide(F.col("_g"), F.col("_g") + F.col("_l")))
    df = ewm.with_ema(df, {"macd_signal": ("macd", 9)}, by, order, keep_position=True, block=block)
    return ewm.drop_helpers(df.drop("_fast", "_slow", "_g", "_l"))


def signal_inputs(bars: DataFrame, by: Keys = "symbol", order: Keys = "date") -> DataFrame:
    """Bars with the inputs of the indicator rules: EMA RSI, high/low %R, MACD and signal."""
    df = ind.daily_changes(bars, "close", by, order)
    df = ind.williams_r(df, 14, "high_low", by, order)
    return _momentum(df, 14, by, order)


def _lookbacks(df: DataFrame, low: str, high: str, roc_n: int, by: Keys, order: Keys) -> DataFrame:
    """Every fixed-lookback window of a feature set in one projection, so Spark evaluates them
    in one Window operator: previous close, close ``roc_n`` rows back, the 14-row range and
    the row position used by the EMA blocks."""
    s = w.series(by, order)
    r14 = w.trailing(14, by, order)
    return df.withColumns({
        "_prev": F.lag("close").over(s),
        "_back": F.lag("close", roc_n).over(s),
        "_lo": F.when(F.count(low).over(r14) == 14, F.min(low).over(r14)),
        "_hi": F.when(F.count(high).over(r14) == 14, F.max(high).over(r14)),
        ewm.POSITION: F.row_number().over(s) - 1,
    })


def _obv(df: DataFrame, by: Keys, order: Keys) -> DataFrame:
    v = F.coalesce(F.col("volume"), F.lit(0)).cast("long")
    step = F.when(F.col("delta") > 0, v).when(F.col("delta") < 0, -v).otherwise(F.lit(0).cast("long"))
    return df.withColumn("obv", F.sum(step).over(w.running(by, order)).cast("long"))


def features_ohlc(bars: DataFrame, by: Keys = "symbol", order: Keys = "date") -> DataFrame:
    """Feature set 1: EMA RSI, %K and %R on high/low, MACD and signal, 9-bar ROC, OBV and the
    same-day direction (-1 fall, else 1). Warm-up rows keep their NULLs."""
    df = bars.select("symbol", "date", "high", "low", "close", "volume") if by == "symbol" else bars
    df = _lookbacks(df, "low", "high", 9, by, order)
    rng = F.col("_hi") - F.col("_lo")
    delta = F.col("close") - F.col("_prev")
    df = df.withColumns({
        "delta": delta,
        "gain": F.when(delta > 0, delta).when(delta.isNotNull(), F.lit(0.0)),
        "loss": F.when(delta < 0, -delta).when(delta.isNotNull(), F.lit(0.0)),
        "stochastic_k": 100.0 * F.try_divide(F.col("close") - F.col("_lo"), rng),
        "williams_r": -100.0 * F.try_divide(F.col("_hi") - F.col("close"), rng),
        "roc": F.try_divide(F.col("close"), F.col("_back")) - 1.0,
        "direction": F.when(delta < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int"),
    })
    df = _momentum(_obv(df, by, order), 14, by, order)
    return df.select(*FEATURES_OHLC)


def features_close(bars: DataFrame, by: Keys = "symbol", order: Keys = "date") -> DataFrame:
    """Feature set 2: simple-mean RSI, %K and %R on closes, 13-bar ROC, OBV, MACD and signal and
    the down/flat/up class (0/1/2, row 1 flat). Gain and loss are 0 on row 1."""
    df = bars.select("symbol", "date", "close", "volume") if by == "symbol" else bars
    df = _lookbacks(df, "close", "close", 13, by, order)
    rng = F.col("_hi") - F.col("_lo")
    delta = F.col("close") - F.col("_prev")
    df = df.withColumns({
        "delta": delta,
        "gain": F.when(delta > 0, delta).otherwise(F.lit(0.0)),
        "loss": F.when(delta < 0, -delta).otherwise(F.lit(0.0)),
        "stochastic_k": 100.0 * F.try_divide(F.col("close") - F.col("_lo"), rng),
        "williams_r": -100.0 * F.try_divide(F.col("_hi") - F.col("close"), rng),
        "roc": F.try_divide(F.col("close"), F.col("_back")) - 1.0,
        "class": (F.coalesce(w.sign(delta), F.lit(0)) + 1).cast("int"),
    })
    ag = w.rolling_mean(F.col("gain"), 14, by, order)
    al = w.rolling_mean(F.col("loss"), 14, by, order)
    df = _obv(df.withColumns({"_ag": ag, "_al": al}), by, order)
    df = df.withColumn("rsi", 100.0 * F.try_divide(F.col("_ag"), F.col("_ag") + F.col("_al")))
    df = _momentum(df, None, by, order)
    return df.select(*FEATURES_CLOSE)
