"""Per-symbol scaling, sequence windows and forecast-derived signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.functions import windows as w

Keys = str | Sequence[str]
LOOKBACK = 26


def scale_between(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(x - lo) / (hi - lo)``, or ``x - lo`` on a zero range, from the columns ``lo`` and ``hi``."""
    rng = F.col("hi") - F.col("lo")
    return df.withColumn(out, F.when(rng == 0, F.col(col) - F.col("lo"))
                         .otherwise((F.col(col) - F.col("lo")) / rng))


def minmax_in_place(df: DataFrame, col: str = "close", fit_on=None, by: Keys = "symbol",
                    out: str = "scaled") -> DataFrame:
    """Fit and apply the per-symbol scaler in one pass: ``lo``/``hi`` are window aggregates over
    the symbol's rows where ``fit_on`` holds. No join and no second read of the input, and
    the window reuses the partitioning by symbol that the other series windows need."""
    from pyspark.sql import Window
    keys = [by] if isinstance(by, str) else list(by)
    whole = Window.partitionBy(*keys)
    x = F.col(col) if fit_on is None else F.when(fit_on, F.col(col))
    df = df.withColumns({"lo": F.min(x).over(whole), "hi": F.max(x).over(whole)})
    return scale_between(df, col, out)


def invert_minmax(df: DataFrame, col: str = "scaled", out: str = "restored") -> DataFrame:
    """Back to prices: ``x * (hi - lo) + lo``, with 1 in place of a zero range."""
    rng = F.col("hi") - F.col("lo")
    return df.withColumn(out, F.col(col) * F.when(rng == 0, F.lit(1.0)).otherwise(rng) + F.col("lo"))


def lookback(df: DataFrame, col: str = "scaled", n: int = LOOKBACK, by: Keys = "symbol",
             order: Keys = "date") -> DataFrame:
    """``x`` = the ``n`` values just before each row (oldest first, NULLs kept), ``y`` = the
    row's value, and ``_k`` = how many earlier rows the window found (callers keep ``_k == n``).

    The frame holds a bounded ``n`` rows, so memory does not grow with the series length.
    """
    prev = w.series(by, order).rowsBetween(-n, -1)
    packed = F.collect_list(F.struct(F.col(col).alias("v"))).over(prev)
    return df.withColumns({"x": F.transform(packed, lambda s: s["v"]), "y": F.col(col),
                           "_k": F.count(F.lit(1)).over(prev)})


def latest_values(df: DataFrame, col: str = "scaled", n: int = LOOKBACK, by: Keys = "symbol",
                  order: str = "date") -> DataFrame:
    """Each series' last ``n`` values, oldest first, and its last date; series shorter are dropped."""
    keys = [by] if isinstance(by, str) else list(by)
    from pyspark.sql import Window
    desc = Window.partitionBy(*keys).orderBy(F.desc(order))
    tail = df.withColumn("_r", F.row_number().over(desc)).where(F.col("_r") <= n)
    agg = tail.groupBy(*keys).agg(
        F.max(order).alias(f"last_{order}"),
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("k"), F.col(col).alias("v")))).alias("_s"),
        F.count(col).alias("_c"),
    )
    return (agg.where(F.col("_c") == n)
            .select(*keys, f"last_{order}", F.transform("_s", lambda s: s["v"]).alias("x")))


def forecast_direction(df: DataFrame, threshold: float = 0.0, by: Keys = ("model", "symbol"),
                       order: Keys = "date", forecast: str = "forecast") -> DataFrame:
    """Signal from the change between consecutive forecasts: 1 above ``threshold``, -1 below its
    negative, else 0; 0 on each series' first row."""
    change = F.col(forecast) - F.lag(forecast).over(w.series(by, order))
    sig = (F.when(change > threshold, F.lit(1)).when(change < -threshold, F.lit(-1)).otherwise(F.lit(0)))
    return df.withColumn("signal", sig.cast("int"))
