"""Direction labels, train/test splits and cross-validation folds, as window queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions import windows as w

Keys = str | Sequence[str]

# Classes of the three-way label.
DOWN, FLAT, UP = 0, 1, 2


def direction_binary(df: DataFrame, col: str = "close", by: Keys = "symbol", order: Keys = "date") -> DataFrame:
    """-1 for a fall, else 1 (flat counts as up): same day (vs the previous close; row 1 is 1)
    and next day (the next close vs this one; NULL on the last row)."""
    s = w.series(by, order)
    prev_close, next_close = F.lag(col).over(s), F.lead(col).over(s)
    same = F.when(F.col(col) < prev_close, F.lit(-1)).otherwise(F.lit(1))
    nxt = F.when(next_close.isNull(), F.lit(None)).when(next_close < F.col(col), F.lit(-1)).otherwise(F.lit(1))
    return df.withColumns({"direction_same_day": same.cast("int"), "direction_next_day": nxt.cast("int")})


def direction_ternary(df: DataFrame, col: str = "close", by: Keys = "symbol", order: Keys = "date") -> DataFrame:
    """Down 0, flat 1, up 2: same day (row 1 is flat) and next day (NULL on the last row)."""
    s = w.series(by, order)
    same = F.coalesce(w.sign(F.col(col) - F.lag(col).over(s)), F.lit(0)) + 1
    nxt = w.sign(F.lead(col).over(s) - F.col(col)) + 1
    return df.withColumns({"class_same_day": same.cast("int"), "class_next_day": nxt.cast("int")})


def split_by_date(df: DataFrame, cutoff: str | dt.date = "2023-01-01", by: Keys = "symbol",
                  order: Keys = "date", drop_boundary: bool = True) -> DataFrame:
    """``split`` = 'train' before the cutoff, else 'test'.

    With ``drop_boundary`` the last train row of each series that continues into the test
    period is left out: its next-day label would read a test close.
    """
    cut = F.lit(cutoff).cast("date")
    df = df.withColumn("split", F.when(F.col("date") < cut, F.lit("train")).otherwise(F.lit("test")))
    if not drop_boundary:
        return df
    return with_boundary(df, cutoff, by, order).where(~F.col("boundary")).drop("boundary")


def with_boundary(df: DataFrame, cutoff: str | dt.date = "2023-01-01", by: Keys = "symbol",
                  order: Keys = "date") -> DataFrame:
    """``boundary`` marks the last row before the cutoff of a series that continues past it."""
    cut = F.lit(cutoff).cast("date")
    nxt = F.lead("date").over(w.series(by, order))
    return df.withColumn("boundary", (F.col("date") < cut) & nxt.isNotNull() & (nxt >= cut))


def split_random(df: DataFrame, test_fraction: float = 0.25, seed: int = 0, by: Keys = "symbol",
                 order: Keys = "date") -> DataFrame:
    """Seeded per-series split with exactly ``ceil(test_fraction * n)`` test rows.

    Rows are ranked by a hash of (seed, key, date), so membership depends only on the
    row's own key and date: the same for any partitioning or input order, and one
    series never affects another.
    """
    keys = [by] if isinstance(by, str) else list(by)
    orders = [order] if isinstance(order, str) else list(order)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], *[F.col(o) for o in orders])
    ranked = df.withColumn("_h", h)
    ranked = ranked.withColumns({
        "_r": F.row_number().over(w.series(keys, ["_h", *orders])),
        "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
    })
    test = F.col("_r") <= F.ceil(F.col("_n") * F.lit(test_fraction))
    return ranked.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_r", "_n")


def assign_folds(df: DataFrame, k: int = 3, label: str = "label", by: Keys = "symbol",
                 order: Keys = "date") -> DataFrame:
    """Stratified, unshuffled folds: each (series, label) group in date order is cut into
    ``k`` consecutive blocks whose sizes differ by at most one, larger blocks first."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.withColumn("fold", (F.ntile(k).over(w.series([*keys, label], order)) - 1).cast("int"))
