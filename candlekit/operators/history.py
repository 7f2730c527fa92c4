"""What the landed copies of the bars tell beyond the latest one: earlier states and returns with dividends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions import windows as w
from candlekit.sources.landed import recency

KEY = ["symbol", "date"]


def bar_history(accepted: DataFrame) -> DataFrame:
    """Every version of each bar with the time from which (``known_from``) and until which (``known_to``,
    NULL for the current one) it was the latest fetch of what had landed.

    Copies that landed together shrink to the best of them before the shuffle. A copy that changes no
    column makes no version.
    """
    columns = [c for c in accepted.columns if c not in (*KEY, "landed_at")]
    order = recency(accepted)
    landings = accepted.groupBy(*KEY, "landed_at").agg(F.max(order).alias("_order"), F.max_by(F.struct(*columns), order).alias("_bar"))
    bar, series = Window.partitionBy(*KEY), w.series(KEY, "landed_at")
    best = landings.withColumn("_bar", F.max_by("_bar", "_order").over(w.running(KEY, "landed_at")))
    before = F.lag("_bar").over(series)
    changed = best.withColumn("_new", F.row_number().over(series).eqNullSafe(1) | ~before.eqNullSafe(F.col("_bar"))).where("_new")
    return changed.select(*KEY, F.row_number().over(bar.orderBy("landed_at")).alias("version"), F.col("landed_at").alias("known_from"),
                          F.lead("landed_at").over(bar.orderBy("landed_at")).alias("known_to"), "_bar.*")


def known_at(history: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The bars as they were known at a time."""
    at = F.lit(at).cast("timestamp")
    return history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).drop(
        "version", "known_from", "known_to")


def total_returns(bars: DataFrame, accepted: DataFrame) -> DataFrame:
    """Returns with and without dividends, and the closes that follow from the former.

    Adjusted closes compare only within one fetch, so a day's return comes from the latest fetch that holds
    it and the bar before, both above 0; without one it is the price return. ``accepted`` needs ``file_name``.
    """
    fetch = ["run_id", "file_name", "fetched_at", "landed_at"]
    rows = accepted.groupBy("symbol", "date", *fetch).agg(F.max_by("adj_close", recency(accepted)).alias("adj"))
    s = w.series(["symbol", *fetch], "date")
    pairs = rows.withColumns({"before": F.lag("date").over(s), "adj_before": F.lag("adj").over(s)}).where("adj > 0 AND adj_before > 0")
    latest = F.struct("fetched_at", "landed_at", "run_id", "file_name")
    found = pairs.groupBy(F.col("symbol").alias("_s"), F.col("date").alias("_d"), F.col("before").alias("_b")).agg(
        F.max_by(F.col("adj") / F.col("adj_before") - 1, latest).alias("_total"))
    s = w.series()
    before, first = F.lag("close").over(s), F.first("close").over(w.running())
    prices = bars.select(*KEY, "close", F.lag("date").over(s).alias("before"), first.alias("_first"), F.when(before == 0, 0.0).otherwise(
        F.col("close") / before - 1).alias("price_return"))
    joined = prices.join(found, F.col("symbol").eqNullSafe(F.col("_s")) & (F.col("date") == F.col("_d")) & (F.col("before") == F.col("_b")),
                         "left").withColumn("total_return", F.coalesce("_total", "price_return"))
    growth = F.product(1 + F.coalesce("total_return", F.lit(0.0))).over(w.running())
    return joined.select(*KEY, "close", "price_return", "total_return", (F.col("_first") * growth).alias("adjusted_close"))
