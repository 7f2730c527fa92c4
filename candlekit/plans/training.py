"""Training-data jobs: splits, folds, per-symbol scaling, forecaster windows and the
stand-in forecasts built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.functions import windows as w
from candlekit.operators import forecasts as fc, labels
from candlekit.plans.common import CUTOFF, bars, with_bars
from candlekit.plans.quality import RULE_FORECASTS_SQL, mean_rule

KEY = ["symbol", "date"]


def split_by_date(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Train before the cutoff, test from it, without the last train row of a crossing series."""
    return labels.split_by_date(bars(spark, folder, []).select(*KEY), cutoff).select(*KEY, "split")


def split_random(spark: SparkSession, folder: str, test_fraction: float = 0.25, seed: int = 0) -> DataFrame:
    """Seeded split holding out ceil(25%) of each symbol's bars."""
    return labels.split_random(bars(spark, folder, []).select(*KEY), test_fraction, seed).select(*KEY, "split")


def train_labels(bars_df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Train rows (boundary row left out) with the next-day direction as ``label``."""
    df = labels.direction_binary(bars_df.select(*KEY, "close"))
    df = labels.split_by_date(df, cutoff)
    return df.where((F.col("split") == "train") & F.col("direction_next_day").isNotNull()).select(
        *KEY, F.col("direction_next_day").alias("label"))


def assign_folds(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three stratified, unshuffled cross-validation folds of the train rows."""
    return labels.assign_folds(train_labels(bars(spark, folder, [])), k).select(*KEY, "label", "fold")


def scaled_closes(bars_df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Closes with the per-symbol train-fitted range and the scaled value."""
    return fc.minmax_in_place(bars_df.select(*KEY, "close"), "close", F.col("date") < F.lit(cutoff).cast("date"))


def minmax_scale(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Per-symbol min-max scaling of close fitted on train rows."""
    return scaled_closes(bars(spark, folder, []), cutoff).select(*KEY, "close", "lo", "hi", "scaled")


def minmax_inverse(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled closes mapped back to prices."""
    return fc.invert_minmax(minmax_scale(spark, folder)).select(*KEY, "scaled", "restored")


def lookback_windows(spark: SparkSession, folder: str, cutoff: str = CUTOFF, n: int = fc.LOOKBACK) -> DataFrame:
    """Train samples: previous 26 scaled train closes as input, current one as target."""
    df = scaled_closes(bars(spark, folder, []), cutoff).where(F.col("date") < F.lit(cutoff).cast("date"))
    return fc.lookback(df, "scaled", n).where(F.col("_k") == n).select(*KEY, "x", "y")


def scoring_windows(spark: SparkSession, folder: str, cutoff: str = CUTOFF, n: int = fc.LOOKBACK) -> DataFrame:
    """One window per test row from the true preceding rows, train history included."""
    df = fc.lookback(scaled_closes(bars(spark, folder, []), cutoff), "scaled", n)
    return df.where((F.col("date") >= F.lit(cutoff).cast("date")) & (F.col("_k") == n)).select(*KEY, "x", "y")


def latest_window(spark: SparkSession, folder: str, cutoff: str = CUTOFF, n: int = fc.LOOKBACK) -> DataFrame:
    """Each symbol's last 26 scaled closes."""
    df = scaled_closes(bars(spark, folder, []), cutoff).where(F.col("scaled").isNotNull())
    return fc.latest_values(df, "scaled", n).select("symbol", "last_date", "x")


def forecast_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Buy/hold/sell from the change between consecutive stand-in forecasts."""
    df = fc.forecast_direction(mean_rule(bars(spark, folder, [])))
    return df.select("model", "symbol", "date", "close", "forecast", "signal")


def forecast_next(spark: SparkSession, folder: str, n: int = fc.LOOKBACK) -> DataFrame:
    """Next-day forecast per symbol: the mean of its latest 26 closes."""
    latest = fc.latest_values(bars(spark, folder, []).select(*KEY, "close"), "close", n)
    mean = F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v) / F.lit(float(n))
    return latest.select("symbol", F.col("last_date").alias("as_of"), mean.alias("forecast"))


def actual_vs_predicted(spark: SparkSession, folder: str, cutoff: str = CUTOFF, n: int = fc.LOOKBACK) -> DataFrame:
    """Test-period closes beside the stand-in forecast and their difference.

    The forecast comes from the same bars in the same window pass, so the left join to the
    forecast table needs no second shuffle.
    """
    prev = w.series().rowsBetween(-n, -1)
    df = bars(spark, folder, []).select(*KEY, "close").withColumn(
        "forecast", F.when(F.count("close").over(prev) == n, F.avg("close").over(prev)))
    df = df.where(F.col("date") >= F.lit(cutoff).cast("date"))
    return df.select(*KEY, "close", "forecast", (F.col("forecast") - F.col("close")).alias("difference"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_S = "PARTITION BY symbol ORDER BY date"
SPLIT_BY_DATE_SQL = with_bars(f"""SELECT symbol, date, split FROM (
  SELECT symbol, date, CASE WHEN date < DATE '{CUTOFF}' THEN 'train' ELSE 'test' END AS split,
         lead(date) OVER ({_S}) AS nxt FROM bars)
WHERE NOT (date < DATE '{CUTOFF}' AND nxt IS NOT NULL AND nxt >= DATE '{CUTOFF}')""")

ASSIGN_FOLDS_SQL = with_bars(f"""WITH l AS (
  SELECT symbol, date, CASE WHEN lead(close) OVER ({_S}) IS NULL THEN NULL
                            WHEN lead(close) OVER ({_S}) < close THEN -1 ELSE 1 END AS label,
         lead(date) OVER ({_S}) AS nxt
  FROM bars)
SELECT symbol, date, CAST(label AS INTEGER) AS label,
       CAST(ntile(3) OVER (PARTITION BY symbol, label ORDER BY date) - 1 AS INTEGER) AS fold
FROM l WHERE date < DATE '{CUTOFF}' AND NOT (nxt IS NOT NULL AND nxt >= DATE '{CUTOFF}') AND label IS NOT NULL""")

_SCALED = f"""sc AS (
  SELECT b.symbol, b.date, b.close, f.lo, f.hi,
         CASE WHEN f.hi = f.lo THEN b.close - f.lo ELSE (b.close - f.lo) / (f.hi - f.lo) END AS scaled
  FROM bars b LEFT JOIN (SELECT symbol, min(close) AS lo, max(close) AS hi FROM bars
                         WHERE date < DATE '{CUTOFF}' GROUP BY symbol) f USING (symbol))"""
MINMAX_SCALE_SQL = with_bars(f"WITH {_SCALED} SELECT symbol, date, close, lo, hi, scaled FROM sc")
MINMAX_INVERSE_SQL = with_bars(
    f"WITH {_SCALED} SELECT symbol, date, scaled, "
    "scaled * CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END + lo AS restored FROM sc")
_WIN = f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)"
LOOKBACK_WINDOWS_SQL = with_bars(f"""WITH {_SCALED}, t AS (SELECT * FROM sc WHERE date < DATE '{CUTOFF}'),
lw AS (SELECT symbol, date, list(scaled) OVER {_WIN} AS x, scaled AS y, count(*) OVER {_WIN} AS k FROM t)
SELECT symbol, date, x, y FROM lw WHERE k = 26""")
SCORING_WINDOWS_SQL = with_bars(f"""WITH {_SCALED},
lw AS (SELECT symbol, date, list(scaled) OVER {_WIN} AS x, scaled AS y, count(*) OVER {_WIN} AS k FROM sc)
SELECT symbol, date, x, y FROM lw WHERE k = 26 AND date >= DATE '{CUTOFF}'""")
LATEST_WINDOW_SQL = with_bars(f"""WITH {_SCALED},
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM sc WHERE scaled IS NOT NULL)
SELECT symbol, max(date) AS last_date, list(scaled ORDER BY date) AS x FROM r WHERE rn <= 26
GROUP BY symbol HAVING count(*) = 26""")
FORECAST_DIRECTION_SQL = f"""WITH f AS ({RULE_FORECASTS_SQL.strip()})
SELECT model, symbol, date, close, forecast,
  CAST(CASE WHEN forecast - lag(forecast) OVER (PARTITION BY model, symbol ORDER BY date) > 0 THEN 1
            WHEN forecast - lag(forecast) OVER (PARTITION BY model, symbol ORDER BY date) < 0 THEN -1
            ELSE 0 END AS INTEGER) AS signal
FROM f"""
FORECAST_NEXT_SQL = with_bars("""WITH r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM bars)
SELECT symbol, max(date) AS as_of, avg(close) AS forecast FROM r WHERE rn <= 26 GROUP BY symbol HAVING count(*) = 26""")
ACTUAL_VS_PREDICTED_SQL = f"""WITH b AS ({with_bars('SELECT symbol, date, close FROM bars')}),
f AS ({RULE_FORECASTS_SQL.strip()})
SELECT b.symbol, b.date, b.close, f.forecast, f.forecast - b.close AS difference
FROM b LEFT JOIN f ON b.symbol = f.symbol AND b.date = f.date WHERE b.date >= DATE '{CUTOFF}'"""
