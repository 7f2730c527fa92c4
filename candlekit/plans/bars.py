"""Ingest and storage jobs: clean bars, quarantine, run audit, refetch list and the stored
copies of bars, signals and features."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.operators import features, history, prepare
from candlekit.plans.backtests import SIGNALS_SQL, read_signals
from candlekit.plans.common import ACCEPTED_SQL, BARS_SQL, TIES_SQL, bars, bars_tag, is_nan_sql
from candlekit.plans.indicators import FEATURES_OHLC_SQL
from candlekit.session import home_dir, scratch_path
from candlekit.sources import files, landed, runs, sinks
from candlekit.tables import read_table

STORED_BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]


def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily bars, one per symbol and trading day, latest fetch winning."""
    return bars(spark, folder)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that validation rejects, with the reason."""
    return landed.rejected_rows(read_table(spark, folder, "landed_bars"))


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per download run: requested, landed files, rows and rejects, stop flag and duration."""
    return runs.run_audit(read_table(spark, folder, "fetch_runs"), read_table(spark, folder, "landed_bars"))


def resume_stopped_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers of stopped runs that still need fetching."""
    return runs.resume_stopped_runs(read_table(spark, folder, "fetch_runs"), read_table(spark, folder, "landed_bars"))


def _bars_schema():
    from pyspark.sql.types import StructType
    return StructType([f for f in schemas.BARS.fields if f.name in STORED_BAR_COLUMNS])


def export_bars_by_symbol(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean bars with one folder per symbol (replacing only the symbols written) and
    return the table read back from storage."""
    target = target or scratch_path(spark, "bars")
    sinks.write_by_symbol(bars(spark, folder).select(*STORED_BAR_COLUMNS), target)
    return sinks.read_by_symbol(spark, target, _bars_schema()).select(*STORED_BAR_COLUMNS)


def export_signals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the signal table as headered text files per model and symbol; return it read back."""
    target = target or scratch_path(spark, "signals")
    sinks.write_csv_by(read_signals(spark, folder), target, ["model", "symbol"])
    back = sinks.read_csv_by(spark, target, schemas.SIGNALS)
    return back.select("model", "symbol", "date", "seq", "close", "signal")


def stored_bars_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars as an earlier run stored them, after merging what has landed since."""
    return bars(spark, folder)


def feature_store_path(spark: SparkSession, folder: str) -> str:
    """Location of the stored feature set 1 of the bars as they are now."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{home_dir(spark)}/features_ohlc/{digest}-{bars_tag(spark, folder)}"


def feature_store_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Feature set 1 stored by symbol; a complete stored copy is reused instead of recomputed."""
    target = target or feature_store_path(spark, folder)
    out = sinks.load_or_build(spark, target, lambda: features.features_ohlc(bars(spark, folder, ["high", "low", "volume"])),
                              features_schema())
    return out.select(*features.FEATURES_OHLC)


def features_schema():
    from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType
    types = {"symbol": schemas.BARS["symbol"].dataType, "date": schemas.BARS["date"].dataType,
             "obv": LongType(), "direction": IntegerType()}
    return StructType([StructField(c, types.get(c, DoubleType()), True) for c in features.FEATURES_OHLC])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

INGEST_BARS_SQL = BARS_SQL

STORED_BARS_REUSE_SQL = BARS_SQL

REJECTED_ROWS_SQL = rf"""
SELECT run_id, file_name,
       coalesce(nullif(upper(trim(symbol)), ''),
                nullif(upper(regexp_extract(file_name, '.*ticker_(.*)\.csv', 1)), '')) AS symbol,
       date,
       CASE WHEN try_cast(left(date, 10) AS DATE) IS NULL THEN 'bad_date' ELSE 'no_close' END AS reason
FROM landed_bars
WHERE try_cast(left(date, 10) AS DATE) IS NULL OR close IS NULL OR {is_nan_sql('close')}"""

RUN_AUDIT_SQL = f"""WITH l AS (
  SELECT run_id, count(DISTINCT file_name) AS files, count(*) AS rows,
         count(*) FILTER (WHERE try_cast(left(date, 10) AS DATE) IS NULL OR close IS NULL OR {is_nan_sql('close')}) AS rejected
  FROM landed_bars GROUP BY run_id)
SELECT r.run_id, r.status, CAST(len(r.tickers) AS INTEGER) AS requested,
       CAST(coalesce(l.files, 0) AS BIGINT) AS files, CAST(coalesce(l.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(l.rejected, 0) AS BIGINT) AS rejected, r.finished_at IS NULL AS stopped,
       CAST(epoch_us(r.finished_at) - epoch_us(r.started_at) AS DOUBLE) / 1e6 AS duration_s
FROM fetch_runs r LEFT JOIN l USING (run_id)"""

RESUME_STOPPED_RUNS_SQL = r"""WITH landed AS (
  SELECT DISTINCT run_id, coalesce(nullif(upper(trim(symbol)), ''),
                  nullif(upper(regexp_extract(file_name, '.*ticker_(.*)\.csv', 1)), '')) AS symbol
  FROM landed_bars),
req AS (
  SELECT DISTINCT run_id, period, started_at, upper(trim(unnest(tickers))) AS symbol
  FROM fetch_runs WHERE finished_at IS NULL)
SELECT q.run_id, q.symbol, q.period, q.started_at FROM req q
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.symbol = q.symbol AND (l.run_id = q.run_id OR l.run_id IN (
  SELECT run_id FROM fetch_runs WHERE restart_of = q.run_id)))"""

EXPORT_BARS_BY_SYMBOL_SQL = f"SELECT symbol, date, open, high, low, close, adj_close, volume FROM ({BARS_SQL})"

EXPORT_SIGNALS_SQL = SIGNALS_SQL

FEATURE_STORE_JOB_SQL = FEATURES_OHLC_SQL


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose accepted landed copies disagree on the close: the first fetched close, the
    winning (latest) close and the revision between them, with the number of copies.

    Shows how often provisional or corrected candles are revised by later fetches; one
    aggregate over (symbol, date) with map-side combining.
    """
    rows = landed.accepted_rows(read_table(spark, folder, "landed_bars"))
    per_bar = landed.with_first_fetch(rows).where("high_close > low_close")
    return per_bar.select("symbol", "date", "copies", F.col("first_bar.close").alias("first_close"),
                          F.col("bar.close").alias("final_close"),
                          (F.col("bar.close") - F.col("first_bar.close")).alias("revision"))


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how far feature set 1 moves when bars as first fetched take the place of revised ones.

    The features are computed a second time only for symbols with revised bars.
    """
    rows = landed.accepted_rows(read_table(spark, folder, "landed_bars"), ["high", "low", "volume"])
    revised = F.col("bar.close") != F.col("first_bar.close")
    both = landed.with_first_fetch(rows).withColumn("revised", revised)
    counts = both.groupBy("symbol").agg(F.count("*").alias("bars"), F.count_if("revised").alias("revised_bars"),
                                        F.min(F.when(F.col("revised"), F.col("date"))).alias("first_revised"))
    both = both.withColumn("any", F.max("revised").over(Window.partitionBy("symbol"))).where("any")
    now = features.features_ohlc(both.select("symbol", "date", "bar.*"))
    then = features.features_ohlc(both.withColumn("bar", F.when(F.col("revised"), F.col("first_bar")).otherwise(
        F.col("bar"))).select("symbol", "date", "bar.*"))
    a, b = now.alias("a"), then.alias("b")
    same_bar = F.col("a.symbol").eqNullSafe(F.col("b.symbol")) & (F.col("a.date") == F.col("b.date"))
    moves = a.join(b, same_bar).groupBy(F.col("a.symbol").alias("symbol")).agg(
        F.count_if(F.col("a.direction") != F.col("b.direction")).alias("direction_flips"),
        *[F.max(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}"))).alias(f"{c}_move") for c in features.OHLC_INPUTS]).withColumnRenamed(
        "symbol", "_symbol")
    return counts.join(moves, F.col("symbol").eqNullSafe(F.col("_symbol")), "left").select(
        "symbol", "bars", "revised_bars", "first_revised", F.coalesce("direction_flips", F.lit(0)).alias("direction_flips"),
        *[f"{c}_move" for c in features.OHLC_INPUTS])


def missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The runs of trading days on which a symbol lacks bars, between its first and its last one."""
    return prepare.missing_bars(bars(spark, folder, []))


def weekly_monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly candles built from the daily bars."""
    clean = prepare.clean_prices(bars(spark, folder), "ohlcv")
    return prepare.resample(clean, clean.agg(F.max("date")).first()[0])


def bar_history_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every version that each bar has had; the written table serves ``history.known_at``."""
    target = target or scratch_path(spark, "bar_history")
    history.bar_history(landed.accepted_rows(read_table(spark, folder, "landed_bars"))).write.parquet(target)
    return spark.read.parquet(target).select("symbol", "date", "version", "known_from", "known_to", *landed.BAR_COLUMNS[2:])


def total_return_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns with dividends from adjusted closes that were fetched at different times."""
    rows = landed.accepted_rows(read_table(spark, folder, "landed_bars"), ["adj_close"], extra=["file_name"])
    return history.total_returns(bars(spark, folder, []), rows)


def load_price_files(spark: SparkSession, paths: Sequence[str], target: str | None = None) -> DataFrame:
    """One clean bars table from folders of candle text files, whatever the layout of each file.

    Rejected lines are written to the quarantine with a reason.
    """
    target = target or scratch_path(spark, "price_files")
    lines = prepare.union_prices(*[files.read_candle_files(spark, p) for p in paths])
    landed.rejected_rows(lines).write.parquet(f"{target}/quarantine")
    landed.ingest_bars(lines).write.parquet(f"{target}/bars")
    return spark.read.schema(schemas.BARS).parquet(f"{target}/bars")


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol in the bars: first and last date, bar count, whether the symbol master knows
    it, and how many bars fall outside its listing period."""
    b = bars(spark, folder, [])
    master = read_table(spark, folder, "symbols").select(
        F.upper(F.trim("symbol")).alias("symbol"), "kind", "listed_on", "delisted_on")
    joined = b.join(master, "symbol", "left")
    outside = (F.col("date") < F.col("listed_on")) | (F.col("date") > F.col("delisted_on"))
    return joined.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.max(F.col("listed_on").isNotNull()).alias("in_master"),
        F.first("kind", ignorenulls=True).alias("kind"),
        F.count_if(F.coalesce(outside, F.lit(False))).cast("long").alias("outside_listing"))


_REVISIONS_SQL = f"""a AS ({ACCEPTED_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, landed_at, run_id, {TIES_SQL}) AS up,
             row_number() OVER (PARTITION BY symbol, date
                                ORDER BY fetched_at DESC, landed_at DESC, run_id DESC, {TIES_SQL}) AS dn
      FROM a)"""

BAR_REVISIONS_SQL = f"""WITH {_REVISIONS_SQL}
SELECT symbol, date, count(*) AS copies, max(close) FILTER (WHERE up = 1) AS first_close,
       max(close) FILTER (WHERE dn = 1) AS final_close,
       max(close) FILTER (WHERE dn = 1) - max(close) FILTER (WHERE up = 1) AS revision
FROM f GROUP BY symbol, date HAVING max(close) > min(close)"""

MISSING_BARS_SQL = f"""WITH b AS ({BARS_SQL}), d AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM b)),
s AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM b GROUP BY symbol),
m AS (SELECT s.symbol, d.date, d.n - row_number() OVER (PARTITION BY s.symbol ORDER BY d.n) AS run
      FROM s JOIN d ON d.date BETWEEN s.lo AND s.hi
      WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol IS NOT DISTINCT FROM s.symbol AND b.date = d.date))
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days FROM m GROUP BY symbol, run"""

WEEKLY_MONTHLY_BARS_SQL = f"""WITH b AS ({BARS_SQL}),
p AS (SELECT *, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS start FROM b
      UNION ALL SELECT *, 'month', CAST(date_trunc('month', date) AS DATE) FROM b)
SELECT symbol, period, start, arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars,
       CASE period WHEN 'week' THEN start + 6 ELSE last_day(start) END < (SELECT max(date) FROM b) AS complete
FROM p GROUP BY symbol, period, start"""

SYMBOL_COVERAGE_SQL = f"""WITH b AS ({BARS_SQL}),
m AS (SELECT upper(trim(symbol)) AS symbol, kind, listed_on, delisted_on FROM symbols)
SELECT b.symbol, min(b.date) AS first_date, max(b.date) AS last_date, count(*) AS bars,
       bool_or(m.listed_on IS NOT NULL) AS in_master, first(m.kind) AS kind,
       CAST(count(*) FILTER (WHERE b.date < m.listed_on OR b.date > m.delisted_on) AS BIGINT) AS outside_listing
FROM b LEFT JOIN m USING (symbol) GROUP BY b.symbol"""
