"""Cross-sectional and screening jobs: listings, positions in series, top-k per date,
benchmark pairing and correlation screens, the wide price matrix and its text report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.functions import windows as w
from candlekit.operators import cross_section as cs, indicators as ind, prepare
from candlekit.plans.common import BENCHMARK, CUTOFF, bars, with_bars
from candlekit.session import scratch_path
from candlekit.sources import files, sinks, wide
from candlekit.tables import read_table

KEY = ["symbol", "date"]
# Start of the benchmark trend chart and the correlation threshold of the screen.
INDEX_START = "1950-01-01"
SCREEN_THRESHOLD = 0.8


def list_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tickers present in the bars, sorted."""
    return bars(spark, folder, []).select("symbol").distinct().orderBy("symbol")


def sort_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar's 1-based position in its symbol's date order."""
    return bars(spark, folder, []).select(*KEY, F.row_number().over(w.series()).cast("int").alias("position"))


def slice_rows(spark: SparkSession, folder: str, offset: int = 0, limit: int = 90) -> DataFrame:
    """Bars at positions offset+1 .. offset+limit of each symbol."""
    df = bars(spark, folder, []).select(*KEY, "close", F.row_number().over(w.series()).cast("int").alias("position"))
    df = df.where((F.col("position") > offset) & (F.col("position") <= offset + limit))
    return df.select(*KEY, "position", "close")


def since(df: DataFrame, start: str) -> DataFrame:
    """Rows whose date is not before ``start``; a missing date is kept, as a negated comparison keeps it."""
    return prepare.filter_dates(df, start)


def bars_since(spark: SparkSession, folder: str, start: str = CUTOFF) -> DataFrame:
    """Bars on or after the start date."""
    return since(bars(spark, folder, []).select(*KEY, "close"), start)


def top_k_per_date(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten highest closes on each trading date."""
    return cs.top_k_per_date(bars(spark, folder, []), k).select("date", "rank", "symbol", "close")


def align_pairs(spark: SparkSession, folder: str, target: str = BENCHMARK) -> DataFrame:
    """Each symbol's close beside the benchmark close on shared dates."""
    return cs.align_to_target(bars(spark, folder, []), target).select(*KEY, "close", "target_close")


def correlated_symbols(spark: SparkSession, folder: str, target: str = BENCHMARK,
                       threshold: float = SCREEN_THRESHOLD) -> DataFrame:
    """Symbols whose closes correlate with the benchmark at |corr| >= threshold."""
    return cs.correlated_with(bars(spark, folder, []), target, threshold).select("symbol", "n_dates", "corr")


def index_trend_job(spark: SparkSession, folder: str, target: str = BENCHMARK) -> DataFrame:
    """The benchmark series from the chart start with its 200-bar moving average."""
    idx = since(bars(spark, folder, []).where(F.col("symbol") == target).select(*KEY, "close"), INDEX_START)
    return ind.moving_averages(idx, (200,)).select("date", "close", "ma_200")


def correlation_screen_job(spark: SparkSession, folder: str, target: str = BENCHMARK,
                           threshold: float = SCREEN_THRESHOLD) -> DataFrame:
    """Closes and 10/30/50-bar means of every symbol that passes the benchmark correlation screen."""
    b = bars(spark, folder, [])
    screened = cs.correlated_with(b, target, threshold).select("symbol")
    mas = ind.moving_averages(b.select(*KEY, "close"), (10, 30, 50))
    return mas.join(screened, "symbol", "left_semi").select(*KEY, "close", "ma_10", "ma_30", "ma_50")


def read_wide_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The date-by-ticker close matrix as long (symbol, date, price) rows."""
    return wide.read_wide_prices(read_table(spark, folder, "wide_prices"))


def correlation_matrix(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every pair of tickers (or of the listed ones) in the wide matrix, on shared dates."""
    wp = read_table(spark, folder, "wide_prices")
    cols = [c for c in wp.columns if c.startswith(wide.PREFIX)]
    return cs.wide_correlation_matrix(wp, cols, [wide.column_symbol(c) for c in cols], symbols)


def correlate_matrix_file(spark: SparkSession, path: str, tickers: Sequence[str] | None = None, k: int = 10,
                          threshold: float = 0.8) -> DataFrame:
    """Correlation of the listed tickers' prices in a date-by-ticker text file, by default of the ``k``
    highest-priced on the latest date that has any price.

    One row per pair of tickers present in the file, ``correlated`` if they reach ``threshold`` either way.
    """
    matrix = files.read_wide_file(spark, path)
    columns = [c for c in matrix.columns if c.startswith(wide.PREFIX)]
    if tickers is None:
        prices = wide.read_wide_prices(matrix)
        latest = prices.agg(F.max("date")).first()[0]
        tickers = [r.symbol for r in prices.where(F.col("date") == F.lit(latest)).orderBy(F.desc("price"), "symbol").limit(k).collect()]
    pairs = cs.wide_correlation_matrix(matrix, columns, [wide.column_symbol(c) for c in columns], tickers)
    return pairs.withColumn("correlated", F.abs("corr") >= threshold)


def latest_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ten of the wide matrix on its last date, plus former top-ten members without a value."""
    return cs.latest_top_k(read_wide_prices(spark, folder), k)


def report_lines(top: DataFrame) -> DataFrame:
    """The top-k report as numbered lines: blank, the date line, one line per symbol in symbol
    order (``SYMBOL: price`` or ``nan``), blank.

    The report is one small document whose length is bounded by the number of symbols that
    were ever in the top k, so its lines are assembled in one aggregate row and numbered by
    ``posexplode``.
    """
    line = F.concat(F.col("symbol"), F.lit(": "), F.coalesce(sinks.shortest_decimal(F.col("price")), F.lit("nan")))
    doc = top.agg(
        F.max("date").alias("d"),
        F.sort_array(F.collect_list(F.struct(F.col("symbol"), line.alias("line")))).alias("body"))
    lines = F.concat(
        F.array(F.lit(""), F.concat(F.lit("Date: "), F.date_format("d", "yyyy-MM-dd"), F.lit(" 00:00:00"))),
        F.transform("body", lambda r: r["line"]),
        F.array(F.lit("")))
    return (doc.select(F.posexplode(lines).alias("p", "line"))
            .select((F.col("p") + 1).cast("int").alias("line_no"), "line"))


def top_k_report_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Write the latest top-ten report as one text file and return its numbered lines."""
    lines = report_lines(latest_top_k(spark, folder, k)).cache()
    sinks.write_lines(lines, scratch_path(spark, "top_k_report"))
    return lines


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_S = "PARTITION BY symbol ORDER BY date"

LIST_SYMBOLS_SQL = with_bars("SELECT DISTINCT symbol FROM bars ORDER BY symbol")
SORT_PRICES_SQL = with_bars(f"SELECT symbol, date, CAST(row_number() OVER ({_S}) AS INTEGER) AS position FROM bars")
SLICE_ROWS_SQL = with_bars(f"""SELECT symbol, date, position, close FROM (
  SELECT symbol, date, close, CAST(row_number() OVER ({_S}) AS INTEGER) AS position FROM bars)
WHERE position > 0 AND position <= 90""")
BARS_SINCE_SQL = with_bars(f"SELECT symbol, date, close FROM bars WHERE NOT coalesce(date < DATE '{CUTOFF}', false)")
TOP_K_PER_DATE_SQL = with_bars("""SELECT date, rank, symbol, close FROM (
  SELECT date, symbol, close, CAST(row_number() OVER (PARTITION BY date ORDER BY close DESC, symbol) AS INTEGER) AS rank
  FROM bars) WHERE rank <= 10""")
ALIGN_PAIRS_SQL = with_bars(f"""SELECT b.symbol, b.date, b.close, t.close AS target_close
FROM bars b JOIN bars t ON t.date = b.date AND t.symbol = '{BENCHMARK}' WHERE b.symbol <> '{BENCHMARK}'""")
_CORR = f"""corr_t AS (
  SELECT b.symbol, count(*) AS n_dates,
         CASE WHEN stddev_samp(b.close) * stddev_samp(t.close) <> 0
              THEN covar_samp(b.close, t.close) / (stddev_samp(b.close) * stddev_samp(t.close)) END AS corr
  FROM bars b JOIN bars t ON t.date = b.date AND t.symbol = '{BENCHMARK}' WHERE b.symbol <> '{BENCHMARK}'
  GROUP BY b.symbol)"""
CORRELATED_SYMBOLS_SQL = with_bars(f"WITH {_CORR} SELECT symbol, n_dates, corr FROM corr_t "
                                   f"WHERE corr IS NOT NULL AND abs(corr) >= {SCREEN_THRESHOLD}")
INDEX_TREND_JOB_SQL = with_bars(f"""SELECT date, close,
  CASE WHEN count(close) OVER w = 200 THEN avg(close) OVER w END AS ma_200
FROM bars WHERE symbol = '{BENCHMARK}' AND NOT coalesce(date < DATE '{INDEX_START}', false)
WINDOW w AS (ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)""")
CORRELATION_SCREEN_JOB_SQL = with_bars(f"""WITH {_CORR},
m AS (SELECT symbol, date, close,
  CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS ma_10,
  CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma_30,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50
  FROM bars WINDOW w10 AS ({_S} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
                   w30 AS ({_S} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
                   w50 AS ({_S} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT m.* FROM m WHERE symbol IN (SELECT symbol FROM corr_t WHERE corr IS NOT NULL AND abs(corr) >= {SCREEN_THRESHOLD})""")

_LONG = r"""long AS (
  SELECT upper(replace(substr(col, 7), '_', '.')) AS symbol, try_cast(date AS DATE) AS date, price
  FROM (UNPIVOT wide_prices ON COLUMNS('^close_') INTO NAME col VALUE price)
  WHERE price IS NOT NULL AND NOT (lower(CAST(price AS VARCHAR)) LIKE '%nan'))"""
READ_WIDE_PRICES_SQL = f"WITH {_LONG} SELECT symbol, date, price FROM long"
CORRELATION_MATRIX_SQL = f"""WITH {_LONG},
syms AS (SELECT DISTINCT upper(replace(substr(col, 7), '_', '.')) AS symbol
         FROM (SELECT * FROM wide_prices UNPIVOT INCLUDE NULLS (price FOR col IN (COLUMNS('^close_'))))),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM syms a JOIN syms b ON a.symbol < b.symbol),
stats AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
         CASE WHEN min(a.price) < max(a.price) AND min(b.price) < max(b.price)
              THEN covar_samp(a.price, b.price) / (stddev_samp(a.price) * stddev_samp(b.price)) END AS corr
  FROM long a JOIN long b ON a.date = b.date AND a.symbol < b.symbol GROUP BY 1, 2)
SELECT p.symbol_a, p.symbol_b, CAST(coalesce(s.n, 0) AS BIGINT) AS n_dates, s.corr
FROM pairs p LEFT JOIN stats s USING (symbol_a, symbol_b)"""
_TOPK = f"""{_LONG},
ranked AS (SELECT date, symbol, price,
  CAST(row_number() OVER (PARTITION BY date ORDER BY price DESC, symbol) AS INTEGER) AS rank FROM long),
top AS (SELECT * FROM ranked WHERE rank <= 10),
cur AS (SELECT * FROM top WHERE date = (SELECT max(date) FROM long))"""
LATEST_TOP_K_SQL = f"""WITH {_TOPK}
SELECT date, symbol, price, rank FROM cur
UNION ALL
SELECT (SELECT max(date) FROM long), symbol, NULL, NULL
FROM (SELECT DISTINCT symbol FROM top WHERE symbol NOT IN (SELECT symbol FROM cur))"""

TOP_K_REPORT_JOB_SQL = f"""WITH lt AS ({LATEST_TOP_K_SQL}),
body AS (SELECT row_number() OVER (ORDER BY symbol) + 2 AS line_no,
                symbol || ': ' || coalesce(CAST(price AS VARCHAR), 'nan') AS line FROM lt)
SELECT CAST(1 AS INTEGER) AS line_no, '' AS line
UNION ALL SELECT 2, 'Date: ' || strftime((SELECT max(date) FROM lt), '%Y-%m-%d') || ' 00:00:00'
UNION ALL SELECT CAST(line_no AS INTEGER), line FROM body
UNION ALL SELECT CAST((SELECT count(*) FROM lt) + 3 AS INTEGER), ''"""
