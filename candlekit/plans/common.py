"""Inputs shared by the named jobs: the clean bars derived from the landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlekit.sources import bar_store, landed
from candlekit.tables import read_table

# Start of the test period used by the train/test jobs.
CUTOFF = "2023-01-01"
# The benchmark index every download run fetches.
BENCHMARK = "^XBRD"


def landed_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/landed_bars.parquet"


def bars_tag(spark: SparkSession, folder: str) -> str:
    """A short name for the state of ``folder``'s landed files, by which derived tables and models are kept."""
    return bar_store.current_version(spark, landed_path(folder)).rsplit("-", 1)[1]


def bars(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean daily bars of ``folder``'s landed candle files, from the stored copy that is kept up
    with them; ``columns`` limits the price columns read (symbol, date and close always come), so
    the scan reads only those."""
    df = bar_store.read_bars(spark, landed_path(folder))
    keep = [c for c in landed.BAR_COLUMNS if columns is None or c in ("symbol", "date", "close") or c in columns]
    return df.select(*keep)


def fresh_bars(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean bars computed straight from the landed files, without the stored copy."""
    return landed.ingest_bars(read_table(spark, folder, "landed_bars"), columns)


def is_nan_sql(x: str) -> str:
    """NaN test for DuckDB that survives its Parquet statistics (which fold ``isnan`` to false)."""
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan')"


# Reference SQL (DuckDB) for the clean bars, over a view named landed_bars.
_NAN_TO_NULL = {c: f"CASE WHEN {is_nan_sql(c)} THEN NULL ELSE {c} END" for c in ("open", "high", "low", "adj_close")}
ACCEPTED_SQL = f"""
  SELECT coalesce(nullif(upper(trim(symbol)), ''),
                  nullif(upper(regexp_extract(file_name, '.*ticker_(.*)\\.csv', 1)), '')) AS symbol,
         try_cast(left(date, 10) AS DATE) AS date,
         {_NAN_TO_NULL["open"]} AS open,
         {_NAN_TO_NULL["high"]} AS high,
         {_NAN_TO_NULL["low"]} AS low,
         close,
         {_NAN_TO_NULL["adj_close"]} AS adj_close,
         volume, run_id, fetched_at, landed_at
  FROM landed_bars
  WHERE try_cast(left(date, 10) AS DATE) IS NOT NULL AND close IS NOT NULL AND NOT {is_nan_sql("close")}
"""
TIES_SQL = """(close IS NOT NULL)::INT + (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT
  + (adj_close IS NOT NULL)::INT + (volume IS NOT NULL)::INT DESC,
  close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
  adj_close DESC NULLS LAST, volume DESC NULLS LAST"""
BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, adj_close, volume, run_id, fetched_at
FROM ({ACCEPTED_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, landed_at DESC, run_id DESC, {TIES_SQL}) = 1
"""


def with_bars(sql: str) -> str:
    """Prefix a query over a relation named ``bars`` with the clean-bars CTE."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH bars AS ({BARS_SQL}), {body[5:]}"
    return f"WITH bars AS ({BARS_SQL}) {body}"


def ema_sql(x: str, span: float, pos: str = "pos", part: str = "symbol", order: str = "date") -> str:
    """Adjusted EMA in its direct weighted-sum form, safe for the series lengths of the test data."""
    r = 1.0 - 2.0 / (span + 1.0)
    frame = f"OVER (PARTITION BY {part} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (f"(sum(({x}) * pow({r!r}, -{pos})) {frame}"
            f" / sum(CASE WHEN ({x}) IS NOT NULL THEN pow({r!r}, -{pos}) END) {frame})")
