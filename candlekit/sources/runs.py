"""Download-run bookkeeping: per-run audit and the refetch list of stopped runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.sources import landed


def run_audit(runs: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Per run: requested tickers, landed files, landed and rejected rows, stop flag, duration.

    Landed rows are first reduced per (run, file) and then per run, two partial-combining
    aggregates instead of a distinct count over all rows.
    """
    per_file = (landed.annotate(landed_rows)
                .groupBy("run_id", "file_name")
                .agg(F.count(F.lit(1)).alias("rows"), F.count("reason").alias("rejected")))
    per_run = per_file.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"))
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "status",
                    F.size("tickers").cast("int").alias("requested"),
                    F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                    F.col("finished_at").isNull().alias("stopped"),
                    seconds.cast("double").alias("duration_s")))


def landed_tickers(landed_rows: DataFrame) -> DataFrame:
    """Distinct (run_id, symbol) landed, whether or not the file held valid rows."""
    sym = landed.clean_symbol(F.col("symbol"), F.col("file_name"))
    return landed_rows.select("run_id", sym.alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def resume_stopped_runs(runs: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Tickers a stopped run requested that neither it nor any direct restart of it landed."""
    stopped = runs.where(F.col("finished_at").isNull())
    requested = (stopped.select("run_id", "period", "started_at",
                                F.explode(F.transform("tickers", lambda t: F.upper(F.trim(t)))).alias("symbol"))
                 .distinct())
    # A landed ticker covers its own run and, through restart_of, the run it resumed.
    done = landed_tickers(landed_rows)
    origin = runs.select(F.col("run_id").alias("_by"), F.col("restart_of"))
    by_restart = (done.join(origin, done.run_id == origin._by, "inner")
                  .where(F.col("restart_of").isNotNull())
                  .select(F.col("restart_of").alias("run_id"), "symbol"))
    covered = done.unionByName(by_restart)
    return (requested.join(covered, ["run_id", "symbol"], "left_anti")
            .select("run_id", "symbol", "period", "started_at"))
