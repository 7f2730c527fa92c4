"""Cross-sectional work: rankings per date, pairing with a target series and correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_date(df: DataFrame, k: int = 10, value: str = "close", item: str = "symbol",
                   date: str = "date") -> DataFrame:
    """The ``k`` largest values per date, ties by item; ``rank`` counts from 1.

    ``row_number <= k`` lets Spark insert a partial per-partition limit before the shuffle
    on the date, so each task ships at most k rows per date.
    """
    s = Window.partitionBy(date).orderBy(F.desc(value), F.asc(item))
    return (df.where(F.col(value).isNotNull())
            .withColumn("rank", F.row_number().over(s).cast("int"))
            .where(F.col("rank") <= k))


def latest_top_k(df: DataFrame, k: int = 10, value: str = "price", item: str = "symbol",
                 date: str = "date") -> DataFrame:
    """Top ``k`` on the latest date, plus every earlier top-``k`` member with NULL value and rank."""
    ranked = top_k_per_date(df, k, value, item, date)
    last = df.select(F.max(date)).scalar()  # scalar subquery: evaluated once, used as a literal
    current = ranked.where(F.col(date) == last)
    former = (ranked.select(item).distinct()
              .join(current.select(item), item, "left_anti")
              .select(last.alias(date), item, F.lit(None).cast("double").alias(value),
                      F.lit(None).cast("int").alias("rank")))
    return current.select(date, item, value, "rank").unionByName(former)


def align_to_target(df: DataFrame, target: str, value: str = "close", item: str = "symbol",
                    date: str = "date") -> DataFrame:
    """Each other item's value beside the target's value on every date both have.

    The target side holds one row per date (keys are unique); Spark broadcasts it if it is small.
    """
    tgt = df.where(F.col(item) == target).select(date, F.col(value).alias(f"target_{value}"))
    return (df.where(F.col(item) != target).select(item, date, value)
            .join(tgt, date, "inner"))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; NULL for fewer than two pairs or a constant side."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))


def correlation_with_target(df: DataFrame, target: str, value: str = "close", item: str = "symbol",
                            date: str = "date") -> DataFrame:
    """Per item: dates shared with the target and the correlation of the two value series."""
    pairs = align_to_target(df, target, value, item, date)
    return pairs.groupBy(item).agg(F.count(F.lit(1)).alias("n_dates"),
                                   pearson(F.col(value), F.col(f"target_{value}")).alias("corr"))


def correlated_with(df: DataFrame, target: str, threshold: float = 0.9, value: str = "close",
                    item: str = "symbol", date: str = "date") -> DataFrame:
    """Items whose correlation with the target is at least ``threshold`` in absolute value."""
    corr = correlation_with_target(df, target, value, item, date)
    return corr.where(F.col("corr").isNotNull() & (F.abs(F.col("corr")) >= threshold))


def wide_correlation_matrix(wide: DataFrame, columns: Sequence[str], names: Sequence[str],
                            symbols: Sequence[str] | None = None) -> DataFrame:
    """Pairwise correlation of the columns of a wide table, each pair over the rows where both
    are present; one row per pair with ``symbol_a < symbol_b``.

    ``symbols`` limits the pairs to a chosen list of names. Each row gives its pairs of cells,
    which are combined per task before the one shuffle by pair; nothing is joined.
    """
    chosen = sorted((n, c) for n, c in zip(names, columns) if symbols is None or n in set(symbols))
    if len(chosen) < 2:
        return wide.sparkSession.createDataFrame([], "symbol_a string, symbol_b string, n_dates long, corr double")
    cells = F.array(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)) for _, c in chosen])
    label = F.array(*[F.lit(n) for n, _ in chosen])
    left = wide.select(cells.alias("cells")).select("cells", F.posexplode("cells").alias("i", "x"))
    pairs = left.select("i", "x", F.posexplode(F.slice("cells", F.col("i") + 2, len(chosen))).alias("j", "y"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = pairs.groupBy("i", (F.col("i") + F.col("j") + 1).alias("j")).agg(
        F.count(F.when(both, 1)).alias("n_dates"),
        pearson(F.when(both, F.col("x")), F.when(both, F.col("y"))).alias("corr"))
    return stats.select(label[F.col("i")].alias("symbol_a"), label[F.col("j")].alias("symbol_b"), "n_dates", "corr")
