"""The date-by-ticker close matrix -> long (symbol, date, price) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = "close_"


def column_symbol(column: str) -> str:
    """``close_abcd_b`` -> ``ABCD.B``: the ticker in upper case with its dot restored."""
    return column[len(PREFIX):].replace("_", ".").upper()


def read_wide_prices(wide: DataFrame, date_col: str = "date") -> DataFrame:
    """Unpivot every ``close_*`` column; empty (NULL or NaN) cells give no row.

    The column list comes from the schema, so the unpivot is a plain projection per row
    (an ``Expand``), with no shuffle; it grows with rows, not with a collect.
    """
    cols = [c for c in wide.columns if c.startswith(PREFIX)]
    long = wide.select(
        F.try_to_date(F.col(date_col), "yyyy-MM-dd").alias("date"),
        F.explode(F.array(*[F.struct(F.lit(column_symbol(c)).alias("symbol"),
                                     F.col(f"`{c}`").cast("double").alias("price")) for c in cols])).alias("_c"),
    )
    return (long.select(F.col("_c.symbol").alias("symbol"), "date", F.col("_c.price").alias("price"))
            .where(F.col("price").isNotNull() & ~F.isnan("price")))
