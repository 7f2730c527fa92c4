"""Row-based window specifications shared by the operators.

Every period in this library counts rows (bars), never calendar days, so all frames
are ``rowsBetween``. A series is one key (by default the symbol) in date order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def series(by: str | Sequence[str] = "symbol", order: str | Sequence[str] = "date") -> WindowSpec:
    """One series per key, in ascending order of ``order``."""
    return Window.partitionBy(*_keys(by)).orderBy(*_keys(order))


def trailing(n: int, by: str | Sequence[str] = "symbol", order: str | Sequence[str] = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series(by, order).rowsBetween(-(n - 1), 0)


def running(by: str | Sequence[str] = "symbol", order: str | Sequence[str] = "date") -> WindowSpec:
    """All rows up to and including the current one."""
    return series(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(by: str | Sequence[str] = "symbol", order: str | Sequence[str] = "date") -> WindowSpec:
    """All rows strictly before the current one."""
    return series(by, order).rowsBetween(Window.unboundedPreceding, -1)


def full(n: int, x: Column, value: Column, by: str | Sequence[str] = "symbol",
         order: str | Sequence[str] = "date") -> Column:
    """``value`` only where the trailing ``n`` rows all hold a non-NULL ``x``; NULL during warm-up."""
    return F.when(F.count(x).over(trailing(n, by, order)) == n, value)


def rolling_mean(x: Column, n: int, by="symbol", order="date") -> Column:
    """Mean of the trailing ``n`` rows, NULL unless all ``n`` hold a value.

    Computed as a difference of running sums, ``(S[t] - S[t-n]) / n``: Spark re-aggregates a
    sliding frame row by row (n updates per row), while a running frame and a ``lag`` cost
    O(1) per row. Running sums stay far below the magnitude where the difference would lose
    accuracy for daily series (rounding error about 1e-13 relative).
    """
    s = series(by, order)
    run = running(by, order)
    total = F.sum(F.coalesce(x, F.lit(0.0))).over(run)
    count = F.count(x).over(run)
    pos = F.row_number().over(s)
    prev_total = F.lag(total, n, 0.0).over(s)
    prev_count = F.lag(count, n, 0).over(s)
    return F.when((pos >= n) & (count - prev_count == n), (total - prev_total) / n)


def rolling_min(x: Column, n: int, by="symbol", order="date") -> Column:
    return full(n, x, F.min(x).over(trailing(n, by, order)), by, order)


def rolling_max(x: Column, n: int, by="symbol", order="date") -> Column:
    return full(n, x, F.max(x).over(trailing(n, by, order)), by, order)


def sign(x: Column) -> Column:
    """-1, 0 or 1 as an integer; NULL stays NULL."""
    return F.signum(x).cast("int")


def nan_to_null(x: Column) -> Column:
    """Spark orders NaN above every number, so NaN must never reach a comparison."""
    return F.when(~F.isnan(x), x)
