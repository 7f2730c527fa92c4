"""Adjusted exponential moving averages as window queries.

For span ``s`` the decay is ``r = 1 - 2 / (s + 1)`` and the adjusted mean at row ``t`` is
``sum_k r^k x[t-k] / sum_k r^k`` over the non-NULL values up to ``t`` (the value ``k`` rows
back weighs ``r^k``). Spark SQL has no such function, and the textbook form
``sum(x r^-i) / sum(r^-i)`` overflows after a few thousand rows. So rows are cut into blocks
of ``L`` rows per series: inside a block the weights are ``r^-j`` for the offset ``j`` and
stay finite, and each row adds the end sums of the last two earlier blocks that hold a value,
decayed by their true distance. Values further back lie more than a whole block behind those and
weigh less than ``r^L < e^-37`` beside them, which is below double precision.

Everything runs as built-in window aggregates inside whole-stage code generation:
no Python worker, no extra shuffle beyond the one on the series key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions import windows as w


# r^L must fall below e^-37 (double precision) and r^-L * |x| must stay finite.
_MIN_EXPONENT = 37.0
_MAX_EXPONENT = 600.0

POSITION = "_pos"


def decay(span: float) -> float:
    """The per-row decay ``r`` of an adjusted EMA with the given span."""
    if span < 1:
        raise ValueError(f"span must be at least 1, got {span}")
    return 1.0 - 2.0 / (span + 1.0)


def block_groups(rates: Sequence[float]) -> list[tuple[int, list[int]]]:
    """Group decay rates that can share one block length; returns (L, indices) pairs."""
    order = sorted(range(len(rates)), key=lambda i: -math.log(rates[i]))
    groups: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for idx in order:
        trial = current + [idx]
        slowest = min(-math.log(rates[i]) for i in trial)
        fastest = max(-math.log(rates[i]) for i in trial)
        length = math.ceil(_MIN_EXPONENT / slowest)
        if length * fastest <= _MAX_EXPONENT:
            current = trial
        else:
            groups.append((math.ceil(_MIN_EXPONENT / min(-math.log(rates[i]) for i in current)), current))
            current = [idx]
    if current:
        groups.append((math.ceil(_MIN_EXPONENT / min(-math.log(rates[i]) for i in current)), current))
    return groups


def with_position(df: DataFrame, by: str | Sequence[str] = "symbol", order: str | Sequence[str] = "date",
                  name: str = POSITION) -> DataFrame:
    """Add the 0-based row position of each row within its series."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.row_number().over(w.series(by, order)) - 1)


def shared_block(spans: Sequence[float]) -> int | None:
    """One block length valid for every span, or None when no single length fits them all."""
    groups = block_groups([decay(s) for s in spans if decay(s) > 0])
    return groups[0][0] if len(groups) == 1 else None


def with_ema(df: DataFrame, specs: Mapping[str, tuple[Column | str, float]],
             by: str | Sequence[str] = "symbol", order: str | Sequence[str] = "date",
             keep_position: bool = False, block: int | None = None) -> DataFrame:
    """Add one adjusted-EMA column per ``name -> (input, span)`` entry.

    NULL inputs are skipped (they add weight to neither sum), so a series that starts
    with NULLs starts its mean at the first value. The result is NULL only before the
    first non-NULL input.

    ``block`` fixes the block length (see ``shared_block``); stacked calls that share it,
    such as an EMA of an EMA, reuse one sort of the series by (block, date).
    """
    keys = [by] if isinstance(by, str) else list(by)
    names = list(specs)
    inputs = [F.col(x) if isinstance(x, str) else x for x, _ in specs.values()]
    spans = [s for _, s in specs.values()]
    had_position = POSITION in df.columns
    df = with_position(df, keys, order)
    pos = F.col(POSITION)

    simple = [i for i, s in enumerate(spans) if decay(s) == 0.0]
    if simple:
        df = df.withColumns({names[i]: inputs[i].cast("double") for i in simple})
    rest = [i for i in range(len(names)) if i not in simple]
    rates = [decay(spans[i]) for i in rest]

    if block is not None and rest:
        slow = min(-math.log(r) for r in rates)
        fast = max(-math.log(r) for r in rates)
        if block < math.ceil(_MIN_EXPONENT / slow) or block * fast > _MAX_EXPONENT:
            raise ValueError(f"block length {block} does not fit spans {[spans[i] for i in rest]}")
        plan = [(block, list(range(len(rest))))]
    else:
        plan = block_groups(rates) if rest else []
    for length, members in plan:
        block = f"_blk{length}"
        offset = (pos % F.lit(length)).cast("double")
        if block not in df.columns:
            df = df.withColumn(block, F.floor(pos / F.lit(length)))
        inner = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        local_cols: dict[str, Column] = {}
        for m in members:
            i = rest[m]
            lr = math.log(rates[m])
            x = inputs[i].cast("double")
            grow = F.exp(-offset * F.lit(lr))
            shrink = F.exp(offset * F.lit(lr))
            local_cols[f"_n_{names[i]}"] = shrink * F.coalesce(F.sum(x * grow).over(inner), F.lit(0.0))
            local_cols[f"_d_{names[i]}"] = shrink * F.coalesce(
                F.sum(F.when(x.isNotNull(), grow)).over(inner), F.lit(0.0))
        df = df.withColumns(local_cols)
        # Ordering by (block, date) is the date order; it reuses the block windows' sort.
        orders = [order] if isinstance(order, str) else list(order)
        prev = Window.partitionBy(*keys).orderBy(block, *orders).rowsBetween(Window.unboundedPreceding, -1)
        is_end = offset == F.lit(float(length - 1))
        ends: dict[str, Column] = {}
        out_cols: dict[str, Column] = {}
        for m in members:
            i = rest[m]
            lr = math.log(rates[m])
            n, d = F.col(f"_n_{names[i]}"), F.col(f"_d_{names[i]}")

            def joined(last: Column) -> tuple[Column, Column]:
                """This row's sums plus those at the end of an earlier block."""
                gap = (pos - last["pos"]).cast("double")
                weight = F.exp(gap * F.lit(lr))
                return (n + F.coalesce(weight * last["n"], F.lit(0.0)), d + F.coalesce(weight * last["d"], F.lit(0.0)))

            held = is_end & (d > 0)
            own = F.last(F.when(held, F.struct(pos.alias("pos"), n.alias("n"), d.alias("d"))), ignorenulls=True).over(prev)
            num, den = joined(own)
            ends[f"_e_{names[i]}"] = F.when(held, F.struct(pos.alias("pos"), num.alias("n"), den.alias("d")))
            last = F.last(f"_e_{names[i]}", ignorenulls=True).over(prev)
            num, den = joined(last)
            # Without a value in this block the mean stays as it was, however long ago that is.
            out_cols[names[i]] = F.when(d > 0, num / den).otherwise(last["n"] / last["d"])
        df = df.withColumns(ends).withColumns(out_cols).drop(*local_cols, *ends)
        if not keep_position:
            df = df.drop(block)
    if not keep_position and not had_position:
        df = df.drop(POSITION)
    return df


def drop_helpers(df: DataFrame) -> DataFrame:
    """Remove the position and block columns kept between stacked EMA calls."""
    return df.drop(POSITION, *[c for c in df.columns if c.startswith("_blk")])
