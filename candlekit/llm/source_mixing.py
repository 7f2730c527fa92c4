"""Mixes documents of many sources in given proportions, evenly spread over the whole stream.

Every source gets a share of the words. A golden-ratio sequence of points, which fills the unit
interval evenly at every length, runs through the cumulative shares and names the source of each
slot of the stream. The k-th slot of a source takes the k-th block of that source's shuffled
documents, laid end to end and started over when they run out. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit.llm.storage import stored
from candlekit.llm.words import WORD_PATTERN

#: Sources in order of their names weigh 1, 2, 3, 1, 2, 3 ... unless the caller says otherwise.
WEIGHTS = (1, 2, 3)
#: A source is repeated at most so often.
MAX_REPEATS = 3
BLOCK_WORDS = 512
GOLDEN = 0.6180339887498949
CELLS = 4096
#: Rows that one ordered window handles; longer sequences are split and their totals added.
RUN_ROWS = 1 << 12


def word_count(text: Column) -> Column:
    """Words of a whole text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Words that each source should give: one row per source with ``size`` words.

    All words are shared out by weight. A source's target stops at ``MAX_REPEATS`` times its size
    and the excess goes to the others by weight, until none is above. With sources ordered by the
    level at which they stop, that level is the first one not reached.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "rank", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int")))
    most = F.col("source_size") * MAX_REPEATS
    order = Window.orderBy(most / F.col("weight"), "rank")
    upto, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum(most).over(upto), F.lit(0))) / F.sum("weight").over(rest)
    levels = sources.withColumn("level", level)
    reached = F.min(F.when(most / F.col("weight") >= F.col("level"), F.struct(most / F.col("weight"), F.col("rank"), F.col(
        "level").alias("level")))).over(all_rows)["level"]
    return levels.withColumn("level", reached).select(
        "source", "source_size", "rank", F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _running(df: DataFrame, keys: list[str], run: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over earlier rows of the same keys, ordered by ``run``, then ``order``.

    No task orders more than one run: totals of runs are summed on their own.
    """
    valued = df.withColumn("_v", value)
    totals = valued.groupBy(*keys, run).agg(F.sum("_v").alias("_t")).withColumn(
        "_before", F.sum("_t").over(Window.partitionBy(*keys).orderBy(run)) - F.col("_t")).drop("_t")
    inside = Window.partitionBy(*keys, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return valued.withColumn("_own", F.sum("_v").over(inside) - F.col("_v")).join(totals, [*keys, run]).withColumn(
        name, F.col("_before") + F.col("_own")).drop("_v", "_own", "_before")


def schedule(targets: DataFrame, total: int) -> DataFrame:
    """(rank, turn, slot): the source of every slot, and how many slots it had before."""
    spark = targets.sparkSession
    slots = max(1, -(-total // BLOCK_WORDS))
    ends = targets.where("target > 0").withColumn("high", F.sum("target").over(Window.orderBy("rank")) / F.lit(
        max(total, 1))).withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("rank")), F.lit(0.0)))
    last = F.max("rank").over(Window.partitionBy(F.lit(0)))
    ends = ends.withColumn("high", F.when(F.col("rank") == last, F.lit(2.0)).otherwise(F.col("high")))
    cells = ends.select("rank", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS)))).alias("cell"))
    point = (F.col("id") + 1) * GOLDEN
    points = spark.range(slots).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("u")).withColumn(
        "cell", F.floor(F.col("u") * CELLS))
    named = points.join(cells, "cell").where("u >= low and u < high").select("rank", "slot")
    # a source too small for a slot of its own gets one at the end
    missed = targets.where("target > 0").join(named, "rank", "left_anti").select(
        "rank", (F.col("rank") + slots).cast("long").alias("slot"))
    named = named.unionByName(missed).withColumn("run", F.floor(F.col("slot") / RUN_ROWS))
    return _running(named, ["rank"], "run", ["slot"], F.lit(1).cast("long"), "turn").select("rank", "turn", "slot")


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mixed stream, and every document with what the stream takes of it.

    Reads ``doc_id``, ``text`` and ``source`` and ignores other columns. The stream has a row for
    each piece of a document in a slot: ``slot``, ``doc_id``, ``from_word`` and ``to_word``
    (exclusive). The second table has one row per input row: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` and ``taken`` (words in the stream, repeats counted). A NULL source
    is a source of its own, the last one; texts without words take part with size 0; no rows give
    no rows. Equal input gives equal output.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias(
        "size")), "sizes")
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = stored(source_targets(sized), "targets")
    turns = schedule(targets, total)
    length = F.round("target").cast("long")
    shape = targets.join(turns.groupBy("rank").agg(F.count("*").alias("slots")), "rank", "left").withColumn(
        "length", length).withColumn("block", F.greatest(F.ceil(F.col("length") / F.coalesce("slots", F.lit(1))), F.lit(1)))
    placed = sized.join(shape, sized.source.eqNullSafe(shape.source)).select(
        "doc_id", "size", "source_size", "target", "rank", "length", "block",
        F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(-(-rows // RUN_ROWS) or 1)).alias("run"),
        F.xxhash64("doc_id").alias("shuffled"))
    placed = stored(_running(placed, ["rank"], "run", ["shuffled", "doc_id", "size"], F.col("size"), "start").withColumn(
        "row", F.monotonically_increasing_id()), "placed")
    lap = placed.select("*", F.explode(F.array(*map(F.lit, range(MAX_REPEATS)))).alias("lap")).withColumn(
        "a", F.col("start") + F.col("lap") * F.col("source_size")).withColumn(
        "b", F.least(F.col("a") + F.col("size"), F.col("length"))).where("b > a")
    pieces = lap.withColumn("turn", F.explode(F.sequence(F.expr("a div block"), F.expr("(b - 1) div block")))).withColumn(
        "x", F.greatest("a", F.col("turn") * F.col("block"))).withColumn(
        "y", F.least("b", (F.col("turn") + 1) * F.col("block")))
    stream = pieces.join(turns, ["rank", "turn"]).select(
        "slot", "row", "doc_id", (F.col("x") - F.col("a")).alias("from_word"), (F.col("y") - F.col("a")).alias("to_word"))
    taken = stream.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return stream.drop("row"), placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
