"""The clean bars as later jobs and applications find them again.

A stored version keeps the list of the landed files that it was made from. A job that finds the same
files takes the stored bars and reads no prices. New files alone are cleaned and merged: the latest
fetch of a bar is a maximum, so merging it with the stored winner gives what one ingest of everything
would. Changed or removed files make the bars anew, since a bar's former winner may have come from them.

Bars are grouped by a hash of their symbol, one folder per group. A merge writes only the groups whose
symbols are in the new files; the new version takes the folders of the other groups from the last one.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.session import home_dir
from candlekit.sources import landed, store

#: Raised whenever the cleaning rules or the layout change, so that older copies are not read.
FORMAT = 1
GROUPS = 32
FILE = ["path", "length", "modified"]


def root(spark: SparkSession, landed_path: str) -> str:
    """Where the bars of one landing folder are stored."""
    digest = hashlib.sha1(landed_path.rstrip("/").encode()).hexdigest()[:16]
    return f"{home_dir(spark)}/bars-{FORMAT}/{digest}"


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and modification time of every landed file; no file is opened."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        "path", "length", F.col("modificationTime").alias("modified"))


def _state(files: DataFrame) -> str:
    """A short name for a list of files, whatever its order."""
    own = F.xxhash64(*FILE)
    row = files.agg(F.count("*"), F.coalesce(F.sum(own.cast("decimal(38,0)")), F.lit(0)), F.coalesce(F.bit_xor(own), F.lit(0))).first()
    return hashlib.sha1(repr([int(x) for x in row]).encode()).hexdigest()[:16]


def _write(spark: SparkSession, rows: DataFrame, version: str) -> None:
    # Partition p of a hash partitioning by symbol holds only groups equal to p modulo GROUPS, so each
    # task writes one file, and a large group is spread over several tasks.
    tasks = GROUPS * max(1, math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / GROUPS))
    (landed.latest_per_bar(rows).withColumn("group", F.pmod(F.hash("symbol"), F.lit(GROUPS)))
     .repartition(tasks, "symbol").sortWithinPartitions("group", "symbol", "date")
     .write.partitionBy("group").parquet(f"{version}/bars"))


def _parts(spark: SparkSession, version: str) -> dict[str, str]:
    """Folder of each group of a version."""
    return {r.group: r.folder for r in spark.read.schema("group string, folder string").json(f"{version}/parts").collect()}


def current_version(spark: SparkSession, landed_path: str) -> str:
    """The complete version that holds exactly what is landed now, stored first if there is none."""
    home, files = root(spark, landed_path), landed_files(spark, landed_path)
    state = _state(files)
    last = store.complete_version(spark, home, newest=True)
    if last and last.endswith(state):
        return last
    parts, new = {}, None
    if last:
        known = spark.read.parquet(f"{last}/files")
        if known.join(files, FILE, "left_anti").isEmpty():
            new = [r.path for r in files.join(known, FILE, "left_anti").select("path").collect()]
            parts = _parts(spark, last)
    version = store.new_version(home, state)
    reader = spark.read.schema(schemas.LANDED_BARS)
    rows = landed.accepted_rows(reader.parquet(landed_path) if new is None else reader.option(
        "basePath", landed_path).parquet(*new))
    if parts:
        touched = rows.select(F.pmod(F.hash("symbol"), F.lit(GROUPS)).cast("string").alias("group")).distinct()
        old = [parts[r.group] for r in touched.collect() if r.group in parts]
        if old:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*old))
    _write(spark, rows, version)
    written = {f.rsplit("=", 1)[1]: f for f in store.folders(spark, f"{version}/bars")}
    spark.createDataFrame(list((parts | written).items()), "group string, folder string").coalesce(1).write.json(f"{version}/parts")
    files.write.parquet(f"{version}/files")
    # Files that landed while this ran are not in the list that named the version.
    if _state(spark.read.parquet(f"{version}/files")) == state:
        store.mark_complete(spark, version)
        return version
    return current_version(spark, landed_path)


def read_bars(spark: SparkSession, landed_path: str) -> DataFrame:
    """The clean bars of everything landed under ``landed_path``."""
    parts = _parts(spark, current_version(spark, landed_path))
    if not parts:
        return spark.createDataFrame([], schemas.BARS)
    return spark.read.schema(schemas.BARS).parquet(*parts.values())
