"""The stored bars: reuse, merges and rebuilds, each equal to one ingest of everything landed."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from candlekit.plans import bars, models
from candlekit.plans.common import landed_path
from candlekit.session import scratch_path
from candlekit.sources import bar_store, landed, store


@pytest.fixture()
def folder(spark, small):
    """a landing folder with a third of the files."""
    path = scratch_path(spark, "landing")
    land(spark, small, path, 0)
    return path


def land(spark, small, folder, part, mode="append"):
    rows = spark.read.parquet(f"{small}/landed_bars.parquet").where(F.pmod(F.xxhash64("file_name"), F.lit(3)) == part)
    rows.coalesce(1).write.mode(mode).parquet(landed_path(folder))


def everything(spark, folder):
    return sorted(map(str, landed.ingest_bars(spark.read.parquet(landed_path(folder))).collect()))


def stored(spark, folder):
    return sorted(map(str, bars.stored_bars_reuse(spark, folder).collect()))


def test_new_files_are_merged_and_unchanged_ones_reused(spark, small, folder):
    assert stored(spark, folder) == everything(spark, folder)
    first = bar_store.current_version(spark, landed_path(folder))
    assert stored(spark, folder) == everything(spark, folder)
    assert bar_store.current_version(spark, landed_path(folder)) == first
    for part in (1, 2):
        land(spark, small, folder, part)
        assert stored(spark, folder) == everything(spark, folder)
    assert bar_store.current_version(spark, landed_path(folder)) != first


def test_a_merge_keeps_groups_without_new_symbols(spark, folder):
    first = bar_store.current_version(spark, landed_path(folder)).rsplit("/", 1)[1]
    one = spark.read.parquet(landed_path(folder)).where("close IS NOT NULL AND symbol IS NOT NULL").limit(1).withColumn(
        "fetched_at", F.lit("2030-01-01 00:00:00").cast("timestamp")).withColumn("close", F.lit(1.25))
    one.write.mode("append").parquet(landed_path(folder))
    assert stored(spark, folder) == everything(spark, folder)
    parts = bar_store._parts(spark, bar_store.current_version(spark, landed_path(folder)))
    assert sum(first in f for f in parts.values()) == len(parts) - 1


def test_removed_rows_leave_the_bars(spark, small, folder):
    before = stored(spark, folder)
    land(spark, small, folder, 1, "overwrite")
    assert stored(spark, folder) == everything(spark, folder) != before


def test_unfinished_versions_are_not_read(spark, folder):
    version = store.new_version(bar_store.root(spark, landed_path(folder)),
                                bar_store._state(bar_store.landed_files(spark, landed_path(folder))))
    spark.range(1).write.parquet(f"{version}/bars/group=0")
    assert stored(spark, folder) == everything(spark, folder)


def test_nothing_landed_gives_no_bars(spark, small):
    path = scratch_path(spark, "landing")
    spark.read.parquet(f"{small}/landed_bars.parquet").limit(0).write.parquet(landed_path(path))
    assert stored(spark, path) == []


def test_features_and_models_follow_the_bars(spark, small, folder):
    for part in (1, 2):
        land(spark, small, folder, part)
    assert bars.feature_store_job(spark, folder).count() == len(stored(spark, folder))
    models.train_forest(spark, folder, trees=2)
    old = models.stored_model_path(spark, folder, "forest")
    assert old and models.stored_model_path(spark, folder, "forest") == old
    land(spark, small, folder, 1, "overwrite")
    assert bars.feature_store_job(spark, folder).count() == len(stored(spark, folder))
    assert models.stored_model_path(spark, folder, "forest") is None
    assert models.stored_model_path(spark, folder, "forest", any_bars=True) == old


SECOND = """
import sys
from candlekit.plans import bars
from candlekit.plans.common import landed_path
from candlekit.session import build_session
from candlekit.sources import bar_store, landed
spark = build_session("local[2]", extra={"spark.candlekit.home": sys.argv[2]})
landed.accepted_rows = None  # an ingest would fail
print("found", bar_store.current_version(spark, landed_path(sys.argv[1])), bars.stored_bars_reuse(spark, sys.argv[1]).count())
"""


def test_a_second_application_finds_the_bars(spark, folder):
    from candlekit.session import home_dir
    n = bars.stored_bars_reuse(spark, folder).count()
    version = bar_store.current_version(spark, landed_path(folder))
    run = subprocess.run([sys.executable, "-c", SECOND, folder, home_dir(spark)], capture_output=True, text=True, timeout=300,
                         env=os.environ | {"PYTHONPATH": os.getcwd()})
    assert f"found {version} {n}" in run.stdout, run.stderr[-2000:]
