"""The forest on all symbols' rows whose trees grow together."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlekit.operators import models as mdl
from candlekit.session import scratch_path


def test_jobs_do_not_grow_with_trees_and_partitions_have_no_say(spark):
    rows = spark.range(3000).select(
        F.lit("S").alias("symbol"), F.col("id").alias("date"), F.rand(1).alias("a"), F.rand(2).alias("b")).withColumn(
        "label_index", ((F.col("a") > 0.5) == (F.col("b") > 0.3)).cast("double")).localCheckpoint()

    def run(rows, trees, group):
        spark.sparkContext.setJobGroup(group, group)
        got = tuple(mdl.oob_accuracy(rows, ["a", "b"], trees=trees).first())
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return got, jobs

    few, jobs = run(rows, 5, "few-trees")
    many, more_jobs = run(rows, 40, "many-trees")
    assert jobs == more_jobs
    assert many[0] > 0.95 and many[1] == 3000 and few[1] < 3000
    assert run(rows.repartition(3, "b"), 40, "other-partitions")[0] == many


@pytest.fixture(scope="module")
def planted(spark):
    return spark.range(3000).select(F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("c")).withColumn(
        "label_index", F.when(F.col("a") > 0.6, 2.0).when(F.col("b") > 0.5, 1.0).otherwise(0.0)).localCheckpoint()


def test_fitted_forest_learns_and_comes_back_the_same(spark, planted):
    inputs = ["a", "b", "c"]
    forest = mdl.fit_ternary(planted, inputs, trees=20)
    again = mdl.fit_ternary(planted.repartition(5, "b"), inputs, trees=20)
    assert (forest.shares == again.shares).all()
    path = scratch_path(spark, "forest-test")
    forest.save(path)
    scored, loaded = (mdl.score_ternary(f, planted).toPandas() for f in (forest, mdl.load_model(spark, path)))
    assert scored.equals(loaded)
    assert (scored["prediction"] == scored["label_index"]).mean() > 0.9
    assert (scored["p_down"] + scored["p_flat"] + scored["p_up"]).to_numpy() == pytest.approx(1)
    ranks = {r.feature: r["rank"] for r in mdl.importances(forest, inputs, spark).collect()}
    assert ranks["c"] == 3 and sum(forest.importance) == pytest.approx(1)
    assert all(len(set(f[s < 255])) <= 2 for f, s in zip(forest.feature, forest.split))  # each tree has two of the inputs
