"""Quality laws of the model jobs on the sf0.01 tables. Prices there are random walks, so
next-day accuracy far from chance would mean look-ahead."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlekit.plans import models
from candlekit.plans.common import CUTOFF, bars


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def forest(spark, mid):
    return models.fit_forest(spark, mid).cache()


def test_forest_is_near_chance_and_consistent(forest):
    stats = forest.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
                       F.min("score"), F.max("score")).first()
    assert 0.45 <= stats.acc <= 0.55
    assert 0.0 <= stats[1] <= stats[2] <= 1.0
    assert forest.where(((F.col("score") > 0.5) & (F.col("prediction") != 1)) |
                        ((F.col("score") < 0.5) & (F.col("prediction") != -1))).count() == 0
    assert forest.where(F.col("date") < F.lit(CUTOFF).cast("date")).count() == 0


def test_stored_model_scores_match(spark, mid, forest):
    reloaded = models.save_and_score_model(spark, mid)
    a = {(r.symbol, r.date): (r.prediction, r.score) for r in forest.collect()}
    b = {(r.symbol, r.date): (r.prediction, r.score) for r in reloaded.collect()}
    assert a == b
    classified = models.classify(spark, mid).where(F.col("split") == "test")
    c = {(r.symbol, r.date): (r.prediction, r.score) for r in classified.collect()}
    assert {k: c[k] for k in a} == b


def test_ternary_forest_beats_majority_floor(spark, mid):
    df = models.fit_forest_ternary(spark, mid).cache()
    n = df.count()
    acc = df.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = df.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert acc >= majority - 0.05
    bad = df.where(F.abs(F.col("p_down") + F.col("p_flat") + F.col("p_up") - 1) > 1e-9).count()
    assert bad == 0


def test_forecaster_beats_one_and_a_half_naive(spark, mid):
    fc = models.fit_forecaster(spark, mid)
    prev = bars(spark, mid, []).select("symbol", "date", F.lag("close").over(
        Window.partitionBy("symbol").orderBy("date")).alias("prev"))
    joined = fc.join(prev, ["symbol", "date"])
    row = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("close"))).alias("mae"),
                     F.avg(F.abs(F.col("prev") - F.col("close"))).alias("naive")).first()
    assert row.mae <= 1.5 * row.naive


def test_out_of_bag_accuracy_is_near_chance(spark, mid):
    row = models.oob_score(spark, mid).first()
    assert 0.45 <= row.oob_accuracy <= 0.55
    train_rows = models.prepared_forest_rows(spark, mid).where(F.col("split") == "train").count()
    assert 0 < row.n_rows <= train_rows
