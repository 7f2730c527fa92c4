"""Model invariants on made-up feature rows: a planted signal is learned, importances sum to
1, a reloaded model scores identically, out-of-bag accuracy stays a probability, and the
window forecaster recovers a linear rule."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from candlekit.operators import models as mdl
from candlekit.plans import models as pm
from candlekit.session import scratch_path

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(0)
    rows = []
    for i in range(1200):
        a, b, c = rnd.random(), rnd.random(), rnd.random()
        label = 1 if a > 0.5 else -1
        rows.append(("S%d" % (i % 3), i, "train" if i < 900 else "test", a, b, c, label))
    df = spark.createDataFrame(rows, "symbol string, t long, split string, a double, b double, c double, label int")
    return df.withColumn("label_index", mdl.binary_index("label"))


def test_planted_signal_is_learned(spark, planted):
    model = mdl.forest_pipeline(INPUTS, trees=20).fit(planted.where("split = 'train'"))
    scored = mdl.score_binary(model, planted.where("split = 'test'"))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95
    rows = scored.collect()
    assert all((r.prediction == 1) == (r.score > 0.5) for r in rows)
    imp = mdl.importances(model, INPUTS, spark).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert imp[0].feature == "a" and [r.rank for r in imp] == [1, 2, 3]
    cum = mdl.cumulative(mdl.importances(model, INPUTS, spark)).orderBy("rank").collect()
    assert cum[-1].cumulative == pytest.approx(1.0) and cum[0].needed


def test_reloaded_model_scores_identically(spark, planted):
    model = mdl.forest_pipeline(INPUTS, trees=10).fit(planted.where("split = 'train'"))
    path = scratch_path(spark, "model-test")
    model.write().overwrite().save(path)
    test = planted.where("split = 'test'")
    before = sorted((r.t, r.score) for r in mdl.score_binary(model, test).collect())
    after = sorted((r.t, r.score) for r in mdl.score_binary(PipelineModel.load(path), test).collect())
    assert before == after


def test_ternary_probabilities(spark, planted):
    df = planted.withColumn("label_index", F.when(F.col("a") > 0.66, 2.0).when(F.col("a") > 0.33, 1.0).otherwise(0.0))
    model = mdl.forest_pipeline(INPUTS, trees=10, bootstrap=False, subsampling=0.8, features="0.8").fit(df)
    for r in mdl.score_ternary(model, df).limit(50).collect():
        assert r.p_down + r.p_flat + r.p_up == pytest.approx(1.0)
        assert r.prediction == max(range(3), key=lambda k: (r.p_down, r.p_flat, r.p_up)[k])


def test_out_of_bag_accuracy(spark, planted):
    train = planted.where("split = 'train'").withColumn("date", F.col("t"))
    out = mdl.oob_accuracy(train, INPUTS, trees=12, parallelism=4).first()
    assert 0.9 < out.oob_accuracy <= 1.0 and 0 < out.n_rows <= 900


def test_poisson_weights_have_unit_mean(spark):
    df = spark.range(20000).select(mdl.poisson_weight(F.col("id"), 3, 0).alias("w"))
    stats = df.agg(F.avg("w"), F.avg((F.col("w") == 0).cast("double"))).first()
    assert stats[0] == pytest.approx(1.0, abs=0.03) and stats[1] == pytest.approx(0.3679, abs=0.02)


def test_linear_forecaster_recovers_rule(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(400):
        x = [rnd.random() for _ in range(26)]
        rows.append((x, sum(x) / 26.0))
    df = spark.createDataFrame(rows, "x array<double>, y double")
    model = mdl.fit_linear_forecaster(df)
    out = mdl.forecast_windows(model, df).collect()
    assert max(abs(r.forecast_scaled - r.y) for r in out) < 1e-6


def test_random_search_on_a_small_space(spark, planted):
    from candlekit.operators import labels
    rows = labels.assign_folds(planted.where("split = 'train'").withColumn("date", F.col("t")), 3, label="label")
    candidates = [dict(c, trees=5) for c in pm.draw_candidates(2, seed=1)]
    table, refit = pm.search_forest(rows, candidates, inputs=INPUTS, parallelism=2)
    got = table.orderBy("candidate").collect()
    assert len(got) == 2 and sum(r.is_best for r in got) == 1
    best = max(got, key=lambda r: (r.cv_accuracy, -r.candidate))
    assert best.is_best and 0 <= best.cv_accuracy <= 1
    assert refit.stages[-1].getNumTrees == 5


def test_candidates_are_seeded():
    assert pm.draw_candidates(5, 42) == pm.draw_candidates(5, 42)
    c = pm.draw_candidates(100, 42)
    assert all(200 <= x["trees"] <= 1800 and x["min_leaf"] in pm.MIN_LEAVES for x in c)


def test_symbols_listed_after_the_train_period_are_scaled_by_their_own_past(spark):
    rows = [("OLD", 1, "train", 0.0), ("OLD", 2, "train", 10.0), ("OLD", 3, "test", 5.0),
            ("NEW", 1, "test", 4.0), ("NEW", 2, "test", 8.0), ("NEW", 3, "test", 6.0), ("NEW", 4, "test", 100.0)]
    df = spark.createDataFrame(rows, "symbol string, date int, split string, obv double")
    got = {(r.symbol, r.date): r.obv for r in mdl.scale_per_symbol(df, ["obv"]).collect()}
    assert got == {("OLD", 1): 0.0, ("OLD", 2): 1.0, ("OLD", 3): 0.5,
                   ("NEW", 1): 0.0, ("NEW", 2): 1.0, ("NEW", 3): 0.5, ("NEW", 4): 1.0}
