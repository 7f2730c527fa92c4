"""Model jobs: the pooled up/down forest, the three-class forest, the random search, scoring
with a stored model, importances, out-of-bag accuracy and the window forecaster."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.operators import features as feat, forecasts as fc, labels, models as mdl
from candlekit.operators.pooled_forests import Forest
from candlekit.plans.common import CUTOFF, bars, bars_tag
from candlekit.plans.training import scaled_closes
from candlekit.session import exists, home_dir, scratch_path
from candlekit.sources import store

OHLC = feat.OHLC_INPUTS
CLOSE = feat.CLOSE_INPUTS
Model = Forest | PipelineModel


def model_root(spark: SparkSession, folder: str, name: str) -> str:
    """Folder of the stored versions of model ``name`` fitted on ``folder``."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{home_dir(spark)}/models/{name}-{digest}"


def save_model(spark: SparkSession, model: Model, folder: str, name: str) -> str:
    """Store ``model`` as a new version, named after the state of the bars that it was fitted on, and
    mark it complete; returns its path."""
    path = store.new_version(model_root(spark, folder, name), bars_tag(spark, folder))
    model.save(f"{path}/model")
    store.mark_complete(spark, path)
    return f"{path}/model"


def stored_model_path(spark: SparkSession, folder: str, name: str, any_bars: bool = False) -> str | None:
    """Path of the newest complete version of model ``name`` fitted on the bars as they are now, or
    with ``any_bars`` on an earlier state of them, if there is one."""
    tag = "" if any_bars else bars_tag(spark, folder)
    version = store.complete_version(spark, model_root(spark, folder, name), newest=True, tag=tag)
    return None if version is None else f"{version}/model"


def stored_model(spark: SparkSession, folder: str, name: str, fit: Callable[[SparkSession, str], Model],
                 any_bars: bool = False) -> Model:
    """The stored model ``name`` (see ``stored_model_path``), fitted and stored first if there is none."""
    path = stored_model_path(spark, folder, name, any_bars)
    return mdl.load_model(spark, path) if path else fit(spark, folder)


def labelled_features(bars_df: DataFrame) -> DataFrame:
    """Feature set 1 with the next-day direction as ``label``."""
    return labels.direction_binary(feat.features_ohlc(bars_df)).withColumnRenamed("direction_next_day", "label")


def split_and_scale(df: DataFrame, cutoff: str = CUTOFF, folds: int = 0, scaled: Sequence[str] = mdl.PER_SYMBOL_SCALED) -> DataFrame:
    """``labelled_features`` split by date, symbol-scale inputs scaled per symbol on train rows,
    incomplete rows dropped. With ``folds`` > 0 only train rows come, with stratified, unshuffled
    cross-validation folds, assigned before incomplete rows are dropped."""
    df = labels.split_by_date(df, cutoff)
    extra = []
    if folds:
        df = df.where((F.col("split") == "train") & F.col("label").isNotNull())
        df = labels.assign_folds(df, folds, label="label")
        extra = ["fold"]
    df = mdl.scale_per_symbol(df, scaled)
    df = mdl.complete_rows(df, [*OHLC, "label"])
    return df.select("symbol", "date", "close", "split", *OHLC, "label", *extra,
                     mdl.binary_index("label").alias("label_index"))


def forest_rows(bars_df: DataFrame, cutoff: str = CUTOFF, folds: int = 0) -> DataFrame:
    """The rows that the up/down forest is fitted and tested on; see ``split_and_scale``."""
    return split_and_scale(labelled_features(bars_df), cutoff, folds)


def ternary_rows(bars_df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Feature set 2 with the next-day class as label, split and prepared like ``forest_rows``."""
    df = feat.features_close(bars_df)
    df = labels.direction_ternary(df).withColumnRenamed("class_next_day", "label")
    df = labels.split_by_date(df, cutoff)
    df = mdl.scale_per_symbol(df, mdl.PER_SYMBOL_SCALED)
    df = mdl.complete_rows(df, [*CLOSE, "label"])
    return df.select("symbol", "date", "close", "split", *CLOSE, "label",
                     F.col("label").cast("double").alias("label_index"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared folder and read it back: the fit and
    the scoring both read the stored rows instead of recomputing the feature pipeline, and
    the lineage after this point is short."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepared_forest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staged(forest_rows(bars(spark, folder, ["high", "low", "volume"])), "forest_rows")


def train_forest(spark: SparkSession, folder: str, trees: int = 100, seed: int = mdl.SEED,
                 rows: DataFrame | None = None) -> Forest:
    """Fit the pooled up/down forest on train rows and store it."""
    rows = rows if rows is not None else prepared_forest_rows(spark, folder)
    model = mdl.fit_binary(rows.where(F.col("split") == "train"), OHLC, trees, seed)
    save_model(spark, model, folder, "forest")
    return model


def stored_forest(spark: SparkSession, folder: str) -> Model:
    """The stored up/down forest of ``folder``, fitted first if none is stored yet."""
    return stored_model(spark, folder, "forest", train_forest)


def _scored_test(model: Model, rows: DataFrame, name: str) -> DataFrame:
    test = rows.where(F.col("split") == "test")
    return mdl.score_binary(model, test).select(
        F.lit(name).alias("model"), "symbol", "date", F.col("label").cast("int").alias("label"), "prediction", "score")


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled 100-tree up/down forest fitted on train rows; every usable test row scored."""
    rows = prepared_forest_rows(spark, folder)
    return _scored_test(train_forest(spark, folder, rows=rows), rows, "forest")


def save_and_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the forest, then score the test rows with the model loaded back from storage."""
    rows = prepared_forest_rows(spark, folder)
    train_forest(spark, folder, rows=rows)
    reloaded = mdl.load_model(spark, stored_model_path(spark, folder, "forest"))
    return _scored_test(reloaded, rows, "forest")


def classify(spark: SparkSession, folder: str) -> DataFrame:
    """Score every bar with complete inputs (train and test) with the stored up/down forest."""
    model = stored_forest(spark, folder)
    df = feat.features_ohlc(bars(spark, folder, ["high", "low", "volume"]))
    df = labels.with_boundary(labels.split_by_date(df, CUTOFF, drop_boundary=False), CUTOFF)
    # Same scaler rows as the fit: train rows without the boundary row.
    df = mdl.scale_per_symbol(df, mdl.PER_SYMBOL_SCALED, fit_on=(F.col("split") == "train") & ~F.col("boundary"))
    df = mdl.complete_rows(df, OHLC)
    scored = mdl.score_binary(model, df)
    return scored.select("symbol", "date", F.when(~F.col("boundary"), F.col("split")).alias("split"),
                         "prediction", "score")


def train_ternary(spark: SparkSession, folder: str, trees: int = 100, seed: int = mdl.SEED,
                  rows: DataFrame | None = None) -> Forest:
    """Fit the three-class forest on train rows and store it."""
    rows = rows if rows is not None else staged(ternary_rows(bars(spark, folder, ["volume"])), "ternary_rows")
    model = mdl.fit_ternary(rows.where(F.col("split") == "train"), CLOSE, trees, seed)
    save_model(spark, model, folder, "ternary_forest")
    return model


def fit_forest_ternary(spark: SparkSession, folder: str, trees: int = 100, seed: int = mdl.SEED) -> DataFrame:
    """100-tree, depth-6 three-class forest on 80% row and feature samples; test rows scored."""
    rows = staged(ternary_rows(bars(spark, folder, ["volume"])), "ternary_rows")
    scored = mdl.score_ternary(train_ternary(spark, folder, trees, seed, rows), rows.where(F.col("split") == "test"))
    return scored.select(F.lit("ternary_forest").alias("model"), "symbol", "date", F.col("label").cast("int").alias("label"),
                         "prediction", "p_down", "p_flat", "p_up")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each of the six inputs in the stored up/down forest."""
    return mdl.importances(stored_forest(spark, folder), OHLC, spark)


def cumulative_importance(spark: SparkSession, folder: str, cutoff: float = 0.95) -> DataFrame:
    """Importances by rank with their running total and the set needed to reach 95%."""
    return mdl.cumulative(feature_importance(spark, folder), cutoff).select(
        "feature", "importance", "rank", "cumulative", "needed")


def oob_score(spark: SparkSession, folder: str, trees: int = 100) -> DataFrame:
    """Out-of-bag accuracy of a 100-tree bootstrap forest on the train rows."""
    train = prepared_forest_rows(spark, folder).where(F.col("split") == "train")
    return mdl.oob_accuracy(train, OHLC, trees=trees)


def forecaster_windows(spark: SparkSession, folder: str, cutoff: str = CUTOFF, n: int = fc.LOOKBACK) -> DataFrame:
    return staged(fc.lookback(scaled_closes(bars(spark, folder, []), cutoff), "scaled", n), "forecaster_windows")


def train_forecaster(spark: SparkSession, folder: str, cutoff: str = CUTOFF, n: int = fc.LOOKBACK,
                     windows: DataFrame | None = None) -> PipelineModel:
    """Fit the linear forecaster on train windows and store it."""
    windows = windows if windows is not None else forecaster_windows(spark, folder, cutoff, n)
    train = windows.where((F.col("date") < F.lit(cutoff).cast("date")) & (F.col("_k") == n))
    # Every row before a train row is a train row, so train windows never see test prices.
    model = mdl.fit_linear_forecaster(train.select("x", "y"))
    save_model(spark, model, folder, "forecaster")
    return model


def fit_forecaster(spark: SparkSession, folder: str, cutoff: str = CUTOFF, n: int = fc.LOOKBACK) -> DataFrame:
    """Linear forecaster of the next scaled close from the previous 26; test forecasts as prices."""
    windows = forecaster_windows(spark, folder, cutoff, n)
    model = train_forecaster(spark, folder, cutoff, n, windows)
    # A symbol without train rows has no scaler; its windows keep their rows, with a NULL forecast.
    test = windows.where((F.col("date") >= F.lit(cutoff).cast("date")) & (F.col("_k") == n))
    out = fc.invert_minmax(mdl.forecast_windows(model, test), "forecast_scaled", "forecast")
    return out.select(F.lit("linear").alias("model"), "symbol", "date", "close", "forecast")


# Search space of the forest random search (per-split feature choices, depth None = unlimited).
TREE_COUNTS = list(range(200, 2000, 200))
MAX_FEATURES = ["all", "sqrt", "log2"]
MAX_DEPTHS = list(range(10, 110, 10)) + [None]
MIN_SPLITS = [2, 5, 10, 20, 30, 40]
MIN_LEAVES = [1, 2, 7, 12, 14, 16, 20]
BOOTSTRAP = [True, False]


def draw_candidates(n: int = 100, seed: int = 42) -> list[dict]:
    """``n`` settings drawn with a fixed seed from the search space (a small driver-side list)."""
    rng = random.Random(seed)
    return [{"candidate": i, "trees": rng.choice(TREE_COUNTS), "max_features": rng.choice(MAX_FEATURES),
             "max_depth": rng.choice(MAX_DEPTHS), "min_split": rng.choice(MIN_SPLITS),
             "min_leaf": rng.choice(MIN_LEAVES), "bootstrap": rng.choice(BOOTSTRAP)} for i in range(n)]


def _forest_for(candidate: dict, inputs) -> "mdl.Pipeline":
    features = {"all": "all", "sqrt": "sqrt", "log2": "log2"}[candidate["max_features"]]
    # MLlib grows trees at most 30 deep; "unlimited" and deeper settings use that cap. It has
    # no minimum-rows-to-split setting, so only the per-leaf minimum is applied.
    depth = 30 if candidate["max_depth"] is None else min(int(candidate["max_depth"]), 30)
    return mdl.forest_pipeline(inputs, trees=int(candidate["trees"]), max_depth=depth,
                               bootstrap=bool(candidate["bootstrap"]), features=features,
                               min_leaf=int(candidate["min_leaf"]))


def cross_validated(data: DataFrame, candidate: dict, folds: int = 3, inputs=OHLC) -> float:
    """Mean accuracy on each held-out fold of a forest fitted on the others; one number per fit reaches the driver."""
    accs = []
    for k in range(folds):
        model = _forest_for(candidate, inputs).fit(data.where(F.col("fold") != k))
        held = mdl.score_binary(model, data.where(F.col("fold") == k))
        accs.append(held.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0])
    return float(sum(accs) / len(accs))


def search_forest(rows: DataFrame, candidates: list[dict], folds: int = 3, parallelism: int = 4,
                  inputs=OHLC) -> tuple[DataFrame, PipelineModel]:
    """Cross-validated accuracy of each candidate (train on the other folds, score the held-out
    one), then the best candidate (ties to the lower number) refitted on all rows.

    ``rows`` needs the inputs, ``label_index`` and ``fold``. Fits run as concurrent Spark
    jobs; only the per-candidate accuracies (one number per fit) reach the driver.
    """
    spark = rows.sparkSession
    data = mdl.spread(rows).persist()

    def evaluate(candidate: dict) -> dict:
        return {**candidate, "cv_accuracy": cross_validated(data, candidate, folds, inputs)}

    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(evaluate, candidates))
    best = max(results, key=lambda r: (r["cv_accuracy"], -r["candidate"]))
    refit = _forest_for(best, inputs).fit(data)
    data.unpersist()
    table = spark.createDataFrame(
        [(r["candidate"], r["trees"], r["max_features"], r["max_depth"], r["min_split"], r["min_leaf"],
          r["bootstrap"], r["cv_accuracy"], r["candidate"] == best["candidate"]) for r in results],
        "candidate int, trees int, max_features string, max_depth int, min_split int, min_leaf int, "
        "bootstrap boolean, cv_accuracy double, is_best boolean")
    return table, refit


def tune_forest(spark: SparkSession, folder: str, n_iter: int = 100, seed: int = 42) -> DataFrame:
    """Random search over forest settings with 3-fold cross-validated accuracy; the best is
    refitted on all train rows and stored."""
    rows = forest_rows(bars(spark, folder, ["high", "low", "volume"]), folds=3)
    table, refit = search_forest(rows, draw_candidates(n_iter, seed))
    save_model(spark, refit, folder, "forest_tuned")
    return table


SCORES = ("candidate int, trees int, max_features string, max_depth int, min_split int, min_leaf int, bootstrap boolean, "
          "trees_fitted long, round int, cv_accuracy double")


def next_round(candidates: list[dict], scored: set[int], budget: int, folds: int = 3) -> list[dict]:
    """The further candidates, in number order, whose trees fit the budget together; at least one."""
    left = [c for c in candidates if c["candidate"] not in scored]
    costs = accumulate(folds * c["trees"] for c in left)
    return [c for i, (c, cost) in enumerate(zip(left, costs)) if i == 0 or cost <= budget]


def search_round(rows: DataFrame, log: str, candidates: list[dict], budget: int, folds: int = 3) -> DataFrame | None:
    """Score one more round of candidates; returns the score log once all are scored, else None.

    Each score is added to the table at ``log`` as soon as it is known, so a stopped round loses none, and
    the next call, also in a later application, goes on behind them.
    """
    spark = rows.sparkSession

    def known() -> DataFrame:
        return spark.read.schema(SCORES).parquet(log) if exists(spark, log) else spark.createDataFrame([], SCORES)

    last, scored = known().agg(F.coalesce(F.max("round"), F.lit(0)), F.collect_set("candidate")).first()
    wanted = next_round(candidates, set(scored), budget, folds)
    if wanted:
        data = mdl.spread(rows).persist()
        for c in wanted:
            row = {**c, "trees_fitted": folds * c["trees"], "round": last + 1, "cv_accuracy": cross_validated(data, c, folds)}
            spark.createDataFrame([row], SCORES).coalesce(1).write.mode("append").parquet(log)
        data.unpersist()
    return known().dropDuplicates(["candidate"]) if len(wanted) + len(scored) >= len(candidates) else None


def tune_forest_budget(spark: SparkSession, folder: str, budget: int = 50_000, candidates: list[dict] | None = None) -> DataFrame:
    """The forest search in rounds of at most ``budget`` trees, resumed from stored scores until every
    candidate has one; the best, ties to the lower number, is refitted on all train rows and stored."""
    candidates = candidates or [{**c, "candidate": c["candidate"] + 1} for c in draw_candidates()]
    rows = staged(forest_rows(bars(spark, folder, ["high", "low", "volume"]), folds=3), "search_rows")
    settings = hashlib.sha1(repr(candidates).encode()).hexdigest()[:16]
    log = f"{model_root(spark, folder, 'forest_search')}/{bars_tag(spark, folder)}-{settings}"
    while (scores := search_round(rows, log, candidates, budget)) is None:
        pass
    best = scores.orderBy(F.desc("cv_accuracy"), "candidate").first().asDict()
    name = f"forest_best-{settings}"
    if stored_model_path(spark, folder, name) is None:
        save_model(spark, _forest_for(best, OHLC).fit(mdl.spread(rows)), folder, name)
    return scores.withColumn("is_best", F.col("candidate") == best["candidate"])
