"""Model fitting and scoring on the pooled, distributed feature table.

One model is fitted across all symbols (not one per ticker); symbol-scale inputs (MACD and
OBV) are min-max scaled per symbol on train rows first, so a symbol's price level does not
leak into the trees. Class codes are mapped to MLlib's 0-based indices at the boundary and
back on output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekit.functions import windows as w
from candlekit.operators import forecasts as fc, pooled_forests
from candlekit.session import exists

SEED = 0
PER_SYMBOL_SCALED = ("macd", "obv")
# Rows that one task of an iterative fit goes through.
ROWS_PER_TASK = 100_000


def scale_per_symbol(df: DataFrame, columns: Sequence[str], train: str = "split",
                     fit_on: F.Column | None = None) -> DataFrame:
    """Min-max scale ``columns`` per symbol with ranges fitted on the train rows, or on the rows
    where ``fit_on`` holds (window aggregates on the symbol partitioning, so no join and no
    recomputation of the input).

    A symbol listed after the train period has no such rows. Each of its rows is scaled by the
    range of the test rows up to it, so no later row has a say.
    """
    is_train = (F.col(train) == "train") if fit_on is None else fit_on
    whole, so_far = Window.partitionBy("symbol"), w.running("symbol", "date")
    for c in columns:
        x = F.col(c).cast("double")
        lo, hi = (F.coalesce(f(F.when(is_train, x)).over(whole), f(F.when(F.col(train) == "test", x)).over(so_far),
                             f(x).over(so_far)) for f in (F.min, F.max))
        df = fc.scale_between(df.withColumns({"lo": lo, "hi": hi, "_v": x}), "_v", c).drop("lo", "hi", "_v")
    return df


def spread(df: DataFrame, keys: Sequence[str] = ("symbol", "date")) -> DataFrame:
    """Partition the rows of an iterative fit by their keys alone.

    MLlib draws its samples per partition. Number, content and order of the partitions follow
    from the rows, so a seed gives the same model on any cluster. ``df`` should be a stored
    table, since its rows are counted first.
    """
    parts = max(8, math.ceil(df.count() / ROWS_PER_TASK))
    return df.repartition(parts, *keys).sortWithinPartitions(*keys)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column (model inputs and label)."""
    return df.na.drop("any", subset=list(columns))


def forest_pipeline(inputs: Sequence[str], trees: int = 100, max_depth: int = 6, seed: int = SEED,
                    bootstrap: bool = True, subsampling: float = 1.0, features: str = "sqrt",
                    min_leaf: int = 1, label: str = "label_index") -> Pipeline:
    """Assemble the inputs and grow a Gini random forest."""
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=min(max_depth, 30), impurity="gini",
        featureSubsetStrategy=features, bootstrap=bootstrap, subsamplingRate=subsampling,
        minInstancesPerNode=min_leaf, seed=seed, maxMemoryInMB=512)
    return Pipeline(stages=[assembler, forest])


def fit_binary(train: DataFrame, inputs: Sequence[str], trees: int = 100, seed: int = SEED) -> pooled_forests.Forest:
    """The up/down forest: bootstrap samples, depth 6, the square root of the number of inputs tried at each split."""
    return pooled_forests.fit(train, inputs, trees=trees, seed=seed)


def fit_ternary(train: DataFrame, inputs: Sequence[str], trees: int = 100, seed: int = SEED) -> pooled_forests.Forest:
    """The three-class forest: each tree of depth 6 grows on 80% of the rows and of the inputs."""
    return pooled_forests.fit(train, inputs, classes=3, trees=trees, seed=seed, share=0.8, tried=round(0.8 * len(inputs)))


def load_model(spark: SparkSession, path: str) -> pooled_forests.Forest | PipelineModel:
    """A stored model of either kind."""
    return pooled_forests.Forest.load(path) if exists(spark, f"{path}/trees") else PipelineModel.load(path)


def binary_index(label: str = "label") -> F.Column:
    """-1/1 -> 0/1 for MLlib."""
    return F.when(F.col(label) == 1, F.lit(1.0)).otherwise(F.lit(0.0))


def score_binary(model: pooled_forests.Forest | PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score`` (probability of up) and ``prediction`` (1 above 0.5, else -1)."""
    out = model.transform(df).withColumn("score", vector_to_array("probability")[1])
    out = out.drop("features", "rawPrediction", "probability", "prediction")
    return out.withColumn("prediction", F.when(F.col("score") > 0.5, F.lit(1)).otherwise(F.lit(-1)).cast("int"))


def score_ternary(model: pooled_forests.Forest | PipelineModel, df: DataFrame) -> DataFrame:
    """Add class probabilities and the most probable class (0 down, 1 flat, 2 up)."""
    out = model.transform(df)
    p = vector_to_array("probability")
    out = out.withColumns({"p_down": p[0], "p_flat": p[1], "p_up": p[2],
                           "_pred": F.col("prediction").cast("int")})
    return out.drop("features", "rawPrediction", "probability", "prediction").withColumnRenamed("_pred", "prediction")


def importances(model: pooled_forests.Forest | PipelineModel, inputs: Sequence[str], spark) -> DataFrame:
    """(feature, importance, rank) from the fitted forest; importances sum to 1."""
    forest = isinstance(model, pooled_forests.Forest)
    values = model.importance if forest else model.stages[-1].featureImportances.toArray()
    df = spark.createDataFrame(list(zip(inputs, [float(v) for v in values])), "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int"))


def cumulative(importance: DataFrame, cutoff: float = 0.95) -> DataFrame:
    """Running total by rank; ``needed`` marks the shortest prefix reaching the cutoff."""
    run = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    df = importance.withColumn("cumulative", F.sum("importance").over(run))
    before = F.coalesce(F.lag("cumulative").over(Window.orderBy("rank")), F.lit(0.0))
    return df.withColumn("needed", before < cutoff)


def poisson_weight(key: F.Column, tree: int, seed: int) -> F.Column:
    """A Poisson(1) draw per (row, tree) from a hash of the row key: the row's multiplicity in
    that tree's bootstrap sample. Inverse-CDF on a uniform derived from the hash."""
    u = (F.abs(F.xxhash64(F.lit(seed), F.lit(tree), key)) % F.lit(1 << 30)).cast("double") / float(1 << 30)
    # Poisson(1) cumulative probabilities P(K <= k) = exp(-1) * sum_{j<=k} 1/j!, for k = 0..9.
    cdf, term = [], math.exp(-1.0)
    for j in range(10):
        cdf.append((cdf[-1] if cdf else 0.0) + term)
        term /= (j + 1)
    k = F.lit(len(cdf))
    for i in reversed(range(len(cdf))):
        k = F.when(u < cdf[i], F.lit(i)).otherwise(k)
    return k.cast("double")


def oob_accuracy(train: DataFrame, inputs: Sequence[str], trees: int = 100, seed: int = SEED,
                 max_depth: int = 6, parallelism: int = 16) -> DataFrame:
    """Out-of-bag accuracy: each tree is grown on a hash-drawn bootstrap sample (Poisson(1)
    weights), and each train row is judged only by trees whose sample left it out.

    All trees grow together, one pass over the rows for each level, in ``parallelism`` tasks or
    more. The result is one row.
    """
    values = [pooled_forests.out_of_bag(train, inputs, trees, seed, max_depth, parallelism)]
    return train.sparkSession.createDataFrame(values, "oob_accuracy double, n_rows long")


def fit_linear_forecaster(windows: DataFrame) -> PipelineModel:
    """Least-squares map from the 26 previous scaled closes to the next one."""
    prep = windows.select(array_to_vector("x").alias("features"), F.col("y").alias("label"))
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal")
    return Pipeline(stages=[lr]).fit(prep)


def forecast_windows(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """One-step forecasts (scaled) for each window; NULL where the window lacks a value."""
    filled = F.transform("x", lambda v: F.coalesce(v, F.lit(0.0)))
    out = model.transform(windows.withColumn("features", array_to_vector(filled)))
    return out.withColumn("forecast_scaled", F.when(F.forall("x", lambda v: v.isNotNull()), F.col("prediction"))).drop(
        "features", "prediction")
