"""Model-quality jobs. Stand-in rule models give the metrics exact expected values:
``rule_predictions`` (yesterday's %K as the up-probability) and ``rule_forecasts`` (the
mean of the previous 26 closes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.functions import windows as w
from candlekit.operators import indicators as ind, labels, metrics
from candlekit.plans.common import CUTOFF, bars, with_bars
from candlekit.tables import read_table

PRED = ["model", "symbol", "date", "label", "prediction", "score"]


def stochastic_rule(bars_df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Test-period predictions of the stochastic rule: score = previous bar's %K / 100 (rounded to
    a whole %K), prediction up when the score is at least 0.5; label = same-day direction."""
    df = ind.stochastic(bars_df.select("symbol", "date", "high", "low", "close"), basis="high_low")
    df = labels.direction_binary(df)
    df = df.withColumn("_prev_k", F.lag("stochastic_k").over(w.series()))
    df = df.where((F.col("date") >= F.lit(cutoff).cast("date")) & F.col("_prev_k").isNotNull())
    score = F.round(F.col("_prev_k"), 0) / 100.0
    return df.select(
        F.lit("stochastic_rule").alias("model"), "symbol", "date",
        F.col("direction_same_day").alias("label"),
        F.when(score >= 0.5, F.lit(1)).otherwise(F.lit(-1)).cast("int").alias("prediction"),
        score.alias("score"),
    )


def mean_rule(bars_df: DataFrame, cutoff: str = CUTOFF, n: int = 26) -> DataFrame:
    """Test-period forecasts equal to the mean of the previous ``n`` closes (bars with n earlier rows)."""
    prev = w.series().rowsBetween(-n, -1)
    df = bars_df.select("symbol", "date", "close").withColumns({
        "forecast": F.avg("close").over(prev), "_k": F.count("close").over(prev)})
    df = df.where((F.col("date") >= F.lit(cutoff).cast("date")) & (F.col("_k") == n))
    return df.select(F.lit(f"mean{n}").alias("model"), "symbol", "date", "close", "forecast")


def rule_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in predictions with exactly known metrics."""
    return stochastic_rule(bars(spark, folder, ["high", "low"]))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of correct predictions per model and symbol."""
    return metrics.accuracy(rule_predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per actual and predicted class, empty cells included."""
    return metrics.confusion_matrix(rule_predictions(spark, folder))


def confusion_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion cells as shares of their actual class."""
    return metrics.confusion_normalized(confusion_matrix(spark, folder))


def binary_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and specificity with up as positive."""
    return metrics.binary_rates(rule_predictions(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1."""
    return metrics.classification_report(rule_predictions(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """False and true positive rates at every distinct score."""
    return metrics.roc_curve(rule_predictions(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve."""
    return metrics.roc_auc(roc_curve(spark, folder))


def rule_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in one-step forecasts: mean of the previous 26 closes."""
    return mean_rule(bars(spark, folder, []))


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE and row-wise MAPE of the forecasts."""
    return metrics.forecast_errors(rule_forecasts(spark, folder))


def export_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of exported three-class predictions against their exported classes."""
    ex = read_table(spark, folder, "model_signals")
    df = ex.where((F.col("model") == "ternary_forest") & F.col("class_label").isNotNull()).select(
        F.upper(F.trim("symbol")).alias("symbol"),
        F.col("class_label").cast("int").alias("label"),
        F.col("direction_prediction").cast("int").alias("prediction"))
    return metrics.classification_report(df, by=["symbol"], classes=metrics.TERNARY)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_S = "PARTITION BY symbol ORDER BY date"
RULE_PREDICTIONS_SQL = with_bars(f"""WITH r AS (
  SELECT symbol, date, close,
         CASE WHEN count(low) OVER w = 14 AND count(high) OVER w = 14 AND max(high) OVER w <> min(low) OVER w
              THEN 100 * (close - min(low) OVER w) / (max(high) OVER w - min(low) OVER w) END AS k
  FROM bars WINDOW w AS ({_S} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
p AS (
  SELECT symbol, date, lag(k) OVER ({_S}) AS pk,
         CAST(CASE WHEN close < lag(close) OVER ({_S}) THEN -1 ELSE 1 END AS INTEGER) AS label
  FROM r)
SELECT 'stochastic_rule' AS model, symbol, date, label,
       CAST(CASE WHEN round(pk) / 100 >= 0.5 THEN 1 ELSE -1 END AS INTEGER) AS prediction,
       round(pk) / 100 AS score
FROM p WHERE date >= DATE '{CUTOFF}' AND pk IS NOT NULL""")



def _over_predictions(body: str) -> str:
    """Wrap a query over a relation named ``pred`` holding the rule predictions."""
    inner = RULE_PREDICTIONS_SQL.strip()
    return f"WITH pred AS ({inner}) {body}"


ACCURACY_SQL = _over_predictions("""
SELECT model, symbol, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
       100.0 * count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy_pct
FROM pred GROUP BY model, symbol""")

_GRID = """cm AS (
  SELECT g.model, g.symbol, l.v AS label, p.v AS prediction,
         (SELECT count(*) FROM pred x WHERE x.model = g.model AND x.symbol = g.symbol
                                         AND x.label = l.v AND x.prediction = p.v) AS count
  FROM (SELECT DISTINCT model, symbol FROM pred) g,
       (VALUES (-1), (1)) l(v), (VALUES (-1), (1)) p(v))"""

CONFUSION_MATRIX_SQL = _over_predictions(f", {_GRID} SELECT model, symbol, CAST(label AS INTEGER) AS label, "
                                         "CAST(prediction AS INTEGER) AS prediction, CAST(count AS BIGINT) AS count FROM cm")

CONFUSION_NORMALIZED_SQL = _over_predictions(f""", {_GRID}
SELECT model, symbol, CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction,
       CASE WHEN sum(count) OVER (PARTITION BY model, symbol, label) > 0
            THEN count / sum(count) OVER (PARTITION BY model, symbol, label) END AS share
FROM cm""")

BINARY_RATES_SQL = _over_predictions("""
, c AS (SELECT model, symbol,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 1 AND prediction = -1) AS fn,
  count(*) FILTER (WHERE label = -1 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = -1 AND prediction = -1) AS tn, count(*) AS n
  FROM pred GROUP BY model, symbol)
SELECT model, symbol, tp, fn, fp, tn, (tp + tn) / n AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity
FROM c""")


def classification_report_sql(source: str, keys: str, classes: tuple[int, ...]) -> str:
    """Report rows over a relation ``source`` with columns ``keys``, label and prediction."""
    values = ", ".join(f"({c})" for c in classes)
    k = len(classes)
    return f"""
cls AS (
  SELECT {keys}, c.v AS cls,
    count(*) FILTER (WHERE label = c.v AND prediction = c.v) AS tp,
    count(*) FILTER (WHERE prediction = c.v) AS pp,
    count(*) FILTER (WHERE label = c.v) AS sup
  FROM {source}, (VALUES {values}) c(v) GROUP BY {keys}, c.v),
pr AS (
  SELECT *, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS p, CASE WHEN sup > 0 THEN tp / sup ELSE 0.0 END AS r
  FROM cls),
pf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f FROM pr),
tot AS (SELECT {keys}, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct
        FROM {source} GROUP BY {keys})
SELECT {keys}, CAST(cls AS VARCHAR) AS item, p AS precision, r AS recall, f AS f1, CAST(sup AS BIGINT) AS support
FROM pf
UNION ALL
SELECT {keys}, 'accuracy', NULL, NULL, correct / n, CAST(n AS BIGINT) FROM tot
UNION ALL
SELECT {keys}, 'macro avg', sum(p) / {k}, sum(r) / {k}, sum(f) / {k}, CAST(sum(sup) AS BIGINT)
FROM pf GROUP BY {keys}
UNION ALL
SELECT {keys}, 'weighted avg', sum(p * sup) / sum(sup), sum(r * sup) / sum(sup), sum(f * sup) / sum(sup),
       CAST(sum(sup) AS BIGINT)
FROM pf GROUP BY {keys}"""


CLASSIFICATION_REPORT_SQL = _over_predictions(", " + classification_report_sql("pred", "model, symbol", (-1, 1)))

ROC_CURVE_SQL = _over_predictions("""
, pts AS (SELECT model, symbol, score, count(*) FILTER (WHERE label = 1) AS pos,
                 count(*) FILTER (WHERE label <> 1) AS neg FROM pred GROUP BY model, symbol, score)
SELECT model, symbol, score AS threshold,
  CASE WHEN sum(neg) OVER g > 0 THEN sum(neg) OVER r / sum(neg) OVER g END AS fpr,
  CASE WHEN sum(pos) OVER g > 0 THEN sum(pos) OVER r / sum(pos) OVER g END AS tpr
FROM pts
WINDOW r AS (PARTITION BY model, symbol ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       g AS (PARTITION BY model, symbol)""")

ROC_AUC_SQL = f"""WITH curve AS ({ROC_CURVE_SQL.strip()})
SELECT model, symbol,
  CASE WHEN count(fpr) = count(*) AND count(tpr) = count(*) THEN
    sum((fpr - coalesce(pf, 0)) * (tpr + coalesce(pt, 0)) / 2) END AS auc
FROM (SELECT *, lag(fpr) OVER (PARTITION BY model, symbol ORDER BY threshold DESC) AS pf,
             lag(tpr) OVER (PARTITION BY model, symbol ORDER BY threshold DESC) AS pt FROM curve)
GROUP BY model, symbol"""

RULE_FORECASTS_SQL = with_bars(f"""WITH f AS (
  SELECT symbol, date, close, avg(close) OVER w AS forecast, count(close) OVER w AS k
  FROM bars WINDOW w AS ({_S} ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING))
SELECT 'mean26' AS model, symbol, date, close, forecast FROM f WHERE date >= DATE '{CUTOFF}' AND k = 26""")

FORECAST_ERRORS_SQL = f"""WITH fc AS ({RULE_FORECASTS_SQL.strip()})
SELECT model, symbol, count(*) AS n, avg(abs(forecast - close)) AS mae,
       avg((forecast - close) * (forecast - close)) AS mse,
       100 * avg(CASE WHEN close <> 0 THEN abs(forecast - close) / abs(close) END) AS mape
FROM fc GROUP BY model, symbol"""

EXPORT_CLASSIFICATION_REPORT_SQL = "WITH src AS (SELECT upper(trim(symbol)) AS symbol, " \
    "CAST(class_label AS INTEGER) AS label, CAST(direction_prediction AS INTEGER) AS prediction " \
    "FROM model_signals WHERE model = 'ternary_forest' AND class_label IS NOT NULL), " \
    + classification_report_sql("src", "symbol", (0, 1, 2))
