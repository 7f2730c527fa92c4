"""Physical-plan checks: one shuffle per logical need, column pruning at the scan, and no
Python worker in the indicator pipelines."""

from candlekit.operators import features as feat
from candlekit.plans import indicators
from candlekit.plans.common import fresh_bars


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[str]:
    return [line.strip() for line in text.splitlines() if "Exchange" in line and "ReusedExchange" not in line]


def test_features_stay_in_the_jvm_with_one_shuffle_per_need(spark, small):
    text = plan(indicators.features_ohlc(spark, small))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "PythonUDF" not in text
    # from the stored clean bars: one shuffle to cluster each symbol's series
    assert len(exchanges(text)) == 1, exchanges(text)
    # one sort by date for the lags and rolling frames, one by (block, date) for both EMA passes
    sorts = [line for line in text.splitlines() if line.strip().lstrip("+- ").startswith("Sort ")]
    assert len(sorts) == 2, sorts
    # straight from the landed files: one more to deduplicate copies by (symbol, date)
    fresh = plan(feat.features_ohlc(fresh_bars(spark, small, ["high", "low", "volume"])))
    assert len(exchanges(fresh)) == 2, exchanges(fresh)


def test_bars_carry_each_column_once_through_the_shuffle(spark, small):
    text = plan(fresh_bars(spark, small))
    assert "max(struct(" in text and "max_by(" not in text


def test_close_only_jobs_read_only_needed_columns(spark, small):
    text = plan(indicators.ema_close(spark, small))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    for unused in ("open", "high", "low", "adj_close", "volume"):
        assert f"{unused}:" not in scan.split("ReadSchema")[-1], scan
