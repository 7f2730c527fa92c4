"""candlekit: market time-series analytics as Spark DataFrame jobs.

One long table of daily bars keyed by (symbol, date) flows through:

* ``sources``   - landed candle files, wide price matrices and prediction exports in, stored tables out
* ``functions`` - reusable column and window building blocks (row windows, adjusted EMA)
* ``operators`` - DataFrame -> DataFrame transforms: indicators, labels, splits, scaling,
  sequence windows, models, quality metrics, backtests and cross-sectional screens
* ``plans``     - named jobs that read the stored tables from a folder and return a DataFrame
* ``streaming`` - incremental maintenance of the bars and feature tables from landed files
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers on executors can run the
    vectorised UDFs without the package being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
