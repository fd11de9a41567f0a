"""pricecast: price-series features and next-period forecasting on Spark.

The package turns tables of price bars (one or many instruments, any bar
interval) into a clean bar history, moving-average and return features,
labelled training sets, statistical profiles, and fitted regressors whose
training work runs as Spark aggregations.

Layout:

- ``sources``   reading raw tables under declared schemas, Parquet sinks and
  versioned tables.
- ``functions`` column expressions shared by the operators.
- ``operators`` table operators: the bar history, ordered series windows,
  features, validation, joins against requests and currency rates, profiles.
- ``models``    ``pyspark.ml`` estimators whose fitting is distributed.
- ``plans``     end-to-end jobs composed of the above, tuning and run records.
- ``streaming`` Structured Streaming upkeep of the history, features and forecasts.

Functions that run on executors travel with the job, so workers need no
installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_KEYS = ("symbol", "bar_interval")
TIME_COL = "bar_time"
BAR_KEY = SERIES_KEYS + (TIME_COL,)

FEATURES = (
    "open",
    "high",
    "low",
    "m_avg_7",
    "m_avg_25",
    "m_avg_99",
    "close_diff",
    "m_avg_7_diff",
    "m_avg_25_diff",
    "m_avg_99_diff",
)
