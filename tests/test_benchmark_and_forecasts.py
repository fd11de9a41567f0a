"""The model benchmark and the streaming forecasts against direct computations."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from pricecast import BAR_KEY
from pricecast.operators.features import features_partial
from pricecast.operators.stats import regression_metrics
from pricecast.plans import streams
from pricecast.plans.experiments import saved_linear_model
from pricecast.plans.jobs import history
from pricecast.plans.runs import ModelRegistry
from pricecast.session import tables_root


def test_stream_forecasts_score_every_feature_row(spark, sf0001):
    got = streams.stream_forecasts_job(spark, sf0001)
    version = ModelRegistry(spark, f"{tables_root(spark)}/models").versions("linear_regression")[-1]
    model = saved_linear_model(spark, version)
    want = model.transform(features_partial(history(spark, sf0001))).select(*BAR_KEY, "prediction")
    joined = got.join(want.withColumnRenamed("prediction", "want"), list(BAR_KEY), "full_outer")
    assert joined.where(F.col("prediction").isNull() | F.col("want").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("prediction") - F.col("want")) / F.abs(F.col("want")))).first()[0]
    assert worst < 1e-9
    assert got.columns == ["symbol", "bar_interval", "bar_time", "prediction"]
