"""How far the distributions of columns moved between two groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast import FEATURES, SERIES_KEYS
from pricecast.operators.prepare import LABEL, SPLIT
from pricecast.session import materialize


def feature_drift(table: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL), keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series and column, the distance between its 'train' and 'test' values.

    ``ks`` is the greatest difference between the shares of train and of test
    values up to any number. ``outside`` is the share of test values beyond the
    least or greatest train value. Both are NULL without train rows.

    Equal values are counted first. The counts are then dealt by value ranges,
    so that each task adds up one range; its start follows from the totals of
    the ranges before it.
    """
    keys = list(keys)
    group = [*keys, "feature"]
    counted = table.unpivot([*keys, SPLIT], list(columns), "feature", "value").groupBy(*group, "value").agg(
        F.count_if(F.col(SPLIT) == "train").alias("train"), F.count_if(F.col(SPLIT) == "test").alias("test"))
    dealt = materialize(counted.repartitionByRange(*group, "value").withColumn("part", F.spark_partition_id()))

    parts = dealt.groupBy(*group, "part").agg(
        F.sum("train").alias("n_train"), F.sum("test").alias("n_test"),
        F.min(F.when(F.col("train") > 0, F.col("value"))).alias("least"), F.max(F.when(F.col("train") > 0, F.col("value"))).alias("greatest"))
    whole, before = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *group, "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n_train", "n_test")],
        *[F.sum(c).over(whole).alias(c) for c in ("n_train", "n_test")], F.min("least").over(whole).alias("least"), F.max("greatest").over(whole).alias("greatest"))

    upto = Window.partitionBy(*group, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    rows = dealt.join(starts, [*group, "part"])

    def share(split: str) -> F.Column:
        return F.try_divide(F.col(f"n_{split}_before") + F.sum(split).over(upto), F.col(f"n_{split}"))

    rows = rows.withColumn("distance", F.abs(share("train") - share("test")))
    beyond = F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("greatest")), F.col("test")).otherwise(0)
    found = rows.groupBy(*group, "n_train", "n_test").agg(F.max("distance").alias("ks"), F.sum(beyond).alias("beyond"))
    outside = F.when(F.col("n_train") > 0, F.try_divide("beyond", "n_test"))
    return found.select(*group, "n_train", "n_test", "ks", outside.alias("outside"))
