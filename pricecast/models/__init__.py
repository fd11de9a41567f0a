"""Regressors as ``pyspark.ml`` estimators whose fitting runs as Spark aggregations."""
