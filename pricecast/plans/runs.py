"""Run records and a model registry kept as tables and folders.

A run row holds a model's parameters, test metrics and tag under an
experiment, appended to a runs table. A registered model is a folder per name
and version holding the fitted pipeline, its signature (input and output
columns and types) and a five-row input example; a version counts once its
signature is committed, which is written last.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators.stats import regression_metrics

RUN_COLUMNS = ["experiment", "run_id", "model", "params", "test_size", "tag", "r2", "mae", "mse", "rmse"]


def format_params(params: Mapping[str, object]) -> str:
    """``name=value`` pairs joined by ';' in name order; booleans in lower case."""

    def show(v):
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, float):
            return repr(round(v, 10))
        return str(v)

    return ";".join(f"{k}={show(params[k])}" for k in sorted(params))


def run_row(spark: SparkSession, experiment: str, model: str, params: Mapping[str, object], scored: DataFrame,
            test_size: float, tag: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One run row: pooled test metrics of ``scored`` with its identity and settings."""
    metrics = regression_metrics(scored, label, prediction)
    return metrics.select(
        F.lit(experiment).alias("experiment"),
        F.lit(uuid.uuid4().hex).alias("run_id"),
        F.lit(model).alias("model"),
        F.lit(format_params(params)).alias("params"),
        F.lit(float(test_size)).alias("test_size"),
        F.lit(tag).alias("tag"),
        "r2",
        "mae",
        "mse",
        "rmse",
        F.col("n").alias("n_test"),
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("recorded_at"),
    )


def record_run(runs_path: str, row: DataFrame) -> DataFrame:
    """Append a run row to the runs table; earlier runs are kept."""
    row.write.mode("append").parquet(runs_path)
    return row


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


class ModelRegistry:
    """Named, versioned pipelines under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self, name: str, complete: bool = True) -> list[int]:
        """Saved versions, ascending; with ``complete=False`` also those of stopped saves."""
        fs, base, jvm = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            entry = status.getPath().getName()
            if entry.startswith("version-"):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "signature/_SUCCESS")
                if not complete or fs.exists(marker):
                    found.append(int(entry[len("version-"):]))
        return sorted(found)

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version-{version:06d}"

    def register(self, name: str, model: PipelineModel, inputs: Sequence[str], output: str,
                 example: DataFrame) -> tuple[int, str]:
        """Save ``model`` as the next version of ``name`` with its signature and
        a five-row input example; return (version, folder)."""
        version = max(self.versions(name, complete=False), default=0) + 1
        folder = self.path(name, version)
        model.write().save(f"{folder}/model")
        example.select(*inputs).limit(5).coalesce(1).write.parquet(f"{folder}/input_example")
        types = dict(example.dtypes)
        signature = {
            "name": name,
            "version": version,
            "inputs": [{"name": c, "type": types.get(c, "double")} for c in inputs],
            "outputs": [{"name": output, "type": "double"}],
        }
        self.spark.createDataFrame([(json.dumps(signature),)], "signature string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{folder}/signature")
        return version, folder

    def load(self, name: str, version: int | None = None) -> PipelineModel:
        if version is None:
            found = self.versions(name)
            if not found:
                raise KeyError(f"no saved model named {name}")
            version = found[-1]
        return PipelineModel.load(f"{self.path(name, version)}/model")

    def signature(self, name: str, version: int) -> dict:
        text = self.spark.read.text(f"{self.path(name, version)}/signature").first()[0]
        return json.loads(text)
