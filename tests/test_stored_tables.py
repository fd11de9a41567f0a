"""Stored tables survive stopped writes, stay apart by source, and streams read folders of part files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.operators.history import apply_load, history_table, load_by_year
from pricecast.plans.jobs import merge_bar_history_job
from pricecast.plans.runs import ModelRegistry
from pricecast.plans.streams import stream_bar_history_job
from pricecast.sources.bars import PRICE_BARS_SCHEMA
from pricecast.sources.tables import PartitionedTable, VersionedTable


def test_a_stopped_write_blocks_nothing(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="run-"))
    table.write(spark.range(3))
    os.makedirs(f"{table.path_of(2)}/_temporary")  # what a lost driver leaves behind
    assert table.latest() == 1
    assert table.write(spark.range(5)) == 3
    assert table.read().count() == 5


def test_a_stopped_save_blocks_no_model_name(spark):
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="run-"))
    os.makedirs(f"{registry.path('m', 1)}/model")
    version, _ = registry.register("m", PipelineModel([]), ["id"], "prediction", spark.range(2))
    assert version == 2 and registry.versions("m") == [2]


def test_histories_of_two_folders_stay_apart(spark, sf0001):
    other = tempfile.mkdtemp(prefix="run-")
    bars = spark.read.parquet(f"{sf0001}/price_bars.parquet")
    bars.where(F.col("symbol") == bars.first()["symbol"]).repartition(3).write.parquet(f"{other}/price_bars.parquet")
    merge_bar_history_job(spark, sf0001)
    found = merge_bar_history_job(spark, other)
    assert found.select("symbol").distinct().count() == 1
    streamed = stream_bar_history_job(spark, other)  # price_bars.parquet is a folder of part files here
    assert streamed.count() == found.count() > 0


def bar(day: str, fetched: str, close: float = 1.0, request: int = 1):
    t = dt.datetime.fromisoformat(f"{day}T00:00:00+00:00")
    return ("AAA", "1d", t, close, close, close, close, 1, 0.0, 0.0, request, dt.datetime.fromisoformat(f"{fetched}T00:00:00+00:00"))


def files_of(table) -> dict:
    return {tuple(p["values"]): p["folder"] for p in table.manifest()["partitions"]}


def test_a_load_rewrites_only_its_months(spark):
    table = history_table(spark, tempfile.mkdtemp(prefix="run-"))
    first = [bar("2023-01-05", "2023-03-01"), bar("2023-01-05", "2023-04-01"), bar("2023-02-05", "2023-03-01"), bar("2023-02-06", "2023-03-01")]
    second = [bar("2023-01-05", "2024-01-01", 2.0), bar("2023-01-06", "2024-01-01")]
    rows = spark.createDataFrame(first + second, PRICE_BARS_SCHEMA)
    log = [tuple(entry.values()) for entry in load_by_year(table, rows.where("year(fetched_at) = 2023"))]
    assert log == [(2023, "1d", "2023-01", 1, 0, 1), (2023, "1d", "2023-02", 2, 0, 2)]
    before = files_of(table)
    log = [tuple(entry.values()) for entry in load_by_year(table, rows)]  # the load of 2023 is known and not applied again
    assert log[2:] == [(2024, "1d", "2023-01", 1, 1, 2)] and table.version() == 2
    after = files_of(table)
    assert after["1d", "2023-02"] == before["1d", "2023-02"] and after["1d", "2023-01"] != before["1d", "2023-01"]
    assert table.replaced() == []  # the replaced month is gone
    assert sorted(r["close"] for r in table.read().collect()) == [1.0, 1.0, 1.0, 2.0]


def test_readers_never_see_a_stopped_commit(spark):
    table = history_table(spark, tempfile.mkdtemp(prefix="run-"))
    assert table.read().count() == 0
    apply_load(table, spark.createDataFrame([bar("2023-01-05", "2023-03-01")], PRICE_BARS_SCHEMA))
    load = spark.createDataFrame([bar("2023-01-06", "2023-03-02"), bar("2023-05-06", "2023-03-02")], PRICE_BARS_SCHEMA)
    publish, table._publish = table._publish, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        apply_load(table, load)
    assert table.read().count() == 1 and table.version() == 1
    table._publish = publish
    log = apply_load(table, load)
    assert [e["added"] for e in log] == [1, 1] and table.read().count() == 3 and table.version() == 3
    assert len(table.replaced()) == 3
    assert history_table(spark, table.root).remove_replaced() == 0  # another run's files are left alone
    assert table.remove_replaced() == 3 and table.read().count() == 3


def test_partition_values_may_hold_any_character(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = PartitionedTable(spark, tempfile.mkdtemp(prefix="run-"), schema, ["k"])
    table.replace(spark.createDataFrame([("a/b=c %", 1), (None, 2), ("é", 3)], schema))
    table.replace(spark.createDataFrame([("a/b=c %", 4)], schema), emptied=[("é",)])
    assert sorted(map(tuple, table.read().collect()), key=str) == [("a/b=c %", 4), (None, 2)]
