"""Session helpers: where shared scratch tables live, and session defaults."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that Spark uses for reliable checkpoints.

    Taken from the running context or from ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh folder of its own, so that a
    cluster never checkpoints to a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="pricecast-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def tables_root(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write when no path is given.

    ``spark.pricecast.tables.dir`` wins when set; otherwise a folder under the
    shared checkpoint folder is used.
    """
    configured = spark.conf.get("spark.pricecast.tables.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/pricecast-tables"


def source_key(source_dir: str) -> str:
    """A short name for a source folder, for tables that are kept per source."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def materialize(df):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it.

    Cuts the lineage, so later jobs and lost executors re-read the copy instead
    of recomputing the whole plan. One pass computes and stores the rows (a
    reliable RDD checkpoint would run the plan a second time to write it), and
    later reads take only the columns and row groups they need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
