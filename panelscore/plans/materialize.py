"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from panelscore.functions.columns import alias_columns
from panelscore.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Compression codec for internal tables. Output is about half the size of the default codec's.
CODEC = "zstd"

_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="panelscore-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best when consumers read every column."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass.

    The metrics are collected in the final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *alias_columns(metric_exprs))),
        observation.get,
    )


def store(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Best for large tables with several consumers, since each scans only the columns it needs.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path, compression=CODEC)
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def store_with_metrics(
    rows: DataFrame, /, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Store a DataFrame as Parquet and compute metrics as in ``checkpoint_with_metrics``."""
    observation = Observation()
    return (
        store(rows.observe(observation, *alias_columns(metric_exprs))),
        observation.get,
    )
