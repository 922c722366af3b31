"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Writing an intermediate result as Parquet cuts its lineage and survives the loss of any executor.
Unlike a cache or an RDD checkpoint, it also gives later steps column pruning and true sizes.
"""

from __future__ import annotations

import atexit
import itertools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postloom.sources import files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that every executor can access."""
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="postloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_temp_table_path(spark: SparkSession) -> str:
    """Return a new scratch path that an enclosing ``temporary_tables`` block will delete."""
    path = new_scratch_path(spark, "table")
    cleanup_paths = _scoped_folders.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    return path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given."""
    spark = reader or rows.sparkSession
    return _write_and_read(rows, new_temp_table_path(spark), spark)


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_index: Column
) -> Iterator[DataFrame]:
    """Write ``rows`` partitioned by ``partition_index`` and yield each partition in order.

    The index values must be consecutive integers starting at 0.
    """
    spark = rows.sparkSession
    base_path = new_temp_table_path(rows.sparkSession)
    rows.withColumn("part", partition_index).write.partitionBy("part").parquet(
        base_path
    )
    partition_paths = (f"{base_path}/part={index}" for index in itertools.count())
    for path in itertools.takewhile(partial(files.exists, spark), partition_paths):
        yield spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric: Column, reader: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute an aggregate metric over them in the same pass."""
    return _store_and_observe(partial(materialize, reader=reader), rows, metric)


def _store_and_observe(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized_df = store_fn(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest ``keep`` checkpoints.

    Disk usage therefore does not grow with the number of iterations. Older checkpoints are deleted
    and must not be read.
    """

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._folders: list[str] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint an iteration's result, which may depend on the retained checkpoints."""
        spark = rows.sparkSession
        path = new_temp_table_path(rows.sparkSession)
        checkpoint_df = _write_and_read(rows, path, spark)
        self._folders.append(path)
        if len(self._folders) > self._keep:
            _delete_folder(spark, self._folders.pop(0))
        return checkpoint_df

    def store_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Checkpoint an iteration's result and compute an aggregate metric in the same pass."""
        return _store_and_observe(self.store, rows, metric)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    cleanup_paths: list[str] = []
    token = _scoped_folders.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in cleanup_paths:
            _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_path)
    fs.delete(hadoop_path, True)
