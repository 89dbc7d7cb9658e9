"""Scratch folders on shared storage that are accessible to all executors and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import Folder, resolve_hadoop_path
from tallyhouse.settings import overridden

# Backing folder of each DataFrame returned by materialize(). Only these can be released.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames materialized inside the innermost workspace().
_WORKSPACE: ContextVar[list[DataFrame] | None] = ContextVar("workspace", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused location under the cluster's ``spark.checkpoint.dir``.

    Only a session on one machine may leave that unset; it then gets a temporary folder.
    """
    return f"{_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[Folder]:
    """Yield a folder from :func:`new_scratch_folder` and delete it on exit."""
    folder = Folder(spark, new_scratch_folder(spark, prefix))
    try:
        yield folder
    finally:
        fs, path = resolve_hadoop_path(spark, folder.location)
        fs.delete(path, True)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet in a scratch folder.

    Unlike a checkpoint, the result has a known size and supports column pruning. The files are kept until
    it is released, its :func:`workspace` exits or the application ends.
    """
    location = new_scratch_folder(df.sparkSession, "frame")
    df.write.parquet(location, partitionBy=partition_by, compression="zstd")
    fs, path = resolve_hadoop_path(df.sparkSession, location)
    fs.deleteOnExit(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(location)
    _MATERIALIZED_FOLDERS[materialized_df] = location
    if (tracked_dfs := _WORKSPACE.get()) is not None:
        tracked_dfs.append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if location := _MATERIALIZED_FOLDERS.pop(df, None):
            fs, path = resolve_hadoop_path(df.sparkSession, location)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def replace_materialized(
    old_df: DataFrame, new_df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``new_df``, then release ``old_df``."""
    new_df = materialize(new_df, partition_by)
    release(old_df)
    return new_df


@contextmanager
def bucketed(
    df: DataFrame, key: str, num_buckets: int, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Yield a temporary bucketed copy of a DataFrame that Spark can group or join on ``key`` without a shuffle.

    Bucketing requires a catalog table, so one is registered under a unique name and dropped on exit.
    """
    spark = df.sparkSession
    name = f"tallyhouse_scratch_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(
        min(num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))),
        key,
    )
    with temporary_folder(spark, "buckets") as folder:
        try:
            writer.saveAsTable(
                name,
                "parquet",
                partitionBy=partition_by,
                path=folder.location,
                compression="zstd",
            )
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the DataFrames materialized inside the block and release them on exit.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block. Inside the block,
    Spark deletes shuffle files as soon as each query ends, so iterative jobs need disk space for only one step.
    """
    parent_dfs, tracked_dfs = _WORKSPACE.get(), []

    def materialize_result(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        tracked_dfs.remove(materialized_df)
        if parent_dfs is not None:
            parent_dfs.append(materialized_df)
        return materialized_df

    token = _WORKSPACE.set(tracked_dfs)
    try:
        with overridden(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield materialize_result
    finally:
        _WORKSPACE.reset(token)
        release(*tracked_dfs)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
