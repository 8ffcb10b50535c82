"""Utilities for job output locations, checkpointing, and parallelism."""

from __future__ import annotations

import math
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="letmill-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        if folder.startswith("file:") and not sc.master.startswith("local"):
            warnings.warn(
                f"{folder} must be the same mounted folder on every machine of the cluster.",
                stacklevel=1,
            )
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_dir().name


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return `out_dir` if given, otherwise a unique path for this run under the shared folder."""
    return (
        out_dir
        or f"{get_shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def _prepare_checkpoints(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    _prepare_checkpoints(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Use instead of `materialize` in iterative algorithms.

    A checkpoint retains its plan's size estimate, which every join multiplies, so after about a dozen
    iterations computing the estimate dominates the runtime. A Parquet table resets it to the actual size.
    """
    path = resolve_output_folder(df.sparkSession, None, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], DataFrame]]
) -> list[DataFrame]:
    """Run independent steps concurrently so that their Spark jobs share the cluster."""
    if len(steps) < 2:
        return [step() for step in steps]
    _prepare_checkpoints(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config for queries started inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _get_file_system_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists. Works on any file system that Spark can read."""
    fs, hadoop_path = _get_file_system_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including the scheme and host of its file system."""
    fs, hadoop_path = _get_file_system_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names of a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_file_system_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if exists(spark, folder)
        else []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _get_file_system_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is an atomic operation on every file system."""
    fs, hadoop_path = _get_file_system_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Move any existing output at `path` to a sibling `_replaced` folder, and return `path`."""
    fs, hadoop_path = _get_file_system_and_path(spark, qualify_path(spark, path))
    if fs.exists(hadoop_path):
        _, backup_path = _get_file_system_and_path(
            spark,
            f"{hadoop_path.getParent()}/_replaced/{hadoop_path.getName()}-{uuid.uuid4().hex}",
        )
        if not (
            fs.mkdirs(backup_path.getParent()) and fs.rename(hadoop_path, backup_path)
        ):
            raise OSError(f"The earlier output in {path} could not be set aside.")
    return path


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if its scan has fewer input splits than there are cores.

    Spark reduces the split size until every core has a split, but not below the file open cost (4 MB
    by default). Only inputs smaller than that per core are shuffled, which costs far less than reading them.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = max(
        1, spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    files = (
        df._jdf.inputFiles()
    )  # Keep the list in the JVM, since a large input can have millions of files
    split_counts = (
        math.ceil(
            get_size_bytes(spark, spark._jvm.java.net.URI(file)) / min_split_bytes
        )
        for file in files
    )
    return (
        df.repartition(num_cores)
        if 0 < len(files) < num_cores and sum(split_counts) < num_cores
        else df
    )
