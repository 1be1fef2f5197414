"""Shared storage for checkpoints and intermediate results, so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_JOBS = 4

T = TypeVar("T")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks. A cluster may scale up, so its current core count is only a lower bound."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_process(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the SparkContext if needed.

    Local mode falls back to a temporary folder. On a cluster the setting is required, because a
    temporary folder would be visible to only one node.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="patronmap-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/patronmap/{purpose}-{uuid.uuid4().hex[:16]}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def broadcast(spark: SparkSession, value: T) -> Iterator[Callable[[], T]]:
    """Broadcast a large value, yield a getter for tasks to call, and destroy the broadcast on exit.

    If captured in a task closure instead, the value would stay on every node's disk until JVM garbage collection.
    """
    # Pickle by value, since this package may not be installed on the executors.
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> T:
        if not cache:
            cache.append(cloudpickle.loads(broadcast_var.value))
        return cache[0]

    try:
        yield get_value
    finally:
        broadcast_var.destroy()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of `name` under `output_dir`, or a unique path in the shared folder if `output_dir` is unset."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else new_folder_path(spark, name)
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps in a thread pool to keep executors busy between each step's Spark jobs."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
