"""Table writers and file utilities for any Hadoop-compatible file system."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.workspace import run_concurrently, materialise

# By default a file stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    frame.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return _read_with_same_schema(frame, path)


def write_tables(frames: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    """Concurrently overwrite one Parquet table per name under `folder` and read them back."""
    writes = (
        partial(write_table, frame, f"{folder}/{name}")
        for name, frame in frames.items()
    )
    return run_concurrently(next(iter(frames.values())).sparkSession, *writes)


def overwrite_day_partitions(
    frame: DataFrame, path: str, partition_col: str, days: Sequence[date]
) -> DataFrame:
    """Overwrite the partitions for `days`, emptying those with no rows in `frame`, and return the full table."""
    rows = materialise(frame.filter(F.col(partition_col).isin(list(days))))
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col
    )
    for day in set(days) - {
        day for (day,) in rows.select(partition_col).distinct().collect()
    }:
        rows.drop(partition_col).limit(0).write.parquet(
            f"{path}/{partition_col}={day}", "overwrite"
        )
    return _read_with_same_schema(frame, path)


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV folder at `path`, with a header in each file, and read it back."""
    frame.write.csv(path, mode="overwrite", header=True)
    return frame.sparkSession.read.csv(
        path, schema=frame.schema, header=True, mode="FAILFAST"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List non-empty files directly in `folder` that match a glob, including hidden files that Spark skips."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return [
        status.getPath().getName()
        for status in statuses
        if status.isFile() and status.getLen()
    ]


def list_input_paths(files: DataFrame) -> DataFrame:
    """Return the URIs of a scan's input files, including empty files, in a `value` column."""
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark)


def get_input_bytes(files: DataFrame) -> int:
    """Return the total size in bytes of a scan's input files."""
    return int(files._jdf.queryExecution().analyzed().stats().sizeInBytes())


def write_committed_folder(frame: DataFrame, path: str) -> None:
    """Write a Parquet folder with a `_SUCCESS` marker, so `list_committed_folders` finds it once committed."""
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path, "overwrite")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of numbered folders directly under `parent` that have a `_SUCCESS` marker."""
    fs, pattern = _get_filesystem_and_path(spark, f"{parent}/[0-9]*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    )


def _read_with_same_schema(frame: DataFrame, path: str) -> DataFrame:
    # Spark moves partition columns to the end, so restore the original column order.
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
