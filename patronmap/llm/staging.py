"""Staging of intermediate tables in shared storage, so that a job can recover from executor loss."""

from pyspark.sql import DataFrame

from patronmap.workspace import new_folder_path

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize `frame` to a new Parquet directory and return a DataFrame that reads from it.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size. Its upstream
    shuffle files are no longer needed, so Spark is asked to clean them up immediately.
    """
    spark = frame.sparkSession
    path = new_folder_path(spark, purpose)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)
