"""Looking at folders in any storage that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    folder, system = _folder(spark, path)
    return system.exists(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    place, system = _folder(spark, path)
    return system.getFileStatus(place).isDirectory()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``, sorted."""
    folder, system = _folder(spark, path)
    return sorted(status.getPath().getName() for status in system.listStatus(folder))
