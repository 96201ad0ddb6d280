"""Materialize operator tables to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager for a scratch directory of intermediate tables, which is deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = locate(self._spark, self._folder)
        file_system.delete(path, True)

    def store(self, table: DataFrame) -> DataFrame:
        """Materialize an intermediate table. The result is readable until the context exits."""
        return write_table(table, f"{self._folder}/{next(self._numbers)}")


def materialize_result(table: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table outside any workspace, so callers can read it at any later time."""
    return write_table(table, new_scratch_path(table.sparkSession, purpose))


def write_table(table: DataFrame, folder: str) -> DataFrame:
    """Write a table as Parquet to a new directory, clean up its shuffle files, and read it back."""
    spark = table.sparkSession
    with _shuffle_cleanup_enabled(spark):
        table.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, with the scheme and authority Spark would use."""
    file_system, path = locate(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session configures it explicitly.

    By default, shuffle files from every step accumulate on disk until JVM garbage collection runs.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
