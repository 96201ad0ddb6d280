"""Recommended Spark session settings for these jobs. The library does not require them."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study repeats stages, but generates more classes than the default codegen cache (100) holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "cabinpulse") -> SparkSession.Builder:
    """A builder with ``SETTINGS``; the cluster and ``spark.checkpoint.dir`` are the caller's."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
