"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cabinpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/cabinpulse/{purpose}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def measured_checkpoint(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute numeric or boolean aggregates over it in the same job."""
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = table.observe("measures", *metric_cols)
    checkpointed_df = checkpoint(observed_df)
    # An Observation would make a Spark 4.1 session unserializable, which breaks Spark ML.
    values = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, {
        name: values.get(index) for index, name in enumerate(metrics)
    }


def store(table: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet, which is compact and supports column pruning."""
    path = new_scratch_path(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small local relation, which has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def task_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or "0"
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)
