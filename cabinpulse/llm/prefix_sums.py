"""Distributed prefix sums over tables and groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cabinpulse.llm.workspace import Workspace
from cabinpulse.operators.ordering import SLICE_COLUMN, with_window_totals


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[str],
    workspace: Workspace,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value_col`` per non-null ``within`` key.

    Rows are range-partitioned. Each partition is summed independently and then offset by the
    totals of the preceding partitions, so no task holds more than one partition of any group.
    """
    # Range bounds are sampled, so materialize the partitions to keep both reads consistent.
    repartitioned = df.repartitionByRange(*within, *order_by)
    partitioned = workspace.store(
        repartitioned.withColumn(SLICE_COLUMN, spark_partition_id())
    )
    keys = [SLICE_COLUMN, *within]
    prefix_col = f"{value_col}_before"
    sums = partitioned.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    offsets = with_window_totals(sums, within, SLICE_COLUMN, [value_col]).select(
        *keys, col(prefix_col).alias(output_col)
    )
    totals = with_window_totals(
        partitioned, keys, ", ".join(order_by), [value_col]
    ).join(offsets, keys)
    return totals.select(
        *df.columns, (col(output_col) + col(prefix_col)).alias(output_col)
    )
