"""Row numbers and running totals within groups of any size.

A window partitioned by group processes each group in a single task. To avoid that bottleneck, rows
are split into range slices: each slice is summed in its own window, then offset by the totals of
the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from cabinpulse.functions.text import quoted
from cabinpulse.sources.scratch import checkpoint, measured_checkpoint, task_count

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 50_000
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 20


def with_running_totals(
    df: DataFrame, keys: Sequence[str], value: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_before`` (the sum over smaller values) and ``<measure>_total`` per group.

    The ``value`` column must be finite and unique within its group, and ``keys`` must be non-null.
    """
    sliced, n_slices = assign_range_slices(df, value)
    if n_slices == 1:
        return with_window_totals(
            sliced.drop(SLICE_COLUMN), keys, quoted(value), measures, measures
        )
    return _with_sliced_totals(sliced, keys, quoted(value), measures)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group as column ``name``.

    ``order`` lists the SQL sort expressions, which must not produce ties.
    """
    df, stats = measured_checkpoint(df, n_rows=expr("count(*)"))
    ones = df.selectExpr("*", "1 AS _rows")
    if stats["n_rows"] <= ROWS_PER_SLICE:
        numbered = with_window_totals(
            ones.coalesce(1), keys, ", ".join(order), ["_rows"]
        )
    else:
        # Range bounds are sampled, so checkpoint to keep the slices consistent across both reads.
        ranged = ones.repartitionByRange(
            task_count(ones.sparkSession), *keys, *map(expr, order)
        )
        sliced = checkpoint(ranged.withColumn(SLICE_COLUMN, spark_partition_id()))
        numbered = _with_sliced_totals(sliced, keys, ", ".join(order), ["_rows"])
    return numbered.selectExpr(
        *map(quoted, df.columns), f"_rows_before AS {quoted(name)}"
    )


def assign_range_slices(df: DataFrame, value: str) -> tuple[DataFrame, int]:
    """Bucket rows by the finite numeric column ``value``; return them with the slice count.

    Adds ``SLICE_COLUMN``, which increases with ``value``. Boundaries are estimated from a fixed
    number of samples per slice and only affect how balanced the slices are.
    """
    df, stats = measured_checkpoint(df, n_rows=expr("count(*)"))
    n_rows = stats["n_rows"]
    if n_rows <= ROWS_PER_SLICE:
        return df.coalesce(1).withColumn(SLICE_COLUMN, lit(0)), 1
    n_slices = min(
        math.ceil(n_rows / ROWS_PER_SLICE),
        _SLICES_PER_TASK * task_count(df.sparkSession),
    )
    sample = df.select(value).sample(
        min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), seed=0
    )
    bounds = np.sort(sample.toArrow()[0].to_numpy())[
        _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE
    ].tolist()
    strides = ", ".join(
        str(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1)
    )
    bound_expr = f"get(from_json('{bounds}', 'array<double>'), passed + stride - 1)"
    binary_search = f"""
        aggregate(array({strides}), 0, (passed, stride) ->
            if({bound_expr} <= {quoted(value)}, passed + stride, passed))"""
    return df.withColumn(SLICE_COLUMN, expr(binary_search)), len(bounds) + 1


def with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    before: Sequence[str],
    total: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_before`` and ``<measure>_total`` using a standard window.

    Only suitable for groups of bounded size.
    """
    partition = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    window = f"{partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return df.selectExpr(
        "*",
        *[
            f"sum({name}) OVER ({window} CURRENT ROW) - {name} AS {name}_before"
            for name in before
        ],
        *[
            f"sum({name}) OVER ({window} UNBOUNDED FOLLOWING) AS {name}_total"
            for name in total
        ],
    )


def _with_sliced_totals(
    sliced: DataFrame, keys: Sequence[str], order: str, measures: Sequence[str]
) -> DataFrame:
    slice_keys = [SLICE_COLUMN, *keys]
    slice_sums = sliced.groupBy(*slice_keys).agg(
        *[expr(f"sum({m}) AS {m}") for m in measures]
    )
    offsets = with_window_totals(
        slice_sums, keys, SLICE_COLUMN, measures, measures
    ).drop(*measures)
    offsets = offsets.withColumnsRenamed(
        {f"{m}_before": f"{m}_offset" for m in measures}
    )
    return (
        with_window_totals(sliced, slice_keys, order, measures)
        .join(offsets, slice_keys)
        .withColumns(
            {f"{m}_before": expr(f"{m}_before + {m}_offset") for m in measures}
        )
        .drop(SLICE_COLUMN, *[f"{m}_offset" for m in measures])
    )
