"""Stateful operators for streams with redeliveries and corrections."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from cabinpulse.operators.joins import LookupTable
from cabinpulse.sources.releases import Releases


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` without a watermark. Rows with the same key must be identical.

    Spark shuffles rows to the state store without a map-side combine, so a hot key would overload
    one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(keys, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def current_versions(
    stream: DataFrame, key: str, version_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest ``value_cols`` for each ``key`` in a batch. Use with update output mode.

    Versions are ordered by ``version_cols``, nulls lowest, and partially aggregated in the JVM
    before the shuffle.
    """
    latest_df = stream.groupBy(key).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_winner")
    )
    fields = struct(key, *[col("_winner")[name].alias(name) for name in value_cols])
    # The generator hides the aggregation's sort order, which stops Spark 4.1 from caching a batch.
    return latest_df.select(inline(array(fields)))


def update_counts(
    latest_df: DataFrame, key: str, output: Releases, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Compute ``counts`` and ``ledger`` for release ``batch_id`` from its ``current_versions``.

    ``counts`` holds the number of keys ``n`` per combination of the other columns. The ledger is a
    changelog with +1 when a key enters a group and -1 when it leaves, so later batches know what to
    retract. Ledgers are compacted using a binary-counter merge policy, which limits both read and
    write amplification.
    """
    group_cols = [name for name in latest_df.columns if name != key]

    def sum_deltas(dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
        entries = reduce(DataFrame.union, [df.select(*keys, "n") for df in dfs])
        return entries.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")

    inserts = latest_df.selectExpr("*", "1L AS n")
    if batch_id == 0:
        return sum_deltas([inserts], *group_cols), inserts
    ledgers = {
        release: output.read("ledger", release)
        for release in _prior_ledger_releases(batch_id)
    }
    prior_df = LookupTable(latest_df.select(key)).join_to(
        reduce(DataFrame.union, ledgers.values()), [key]
    )
    deltas = LookupTable(
        sum_deltas([inserts, prior_df.withColumn("n", -col("n"))], key, *group_cols)
    ).table
    to_compact = [
        ledgers[release]
        for release in ledgers.keys() - _prior_ledger_releases(batch_id + 1)
    ]
    counts = sum_deltas([deltas, output.read("counts", batch_id - 1)], *group_cols)
    return counts, sum_deltas([deltas, *to_compact], key, *group_cols)


def _prior_ledger_releases(batch_id: int) -> set[int]:
    """Return the releases whose ledgers together cover all batches before ``batch_id``."""
    return {
        (batch_id >> bit << bit) - 1
        for bit in range(batch_id.bit_length())
        if batch_id >> bit & 1
    }
