"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cabinpulse.sources.scratch import measured_checkpoint, create_local_dataframe

BROADCAST_BYTES = 32 << 20
KEY_BUCKETS = 16_384
ROWS_PER_SALT = 100_000


class LookupTable:
    """A checkpointed lookup table with size statistics, for joining to larger DataFrames.

    ``measures`` holds ``n_rows``, ``n_bytes`` (size as JSON) and any extra aggregates passed in.
    """

    def __init__(self, df: DataFrame, **measures: Column):
        self.table, self.measures = measured_checkpoint(
            df,
            n_rows=expr("count(*)"),
            n_bytes=expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)"),
            **measures,
        )
        self.is_small = self.measures["n_bytes"] <= BROADCAST_BYTES
        if self.is_small:
            # Coalesce to one partition so windows and aggregations on the table avoid a shuffle.
            self.table = self.table.coalesce(1)

    def join_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``rows`` to this table. Broadcast it if small, otherwise salt."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``rows`` to spread them across tasks.

    Join keys are counted in ``KEY_BUCKETS`` hash buckets to bound the data collected and broadcast.
    A bucket with k times the target row count gets k salts, and its ``lookup_df`` rows are
    replicated k times. In total, this adds at most about one extra copy of ``lookup_df``.
    """
    bucket = pmod(xxhash64(*on), lit(KEY_BUCKETS))
    sizes = rows.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    target = max(ROWS_PER_SALT, sum(sizes["count"]) // KEY_BUCKETS)
    skewed = [
        (b, n // target)
        for b, n in zip(sizes["bucket"], sizes["count"])
        if n >= 2 * target
    ]
    if not skewed:
        return rows.join(lookup_df, list(on), how)

    salt_counts_df = broadcast(
        create_local_dataframe(
            rows.sparkSession, skewed, "_bucket bigint, _ways bigint"
        )
    )
    n_salts = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = df.withColumn("_bucket", bucket).join(
            salt_counts_df, "_bucket", "left"
        )
        return bucketed_df.withColumn("_salt", salt).drop("_bucket", "_ways")

    # Hash the row's content so the salt is deterministic across task retries.
    salted_df = add_salt(rows, pmod(expr("xxhash64(*)"), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
