"""Write a stream's micro-batches to an output directory with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.sources.releases import Releases
from cabinpulse.sources.scratch import task_count

# Arbitrarily late messages are accepted, so state has no watermark and must be able to spill to disk.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def publish_batches(
    stream: DataFrame,
    output: Releases,
    build_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
    mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes ``build_tables(df)`` as a release numbered by batch ID."""
    return for_each_batch(
        stream,
        output,
        lambda df, n: output.publish(build_tables(df), n),
        mode,
        interval,
    )


def for_each_batch(
    stream: DataFrame,
    output: Releases,
    publish: Callable[[DataFrame, int], object],
    mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``publish`` to write each batch as a release numbered by batch ID.

    Offsets and state are checkpointed in the output directory. A batch replayed after a restart is
    skipped if its release is already committed. The query triggers every ``interval``, such as
    "1 minute"; without one it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # State is committed only once the batch is fully consumed, so do this on replays too.
            batch_df.write.format("noop").mode("append").save()
            if not output.has(batch_id):
                publish(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{output.folder}/_progress")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(task_count(stream.sparkSession))
    }
    with _temporary_defaults(stream.sparkSession, _ROCKSDB_SETTINGS | shuffle_settings):
        return writer.trigger(**trigger).start()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
