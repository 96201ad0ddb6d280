"""Batch and streaming readers for the survey's Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabinpulse import survey
from cabinpulse.sources.releases import escape_glob

_RESPONSE_SCHEMA = (
    "response_id bigint, passenger_id bigint, route_id bigint, submitted_at timestamp_ntz, "
    "customer_type string, travel_type string, travel_class string, flight_distance string, "
    + "".join(f"{rating} string, " for rating in survey.RATINGS)
    + "satisfaction string, remarks string"
)

SCHEMAS = {
    "survey_responses": _RESPONSE_SCHEMA,
    "response_feed": f"message_id bigint, received_at timestamp_ntz, {_RESPONSE_SCHEMA}",
    "csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "score_log": (
        "log_id bigint, scorer string, scored_at timestamp_ntz, response_id bigint, "
        "margin double, satisfaction string"
    ),
    "scorecards": (
        "scorecard_id bigint, route_id bigint, kind string, intercept double, "
        "terms array<struct<feature: string, weight: double>>"
    ),
    "cohort_rules": (
        "cohort string, class_is string, class_not string, distance_over int, "
        "distance_upto int, travel_type string, customer_type string"
    ),
}

BATCH_BYTES_PER_CORE = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(str(data_dir))}/{name}.parquet"
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey responses and add the label, numeric distance and train/test split."""
    return survey.prepare(read_table(spark, data_dir, "survey_responses"))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches.

    ``whole_backlog`` processes it in one batch, for jobs that reread stored data on every batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{name}[.]parquet")
