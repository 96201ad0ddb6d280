"""Response ingestion: reading CSV exports, casting and validation, and upserting corrections.

``read_exports``, ``check_exports`` and ``ingest_exports`` accept both CSV files
(``exports_from_path``) and files stored as a table of lines (``exports_from_table``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from cabinpulse import survey
from cabinpulse.functions.text import count_nulls, parse_integer
from cabinpulse.operators.versions import upsert
from cabinpulse.sources.csv_exports import CsvExports
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.tables import read_table

TYPED_ANSWERS = ("label", "travel_class", "flight_distance", *survey.RATINGS)
LOADED_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, response_id bigint, label int, "
    "travel_class string, flight_distance int, "
    + ", ".join(f"{r} int" for r in survey.RATINGS)
)
QUARANTINE_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, line_text string, reason string"
)
RESPONSE_VERSION = ("submitted_at", "message_id")


def exports_from_path(spark: SparkSession, csv_path: str) -> CsvExports:
    """Load the survey's CSV exports from a file, directory or glob."""
    return CsvExports.read(spark, csv_path, survey.EXPORT_HEADERS)


def exports_from_table(spark: SparkSession, data_dir: str) -> CsvExports:
    """Load the survey's CSV exports from the ``csv_lines`` table, which has one row per line."""
    return CsvExports(read_table(spark, data_dir, "csv_lines"), survey.EXPORT_HEADERS)


def read_exports(exports: CsvExports) -> DataFrame:
    """Return each record's ``line_id`` and ``file_name``, plus the study columns as strings."""
    return exports.records().selectExpr("line_id", "file_name", *survey.EXPORT_HEADERS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports into string columns, resolving each column by header name."""
    return read_exports(exports_from_table(spark, data_dir))


def check_exports(exports: CsvExports) -> DataFrame:
    """Report each file's missing required headers, ragged records, and ``usable`` flag."""
    counts = (
        exports.records()
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(surplus < 0) AS n_short"),
            expr("count_if(surplus > 0) AS n_long"),
            expr("count_if(repeats_header) AS n_header_repeats"),
        )
    )
    return (
        exports.files()
        .join(counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "n_columns",
            "bigint(size(missing)) AS n_missing",
            "nullif(array_join(missing, '|'), '') AS missing_headers",
            *counts.columns[1:],
            "size(missing) = 0 AND n_records > 0 AS usable",
        )
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV export for missing columns and ragged records before model fitting."""
    return check_exports(exports_from_table(spark, data_dir))


def answer_validation_status() -> Column:
    """Return 'loaded' if the answers are valid, otherwise 'bad_distance' or 'bad_rating'."""
    bad_distance = (
        isnotnull("flight_distance") & parse_integer("flight_distance").isNull()
    )
    return (
        when(bad_distance, "bad_distance")
        .when(survey.has_valid_ratings(), "loaded")
        .otherwise("bad_rating")
    )


def with_typed_answers(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``label`` and cast distance and ratings to integers, with null for invalid values."""
    distance = parse_integer("flight_distance", strict=strict)
    return responses.withColumns(
        {"label": survey.label(), "flight_distance": distance, **survey.rating_values()}
    )


def ingest_exports(exports: CsvExports, output_dir: str | None = None) -> Releases:
    """Publish valid records to the typed ``responses`` table and the rest to ``quarantine``.

    Both tables are written atomically as one release, so readers see each record in exactly one of
    them, even if the load is interrupted. Reloading unchanged exports writes nothing.
    """
    outcome = (
        when(expr("NOT header_ok"), "bad_header")
        .when(expr("surplus <> 0"), "bad_shape")
        .when(isnull("response_id"), "bad_id")
        .otherwise(answer_validation_status())
    )
    validated = (
        exports.records()
        .withColumn("response_id", parse_integer("id", "bigint"))
        .withColumn("outcome", outcome)
    )
    parsed = with_typed_answers(validated).selectExpr(
        "if(outcome = 'loaded', 'responses', 'quarantine') AS table",
        "line_id",
        "file_name",
        "bigint(line_no) AS line_no",
        "if(outcome = 'loaded', NULL, line_text) AS line_text",
        "nullif(outcome, 'loaded') AS reason",
        "response_id",
        *TYPED_ANSWERS,
    )
    schemas = {"responses": LOADED_SCHEMA, "quarantine": QUARANTINE_SCHEMA}
    releases = Releases(parsed.sparkSession, output_dir)
    return releases.publish_split(parsed, schemas, exports.fingerprint)


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into typed and quarantine tables, and return each record's outcome."""
    releases = ingest_exports(exports_from_table(spark, data_dir), output_dir)
    loaded = releases.read("responses").selectExpr(
        "line_id", "'loaded' AS outcome", "response_id", *TYPED_ANSWERS
    )
    rejected = releases.read("quarantine").selectExpr("line_id", "reason AS outcome")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def typed_responses(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each response into a label and numeric columns, and count the rejected values.

    With ``strict``, a non-integer distance fails the job.
    """
    responses = read_table(spark, data_dir, "survey_responses").withColumns(
        {
            "has_distance": isnotnull("flight_distance"),
            "n_blank": count_nulls(survey.RATINGS),
        }
    )
    return with_typed_answers(responses, strict).select(
        "response_id",
        "label",
        "flight_distance",
        expr("has_distance AND flight_distance IS NULL AS distance_rejected"),
        *survey.RATINGS,
        (count_nulls(survey.RATINGS) - col("n_blank")).alias("n_ratings_rejected"),
    )


def merge_feed(
    stored: DataFrame, feed: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed messages into the ``responses`` table in ``output_dir`` and return that table.

    ``stored`` seeds an empty directory; later merges build on the previous release. The latest
    ``submitted_at`` takes precedence, then the highest ``message_id``. Stored rows have a null
    ``message_id``, so feed messages replace them on a tie.
    """
    releases = Releases(stored.sparkSession, output_dir)
    if releases.has():
        current = releases.read("responses")
    else:
        current = stored.selectExpr("*", "bigint(NULL) AS message_id")
    merged = upsert(current, feed, "response_id", RESPONSE_VERSION)
    return releases.publish({"responses": merged}).read("responses")


def response_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a copy of the stored responses, keeping the latest version of each."""
    stored = read_table(spark, data_dir, "survey_responses")
    merged = merge_feed(
        stored, read_table(spark, data_dir, "response_feed"), output_dir
    )
    return merged.selectExpr(
        "response_id",
        "origin",
        "message_id",
        "route_id",
        "travel_class",
        "flight_distance",
        *survey.RATINGS,
        "satisfaction",
    )
