"""Streaming aggregation jobs. Each release is a full snapshot; read it with ``Releases.read``.

Running aggregates are kept in Spark's state store, so no message is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cabinpulse import survey
from cabinpulse.operators.cohorts import MEMBERSHIP
from cabinpulse.operators.metrics import CONFUSION_CELLS, RATES, confusion_metrics
from cabinpulse.operators.vocabulary import assign_codes, count_values
from cabinpulse.plans.ingest import RESPONSE_VERSION
from cabinpulse.plans.score_log import filter_valid_scores
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.tables import read_stream
from cabinpulse.streaming.runner import for_each_batch, publish_batches
from cabinpulse.streaming.state import (
    current_versions,
    deduplicate_stream,
    update_counts,
)


def start_current_cohorts(
    feed: DataFrame, output: Releases, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``cohorts``: size and satisfaction based on the latest version of each response.

    Each batch also scans a ledger (four numbers per response) to retract superseded versions.
    """

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        counts, ledger = update_counts(batch_df, "response_id", output, batch_id)
        totals = counts.selectExpr(
            MEMBERSHIP, "n AS n_responses", "n * label AS n_satisfied"
        )
        share_expr = "n_satisfied / n_responses AS satisfied_share"
        cohorts = survey.COHORTS.roll_up(totals).selectExpr("*", share_expr)
        output.publish(
            {"cohorts": cohorts, "counts": counts, "ledger": ledger}, batch_id
        )

    versions = survey.COHORTS.tag(survey.prepare(feed))
    latest_df = current_versions(
        versions, "response_id", RESPONSE_VERSION, [MEMBERSHIP, "label"]
    )
    return for_each_batch(latest_df, output, publish, "update", interval)


def stream_current_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each cohort's size and satisfaction as corrections move responses between cohorts."""
    output = Releases(spark, output_dir)
    feed = read_stream(spark, data_dir, "response_feed", whole_backlog=True)
    start_current_cohorts(feed, output).awaitTermination()
    return output.read("cohorts")


def start_cohort_daily(
    feed: DataFrame, output: Releases, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``days``: messages, satisfaction and late arrivals per cohort and submission day."""

    def build_tables(batch_df: DataFrame) -> dict[str, DataFrame]:
        daily_df = survey.COHORTS.roll_up(batch_df, ["submitted_day"])
        return {
            "days": daily_df.selectExpr(
                "*", "n_satisfied / n_messages AS satisfied_share"
            )
        }

    events = survey.COHORTS.tag(
        survey.prepare(feed.where("submitted_at IS NOT NULL"))
    ).selectExpr(
        "message_id",
        MEMBERSHIP,
        "label",
        "date(submitted_at) AS submitted_day",
        "received_at - INTERVAL 24 HOURS > submitted_at AS is_late",
    )
    totals = (
        deduplicate_stream(events, "message_id")
        .groupBy(MEMBERSHIP, "submitted_day")
        .agg(
            expr("count(*) AS n_messages"),
            expr("sum(label) AS n_satisfied"),
            expr("count_if(is_late) AS n_late"),
        )
    )
    return publish_batches(totals, output, build_tables, "complete", interval)


def stream_cohort_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily satisfaction per cohort, attributing late messages to their submission day."""
    output = Releases(spark, output_dir)
    start_cohort_daily(
        read_stream(spark, data_dir, "response_feed"), output
    ).awaitTermination()
    return output.read("days")


def start_vocabulary(
    feed: DataFrame, output: Releases, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``vocabulary``: each rating value's count, frequency code and first-seen date."""

    def build_tables(batch_df: DataFrame) -> dict[str, DataFrame]:
        vocabulary = assign_codes(batch_df.where("value IS NOT NULL"))
        return {
            "vocabulary": vocabulary.select(
                "feature", "value", "n", "code", "first_day"
            )
        }

    answers = feed.selectExpr("message_id", "date(received_at) AS day", *survey.RATINGS)
    messages = deduplicate_stream(answers, "message_id")
    counts = count_values(messages, survey.RATINGS, first_day=F.min("day"))
    return publish_batches(counts, output, build_tables, "complete", interval)


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ratings' frequency vocabulary as messages arrive."""
    output = Releases(spark, output_dir)
    feed = read_stream(spark, data_dir, "response_feed", whole_backlog=True)
    start_vocabulary(feed, output).awaitTermination()
    return output.read("vocabulary")


def start_daily_metrics(
    score_log: DataFrame, output: Releases, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``metrics``: confusion matrix counts and rates per scorer and scoring day."""
    group_keys = ["scorer", "scored_day"]
    scores = filter_valid_scores(score_log).selectExpr(
        "log_id", "scorer", "date(scored_at) AS scored_day", "label", "prediction"
    )
    metrics = confusion_metrics(
        deduplicate_stream(scores, "log_id"), group_keys
    ).selectExpr(*group_keys, "tp + fp + fn + tn AS n", *CONFUSION_CELLS, *RATES)
    return publish_batches(
        metrics, output, lambda df: {"metrics": df}, "complete", interval
    )


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each scorer's daily confusion matrix and metrics from the score log stream."""
    output = Releases(spark, output_dir)
    start_daily_metrics(
        read_stream(spark, data_dir, "score_log"), output
    ).awaitTermination()
    return output.read("metrics")
