"""Streaming jobs that write append-only tables. Read their output with ``Releases.read_all``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabinpulse import survey
from cabinpulse.plans.ingest import (
    TYPED_ANSWERS,
    answer_validation_status,
    with_typed_answers,
)
from cabinpulse.plans.scorecards import RouteScorer
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.tables import read_stream
from cabinpulse.streaming.runner import publish_batches
from cabinpulse.streaming.state import deduplicate_stream


def start_feed_ingest(
    feed: DataFrame, output: Releases, interval: str | None = None
) -> StreamingQuery:
    """Append valid messages to ``responses`` (typed) and invalid ones to ``quarantine`` (raw)."""

    def build_tables(batch_df: DataFrame) -> dict[str, DataFrame]:
        valid_df = batch_df.where("outcome = 'loaded'").drop("outcome")
        rejected_df = batch_df.where("outcome <> 'loaded'").withColumnRenamed(
            "outcome", "reason"
        )
        return {"responses": with_typed_answers(valid_df), "quarantine": rejected_df}

    messages = deduplicate_stream(feed, "message_id").withColumn(
        "outcome", answer_validation_status()
    )
    return publish_batches(messages, output, build_tables, interval=interval)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, cast and label incoming messages; return each message's outcome."""
    output = Releases(spark, output_dir)
    start_feed_ingest(
        read_stream(spark, data_dir, "response_feed"), output
    ).awaitTermination()
    ids = ("message_id", "response_id")
    valid_df = output.read_all("responses").selectExpr(
        *ids, "'loaded' AS outcome", *TYPED_ANSWERS
    )
    rejected_df = output.read_all("quarantine").selectExpr(*ids, "reason AS outcome")
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def start_scorecard_predict(
    feed: DataFrame, scorer: RouteScorer, output: Releases, interval: str | None = None
) -> StreamingQuery:
    """Score each message with every scorecard for its route and append to ``predictions``."""

    def build_tables(batch_df: DataFrame) -> dict[str, DataFrame]:
        scored_df = scorer.score(batch_df, "message_id")
        columns = ("message_id", "scorecard_id", "response_id", "margin", "prediction")
        return {"predictions": scored_df.select(*columns)}

    answers = feed.selectExpr("message_id", "response_id", "route_id", *survey.RATINGS)
    messages = deduplicate_stream(answers.where("route_id IS NOT NULL"), "message_id")
    return publish_batches(messages, output, build_tables, interval=interval)


def stream_scorecard_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and score incoming messages using the stored codes and the route scorecards."""
    output = Releases(spark, output_dir)
    feed = read_stream(spark, data_dir, "response_feed")
    start_scorecard_predict(
        feed, RouteScorer(spark, data_dir), output
    ).awaitTermination()
    return output.read_all("predictions")
