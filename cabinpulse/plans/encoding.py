"""Jobs that build, apply and audit the frequency codes for ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if

from cabinpulse import survey
from cabinpulse.functions.text import CODE_SUFFIX, all_not_null, count_nulls
from cabinpulse.operators.vocabulary import (
    Vocabulary,
    assign_codes,
    count_cohort_values,
    count_values,
    feature_vector,
)
from cabinpulse.plans.experiments import build_frequency_experiment
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.tables import read_responses, read_table


def build_stored_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Fit the vocabulary for cohort 'all' on every non-null rating in the stored responses."""
    return Vocabulary.fit_cohorts(
        read_responses(spark, data_dir), survey.RATINGS, survey.OVERALL_COHORT
    )


def read_message_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings of each feed message, deduplicating redeliveries."""
    feed = read_table(spark, data_dir, "response_feed")
    return feed.selectExpr("message_id", *survey.RATINGS).distinct()


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return each cohort's mapping from rating string to frequency code."""
    responses = read_responses(spark, data_dir)
    vocabulary = Vocabulary.fit_cohorts(responses, survey.RATINGS, survey.COHORTS)
    return (
        Releases(spark, output_dir)
        .publish({"vocabulary": vocabulary.table})
        .read("vocabulary")
    )


def category_encode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode the feed with the stored responses' vocabulary, counting null and unseen values.

    With ``strict``, a null or unseen value fails the job with an error naming its column.
    """
    messages = survey.OVERALL_COHORT.assign(read_message_ratings(spark, data_dir))
    encoded = build_stored_vocabulary(spark, data_dir).encode(
        messages, "message_id", strict=strict
    )
    code_columns = [rating + CODE_SUFFIX for rating in survey.RATINGS]
    return encoded.select(
        "message_id",
        *code_columns,
        count_nulls(survey.RATINGS).alias("n_null"),
        (count_nulls(code_columns) - count_nulls(survey.RATINGS)).alias("n_unseen"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled feature vector per cohort and complete response, using per-cohort codes."""
    encoded = build_frequency_experiment(
        read_responses(spark, data_dir), survey.COHORTS
    ).rows
    vector = feature_vector(survey.RATINGS).alias("features")
    return encoded.select("cohort", "response_id", "label", vector)


def train_only_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each cohort's codes on training rows only, and flag codes that test rows would change."""
    complete = read_responses(spark, data_dir).where(all_not_null(survey.RATINGS))
    counts = count_cohort_values(
        complete, survey.RATINGS, survey.COHORTS, n_train=count_if("is_train")
    )
    codes = assign_codes(counts, ["cohort"], "n", "code_all")
    return assign_codes(codes, ["cohort"], "n_train", "code_train").selectExpr(
        "cohort",
        "feature",
        "value",
        "n_train",
        "n - n_train AS n_test",
        "code_all",
        "code_train",
        "NOT code_train <=> code_all AS leaks",
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and feed value frequencies to show which codes a refit would change."""
    stored = read_table(spark, data_dir, "survey_responses")
    answers = stored.selectExpr("true AS is_stored", *survey.RATINGS).union(
        read_message_ratings(spark, data_dir).selectExpr("false", *survey.RATINGS)
    )
    counts = count_values(answers, survey.RATINGS, stored_n=count_if("is_stored"))
    counts = counts.where("value IS NOT NULL").selectExpr("*", "n - stored_n AS feed_n")
    codes = assign_codes(counts, [], "stored_n", "stored_code")
    codes = assign_codes(codes, [], "feed_n", "feed_code")
    feature_totals = codes.groupBy("feature").agg(
        F.sum("stored_n").alias("stored_total"), F.sum("feed_n").alias("feed_total")
    )
    return codes.join(broadcast(feature_totals), "feature").selectExpr(
        "feature",
        "value",
        "stored_n",
        "feed_n",
        "try_divide(stored_n, stored_total) AS stored_share",
        "try_divide(feed_n, feed_total) AS feed_share",
        "stored_code",
        "feed_code",
        """CASE WHEN stored_n = 0 THEN 'new' WHEN feed_n = 0 THEN 'gone'
                WHEN stored_code <> feed_code THEN 'moved' ELSE 'same' END AS change""",
    )
