"""Scoring and feature ranking for the linear scorecards maintained by route managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cabinpulse import survey
from cabinpulse.functions.scores import prediction, probability
from cabinpulse.functions.text import strip_code_suffix
from cabinpulse.operators.ranking import rank_terms
from cabinpulse.operators.scorecards import Scorecards
from cabinpulse.plans.encoding import build_stored_vocabulary
from cabinpulse.sources.tables import read_table


class RouteScorer:
    """Apply route scorecards, whose weights assume the vocabulary built from stored responses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.vocabulary = build_stored_vocabulary(spark, data_dir)
        scorecards = read_table(spark, data_dir, "scorecards")
        self.scorecards = Scorecards(scorecards, survey.RATINGS, by="route_id")

    def score(self, responses: DataFrame, key: str) -> DataFrame:
        """Return a row per response and matching scorecard, with ``margin`` and ``prediction``."""
        encoded = self.vocabulary.encode(survey.OVERALL_COHORT.assign(responses), key)
        return self.scorecards.score(encoded).withColumn("prediction", prediction())


def scorecard_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard's top five terms by absolute weight, using original feature names."""
    terms = rank_terms(read_table(spark, data_dir, "scorecards"), survey.TOP_SERVICES)
    feature = strip_code_suffix("feature").alias("feature")
    return terms.select(
        "scorecard_id", "rank", "kind", "position", feature, "coefficient"
    )


def scorecard_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored responses with the scorecards for their route."""
    responses = read_table(spark, data_dir, "survey_responses")
    ratings = responses.selectExpr("response_id", "route_id", *survey.RATINGS)
    scored = RouteScorer(spark, data_dir).score(ratings, "response_id")
    probability_col = when(col("kind") == "logreg", probability()).alias("probability")
    return scored.select(
        "response_id", "scorecard_id", "margin", probability_col, "prediction"
    )
