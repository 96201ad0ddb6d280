"""Build experiments from survey responses. Used by every job that fits a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cabinpulse import survey
from cabinpulse.operators.cohorts import Cohorts
from cabinpulse.operators.experiment import Experiment


def build_frequency_experiment(
    responses: DataFrame,
    groups: Cohorts | str = survey.OVERALL_COHORT,
    key: str = "response_id",
) -> Experiment:
    """Build an experiment from prepared, complete responses, using per-group frequency codes.

    Codes are ordered by frequency, not rating value, so a coefficient's magnitude is meaningful
    but its sign does not indicate whether a higher rating increases satisfaction.
    """
    return Experiment.coded(responses.drop("remarks"), survey.RATINGS, groups, key)


def build_numeric_experiment(
    responses: DataFrame, cohorts: Cohorts = survey.COHORTS
) -> Experiment:
    """Build an experiment with numeric ratings from prepared responses with all ratings valid."""
    typed = responses.where(survey.has_valid_ratings()).withColumns(
        survey.rating_values("tinyint")
    )
    return Experiment(cohorts.assign(typed), survey.RATINGS)


def top_rank() -> Column:
    """Return a coefficient's ``rank`` if it is among the top services, otherwise null."""
    return expr(f"if(rank <= {survey.TOP_SERVICES}, rank, NULL) AS top_rank")
