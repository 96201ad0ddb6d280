"""Detailed comparison of logistic regression and a linear SVM, one cohort at a time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cabinpulse import survey
from cabinpulse.functions.text import literal
from cabinpulse.operators.experiment import METRIC_COLUMNS
from cabinpulse.operators.models import LOGREG, Models, ModelSpec
from cabinpulse.operators.vocabulary import Vocabulary
from cabinpulse.plans.experiments import build_frequency_experiment, top_rank
from cabinpulse.plans.study import (
    STUDY_MODELS,
    build_drivers_table,
    model_grid,
    top_services,
)
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.tables import read_responses


def analyse_cohort(
    responses: DataFrame, cohort: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and evaluate both models on one of the standard cohorts of prepared responses.

    Publishes ``metrics``, ``drivers`` and ``coverage``, which counts the rows excluded for a null
    rating. Returns every coefficient with its rank among the top five and its model's metrics.
    """
    cohorts = survey.COHORTS.only(cohort)
    experiment = build_frequency_experiment(responses, cohorts)
    models = experiment.fit(*STUDY_MODELS)
    output = Releases(responses.sparkSession, output_dir).publish(
        {
            "metrics": experiment.metrics(models, model_grid(cohorts)),
            "drivers": build_drivers_table(models),
            "coverage": _compute_coverage(
                cohorts.count(responses), experiment.vocabulary
            ),
        }
    )
    return _metrics_per_feature(output.read("metrics"), models, survey.RATINGS).select(
        "model", "feature", "coefficient", top_rank(), "intercept", *METRIC_COLUMNS
    )


def analysis_top_five_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    select_by: ModelSpec = LOGREG,
) -> DataFrame:
    """Refit and evaluate both models on the five services that the overall model ranks highest."""
    experiment = build_frequency_experiment(read_responses(spark, data_dir))
    with experiment.trainer() as trainer:
        top_features = top_services(trainer.fit([select_by]), select_by)
        models = trainer.fit(
            [replace(spec, features=top_features) for spec in STUDY_MODELS]
        )
    metrics = experiment.metrics(models, model_grid(survey.OVERALL_COHORT))
    output = Releases(spark, output_dir).publish({"metrics": metrics})
    return _metrics_per_feature(
        output.read("metrics"), models, top_features
    ).selectExpr(
        "model",
        "bigint(place + 1) AS source_rank",
        "if(status = 'ok', feature, NULL) AS feature",
        "coefficient",
        "intercept",
        *METRIC_COLUMNS,
    )


def analysis_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for all passengers."""
    return analyse_cohort(read_responses(spark, data_dir), "all", output_dir)


def analysis_business(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for business-class passengers."""
    return analyse_cohort(read_responses(spark, data_dir), "business", output_dir)


def analysis_economy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for passengers in any known class except business."""
    return analyse_cohort(read_responses(spark, data_dir), "economy", output_dir)


def analysis_short(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for short-haul passengers."""
    return analyse_cohort(read_responses(spark, data_dir), "short", output_dir)


def analysis_short_business(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for short-haul business-class passengers."""
    return analyse_cohort(read_responses(spark, data_dir), "short_business", output_dir)


def analysis_short_economy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for short-haul passengers outside business class."""
    return analyse_cohort(read_responses(spark, data_dir), "short_economy", output_dir)


def analysis_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for long-haul passengers."""
    return analyse_cohort(read_responses(spark, data_dir), "long", output_dir)


def analysis_long_business(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for long-haul business-class passengers."""
    return analyse_cohort(read_responses(spark, data_dir), "long_business", output_dir)


def analysis_long_economy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models and rank services for long-haul passengers outside business class."""
    return analyse_cohort(read_responses(spark, data_dir), "long_economy", output_dir)


def _compute_coverage(cohort_sizes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the total and excluded rows per cohort.

    The vocabulary already counts each used row once per feature, so the ratings are not rescanned.
    """
    n_used = f"coalesce(`sum(n)`, 0) DIV {len(vocabulary.features)}"
    counts = cohort_sizes.join(
        vocabulary.table.groupBy("cohort").sum("n"), "cohort", "left"
    )
    return counts.selectExpr("cohort", "n_rows", f"n_rows - {n_used} AS n_left_out")


def _metrics_per_feature(
    metrics: DataFrame, models: Models, features: Sequence[str]
) -> DataFrame:
    """Explode metrics by feature, indexed by ``place``; unfit models get null coefficients."""
    explode_expr = (
        f"posexplode(array({', '.join(map(literal, features))})) AS (place, feature)"
    )
    terms = models.coefficients().select(
        "model", "feature", "coefficient", "rank", "intercept"
    )
    # Safe to broadcast: a single cohort has only one term per model and rating.
    return metrics.selectExpr("*", explode_expr).join(
        broadcast(terms), ["model", "feature"], "left"
    )
