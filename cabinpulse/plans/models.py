"""Jobs that fit, score and save the logistic regression and linear SVM for all passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from cabinpulse import survey
from cabinpulse.functions.scores import (
    hinge_loss,
    logistic_loss,
    prediction,
    probability,
)
from cabinpulse.operators.bundles import ModelBundle
from cabinpulse.operators.models import LOGREG, SVM, ModelSpec
from cabinpulse.plans.encoding import read_message_ratings
from cabinpulse.plans.experiments import build_frequency_experiment
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.scratch import new_scratch_path
from cabinpulse.sources.tables import read_responses


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression and return its per-rating coefficients and objective value."""
    return _fit_and_summarize(read_responses(spark, data_dir), LOGREG)


def svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear SVM and return its per-rating coefficients and objective value."""
    return _fit_and_summarize(read_responses(spark, data_dir), SVM)


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's margin, probability and prediction per held-out response."""
    return _predict(read_responses(spark, data_dir), LOGREG).withColumns(
        {"probability": probability(), "prediction": prediction()}
    )


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear SVM's margin and prediction per held-out response."""
    return _predict(read_responses(spark, data_dir), SVM).withColumn(
        "prediction", prediction()
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save both models, then score the feed using only the reloaded model bundle.

    Models are written to ``<output_dir>/model`` and predictions to ``<output_dir>/scores``.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    experiment = build_frequency_experiment(read_responses(spark, data_dir))
    ModelBundle(experiment.vocabulary, experiment.fit(LOGREG, SVM)).save(
        f"{output_dir}/model"
    )

    messages = survey.OVERALL_COHORT.assign(read_message_ratings(spark, data_dir))
    scored = ModelBundle.load(spark, f"{output_dir}/model").predict(
        messages, "message_id"
    )
    predictions = scored.select("message_id", "model", "status", "margin", "prediction")
    releases = Releases(spark, f"{output_dir}/scores")
    return releases.publish({"predictions": predictions}).read("predictions")


def _fit_and_summarize(responses: DataFrame, spec: ModelSpec) -> DataFrame:
    experiment = build_frequency_experiment(responses)
    models = experiment.fit(spec)
    loss = hinge_loss() if spec.loss == "hinge" else logistic_loss()
    losses = (
        models.score(experiment.train)
        .groupBy("model")
        .agg(avg(loss).alias("mean_loss"))
    )
    squared_norm = "sum(pow(coefficient * deviation, 2)) OVER (PARTITION BY model)"
    return (
        models.coefficients()
        .selectExpr("*", f"{spec.penalty / 2!r} * {squared_norm} AS penalty")
        .join(losses, "model")
        .selectExpr(
            "feature",
            "position",
            "coefficient",
            "intercept",
            "n_train",
            "mean_loss + penalty AS objective",
        )
    )


def _predict(responses: DataFrame, spec: ModelSpec) -> DataFrame:
    experiment = build_frequency_experiment(responses)
    return (
        experiment.fit(spec)
        .score(experiment.test)
        .select("response_id", "label", "margin")
    )
