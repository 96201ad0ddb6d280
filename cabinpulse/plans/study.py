"""Satisfaction study: fit logistic regression and SVM per cohort; report metrics and drivers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cabinpulse import survey
from cabinpulse.functions.scores import prediction
from cabinpulse.functions.text import all_not_null, parse_integer
from cabinpulse.operators.cohorts import Cohorts
from cabinpulse.operators.experiment import METRIC_COLUMNS
from cabinpulse.operators.metrics import mcnemar
from cabinpulse.operators.models import LOGREG, SVM, Models, ModelSpec
from cabinpulse.plans.experiments import build_frequency_experiment
from cabinpulse.plans.ingest import exports_from_path, exports_from_table
from cabinpulse.sources.csv_exports import CsvExports
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.scratch import store
from cabinpulse.sources.tables import read_responses

log = logging.getLogger(__name__)

STUDY_MODELS = (LOGREG, SVM)
_CHI_SQUARE_95 = 3.841459


def run_study(
    spark: SparkSession, csv_path: str, output_dir: str, has_ids: bool = True
) -> DataFrame:
    """Run the full study on the CSV files at ``csv_path``; see ``study_exports``."""
    return study_exports(exports_from_path(spark, csv_path), output_dir, has_ids)


def satisfaction_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study, from raw CSV exports to metrics and top services for every cohort."""
    return study_exports(exports_from_table(spark, data_dir), output_dir)


def study_exports(
    exports: CsvExports, output_dir: str | None = None, has_ids: bool = True
) -> DataFrame:
    """Fit both models in all nine cohorts, then refit the overall ones on the top five services.

    Records must have all ratings and an integer ID. If ``has_ids`` is false, the train/test split
    uses line numbers instead. Publishes ``metrics``, ``drivers`` and ``files`` (missing headers
    and dropped record counts per file). Returns the metrics with a ``top_features`` column.
    """
    records = _materialize_records(exports, has_ids)
    experiment = build_frequency_experiment(
        records.where("has_id"), survey.COHORTS, key="line_id"
    )
    with experiment.trainer() as trainer:
        full_models = trainer.fit(STUDY_MODELS)
        selected_features = top_services(full_models)
        refit_specs = [
            replace(s, name=f"{s.name}/top_five", features=selected_features)
            for s in STUDY_MODELS
        ]
        models = full_models.union(trainer.fit(refit_specs, groups=["all"]))

    expected_models = [
        *model_grid(survey.COHORTS),
        *model_grid(survey.OVERALL_COHORT, refit_specs),
    ]
    metrics = experiment.metrics(models, expected_models).selectExpr(
        "cohort",
        "split_part(model, '/', 1) AS model",
        "if(contains(model, '/'), 'top_five', 'full') AS feature_set",
        *METRIC_COLUMNS,
    )
    file_report = _build_file_report(exports, records)
    output = Releases(records.sparkSession, output_dir)
    output.publish(
        {
            "metrics": metrics,
            "drivers": build_drivers_table(full_models),
            "files": file_report,
        }
    )
    _warn_dropped_records(output.read("files"))

    ranked_features = (
        "array_join(sort_array(collect_list(struct(rank, feature))).feature, ',')"
    )
    top_features = (
        output.read("drivers")
        .groupBy("cohort", "model", lit("full").alias("feature_set"))
        .agg(expr(f"{ranked_features} AS top_features"))
    )
    return output.read("metrics").join(
        top_features, ["cohort", "model", "feature_set"], "left"
    )


def metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the test metrics for both models in all nine cohorts."""
    experiment = build_frequency_experiment(
        read_responses(spark, data_dir), survey.COHORTS
    )
    metrics = experiment.metrics(
        experiment.fit(*STUDY_MODELS), model_grid(survey.COHORTS)
    )
    return Releases(spark, output_dir).publish({"metrics": metrics}).read("metrics")


def drivers_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the top five services for both models in all nine cohorts."""
    models = build_frequency_experiment(
        read_responses(spark, data_dir), survey.COHORTS
    ).fit(*STUDY_MODELS)
    return (
        Releases(spark, output_dir)
        .publish({"drivers": build_drivers_table(models)})
        .read("drivers")
    )


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and convergence status of both models in all nine cohorts."""
    models = build_frequency_experiment(
        read_responses(spark, data_dir), survey.COHORTS
    ).fit(*STUDY_MODELS)
    term_cols = ("position", "feature", "coefficient", "rank")
    fit_cols = ("intercept", "n_train", "iterations", "converged")
    return models.coefficients().select("cohort", "model", *term_cols, *fit_cols)


def label_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test labels and predictions used to compute the metrics, per cohort and model."""
    experiment = build_frequency_experiment(
        read_responses(spark, data_dir), survey.COHORTS
    )
    scored = experiment.fit(*STUDY_MODELS).score(experiment.test)
    prediction_col = prediction().alias("prediction")
    return scored.select(
        "cohort", "model", "response_id", "label", "margin", prediction_col
    )


def cohort_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two models' accuracy on each cohort's test set using McNemar's test.

    ``better_model`` is null unless the difference is significant at the 5% level.
    """
    experiment = build_frequency_experiment(
        read_responses(spark, data_dir), survey.COHORTS
    )
    models = experiment.fit(*STUDY_MODELS)
    pairs = experiment.test
    for column, spec in {"a_right": LOGREG, "b_right": SVM}.items():
        scored = models.score(pairs).where(col("model") == spec.name)
        pairs = scored.select(
            *pairs.columns, (prediction() == col("label")).alias(column)
        )
    return mcnemar(pairs, ["cohort"]).selectExpr(
        "cohort",
        "n_shared AS n_test",
        "(both_right + only_a_right) / n_shared AS logreg_accuracy",
        "(both_right + only_b_right) / n_shared AS svm_accuracy",
        "only_a_right AS only_logreg_right",
        "only_b_right AS only_svm_right",
        "chi_square",
        f"if(chi_square > {_CHI_SQUARE_95}, if(accuracy_gap > 0, 'logreg', 'svm'), NULL)"
        " AS better_model",
    )


def continue_study(
    responses: DataFrame,
    output_dir: str,
    cohorts: Cohorts = survey.COHORTS,
    cohorts_per_release: int = 3,
    stop_after: int | None = None,
) -> list[str]:
    """Fit up to ``stop_after`` cohorts not yet in ``output_dir`` and return their names.

    Each batch of cohorts is fitted together and immediately published as one release of
    ``coefficients`` and ``progress``. Cohorts that could not be fitted are also recorded in
    ``progress``, so they are not retried.
    """
    spark = responses.sparkSession
    output = Releases(spark, output_dir)
    run_by_cohort = dict(output.read_all("progress").collect()) if output.has() else {}
    run_no = f"{max(run_by_cohort.values(), default=0) + 1} AS run_no"
    pending = [
        item for item in cohorts.conditions.items() if item[0] not in run_by_cohort
    ][:stop_after]
    for batch in Cohorts.batches(pending, cohorts_per_release):
        models = build_frequency_experiment(responses, batch).fit(*STUDY_MODELS)
        coefficients = models.coefficients().selectExpr(
            "cohort", "model", "feature", "coefficient", "intercept", "n_train", run_no
        )
        progress = batch.table(spark).selectExpr("cohort", run_no).coalesce(1)
        output.publish({"coefficients": coefficients, "progress": progress})
        log.info("Stored cohorts %s", ", ".join(batch.names))
    return [name for name, _ in pending]


def study_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a study after three cohorts, resume it, and return the stored coefficients."""
    responses = read_responses(spark, data_dir)
    output = Releases(spark, output_dir)
    continue_study(responses, output.folder, stop_after=3)
    continue_study(responses, output.folder)
    return output.read_all("coefficients")


def model_grid(
    cohorts: Cohorts, specs: Sequence[ModelSpec] = STUDY_MODELS
) -> list[tuple[str, str]]:
    """List the (cohort, model) pairs a report must cover, whether or not they can be fitted."""
    return list(product(cohorts.names, [spec.name for spec in specs]))


def top_services(models: Models, select_by: ModelSpec = LOGREG) -> list[str]:
    """Return the overall model's top services, or the first ratings if it could not be fitted."""
    return list(
        models.rankings("all").get(select_by.name, survey.RATINGS)[
            : survey.TOP_SERVICES
        ]
    )


def build_drivers_table(models: Models) -> DataFrame:
    """Return each fitted model's top services with their signed coefficients."""
    return models.coefficients(survey.TOP_SERVICES).selectExpr(
        "cohort", "model", "rank", "feature", "coefficient", "n_train"
    )


def _materialize_records(exports: CsvExports, has_ids: bool) -> DataFrame:
    """Parse the exports and materialize the required columns, which the study reads four times."""
    response_id = parse_integer("id", "bigint") if has_ids else col("line_id")
    records = survey.prepare(
        exports.records().withColumn("response_id", response_id)
    ).selectExpr(
        "line_id",
        "file_name",
        "response_id IS NOT NULL AS has_id",
        "label",
        "is_train",
        "travel_class",
        "distance",
        *survey.RATINGS,
    )
    return store(records, "records")


def _warn_dropped_records(file_report: DataFrame) -> None:
    issue_counts = file_report.selectExpr(
        "count_if(size(missing_headers) > 0)", "sum(n_without_id)", "sum(n_incomplete)"
    ).first()
    if any(issue_counts):
        log.warning(
            "%d files lack a header; left out %d records without ID and %d without some rating",
            *issue_counts,
        )


def _build_file_report(exports: CsvExports, records: DataFrame) -> DataFrame:
    counts = (
        records.withColumn("is_complete", all_not_null(survey.RATINGS))
        .groupBy("file_name")
        .agg(
            expr("count_if(has_id AND is_complete) AS n_used"),
            expr("count_if(NOT has_id) AS n_without_id"),
            expr("count_if(has_id AND NOT is_complete) AS n_incomplete"),
        )
    )
    files = exports.files().withColumnRenamed("missing", "missing_headers")
    return files.join(counts, "file_name", "left").fillna(0)
