"""Compare satisfaction drivers across cohorts, routes and months."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, transform, unix_date

from cabinpulse import survey
from cabinpulse.functions.scores import probability
from cabinpulse.functions.text import all_not_null, name_at
from cabinpulse.operators.experiment import Experiment
from cabinpulse.operators.metrics import accuracy_and_loss
from cabinpulse.operators.models import LOGREG, MODEL_COLUMNS, Models
from cabinpulse.operators.training import fit_models
from cabinpulse.plans.experiments import (
    build_frequency_experiment,
    build_numeric_experiment,
    top_rank,
)
from cabinpulse.sources.scratch import create_local_dataframe
from cabinpulse.sources.tables import read_responses

MIN_ROUTE_ROWS_PER_LABEL = 30
MONTHS_PER_FIT = 48


def ordinal_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services per cohort using ordinal ratings, so coefficient signs show effect direction."""
    models = build_numeric_experiment(read_responses(spark, data_dir)).fit(LOGREG)
    return models.coefficients().selectExpr(
        "cohort",
        "feature",
        "coefficient",
        "exp(coefficient) AS odds_ratio",
        "coefficient * deviation AS standardized",
        "rank",
        "intercept",
        "n_train",
    )


def coefficient_intervals(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Estimate each service's effect per rating point by cohort, with Wald confidence intervals.

    Uses the same models as ``ordinal_drivers``. A rating that is constant within a cohort has no
    standard error. Responses are assumed to be independent.
    """
    with build_numeric_experiment(read_responses(spark, data_dir)).trainer() as trainer:
        models = trainer.fit([LOGREG])
        cohort_models = models.table.where("status = 'ok'").collect()
        fitted_params = {
            row.cohort: [*row.coefficients, row.intercept] for row in cohort_models
        }
        totals = trainer.measure(LOGREG, fitted_params)
    std_errors = [
        (cohort, totals[cohort].standard_errors(LOGREG.penalty)) for cohort in totals
    ]
    half_width = f"{NormalDist().inv_cdf(0.5 + level / 2)}D * std_error"
    return (
        models.coefficients()
        .join(
            create_local_dataframe(
                spark, std_errors, "cohort string, errors array<double>"
            ),
            "cohort",
        )
        .selectExpr(
            "cohort",
            "feature",
            "n_train",
            "coefficient",
            "errors[position] AS std_error",
        )
        .selectExpr(
            "*",
            f"coefficient - {half_width} AS lower_bound",
            f"coefficient + {half_width} AS upper_bound",
            f"abs(coefficient) > {half_width} AS is_significant",
        )
    )


def service_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the satisfaction uplift per cohort from raising each rating by one point."""
    rows = build_numeric_experiment(read_responses(spark, data_dir)).rows
    scored = fit_models(rows, survey.RATINGS, [LOGREG]).score(rows)
    effect_exprs = ", ".join(
        f"""named_struct(
            'n_raised', count_if({rating} < {survey.BEST_RATING}),
            'uplift', avg(if({rating} < {survey.BEST_RATING},
                             1 / (1 + exp(-margin - coefficients[{i}])) - base, 0)))"""
        for i, rating in enumerate(survey.RATINGS)
    )
    rank_expr = (
        "bigint(row_number() OVER (PARTITION BY cohort ORDER BY uplift DESC, position))"
    )
    return (
        scored.withColumn("base", probability())
        .groupBy("cohort")
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(base) AS base_share"),
            expr(f"array({effect_exprs}) AS effects"),
        )
        .selectExpr("*", "posexplode(effects) AS (position, effect)")
        .select("*", "effect.*", name_at("position", survey.RATINGS).alias("feature"))
        .selectExpr(
            "cohort",
            "feature",
            "n_rows",
            "n_raised",
            "base_share",
            "uplift",
            f"{rank_expr} AS rank",
        )
    )


def encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for frequency and ordinal encoding in each cohort."""
    responses = read_responses(spark, data_dir)
    experiments = {
        "ordinal": build_numeric_experiment(responses),
        "frequency": build_frequency_experiment(
            responses.where(survey.has_valid_ratings()), survey.COHORTS
        ),
    }
    # Train both encodings as groups of one experiment so they share passes over the data.
    variants = [
        experiment.rows.selectExpr(
            f"cohort || '/{encoding}' AS variant", "label", "is_train", *survey.RATINGS
        )
        for encoding, experiment in experiments.items()
    ]
    combined = Experiment(
        reduce(DataFrame.union, variants), survey.RATINGS, by="variant"
    )
    return combined.held_out(combined.fit(LOGREG)).selectExpr(
        "split_part(variant, '/', 1) AS cohort",
        "split_part(variant, '/', 2) AS encoding",
        "n_train",
        "n_test",
        "accuracy",
        "log_loss",
    )


def pooled_versus_cohort_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's model with the pooled model on the same test rows."""
    responses = read_responses(spark, data_dir)
    experiment = build_frequency_experiment(responses, survey.COHORTS)
    models = experiment.fit(LOGREG)
    cohort_metrics = experiment.held_out(models).where("cohort <> 'all'")

    test_rows = responses.where(all_not_null(survey.RATINGS)).where("NOT is_train")
    encoded = experiment.vocabulary.encode(
        survey.OVERALL_COHORT.assign(test_rows), "response_id", suffix=""
    )
    scored = survey.COHORTS.assign(models.score(encoded).drop("cohort"))
    pooled_metrics = accuracy_and_loss(scored, ["cohort"]).selectExpr(
        "cohort", "accuracy AS pooled_accuracy", "log_loss AS pooled_log_loss"
    )
    return cohort_metrics.join(pooled_metrics, "cohort").selectExpr(
        "cohort",
        "n_train",
        "n_test",
        "accuracy AS own_accuracy",
        "pooled_accuracy",
        "log_loss AS own_log_loss",
        "pooled_log_loss",
    )


def route_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on every route with enough responses, and rank its services."""
    experiment = build_frequency_experiment(read_responses(spark, data_dir), "route_id")
    models = experiment.fit(LOGREG, min_per_label=MIN_ROUTE_ROWS_PER_LABEL)
    test_metrics = experiment.held_out(models).select("route_id", "n_test", "accuracy")
    coefficients = models.coefficients().select(
        "route_id", "feature", "coefficient", top_rank(), "intercept", "n_train"
    )
    return coefficients.join(test_metrics, "route_id")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest and report each month's test metrics and top service."""
    responses = read_responses(spark, data_dir).where("submitted_at IS NOT NULL")
    responses = responses.selectExpr(
        "*", "trunc(date(submitted_at), 'month') AS test_month"
    )
    rows = build_frequency_experiment(responses).rows
    # Safe to collect: there is one row per month, regardless of the number of responses.
    months = sorted(
        month
        for (month,) in responses.select(unix_date("test_month")).distinct().collect()
    )
    model_tables = [
        _fit_monthly_models(rows, months[start : start + MONTHS_PER_FIT])
        for start in range(1, len(months), MONTHS_PER_FIT)
    ]
    empty_df = create_local_dataframe(spark, [], f"test_month date, {MODEL_COLUMNS}")
    models = Models(
        reduce(DataFrame.union, model_tables, empty_df), survey.RATINGS, by="test_month"
    )
    test_metrics = accuracy_and_loss(models.score(rows), ["test_month"])
    return test_metrics.join(models.coefficients(top=1), "test_month").selectExpr(
        "test_month",
        "n_train",
        "n AS n_test",
        "accuracy",
        "log_loss",
        "feature AS top_feature",
    )


def _fit_monthly_models(rows: DataFrame, months: list[int]) -> DataFrame:
    """Fit one model per month (given as days since the Unix epoch) on all earlier months.

    Binary weight columns select each model's training rows, which avoids duplicating them.
    """
    is_earlier = transform(lit(months), lambda month: unix_date("test_month") < month)
    weighted = rows.withColumn(
        "is_earlier", is_earlier.cast("array<tinyint>")
    ).selectExpr("*", *[f"is_earlier[{i}] AS before_{i}" for i in range(len(months))])
    specs = [
        replace(LOGREG, name=str(month), weight=f"before_{i}")
        for i, month in enumerate(months)
    ]
    models = fit_models(weighted, survey.RATINGS, specs)
    return models.table.selectExpr(
        "date_from_unix_date(int(model))", "* EXCEPT (cohort)"
    )
