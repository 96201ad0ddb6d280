"""Feature selection and ranking stability checks for the service ratings.

Each job fits ten to thirty models in shared passes over the data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cabinpulse import survey
from cabinpulse.functions.sampling import bootstrap_weights, split_bucket
from cabinpulse.functions.text import literal, name_at
from cabinpulse.operators.metrics import accuracy_and_loss
from cabinpulse.operators.models import LOGREG, SVM, Models, ModelSpec
from cabinpulse.operators.selection import eliminate_backwards
from cabinpulse.operators.training import fit_models
from cabinpulse.plans.experiments import build_frequency_experiment
from cabinpulse.sources.tables import read_responses

PENALTY_EXPONENTS = (-5, -4, -2, -1)


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five services by repeatedly dropping the weakest feature and refitting."""
    experiment = build_frequency_experiment(read_responses(spark, data_dir))
    with experiment.trainer() as trainer:
        steps = eliminate_backwards(trainer, LOGREG, "all", keep=survey.TOP_SERVICES)
    accuracies = experiment.held_out(steps.models).select("model", "accuracy")
    dropped_features = (
        f"cast(array({', '.join(map(literal, steps.dropped))}) AS array<string>)"
    )
    return (
        steps.models.coefficients()
        .join(accuracies, "model")
        .selectExpr(
            "*",
            f"{len(survey.RATINGS) + 1} - int(model) AS step",
            f"nullif(array_position({dropped_features}, feature), 0) AS last_step",
        )
        .where("last_step IS NULL OR step <= last_step")
        .selectExpr(
            "int(model) AS n_features",
            "feature",
            "coefficient",
            "step <=> last_step AS dropped",
            "intercept",
            "accuracy",
        )
    )


def top_k_refit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the top k services for every k to assess how many survey questions are needed."""
    experiment = build_frequency_experiment(read_responses(spark, data_dir))
    with experiment.trainer() as trainer:
        ranking = trainer.fit([LOGREG]).rankings("all").get(LOGREG.name, survey.RATINGS)
        models = trainer.fit(
            [
                replace(LOGREG, name=str(i), features=ranking[: i + 1])
                for i in range(len(ranking))
            ]
        )
    return (
        experiment.held_out(models)
        .selectExpr("*", "int(model) AS position")
        .select(
            expr("position + 1 AS k"),
            name_at("position", ranking).alias("added_feature"),
            "n_train",
            "n_test",
            "accuracy",
            "log_loss",
        )
    )


def drop_one_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by drop-column test loss to cross-check the coefficient ranking."""
    experiment = build_frequency_experiment(read_responses(spark, data_dir))
    ablation_specs = [
        replace(
            LOGREG,
            name=str(i),
            features=[name for name in survey.RATINGS if name != dropped],
        )
        for i, dropped in enumerate(survey.RATINGS)
    ]
    models = experiment.fit(replace(LOGREG, name="full"), *ablation_specs)
    return (
        accuracy_and_loss(models.score(experiment.test), ["cohort", "model"])
        .selectExpr(
            "*",
            "try_cast(model AS int) AS position",
            "max(if(model = 'full', log_loss, NULL)) OVER (PARTITION BY cohort) AS full_log_loss",
        )
        .where("position IS NOT NULL")
        .withColumn("feature", name_at("position", survey.RATINGS))
        .selectExpr(
            "feature",
            "log_loss",
            "full_log_loss",
            "bigint(row_number() OVER (PARTITION BY cohort ORDER BY -log_loss, position)) AS rank",
        )
    )


def cross_validated_penalty(
    spark: SparkSession, data_dir: str, n_folds: int = 3
) -> DataFrame:
    """Cross-validate both models' default penalties against stronger ones on the training set.

    The result is empty if any fold is missing a class.
    """
    train = build_frequency_experiment(read_responses(spark, data_dir)).train
    train = train.withColumn("fold", split_bucket("response_id") % n_folds)
    fold_weights = {
        f"not_{fold}": expr(f"tinyint(fold <> {fold})") for fold in range(n_folds)
    }
    specs = [
        replace(
            spec,
            name=f"{spec.name}/{power}/{fold}",
            penalty=10.0**power,
            weight=f"not_{fold}",
        )
        for spec in (LOGREG, SVM)
        for power in PENALTY_EXPONENTS
        for fold in range(n_folds)
    ]
    model_table = fit_models(
        train.withColumns(fold_weights), survey.RATINGS, specs
    ).table
    fold_models = model_table.selectExpr(
        "bigint(split_part(model, '/', 3)) AS fold", "* EXCEPT (cohort)"
    )
    scored = Models(fold_models, survey.RATINGS, by="fold").score(train)
    fold_metrics = scored.groupBy("model").agg(
        expr("count(*) AS n"),
        expr("avg(int(int(margin > 0) = label)) AS accuracy"),
        expr("min(label) < max(label) AS has_both"),
    )
    # Sum in sorted order so floating-point rounding is deterministic and ties compare equal.
    accuracy_sum = "aggregate(sort_array(collect_list(accuracy)), 0D, (sum, accuracy) -> sum + accuracy)"
    rank_expr = (
        "row_number() OVER (PARTITION BY model ORDER BY accuracy DESC, exponent DESC)"
    )
    return (
        fold_metrics.groupBy(
            expr("split_part(model, '/', 1) AS model"),
            expr("int(split_part(model, '/', 2)) AS exponent"),
        )
        .agg(
            expr("sum(n) AS n_train"),
            expr(f"{accuracy_sum} / {n_folds} AS accuracy"),
            expr("count_if(has_both) AS n_sound"),
        )
        .where(f"n_sound = {n_folds}")
        .selectExpr("* EXCEPT (n_sound)", f"{rank_expr} = 1 AS is_best")
    )


def driver_stability(
    spark: SparkSession, data_dir: str, n_resamples: int = 30
) -> DataFrame:
    """Measure the stability of the top five services by bootstrapping the logistic regression.

    Each resample is a weight column derived from the response IDs, so results are reproducible.
    A resample with no rows of a rare class is replaced by a new draw.
    """
    rows = build_frequency_experiment(read_responses(spark, data_dir)).rows
    models = _fit_resamples(rows, range(n_resamples), LOGREG)
    n_drawn = n_resamples
    while models.n_fitted and (n_missing := 1 + n_resamples - models.n_fitted):
        models = models.union(_fit_resamples(rows, range(n_drawn, n_drawn + n_missing)))
        n_drawn += n_missing
    resample_filter = f"FILTER (WHERE model <> {literal(LOGREG.name)})"
    return (
        models.coefficients()
        .groupBy("feature")
        .agg(
            expr(
                f"max(n_train) FILTER (WHERE model = {literal(LOGREG.name)}) AS n_rows"
            ),
            expr(f"avg(coefficient) {resample_filter} AS mean_coefficient"),
            expr(f"stddev_samp(coefficient) {resample_filter} AS sd_coefficient"),
            expr(
                f"count_if(rank <= {survey.TOP_SERVICES}) {resample_filter} AS times_top_five"
            ),
        )
    )


def _fit_resamples(
    rows: DataFrame, resample_ids: range, *extra_specs: ModelSpec
) -> Models:
    weight_cols = [f"resample_{resample_id}" for resample_id in resample_ids]
    weighted = rows.withColumn(
        "times", bootstrap_weights("response_id", resample_ids)
    ).selectExpr("*", *[f"times[{i}] AS {name}" for i, name in enumerate(weight_cols)])
    resample_specs = [replace(LOGREG, name=name, weight=name) for name in weight_cols]
    return fit_models(weighted, survey.RATINGS, [*resample_specs, *extra_specs])
