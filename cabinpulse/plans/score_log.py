"""Evaluate external models from their logged scores.

Only log entries with a finite margin are evaluated. Duplicate entries are counted separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    when,
)

from cabinpulse import survey
from cabinpulse.functions.scores import is_finite, prediction
from cabinpulse.operators import metrics
from cabinpulse.operators.cohorts import MEMBERSHIP
from cabinpulse.operators.joins import salted_join
from cabinpulse.operators.metrics import CONFUSION_CELLS, HARD_AUC, RATES
from cabinpulse.operators.versions import get_latest_versions
from cabinpulse.sources.scratch import store
from cabinpulse.sources.tables import read_responses, read_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def filter_valid_scores(log: DataFrame) -> DataFrame:
    """Keep log entries with a finite margin and add ``label`` and ``prediction`` columns."""
    return log.where(is_finite("margin")).withColumns(
        {"label": survey.label(), "prediction": prediction()}
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's entries by actual and predicted class, including zero counts."""
    cells = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    counts = metrics.confusion_metrics(_read_valid_scores(spark, data_dir), ["scorer"])
    return counts.selectExpr("scorer", f"stack(4, {cells}) AS (label, prediction, n)")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and the number of skipped entries per scorer."""
    log = read_table(spark, data_dir, "score_log").withColumns(
        {"label": survey.label(), "prediction": when(is_finite("margin"), prediction())}
    )
    counts = log.groupBy("scorer").agg(
        expr("count(prediction) AS n"),
        expr("count_if(prediction IS NULL) AS n_skipped"),
        *metrics.confusion_counts(),
    )
    return metrics.with_rates(counts)


def exchanged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics with label and prediction swapped, to compare with reports that swap them.

    This swaps precision with recall and transposes the confusion matrix. The resulting "AUC" is
    the mean of the positive and negative predictive values, not the ROC AUC of the margins.
    """
    swapped_metrics = metrics.confusion_metrics(
        _read_valid_scores(spark, data_dir),
        ["scorer"],
        label="prediction",
        prediction="label",
    )
    return swapped_metrics.selectExpr(
        "scorer",
        f"{HARD_AUC} AS printed_auc",
        "accuracy",
        "precision AS printed_precision",
        "recall AS printed_recall",
        "f1",
        "tn AS m00",
        "fp AS m01",
        "fn AS m10",
        "tp AS m11",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact ROC AUC from its margins and from its binary predictions."""
    return metrics.margin_metrics(
        _read_valid_scores(spark, data_dir), ["scorer"]
    ).selectExpr(
        "scorer",
        "tp + fn AS n_pos",
        "fp + tn AS n_neg",
        "auc",
        f"{HARD_AUC} AS hard_auc",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each scorer's ROC and precision-recall curves, without binning."""
    return metrics.threshold_counts(
        _read_valid_scores(spark, data_dir), ["scorer"]
    ).selectExpr(
        "* EXCEPT (fn, tn)",
        f"{RATES['recall']} AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
        f"{RATES['precision']} AS precision",
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each scorer's F1 and compare it with the default of 0.

    Ties are broken in favor of the largest threshold.
    """
    candidates = metrics.threshold_counts(
        _read_valid_scores(spark, data_dir), ["scorer"]
    )
    return (
        metrics.with_rates(candidates.where("tp + fn > 0"))
        .groupBy("scorer")
        .agg(
            expr("max(struct(f1, threshold, tp, fp, fn, tn)) AS best"),
            # Thresholding at the smallest positive margin is equivalent to thresholding at 0.
            # If no margin is positive, there are no positive predictions and F1 is 0.
            expr(
                "coalesce(min_by(f1, threshold) FILTER (WHERE threshold > 0), 0) AS default_f1"
            ),
        )
        .select(
            "scorer",
            *[f"best.{name}" for name in ("threshold", *CONFUSION_CELLS, "f1")],
            "default_f1",
        )
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed satisfaction in each scorer's exact margin deciles."""
    deciles = metrics.calibration(
        _read_valid_scores(spark, data_dir), ["scorer"], n_bins=10
    )
    return deciles.withColumnsRenamed(
        {"bin": "decile", "positive_share": "satisfied_share"}
    )


def cohort_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's metrics per cohort to identify where it underperforms."""
    scores = _read_valid_scores(spark, data_dir).where("response_id IS NOT NULL")
    tagged_responses = survey.COHORTS.tag(read_responses(spark, data_dir))
    # Materialize a row ID so the join salt distinguishes duplicates and is stable across retries.
    entry_id = monotonically_increasing_id().alias("entry")
    cohort_scores = salted_join(
        store(
            scores.select("response_id", "scorer", "margin", "label", entry_id),
            "scores",
        ),
        tagged_responses.select("response_id", MEMBERSHIP),
        ["response_id"],
    )
    report = metrics.margin_metrics(cohort_scores, ["scorer"], cohorts=survey.COHORTS)
    return report.selectExpr(
        "scorer", "cohort", "tp + fp + fn + tn AS n", *CONFUSION_CELLS, *RATES, "auc"
    )


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for each pair of scorers on the responses that both scored.

    Entries are deduplicated to the latest valid one per response and scorer.
    """
    keys = ["response_id", "scorer"]
    version_cols = ["scored_at", "log_id"]
    scores = _read_valid_scores(spark, data_dir).where("response_id IS NOT NULL")
    outcomes = scores.selectExpr(*keys, *version_cols, "label = prediction AS is_right")
    latest_outcomes = get_latest_versions(outcomes, keys, version_cols)
    return metrics.compare_scorers(latest_outcomes, "response_id")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's monthly and overall ROC AUC to within 0.005 in a single scan."""
    period_expr = "explode(array(trunc(date(scored_at), 'month'), NULL)) AS period"
    period_scores = _read_valid_scores(spark, data_dir).selectExpr("*", period_expr)
    auc_by_period = metrics.approx_auc(
        period_scores, ["scorer", "period"], max_error=0.005
    )
    return auc_by_period.withColumn(
        "period", expr("coalesce(date_format(period, 'yyyy-MM'), 'all')")
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin percentiles per scorer and label, with a rank error of at most 0.01%."""
    quantiles = [percent / 100 for percent in PERCENTS]
    return (
        _read_valid_scores(spark, data_dir)
        .groupBy("scorer", "label")
        .agg(
            count("*").alias("n"),
            percentile_approx("margin", quantiles, 10_000).alias("margin"),
        )
        .withColumn("percent", lit(list(PERCENTS)))
        .selectExpr("scorer", "label", "n", "inline(arrays_zip(percent, margin))")
        .select("scorer", "label", "percent", "n", "margin")
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "score_log"))
