"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

import pytest

from cabinpulse.plans import (
    cohorts,
    cohorts_sql,
    encoding,
    encoding_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
    score_log,
    score_log_sql,
    scorecards,
    scorecards_sql,
)
from cabinpulse.streaming import ingest as feed
from cabinpulse.streaming import ingest_sql as feed_sql
from cabinpulse.streaming import monitors, monitors_sql
from tests.comparing import assert_matches_table, run_sql

# Maps each job to its reference SQL and the key columns of its result.
EXACT_JOBS = {
    ingest.csv_scan: (ingest_sql.CSV_SCAN, "line_id"),
    ingest.csv_header_check: (ingest_sql.CSV_HEADER_CHECK, "file_name"),
    ingest.csv_ingest: (ingest_sql.CSV_INGEST, "line_id"),
    ingest.typed_responses: (ingest_sql.TYPED_RESPONSES, "response_id"),
    ingest.response_upsert: (ingest_sql.RESPONSE_UPSERT, "response_id"),
    cohorts.cohort_membership: (cohorts_sql.COHORT_MEMBERSHIP, "cohort response_id"),
    cohorts.train_test_split: (cohorts_sql.TRAIN_TEST_SPLIT, "response_id"),
    cohorts.split_leakage: (cohorts_sql.SPLIT_LEAKAGE, "cohort"),
    cohorts.cohort_readiness: (cohorts_sql.COHORT_READINESS, "cohort"),
    cohorts.rule_cohort_summary: (cohorts_sql.RULE_COHORT_SUMMARY, "cohort"),
    encoding.category_vocabulary: (
        encoding_sql.CATEGORY_VOCABULARY,
        "cohort feature value",
    ),
    encoding.category_encode: (encoding_sql.CATEGORY_ENCODE, "message_id"),
    encoding.assemble_features: (encoding_sql.ASSEMBLE_FEATURES, "cohort response_id"),
    encoding.train_only_vocabulary: (
        encoding_sql.TRAIN_ONLY_VOCABULARY,
        "cohort feature value",
    ),
    encoding.vocabulary_drift: (encoding_sql.VOCABULARY_DRIFT, "feature value"),
    score_log.confusion_matrix: (
        score_log_sql.CONFUSION_MATRIX,
        "scorer label prediction",
    ),
    score_log.classification_metrics: (score_log_sql.CLASSIFICATION_METRICS, "scorer"),
    score_log.exchanged_metrics: (score_log_sql.EXCHANGED_METRICS, "scorer"),
    score_log.roc_auc: (score_log_sql.ROC_AUC, "scorer"),
    score_log.roc_curve: (score_log_sql.ROC_CURVE, "scorer point"),
    score_log.best_threshold: (score_log_sql.BEST_THRESHOLD, "scorer"),
    score_log.calibration_bins: (score_log_sql.CALIBRATION_BINS, "scorer decile"),
    score_log.cohort_score_metrics: (
        score_log_sql.COHORT_SCORE_METRICS,
        "scorer cohort",
    ),
    score_log.scorer_comparison: (score_log_sql.SCORER_COMPARISON, "scorer_a scorer_b"),
    scorecards.scorecard_top_features: (
        scorecards_sql.SCORECARD_TOP_FEATURES,
        "scorecard_id rank",
    ),
    scorecards.scorecard_predict: (
        scorecards_sql.SCORECARD_PREDICT,
        "response_id scorecard_id",
    ),
    profiles.input_quality_report: (profiles_sql.INPUT_QUALITY_REPORT, "column_name"),
    profiles.satisfaction_by_rating: (
        profiles_sql.SATISFACTION_BY_RATING,
        "cohort feature rating",
    ),
    profiles.single_rating_auc: (profiles_sql.SINGLE_RATING_AUC, "cohort feature"),
    profiles.rating_correlations: (
        profiles_sql.RATING_CORRELATIONS,
        "cohort variable_a variable_b",
    ),
    feed.stream_feed_ingest: (feed_sql.FEED_INGEST, "message_id"),
    feed.stream_scorecard_predict: (
        feed_sql.FEED_PREDICTIONS,
        "message_id scorecard_id",
    ),
    monitors.stream_current_cohorts: (monitors_sql.CURRENT_COHORTS, "cohort"),
    monitors.stream_cohort_daily: (monitors_sql.COHORT_DAILY, "cohort submitted_day"),
    monitors.stream_vocabulary: (monitors_sql.FEED_VOCABULARY, "feature value"),
    monitors.stream_daily_metrics: (monitors_sql.DAILY_METRICS, "scorer scored_day"),
}

SIZE_DEPENDENT_JOBS = [
    ingest.csv_scan,
    ingest.response_upsert,
    encoding.category_encode,
    encoding.assemble_features,
    encoding.vocabulary_drift,
    score_log.roc_curve,
    score_log.calibration_bins,
    score_log.cohort_score_metrics,
    scorecards.scorecard_predict,
    feed.stream_scorecard_predict,
]


def assert_matches_sql(job, result, data_dir):
    sql, key = EXACT_JOBS[job]
    assert_matches_table(result, run_sql(data_dir, sql), key)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job, job(spark, data_dir), data_dir)


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_table_code_paths_match_reference_sql(spark, tables, job):
    assert_matches_sql(job, job(spark, tables("awkward")), tables("awkward"))
