"""Registry of the jobs that run on a data directory, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cabinpulse.plans import (
    analysis,
    cohorts,
    encoding,
    ingest,
    models,
    profiles,
    score_log,
    scorecards,
    segments,
    selection,
    study,
)
from cabinpulse.streaming import ingest as feed
from cabinpulse.streaming import monitors, online, refresh

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        study.satisfaction_study,
        study.metrics_report,
        study.drivers_report,
        study.model_coefficients,
        study.label_prediction_pairs,
        study.cohort_model_choice,
        study.study_resume,
        analysis.analysis_all,
        analysis.analysis_top_five_refit,
        analysis.analysis_business,
        analysis.analysis_economy,
        analysis.analysis_short,
        analysis.analysis_short_business,
        analysis.analysis_short_economy,
        analysis.analysis_long,
        analysis.analysis_long_business,
        analysis.analysis_long_economy,
        ingest.csv_scan,
        ingest.csv_header_check,
        ingest.csv_ingest,
        ingest.typed_responses,
        ingest.response_upsert,
        profiles.input_quality_report,
        profiles.approx_distinct_values,
        profiles.satisfaction_by_rating,
        profiles.single_rating_auc,
        profiles.rating_correlations,
        cohorts.cohort_membership,
        cohorts.train_test_split,
        cohorts.split_leakage,
        cohorts.cohort_readiness,
        cohorts.rule_cohort_summary,
        cohorts.rule_cohort_drivers,
        encoding.category_vocabulary,
        encoding.category_encode,
        encoding.assemble_features,
        encoding.train_only_vocabulary,
        encoding.vocabulary_drift,
        models.logreg_fit,
        models.svm_fit,
        models.logreg_predict,
        models.svm_predict,
        models.saved_model_scoring,
        segments.ordinal_drivers,
        segments.coefficient_intervals,
        segments.service_uplift,
        segments.encoding_comparison,
        segments.pooled_versus_cohort_models,
        segments.route_drivers,
        segments.monthly_backtest,
        selection.backward_elimination,
        selection.top_k_refit_curve,
        selection.drop_one_importance,
        selection.cross_validated_penalty,
        selection.driver_stability,
        score_log.confusion_matrix,
        score_log.classification_metrics,
        score_log.exchanged_metrics,
        score_log.roc_auc,
        score_log.roc_curve,
        score_log.best_threshold,
        score_log.calibration_bins,
        score_log.cohort_score_metrics,
        score_log.scorer_comparison,
        score_log.approx_roc_auc,
        score_log.approx_margin_quantiles,
        scorecards.scorecard_top_features,
        scorecards.scorecard_predict,
        feed.stream_feed_ingest,
        feed.stream_scorecard_predict,
        monitors.stream_current_cohorts,
        monitors.stream_cohort_daily,
        monitors.stream_vocabulary,
        monitors.stream_daily_metrics,
        refresh.stream_model_refresh,
        online.stream_online_drivers,
    )
}
