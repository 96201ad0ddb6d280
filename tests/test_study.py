"""Test the study and its reports against exact reference models fitted in memory."""

from pathlib import Path

import numpy as np
import pytest

from cabinpulse.operators import shared_codes, training, vocabulary
from cabinpulse.operators.models import SVM
from cabinpulse.plans import analysis, study
from cabinpulse.plans.experiments import build_frequency_experiment
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.tables import read_responses
from cabinpulse.survey import COHORTS, RATINGS
from tests import brute_force
from tests.brute_force import Sample, group_by_cohort
from tests.comparing import assert_fields, group_rows, collect_sorted_rows

MODELS = ("logreg", "svm")
NULL_METRICS = dict.fromkeys(
    ("tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "auc")
)


def assert_sizes_and_status(row, sample):
    assert_fields(row, n_train=len(sample.train), n_test=len(sample.test))
    if sample.train.has_both_labels:
        assert row.status == "ok"
        assert row.tp + row.fp + row.fn + row.tn == row.n_test
    else:
        assert_fields(row, status="unfit", **NULL_METRICS)


def assert_metrics_match_exact_model(row, sample):
    assert_sizes_and_status(row, sample)
    if row.status == "ok":
        expected = sample.test.metrics(sample.train.fit(row.model))
        tolerance = {"logreg": 1e-4, "svm": 0.01}[row.model]
        assert_fields(
            row, tolerance, accuracy=expected["accuracy"], auc=expected["auc"]
        )


@pytest.mark.parametrize(
    ("job", "cohort"),
    [
        (analysis.analysis_all, "all"),
        (analysis.analysis_long_business, "long_business"),
    ],
)
def test_cohort_analysis(spark, data_dir, tmp_path, job, cohort):
    sample = Sample.of(group_by_cohort(brute_force.responses(data_dir))[cohort])
    result = group_rows(job(spark, data_dir, tmp_path), "model")
    assert {model: len(rows) for model, rows in result.items()} == dict.fromkeys(
        MODELS, 14
    )
    expected_drivers = []
    for model, rows in result.items():
        assert_sizes_and_status(rows[0], sample)
        if sample.train.has_both_labels:
            fitted = brute_force.assert_ranked_model(rows, sample.train, model)
            assert_fields(rows[0], **sample.test.metrics(fitted))
        else:
            assert {(row.coefficient, row.top_rank, row.intercept) for row in rows} == {
                (None,) * 3
            }
        expected_drivers += [
            (model, row.top_rank, row.feature, row.coefficient)
            for row in rows
            if row.top_rank
        ]

    releases = Releases(spark, tmp_path)
    drivers = releases.read("drivers").select("model", "rank", "feature", "coefficient")
    assert sorted(collect_sorted_rows(drivers)) == sorted(expected_drivers)
    assert releases.read("metrics").count() == 2
    n_rows = len(
        group_by_cohort(brute_force.read(data_dir, "survey_responses"))[cohort]
    )
    assert collect_sorted_rows(releases.read("coverage")) == [
        (cohort, n_rows, n_rows - len(sample))
    ]


@pytest.mark.parametrize(
    "cohort", sorted(set(COHORTS.names) - {"all", "long_business"})
)
def test_analysis_of_remaining_cohorts(spark, tables, tmp_path, cohort):
    job = getattr(analysis, f"analysis_{cohort}")
    test_cohort_analysis(spark, tables("sf0.001"), tmp_path, job, cohort)


def test_top_five_refit_supports_svm_feature_selection(spark, tables):
    train = Sample.of(brute_force.responses(tables("awkward"))).train
    logreg_features, svm_features = (
        brute_force.rank_features(train.fit(model))[:5] for model in MODELS
    )
    result = analysis.analysis_top_five_refit(spark, tables("awkward"), select_by=SVM)
    rows = result.where("model = 'logreg'").sort("source_rank").collect()
    assert [row.feature for row in rows] == svm_features != logreg_features


def test_top_five_refit(spark, data_dir):
    sample = Sample.of(brute_force.responses(data_dir))
    result = group_rows(
        analysis.analysis_top_five_refit(spark, data_dir).sort("source_rank"), "model"
    )
    assert set(result) == set(MODELS)
    for model, rows in result.items():
        assert [row.source_rank for row in rows] == [1, 2, 3, 4, 5]
        assert_sizes_and_status(rows[0], sample)
        if sample.train.has_both_labels:
            top_features = brute_force.rank_features(sample.train.fit())[:5]
            assert [row.feature for row in rows] == top_features
            fitted = brute_force.model_from_rows(rows)
            brute_force.assert_minimises(model, sample.train.only(top_features), fitted)
            assert_fields(rows[0], **sample.test.metrics(fitted))
        else:
            assert {(row.feature, row.coefficient) for row in rows} == {(None, None)}


def test_metrics_report(spark, data_dir):
    result = group_rows(study.metrics_report(spark, data_dir), "cohort")
    for cohort, cohort_rows in group_by_cohort(brute_force.responses(data_dir)).items():
        assert sorted(row.model for row in result[cohort]) == list(MODELS)
        sample = Sample.of(cohort_rows)
        for row in result.pop(cohort):
            assert_metrics_match_exact_model(row, sample)
    assert not result


def test_drivers_report(spark, data_dir):
    result = group_rows(
        study.drivers_report(spark, data_dir).sort("rank"), "cohort", "model"
    )
    for cohort, cohort_rows in group_by_cohort(brute_force.responses(data_dir)).items():
        train = Sample.of(cohort_rows).train
        for model in MODELS if train.has_both_labels else ():
            rows, (exact_coefficients, _) = result.pop((cohort, model)), train.fit(
                model
            )
            tolerance = {"logreg": 1e-4, "svm": 0.025}[model]
            assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
            top_magnitudes = sorted(np.abs(exact_coefficients), reverse=True)[:5]
            assert [abs(row.coefficient) for row in rows] == pytest.approx(
                top_magnitudes, abs=tolerance
            )
            for row in rows:
                coefficient = exact_coefficients[RATINGS.index(row.feature)]
                assert_fields(
                    row, tolerance, coefficient=coefficient, n_train=len(train)
                )
    assert not result


def test_predictions_and_model_choice_are_consistent_with_coefficients(spark, data_dir):
    coefficients = group_rows(
        study.model_coefficients(spark, data_dir), "cohort", "model"
    )
    pairs = group_rows(study.label_prediction_pairs(spark, data_dir), "cohort", "model")
    choices = group_rows(study.cohort_model_choice(spark, data_dir), "cohort")
    for cohort, cohort_rows in group_by_cohort(brute_force.responses(data_dir)).items():
        sample, is_correct = Sample.of(cohort_rows), {}
        for model in MODELS if sample.train.has_both_labels else ():
            coefficient_rows = coefficients.pop((cohort, model))
            fitted = brute_force.model_from_rows(coefficient_rows)
            test = sample.test
            brute_force.assert_minimises(model, sample.train, fitted)
            assert (
                coefficient_rows[0].converged and coefficient_rows[0].iterations <= 100
            )
            predictions = test.margins(fitted) > 0
            actual = [
                (r.response_id, r.label, r.prediction)
                for r in pairs.pop((cohort, model))
            ]
            assert sorted(actual) == sorted(zip(test.ids, test.labels, predictions))
            is_correct[model] = predictions == test.labels
        if is_correct:
            n_logreg_only = sum(is_correct["logreg"] > is_correct["svm"])
            n_svm_only = sum(is_correct["logreg"] < is_correct["svm"])
            is_significant = abs(n_logreg_only - n_svm_only) > 1.96 * np.sqrt(
                n_logreg_only + n_svm_only
            )
            assert_fields(
                *choices.pop(cohort),
                logreg_accuracy=is_correct["logreg"].mean(),
                svm_accuracy=is_correct["svm"].mean(),
                only_logreg_right=n_logreg_only,
                only_svm_right=n_svm_only,
                better_model=(
                    MODELS[int(n_svm_only > n_logreg_only)] if is_significant else None
                ),
            )
    assert not coefficients and not pairs and not choices


def assert_study(df, records):
    result = group_rows(df, "cohort", "model", "feature_set")
    samples = {
        cohort: Sample.of(cohort_rows)
        for cohort, cohort_rows in group_by_cohort(records).items()
    }
    assert len(result) == 20
    (overall,) = result["all", "logreg", "full"]
    for (cohort, model, feature_set), (row,) in result.items():
        sample = samples[cohort]
        if feature_set == "top_five":
            sample = sample.only((overall.top_features or "").split(","))
        assert_metrics_match_exact_model(row, sample)
        if feature_set == "top_five" or row.status == "unfit":
            assert row.top_features is None
        else:
            assert row.top_features == ",".join(
                brute_force.rank_features(sample.train.fit(model))[:5]
            )


def test_satisfaction_study(spark, data_dir):
    assert_study(
        study.satisfaction_study(spark, data_dir),
        brute_force.read_valid_export_records(data_dir),
    )


@pytest.mark.usefixtures("low_limits")
def test_large_table_code_paths_produce_same_study_results(spark, tables, monkeypatch):
    monkeypatch.setattr(training, "MODELS_PER_WAVE", 2000)
    test_satisfaction_study(spark, tables("awkward"))


@pytest.mark.parametrize("test", [test_metrics_report, test_drivers_report])
def test_reports_are_correct_with_multi_pass_training(spark, tables, monkeypatch, test):
    monkeypatch.setattr(training, "SAMPLE_ROWS_PER_LABEL", 200)
    monkeypatch.setattr(vocabulary, "COMMON_CODES", 7)
    monkeypatch.setattr(shared_codes, "SHARED_TEXTS", 6)
    test(spark, tables("sf0.001"))


def test_single_task_and_multi_pass_svm_coefficients_match(spark, tables, monkeypatch):
    def fit_svm_coefficients(rows_per_label):
        monkeypatch.setattr(training, "SAMPLE_ROWS_PER_LABEL", rows_per_label)
        return experiment.fit(SVM).coefficients().sort("cohort", "position").collect()

    experiment = build_frequency_experiment(
        read_responses(spark, tables("sf0.01")), COHORTS
    )
    for single_task, multi_pass in zip(
        fit_svm_coefficients(10**6), fit_svm_coefficients(300), strict=True
    ):
        assert_fields(
            multi_pass, 1e-4, rank=single_task.rank, coefficient=single_task.coefficient
        )
        assert multi_pass.converged and multi_pass.iterations > single_task.iterations


def test_csv_study_reports_excluded_records(spark, tables, csv_files, tmp_path):
    records = brute_force.read_valid_export_records(tables("awkward"))
    assert_study(study.run_study(spark, csv_files, tmp_path), records)
    report = Releases(spark, tmp_path).read("files")
    files = {Path(row.file_name).name: row for row in report.collect()}
    assert files["misspelt.csv"].missing_headers == ["Class"]
    assert files["usual.csv"].missing_headers == []
    assert files["usual.csv"].n_without_id > 0
    assert files["narrow.csv"].n_used == 0 < files["narrow.csv"].n_incomplete
    assert sum(row.n_used for row in files.values()) == len(records)


def test_study_resume(spark, data_dir):
    result = group_rows(study.study_resume(spark, data_dir), "cohort", "model")
    for cohort, cohort_rows in group_by_cohort(brute_force.responses(data_dir)).items():
        train = Sample.of(cohort_rows).train
        for model in MODELS if train.has_both_labels else ():
            rows = result.pop((cohort, model))
            brute_force.assert_minimises(
                model, train, brute_force.model_from_rows(rows)
            )
            run_no = 1 if cohort in ("all", "business", "economy") else 2
            assert [(row.n_train, row.run_no) for row in rows] == [
                (len(train), run_no)
            ] * 14
    assert not result


def test_failed_study_preserves_completed_cohorts(
    spark, tables, tmp_path, dying_writer
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    responses = read_responses(spark, tables("awkward"))
    cohorts = COHORTS.only("long_business", "economy", "short")
    with dying_writer(after=3), pytest.raises(OSError):
        study.continue_study(responses, tmp_path, cohorts, cohorts_per_release=2)
    releases = Releases(spark, tmp_path)
    assert set(group_rows(releases.read_all("coefficients"), "cohort")) == {"economy"}

    mtimes_before = get_file_mtimes()
    assert study.continue_study(responses, tmp_path, cohorts) == ["short"]
    assert mtimes_before.items() < get_file_mtimes().items()
    runs = group_rows(releases.read_all("coefficients"), "cohort", "run_no")
    assert {run: len(rows) for run, rows in runs.items()} == {
        ("economy", 1): 28,
        ("short", 2): 28,
    }

    mtimes_before = get_file_mtimes()
    assert study.continue_study(responses, tmp_path, cohorts) == []
    assert get_file_mtimes() == mtimes_before
