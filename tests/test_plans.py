"""Test the scans and shuffles in physical query plans."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cabinpulse.operators import metrics, ordering
from cabinpulse.operators.models import LOGREG
from cabinpulse.operators.training import fit_models
from cabinpulse.operators.versions import upsert
from cabinpulse.plans import cohorts, encoding, ingest, profiles, score_log, scorecards
from cabinpulse.plans.experiments import build_frequency_experiment
from cabinpulse.sources.tables import read_responses, read_stream, read_table
from cabinpulse.streaming.state import current_versions
from cabinpulse.survey import COHORTS, RATINGS
from tests import made_up


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def handed_to(monkeypatch):
    """Capture the DataFrames passed to a function, to inspect steps that a job materializes."""

    def spy_on(module, name):
        original, captured_dfs = getattr(module, name), []

        def wrapper(df, *args, **options):
            captured_dfs.append(df)
            return original(df, *args, **options)

        monkeypatch.setattr(module, name, wrapper)
        return captured_dfs

    return spy_on


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        ingest.csv_scan,
        ingest.typed_responses,
        cohorts.cohort_membership,
        encoding.assemble_features,
        scorecards.scorecard_top_features,
        scorecards.scorecard_predict,
    ],
)
def test_row_level_jobs_scan_once_without_shuffling(spark, tables, plan_of, job):
    plan = plan_of(job(spark, tables("sf0.001")))
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (1, 0)
    assert not re.search("Python|Arrow|remarks", plan)


@pytest.mark.parametrize(
    "job",
    [
        cohorts.cohort_readiness,
        profiles.input_quality_report,
        profiles.rating_correlations,
        profiles.single_rating_auc,
        score_log.approx_roc_auc,
        score_log.scorer_comparison,
    ],
)
def test_reports_scan_once_without_joins(spark, tables, plan_of, job):
    plan = plan_of(job(spark, tables("sf0.001")))
    assert count(plan, "Scan parquet") == 1
    assert not re.search("Python|Arrow|Join", plan)


def test_cohort_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, plan_of):
    experiment = build_frequency_experiment(
        read_responses(spark, tables("sf0.001")), COHORTS.only("business")
    )
    plan = plan_of(experiment.train.select("label", *RATINGS))
    assert re.search(r"PushedFilters: .*EqualTo\(travel_class,Business\)", plan)
    assert not re.search("flight_distance|passenger_id", plan)


@pytest.mark.usefixtures("low_limits")
def test_upsert_scans_and_shuffles_each_table_once(spark, tables, plan_of):
    session = spark.newSession()
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    target_df = read_table(session, tables("sf0.001"), "survey_responses")
    feed_df = read_table(session, tables("sf0.001"), "response_feed")
    job_ids_before = set(get_job_ids())
    plan = plan_of(upsert(target_df, feed_df, "response_id", ["submitted_at"]))
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (2, 2)
    assert set(get_job_ids()) <= job_ids_before


@pytest.mark.parametrize("n_odd_texts", [0, 200])
def test_each_training_row_is_scanned_and_packed_once(
    spark, tables, plan_of, n_odd_texts
):
    noisy = expr(
        f"if(response_id % 1000 < {n_odd_texts}, 'odd' || response_id % 1000, leg_room)"
    )
    responses = read_responses(spark, tables("sf0.001")).withColumn("leg_room", noisy)
    experiment = build_frequency_experiment(responses, COHORTS)
    assert experiment.vocabulary.has_rare_codes == bool(n_odd_texts)
    assert count(plan_of(experiment.test), "Scan parquet") == 1
    with experiment.trainer() as trainer:
        assert count(plan_of(trainer._packed), "Scan parquet") == 1
        n_packed = trainer._packed.selectExpr("sum(n_rows)").first()[0]
        shared_fits = trainer.fit([LOGREG]).table.sort("cohort").collect()
    per_cohort_fits = (
        fit_models(experiment.train, RATINGS, [LOGREG]).table.sort("cohort").collect()
    )
    assert n_packed == per_cohort_fits[0].n_train
    for actual, expected in zip(shared_fits, per_cohort_fits, strict=True):
        assert actual.n_train == expected.n_train
        assert actual.coefficients == pytest.approx(expected.coefficients, abs=1e-9)


def test_current_versions_uses_state_store_without_python_udfs(spark, tables, plan_of):
    feed_df = read_stream(spark, tables("sf0.001"), "response_feed")
    plan = plan_of(
        current_versions(feed_df, "response_id", ["message_id"], ["route_id"])
    )
    assert "StateStoreSave" in plan and not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.usefixtures("low_limits")
def test_roc_curve_avoids_sorting_a_scorer_in_one_window_partition(
    spark, tables, plan_of
):
    plan = plan_of(score_log.roc_curve(spark, tables("sf0.001")))
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    assert any("margin" in window for window in windows)
    assert all("_slice" in window for window in windows)


def test_scores_are_not_exploded_by_cohort_before_sorting(
    spark, tables, plan_of, handed_to
):
    histograms = handed_to(ordering, "measured_checkpoint")
    plan = plan_of(score_log.cohort_score_metrics(spark, tables("sf0.001")))
    (histogram,) = histograms
    assert (
        histogram.count() <= read_table(spark, tables("sf0.001"), "score_log").count()
    )
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    margin_windows = [window for window in windows if "margin" in window]
    assert margin_windows and not any("cohort" in window for window in margin_windows)


def test_score_log_is_not_shuffled_before_join(spark, tables, plan_of, handed_to):
    materialized_dfs = handed_to(score_log, "store")
    score_log.cohort_score_metrics(spark, tables("sf0.001"))
    (plan,) = map(plan_of, materialized_dfs)
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (1, 0)


@pytest.mark.usefixtures("low_limits")
def test_join_distributes_duplicate_log_entries_across_partitions(
    spark, tmp_path, handed_to
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates = [{"log_id": 1, "scorer": "a", "response_id": 7, "margin": 0.5}] * 4000
    data_dir = made_up.write_tables(
        tmp_path, score_log=duplicates, survey_responses=[{"response_id": 7}]
    )
    joined_dfs = handed_to(metrics, "margin_metrics")
    result = score_log.cohort_score_metrics(session, data_dir)
    assert result.select("cohort", "n", "fp").collect() == [("all", 4000, 4000)]
    partition_sizes = Counter(joined_dfs[0].select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < len(duplicates) / 4


def test_rule_cohort_summary_scans_and_shuffles_once(spark, tables, plan_of, handed_to):
    checkpointed_dfs = handed_to(cohorts, "measured_checkpoint")
    cohorts.rule_cohort_summary(spark, tables("sf0.001"))
    (plan,) = map(plan_of, checkpointed_dfs)
    assert count(plan, "Scan parquet") == 1
    assert plan.count("hashpartitioning(") == 1
    assert "collect_list" not in plan
