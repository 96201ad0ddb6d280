"""Test that streaming results match batch results across incremental runs, crashes and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cabinpulse.operators.bundles import ModelBundle
from cabinpulse.sources.releases import Releases
from cabinpulse.sources.scratch import create_local_dataframe
from cabinpulse.sources.tables import read_stream
from cabinpulse.streaming import ingest, monitors, online, refresh
from cabinpulse.streaming.monitors_sql import CURRENT_VERSIONS
from cabinpulse.streaming.state import update_counts
from cabinpulse.survey import RATINGS
from tests import brute_force, made_up
from tests.brute_force import Sample, group_by_cohort, filter_valid_ratings
from tests.comparing import group_rows, run_sql
from tests.test_exact_jobs import assert_matches_sql

STREAMED_TABLES = ("response_feed", "score_log")


class IncrementalSource:
    """A source directory where each ``deliver`` call appends a third of the feed and score log."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.tables = made_up.awkward()
        self.n_delivered = 0
        for name in self.tables.keys() - STREAMED_TABLES:
            made_up.write_table(f"{folder}/{name}.parquet", name, self.tables[name])

    def deliver(self):
        for name in STREAMED_TABLES:
            path = f"{self.folder}/{name}.parquet/part-{self.n_delivered}.parquet"
            made_up.write_table(path, name, self.tables[name][self.n_delivered :: 3])
        self.n_delivered += 1


@pytest.fixture
def inbox(tmp_path):
    return IncrementalSource(tmp_path / "data")


@pytest.fixture
def run_with_crashes(spark, inbox, tmp_path, dying_writer, monkeypatch):
    """Run a job after each delivery, injecting one failure before publishing and one just after."""
    publish = Releases.publish

    def publish_then_fail(*args):
        publish(*args)
        raise OSError("made-up crash")

    def run(job):
        def run_once():
            return job(spark, inbox.folder, str(tmp_path / "output"))

        inbox.deliver()
        run_once()
        inbox.deliver()
        with dying_writer(after=0), pytest.raises(
            StreamingQueryException, match="made-up"
        ):
            run_once()
        with monkeypatch.context() as patch:
            patch.setattr(Releases, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up"):
                run_once()
        inbox.deliver()
        return run_once()

    return run


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_feed_ingest,
        ingest.stream_scorecard_predict,
        monitors.stream_current_cohorts,
        monitors.stream_cohort_daily,
        monitors.stream_vocabulary,
        monitors.stream_daily_metrics,
    ],
)
def test_processes_records_exactly_once(run_with_crashes, inbox, job):
    assert_matches_sql(job, run_with_crashes(job), inbox.folder)


def test_current_cohorts_recover_from_crashes_with_sparse_ids(run_with_crashes, inbox):
    inbox.tables["response_feed"] = [
        {**message, "response_id": message["response_id"] % 10**9 * 4096}
        for message in inbox.tables["response_feed"]
    ]
    job = monitors.stream_current_cohorts
    assert_matches_sql(job, run_with_crashes(job), inbox.folder)


def test_ledger_compaction_preserves_counts(spark, tmp_path):
    output = Releases(spark, tmp_path)
    cell_by_id = {}
    rng = random.Random(0)
    for batch_id in range(6):
        updates = {rng.randrange(30): rng.randrange(4) for _ in range(15)}
        updates_df = create_local_dataframe(
            spark, list(updates.items()), "id long, cell int"
        )
        counts, ledger = update_counts(updates_df, "id", output, batch_id)
        output.publish({"counts": counts, "ledger": ledger}, batch_id)
        cell_by_id |= updates
        assert dict(output.read("counts").collect()) == Counter(cell_by_id.values())
        if batch_id == 3:
            assert output.read("ledger").count() == len(cell_by_id)


def test_running_query_publishes_after_every_batch(spark, inbox, tmp_path):
    output = Releases(spark, tmp_path / "output")
    original_conf = spark.conf.getAll
    inbox.deliver()
    inbox.deliver()
    feed = read_stream(spark, inbox.folder, "response_feed", files_per_batch=1)
    query = monitors.start_current_cohorts(feed, output, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert output.latest() == 1
        inbox.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        monitors.stream_current_cohorts, output.read("cohorts", 2), inbox.folder
    )
    assert list(
        Path(output.folder).rglob("*.changelog")
    ), "state is not kept in RocksDB"
    assert spark.conf.getAll == original_conf


def assert_batch_model(result, data_dir):
    current_records = run_sql(data_dir, f"FROM {CURRENT_VERSIONS}").to_pylist()
    sample = Sample.of(brute_force.complete(current_records))
    rows = result.collect()
    assert bool(rows) == sample.train.has_both_labels
    if rows:
        brute_force.assert_ranked_model(rows, sample.train)
    return sample


def test_model_refresh(spark, data_dir):
    assert_batch_model(refresh.stream_model_refresh(spark, data_dir), data_dir)


def test_model_refresh_resumes_and_publishes_vocabulary(
    spark, run_with_crashes, inbox, tmp_path
):
    sample = assert_batch_model(
        run_with_crashes(refresh.stream_model_refresh), inbox.folder
    )
    published = group_rows(
        ModelBundle.load(spark, tmp_path / "output").vocabulary.table, "feature"
    )
    assert [
        {row.value: row.code for row in published[name]} for name in RATINGS
    ] == sample.codes


def test_model_refresh_fits_backlog_once_and_keeps_only_current_versions(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr("cabinpulse.sources.tables.BATCH_BYTES_PER_CORE", 1)
    output = Releases(spark, tmp_path / "output")
    inbox.deliver()
    inbox.deliver()
    refresh.stream_model_refresh(spark, inbox.folder, output.folder)
    assert output.latest() == 0

    feed = read_stream(spark, inbox.folder, "response_feed", whole_backlog=True)
    inbox.deliver()
    query = refresh.start_model_refresh(feed, output, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_batch_model(output.read("coefficients", 1), inbox.folder)
        assert not output.read("vocabulary", 1).isEmpty()
    finally:
        query.stop()
    response_ids = {message["response_id"] for message in inbox.tables["response_feed"]}
    assert output.read("versions", 1).count() == len(response_ids)


def training_rows_by_cohort(messages):
    deduplicated = {message["message_id"]: message for message in messages}.values()
    return {
        name: rows
        for name, rows in group_by_cohort(filter_valid_ratings(deduplicated)).items()
        if rows
    }


def test_online_models_approximate_batch_fit(spark, tables):
    result = group_rows(
        online.stream_online_drivers(spark, tables("sf0.1")).sort("step"), "cohort"
    )
    for cohort, cohort_rows in training_rows_by_cohort(
        brute_force.read(tables("sf0.1"), "response_feed")
    ).items():
        (first, *rest), sample = result.pop(cohort), Sample.of(
            cohort_rows, by_value=True
        )
        assert (first.accuracy, first.running_accuracy, first.n_new_in_top) == (
            None,
            None,
            None,
        )
        mean_accuracy = np.average(
            [s.accuracy for s in rest], weights=[s.n_messages for s in rest]
        )
        assert rest[-1].running_accuracy == pytest.approx(mean_accuracy)
        batch_model = sample.fit()
        assert mean_accuracy == pytest.approx(sample.accuracy(batch_model), abs=0.015)
        assert set(brute_force.rank_features(batch_model)[:3]) < set(
            rest[-1].top_features.split(",")
        )
    assert not result


def test_online_models_train_on_each_message_once_across_restarts(
    run_with_crashes, inbox
):
    result = group_rows(run_with_crashes(online.stream_online_drivers), "cohort")
    feed = inbox.tables["response_feed"]
    sizes = {name: len(rows) for name, rows in training_rows_by_cohort(feed).items()}
    assert {
        name: sum(step.n_messages for step in steps) for name, steps in result.items()
    } == sizes
    for cohort, cohort_rows in group_by_cohort(
        list({m["message_id"]: m for m in feed}.values())
    ).items():
        steps, n_complete = result[cohort], len(brute_force.complete(cohort_rows))
        assert (
            sum(step.n_null_rating for step in steps) == len(cohort_rows) - n_complete
        )
        assert sum(step.n_off_scale for step in steps) == n_complete - sizes[cohort]
        training_steps = [step for step in steps if step.n_messages]
        assert [step.step for step in training_steps if step.accuracy is None] == [
            min(training_steps).step
        ]


def test_online_steps_are_unaffected_by_batching_or_far_future_message(spark, tmp_path):
    def process_batches(name, *batches):
        for batch_id, batch in enumerate(batches):
            path = (
                tmp_path / name / "response_feed.parquet" / f"part-{batch_id}.parquet"
            )
            made_up.write_table(path, "response_feed", batch)
            steps = online.stream_online_drivers(
                spark, tmp_path / name, tmp_path / f"{name}-out"
            )
        return [row.asDict() for row in steps.sort("day", "cohort").collect()]

    start = datetime(2025, 1, 1)
    feed = [
        {
            **message,
            "message_id": index,
            "received_at": start + timedelta(minutes=20 * index),
        }
        for index, message in enumerate(made_up.awkward()["response_feed"][:280])
    ]
    future_message = {
        **filter_valid_ratings(feed)[0],
        "message_id": -1,
        "received_at": datetime(2026, 1, 1),
    }
    single_batch_steps = process_batches("whole", [*feed, future_message])
    incremental_steps = process_batches("pieces", feed[:100], feed[100:110], feed[110:])
    assert len({step["day"] for step in incremental_steps}) == 4
    assert {
        step["day"].year for step in single_batch_steps[len(incremental_steps) :]
    } == {2026}
    for actual, expected in zip(incremental_steps, single_batch_steps):
        assert actual == pytest.approx(expected, abs=1e-9)
