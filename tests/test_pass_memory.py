"""Test that Python worker memory in packing and training passes does not grow with task size."""

import numpy as np
import pyarrow as pa
import pytest

from cabinpulse import survey
from cabinpulse.operators import blocks
from cabinpulse.operators.models import LOGREG
from cabinpulse.operators.training import Trainer
from cabinpulse.plans import segments, study

N_RESPONSES = 150_000
COHORTS_PER_RESPONSE = 4
MAX_BATCH_BYTES = 3 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def one_large_file(spark, tmp_path_factory):
    """Write synthetic responses that produce about 6 MB of blocks in a single task."""
    data_dir = tmp_path_factory.mktemp("responses")
    ratings = [
        f"string(pmod(hash(id, '{name}'), 6)) AS {name}" for name in survey.RATINGS
    ]
    satisfaction_score = (
        f"pmod(hash(id, '{survey.RATINGS[0]}'), 6) + pmod(hash(id), 10)"
    )
    spark.range(N_RESPONSES, numPartitions=1).selectExpr(
        "id AS response_id",
        "if(id % 2 = 0, 'Business', 'Eco') AS travel_class",
        "string(id % 6000) AS flight_distance",
        f"if({satisfaction_score} > 7, 'Satisfied', 'Neutral') AS satisfaction",
        *ratings,
    ).write.parquet(str(data_dir / "survey_responses.parquet"))
    return str(data_dir)


@pytest.fixture
def received(monkeypatch, tmp_path):
    """Log the byte size and training row count of each batch in a pass; return the log path."""
    log_path = tmp_path / "batches"
    add_up = blocks.add_up

    def log_batch(batch):
        with open(log_path, "a") as file:
            file.write(f"{batch.nbytes} {sum(batch['n_rows'].to_pylist())}\n")
        return batch

    def add_up_with_logging(batches, **options):
        return add_up(map(log_batch, batches), **options)

    monkeypatch.setattr(blocks, "add_up", add_up_with_logging)
    return log_path


def assert_small_batches(log_path, n_train):
    sizes, n_rows = zip(
        *[map(int, line.split()) for line in log_path.read_text().splitlines()]
    )
    assert sum(n_rows) >= n_train > MAX_BATCH_BYTES / len(survey.RATINGS)
    assert max(sizes) <= MAX_BATCH_BYTES


def test_metrics_report_trains_on_small_batches(spark, one_large_file, received):
    rows = study.metrics_report(spark, one_large_file).where("model = 'svm'").collect()
    assert (
        sum(row.n_train + row.n_test for row in rows)
        == COHORTS_PER_RESPONSE * N_RESPONSES
    )
    assert_small_batches(received, sum(row.n_train for row in rows))


def test_coefficient_intervals_fit_and_evaluate_on_small_batches(
    spark, one_large_file, received
):
    rows = segments.coefficient_intervals(spark, one_large_file).collect()
    assert len(rows) == len(survey.COHORTS.names) * len(survey.RATINGS)
    assert all(row.lower_bound > 0 for row in rows if row.feature == survey.RATINGS[0])
    assert_small_batches(
        received, sum({row.cohort: row.n_train for row in rows}.values())
    )


def test_ordinal_drivers_use_small_batches_despite_session_config(
    spark, one_large_file, received
):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "128MB")
    rows = segments.ordinal_drivers(session, one_large_file).where("rank = 1").collect()
    assert [row.feature for row in rows] == [survey.RATINGS[0]] * len(
        survey.COHORTS.names
    )
    assert_small_batches(received, sum(row.n_train for row in rows))


@pytest.mark.parametrize("own_size", [None, "128MB"])
def test_training_pass_restores_session_batch_size(spark, own_size):
    session = spark.newSession()
    if own_size:
        session.conf.set(BATCH_SETTING, own_size)
    df = session.range(10, numPartitions=1).selectExpr(
        "'a' cohort", "int(id % 2) label", "id"
    )
    with Trainer(df, ["id"]) as trainer:
        assert trainer.measure(LOGREG, {"a": [0.0, 0.0]})["a"].n == 10
        assert session.conf.get(BATCH_SETTING, None) == own_size
        with pytest.raises(Exception, match="mismatch"):
            trainer.measure(LOGREG, {"a": [0.0, 0.0, 0.0]})
        assert session.conf.get(BATCH_SETTING, None) == own_size


@pytest.mark.parametrize("batch_rows", [7_001, 160_000, 400_000])
def test_packing_sorts_bounded_chunks_regardless_of_batch_size(batch_rows):
    def pack_batches(batch_size):
        return list(blocks.pack(iter(table.to_batches(batch_size)), n_bytes=None))

    ids = np.arange(400_000)
    table = pa.table({"group": ids % 3, "label": ids % 2, "value": ids + 0.5})
    chunks = pack_batches(batch_rows)
    assert [sum(chunk["n_rows"].to_pylist()) for chunk in chunks] == [
        160_000,
        160_000,
        80_000,
    ]
    assert chunks == pack_batches(10_000)
    values = np.frombuffer(b"".join(pa.Table.from_batches(chunks)["cells"].to_pylist()))
    assert np.array_equal(np.sort(values), ids + 0.5)


def test_ordinal_drivers_pack_small_batches_despite_session_config(
    spark, one_large_file, monkeypatch, tmp_path
):
    log_path, pack = tmp_path / "batches", blocks.pack

    def log_batch(batch):
        with open(log_path, "a") as file:
            file.write(f"{batch.nbytes} {len(batch)}\n")
        return batch

    def pack_with_logging(batches, **options):
        return pack(map(log_batch, batches), **options)

    monkeypatch.setattr(blocks, "pack", pack_with_logging)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000_000)
    session.conf.set(BATCH_SETTING, "128MB")
    rows = segments.ordinal_drivers(session, one_large_file).where("rank = 1").collect()
    assert [row.feature for row in rows] == [survey.RATINGS[0]] * len(
        survey.COHORTS.names
    )
    assert_small_batches(log_path, sum(row.n_train for row in rows))
    assert session.conf.get(BATCH_SETTING) == "128MB"
