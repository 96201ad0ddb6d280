"""Test the CLI, and the library API on a user-supplied table."""

import csv

import pytest

from cabinpulse import (
    LOGREG,
    SVM,
    Cohorts,
    Experiment,
    Releases,
    binary_label,
    in_training,
)
from cabinpulse.cli import main
from cabinpulse.jobs import JOBS
from cabinpulse.survey import EXPORT_HEADERS
from tests import brute_force

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(JOBS)


def test_check_lists_invalid_files_first(csv_files, capsys):
    main(["check", csv_files, "--rows", "4"])
    stdout = capsys.readouterr().out
    assert "misspelt.csv" in stdout and "usual.csv" not in stdout


def test_ingest_reports_quarantine_counts(csv_files, tmp_path, capsys):
    main(["ingest", csv_files, str(tmp_path)])
    assert "bad_shape" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "table"),
    [("cohort_readiness", "result"), ("category_vocabulary", "vocabulary")],
)
def test_run_publishes_result(spark, tables, tmp_path, job, table):
    main(["run", job, tables("awkward"), str(tmp_path)])
    assert (
        Releases(spark, tmp_path).read(table).select("cohort").distinct().count() == 9
    )


def test_study_accepts_csv_without_ids(spark, tables, tmp_path):
    responses = brute_force.responses(tables("sf0.001"))
    headers = {
        column: header for column, header in EXPORT_HEADERS.items() if column != "id"
    }
    with open(tmp_path / "export.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerow(headers.values())
        csv.writer(file).writerows(
            [row[column] for column in headers] for row in responses
        )
    main(["study", str(tmp_path / "export.csv"), str(tmp_path / "out"), "--no-ids"])
    overall_metrics = (
        Releases(spark, tmp_path / "out")
        .read("metrics")
        .where("cohort = 'all'")
        .collect()
    )
    assert [row.n_train + row.n_test for row in overall_metrics] == [len(responses)] * 4
    assert min(row.auc for row in overall_metrics) > 0.7


def test_experiment_supports_custom_schema(spark):
    guests_df = spark.range(3000).selectExpr(
        "id",
        "id % 9 AS nights",
        "string(pmod(hash(id, 1), 4)) AS `Room service`",
        "if(pmod(hash(id, 2), 3) = 0, 'loud', 'quiet') AS `Noise, at night`",
        "if(pmod(hash(id, 2), 3) = 0 OR id % 10 = 0, 'no', 'yes') AS returns",
    )
    labelled_df = guests_df.withColumns(
        {"label": binary_label("returns", "yes"), "is_train": in_training("id")}
    )
    cohorts = Cohorts({"everyone": "true", "long stays": "nights > 5"})
    experiment = Experiment.coded(
        labelled_df, ["Room service", "Noise, at night"], cohorts, key="id"
    )
    models = experiment.fit(LOGREG, SVM)
    assert [row.feature for row in models.coefficients(top=1).collect()] == [
        "Noise, at night"
    ] * 4
    assert min(row.accuracy for row in experiment.metrics(models).collect()) > 0.85
