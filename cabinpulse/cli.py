"""Find which services drive passenger satisfaction, overall and per cohort."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.jobs import JOBS
from cabinpulse.plans.ingest import check_exports, exports_from_path, ingest_exports
from cabinpulse.plans.study import run_study
from cabinpulse.session import session_builder
from cabinpulse.sources.releases import Releases


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The cluster and Spark configuration come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabinpulse").setLevel(logging.INFO)
    spark = session_builder(f"cabinpulse {options.command}").getOrCreate()
    options.action(spark, options).show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabinpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")
    for name, action in {
        "check": _run_check,
        "ingest": _run_ingest,
        "study": _run_study,
        "run": _run_job,
    }.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many rows to print"
        )
        if action is _run_job:
            subparser.add_argument(
                "job", choices=JOBS, metavar="job", help="a name from 'jobs'"
            )
            subparser.add_argument("data_dir", help="the folder of the Parquet tables")
        else:
            subparser.add_argument(
                "csv_path", help="a file, folder or glob of headed CSV exports"
            )
        if action is not _run_check:
            subparser.add_argument(
                "output_dir", help="the folder that results are published in"
            )
        if action is _run_study:
            subparser.add_argument(
                "--no-ids", action="store_true", help="split by line, not by ID"
            )
    return parser


def _run_check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check CSV exports for missing columns and wrong field counts; list unusable files first."""
    return check_exports(exports_from_path(spark, options.csv_path)).sort(
        "usable", "file_name"
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a typed table, and count the quarantined records by reason."""
    output = ingest_exports(
        exports_from_path(spark, options.csv_path), options.output_dir
    )
    return output.read("quarantine").groupBy("reason").count().sort("reason")


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the full study on CSV exports."""
    metrics_df = run_study(
        spark, options.csv_path, options.output_dir, has_ids=not options.no_ids
    )
    return metrics_df.sort("cohort", "feature_set", "model")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on a directory of tables. Jobs without their own output tables publish 'result'."""
    job = JOBS[options.job]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, options.data_dir, output_dir=options.output_dir)
    result_df = job(spark, options.data_dir)
    return (
        Releases(spark, options.output_dir)
        .publish({"result": result_df})
        .read("result")
    )
