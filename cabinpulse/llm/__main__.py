"""Run a corpus job on a directory of Parquet tables and publish its output as table 'result'."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cabinpulse.llm.queries import JOBS
from cabinpulse.session import session_builder
from cabinpulse.sources.releases import Releases


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job. The cluster and Spark configuration come from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        prog="python -m cabinpulse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument("data_dir", help="the folder of the Parquet tables")
        subparser.add_argument(
            "output_dir", help="the folder that the result is published in"
        )
    options = parser.parse_args(argv)
    spark = session_builder(f"cabinpulse {options.job}").getOrCreate()
    result_df = JOBS[options.job](spark, options.data_dir)
    Releases(spark, options.output_dir).publish({"result": result_df}).read(
        "result"
    ).show()


if __name__ == "__main__":
    main()
