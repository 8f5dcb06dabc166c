"""Run one of the ready-made corpus jobs on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallywatch.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to Parquet or show a preview."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tallywatch.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:20}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "--output", help="new folder for the result; without it a preview is shown"
    )
    args = parser.parse_args(argv)

    result = jobs[args.job](
        SparkSession.builder.appName("tallywatch").getOrCreate(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
