"""The command line: list the jobs, run one, refresh a report or audit source tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallywatch.columns import ORDER_COL, TIMESTAMP_COL
from tallywatch.jobs import all_jobs
from tallywatch.operators.detect import Thresholds
from tallywatch.plans.loading.audit import audit_tables
from tallywatch.plans.reports.refresh import refresh_report
from tallywatch.sources.warehouse import Warehouse


def _session() -> SparkSession:
    return SparkSession.builder.appName("tallywatch").getOrCreate()


def _list(_: argparse.Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _parse_param_override(job: Callable, setting: str) -> tuple[str, object]:
    """Read ``NAME=VALUE`` as a value of the same kind as that parameter's default."""
    name, _, text = setting.partition("=")
    defaults = {
        p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]
    }
    if name not in defaults:
        known = ", ".join(defaults) or "none"
        raise ValueError(
            f"The job {job.__name__} has no parameter {name}; it has: {known}."
        )

    def parse(text: str, like: object) -> object:
        if isinstance(like, tuple):
            return [parse(item, like[0]) for item in text.split(",") if item]
        if isinstance(like, date):
            return date.fromisoformat(text)
        return text if like is None else type(like)(text)

    return name, parse(text, defaults[name])


def _run(args: argparse.Namespace) -> int:
    job = all_jobs().get(args.job)
    if job is None:
        raise ValueError(
            f"There is no job named {args.job}; 'tallywatch list' shows them all."
        )
    if args.state and "output_dir" not in inspect.signature(job).parameters:
        raise ValueError(
            f"The job {args.job} keeps no tables, so --state does not apply."
        )
    settings = dict(_parse_param_override(job, setting) for setting in args.set)
    if args.state:
        settings["output_dir"] = args.state
    result = job(_session(), args.data, **settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0


def _report(args: argparse.Namespace) -> int:
    report = refresh_report(
        Warehouse(_session(), args.data),
        args.tables,
        start=args.start,
        end=args.end,
        orders=args.orders,
        thresholds=Thresholds(args.z_threshold, args.min_days, args.min_txn_count),
        entity_column=args.entity_column,
        time_column=args.time_column,
        strict=not args.lenient,
        iso_only=not args.any_format,
        day_zone=args.day_zone,
        output_dir=args.output,
    )
    report.headline.show(vertical=True, truncate=False)
    report.top_anomalies.orderBy("anomaly_rank").show()
    return 0


def _audit(args: argparse.Namespace) -> int:
    warehouse = Warehouse(_session(), args.data)
    audit = audit_tables(warehouse, args.tables, args.entity_column, args.time_column)
    print("Namespaces:", ", ".join(warehouse.namespaces()))
    print("Existing tables:", ", ".join(audit.existing_tables) or "none")
    audit.findings.show(len(args.tables or audit.existing_tables), truncate=False)
    return 1 if audit.findings.filter("has_entity AND has_timestamp").isEmpty() else 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallywatch", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(name: str, handler, summary: str, *parents) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    command("list", _list, "list the ready-made jobs")

    run = command("run", _run, "run one job on a folder of Parquet tables")
    run.add_argument("job")
    run.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    run.add_argument(
        "--output", help="new folder for the result; without it a preview is shown"
    )
    run.add_argument(
        "--state", help="folder for the tables the job maintains; reuse it to go on"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; dates as YYYY-MM-DD, lists separated by commas",
    )

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--data", help="folder in which plain table names are looked up"
    )
    source.add_argument("--entity-column", default=ORDER_COL)
    source.add_argument("--time-column", default=TIMESTAMP_COL)

    report = command("report", _report, "refresh the anomaly report", source)
    report.add_argument(
        "tables", nargs="+", help="candidate tables; the first readable one is used"
    )
    report.add_argument(
        "--start", type=date.fromisoformat, help="first day, as YYYY-MM-DD"
    )
    report.add_argument(
        "--end", type=date.fromisoformat, help="last day, as YYYY-MM-DD"
    )
    report.add_argument("--orders", nargs="+", help="report on these entities only")
    report.add_argument("--z-threshold", type=float, default=Thresholds.z_threshold)
    report.add_argument("--min-days", type=int, default=Thresholds.min_days)
    report.add_argument("--min-txn-count", type=int, default=Thresholds.min_txn_count)
    report.add_argument(
        "--lenient", action="store_true", help="skip rows with unparsable times"
    )
    report.add_argument(
        "--any-format", action="store_true", help="accept times that are not ISO"
    )
    report.add_argument(
        "--day-zone", default="UTC", help="time zone in which days begin"
    )
    report.add_argument(
        "--output", help="folder in which the report's four parts are published"
    )

    audit = command(
        "audit", _audit, "check source tables; exit with 1 if none is usable", source
    )
    audit.add_argument(
        "tables", nargs="*", help="tables to check; by default all that can be listed"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        return args.handler(args)
    except ValueError as error:
        parser.exit(2, f"tallywatch: {error}\n")
    except PySparkException as error:
        parser.exit(1, f"tallywatch: {error}\n")
