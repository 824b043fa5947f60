"""Point-in-time financial reporting on rated borrowers."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from ratedbooks.history.statements import statement_validity_history
from ratedbooks.jobs.archive import LedgerArchive
from ratedbooks.jobs.backfill import ExportHistory, backfill_run_dates
from ratedbooks.jobs.increment import split_by_load_time, upsert_report_increment
from ratedbooks.jobs.latest_balances import merge_latest_balances
from ratedbooks.jobs.publish import ExportTargets, report_detail, report_export
from ratedbooks.jobs.refresh import DEFAULT_VIEW, refresh_report
from ratedbooks.jobs.serve import DETAIL_NAME, EXPORT_NAME, ServedReport
from ratedbooks.jobs.sign_off import sign_off
from ratedbooks.jobs.staged import StagedReport
from ratedbooks.jobs.validate import load_and_validate_sources
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.queries import all_queries
from ratedbooks.session import build_session
from ratedbooks.sources.formats import FORMATS
from ratedbooks.sources.tables import StoredTable
from ratedbooks.sources.warehouse import Warehouse
from ratedbooks.streaming.alerts import RestatementAlerts
from ratedbooks.streaming.current import CurrentStatements, LatestRatings
from ratedbooks.streaming.feeds import LandingFeeds
from ratedbooks.streaming.ledger import CurrentMetrics, LedgerIngest
from ratedbooks.streaming.monitor import LoadMonitor

# A command returns its exit code, or None on success.
Command = Callable[[SparkSession, Namespace], int | None]

STREAM_JOBS = {
    "latest-ratings": lambda spark, args: LatestRatings(
        spark, args.target, _params(args)
    ),
    "current-statements": lambda spark, args: CurrentStatements(spark, args.target),
    "ledger-ingest": lambda spark, args: LedgerIngest(spark, args.target),
    "current-metrics": lambda spark, args: CurrentMetrics(
        spark, _warehouse(spark, args)["account_map"], args.target
    ),
    "load-monitor": lambda spark, args: LoadMonitor(spark, args.target),
    "restatement-alerts": lambda spark, args: RestatementAlerts(
        spark, args.target, _params(args)
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratedbooks").setLevel(logging.INFO)
    return args.command(build_session(master=args.master), args) or 0


def _detail(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the stored 48-column detail report."""
    report_detail(spark, _warehouse(spark, args), args.target, _params(args))
    print(StoredTable(spark, args.target).location())


def _export(spark: SparkSession, args: Namespace) -> None:
    """Run the full report and print the export directory."""
    targets = ExportTargets.under(args.target)
    report_export(spark, _warehouse(spark, args), targets, _params(args), args.format)
    print(StoredTable(spark, targets.files).location())


def _run_refresh(spark: SparkSession, args: Namespace) -> int:
    """Atomically refresh the published view and print whether it succeeded (true or false)."""
    warehouse = _warehouse(spark, args)
    params = _params(args)
    succeeded = refresh_report(
        spark, warehouse, args.target, params.run_date, args.view, params
    )
    print(str(succeeded).lower())
    return 0 if succeeded else 1


def _run_staged(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the report in checkpointed stages."""
    warehouse = _warehouse(spark, args)
    staged = StagedReport(
        spark, warehouse, args.target, _params(args), args.source_version
    )
    staged.run(args.until).show(truncate=False)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing exports for the run calendar, or rebuild specific run dates."""
    warehouse = _warehouse(spark, args)
    params = _params(args)
    if args.rebuild:
        ExportHistory(spark, args.target, params).rebuild(warehouse, args.rebuild)
    else:
        backfill_run_dates(spark, warehouse, args.target, params)


def _run_increment(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored detail report from rows loaded since the given time."""
    upsert_report_increment(
        spark, _warehouse(spark, args), args.target, _params(args), args.since
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Publish or update the detail and export reports under fixed names; show control totals."""
    served = ServedReport(
        spark, args.target, args.detail_name, args.export_name, _params(args)
    )
    warehouse = _warehouse(spark, args)
    if args.since:
        served.update(warehouse, split_by_load_time(warehouse, args.since)[1])
    else:
        served.publish(warehouse)
    served.control_totals().orderBy("layout", "fnc_year").show(100, truncate=False)


def _run_sign_off(spark: SparkSession, args: Namespace) -> int:
    """Run the sign-off checks on a stored detail report; fail unless every borrower passes."""
    results = sign_off(
        spark, args.report, _warehouse(spark, args), args.target, args.null_on_zero
    )
    failed = results.where("NOT passed")
    failed.show(truncate=False)
    return 0 if failed.isEmpty() else 1


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Split the ledger history into a working table and an archive."""
    LedgerArchive(spark, args.target).rebuild(_warehouse(spark, args))


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Load the sources into typed tables and quarantine invalid rows."""
    counts = load_and_validate_sources(spark, _warehouse(spark, args), args.target)
    counts.orderBy("source", "outcome").show(100, truncate=False)


def _run_merge_balances(spark: SparkSession, args: Namespace) -> None:
    """Merge newer ledger versions into a stored copy of the latest ledger."""
    merge_latest_balances(spark, _warehouse(spark, args), args.target)


def _run_validity_history(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the SCD Type 2 table of statement versions."""
    statement_validity_history(spark, _warehouse(spark, args), args.target)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream updates into a table from one landing directory per source table."""
    feeds = LandingFeeds(spark, args.landing, args.files_per_batch)
    STREAM_JOBS[args.job](spark, args).start(feeds, args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query by name, and write its result or show the first rows."""
    query = all_queries()[args.name]
    options = (
        {"params": _params(args)}
        if "params" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, _warehouse(spark, args), **options)
    if args.target:
        table = StoredTable(spark, args.target, file_format=args.format)
        table.replace(result)
        print(table.location())
    else:
        result.show(truncate=False)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.namespace:
        return Warehouse.from_catalog(spark, args.namespace)
    if args.source:
        return Warehouse.from_folder(spark, args.source)
    raise SystemExit("This job needs --source or --namespace")


def _params(args: Namespace) -> RunParameters:
    return RunParameters(
        run_date=args.run_date,
        stamp=args.stamp,
        migration_day=args.migration_day,
        models=tuple(args.models),
        null_on_zero=args.null_on_zero,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ratedbooks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, *option_groups: Callable[[ArgumentParser], None]
    ):
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(
            command=command, run_date=STANDARD_RUN.run_date, stamp=None
        )
        _add_source_options(subparser, required=command is not _run_stream)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    report_options = (
        _add_target_option,
        _add_run_date_option,
        _add_stamp_option,
        _add_rule_options,
    )
    add_command("detail", _detail, *report_options)
    add_command("export", _export, *report_options, _add_format_option)
    refresh = add_command(
        "refresh",
        _run_refresh,
        _add_target_option,
        _add_run_date_option,
        _add_rule_options,
    )
    refresh.add_argument(
        "--view", default=DEFAULT_VIEW, help="name of the published view"
    )
    staged = add_command("staged", _run_staged, *report_options)
    staged.add_argument("--until", metavar="STAGE", help="last stage")
    staged.add_argument(
        "--source-version", help="names the state of sources that have no files"
    )
    backfill = add_command(
        "backfill", _run_backfill, _add_target_option, _add_rule_options
    )
    backfill.add_argument(
        "--rebuild", nargs="+", type=date.fromisoformat, metavar="DATE"
    )
    increment = add_command("increment", _run_increment, *report_options)
    increment.add_argument(
        "--since", required=True, type=datetime.fromisoformat, help="load time"
    )
    serve = add_command("serve", _serve, *report_options)
    serve.add_argument("--detail-name", default=DETAIL_NAME)
    serve.add_argument("--export-name", default=EXPORT_NAME)
    serve.add_argument(
        "--since", type=datetime.fromisoformat, help="only apply rows loaded since"
    )
    sign_off_parser = add_command(
        "sign-off", _run_sign_off, _add_target_option, _add_rule_options
    )
    sign_off_parser.add_argument(
        "--report", required=True, help="name or folder of the detail report"
    )
    add_command("archive", _run_archive, _add_target_option)
    add_command("validate", _run_validate, _add_target_option)
    add_command("merge-balances", _run_merge_balances, _add_target_option)
    add_command("validity-history", _run_validity_history, _add_target_option)

    stream = add_command("stream", _run_stream, _add_target_option, _add_rule_options)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder with one subfolder per table"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--run-date", type=date.fromisoformat, default=date.max)

    query = add_command(
        "query", _run_query, _add_stamp_option, _add_rule_options, _add_format_option
    )
    query.add_argument("name", choices=all_queries(), metavar="name", help="see 'list'")
    query.add_argument(
        "--run-date", type=date.fromisoformat, default=STANDARD_RUN.run_date
    )
    query.add_argument("--target", help="table to replace with the result")
    return parser


def _add_source_options(parser: ArgumentParser, required: bool) -> None:
    source = parser.add_mutually_exclusive_group(required=required)
    source.add_argument("--source", help="folder that holds <table>.parquet")
    source.add_argument("--namespace", help="catalog namespace that holds the tables")
    parser.add_argument(
        "--master", help="such as 'local[8]'; leave it out under spark-submit"
    )


def _add_target_option(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="folder for the output")


def _add_run_date_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="last approval day that counts",
    )


def _add_stamp_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stamp", help="text for reference_date; by default the run date"
    )


def _add_format_option(parser: ArgumentParser) -> None:
    parser.add_argument("--format", choices=FORMATS, default="parquet")


def _add_rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--migration-day", type=date.fromisoformat, default=STANDARD_RUN.migration_day
    )
    parser.add_argument("--models", nargs="+", default=STANDARD_RUN.models)
    parser.add_argument(
        "--null-on-zero",
        action="store_true",
        help="publish null for a zero denominator",
    )
