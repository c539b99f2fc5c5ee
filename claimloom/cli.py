"""Command-line interface. Exits with 0 on success, 1 if a job fails or rejects its file, and 2 on usage errors."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.display import format_dollar_columns
from claimloom.jobs.audit import audit_against_file
from claimloom.jobs.load import DeliveryRefused, load_file
from claimloom.jobs.reporting import register_views
from claimloom.model import RAW_CLAIMS, STATE_GRANTS
from claimloom.operators.slicing import NO_FILTERS, SLICERS, Slicers
from claimloom.registry import discover_functions
from claimloom.session import build_session
from claimloom.sources.catalog import open_tables
from claimloom.sources.claim_csv import read_claim_file
from claimloom.sources.versioned import FORMAT_OPTIONS, StoredTable
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import landing

logger = logging.getLogger(__name__)

# Options of the ``run`` command that are forwarded to the selected function as keyword arguments.
_FORWARDED_OPTIONS = (
    "output",
    "run_id",
    "expected_rows",
    "fail_fast",
    "holdout_start",
    "state",
    "user",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.handler is _run and (unsupported := _find_unsupported_options(args)):
        parser.error(f"{args.name} takes no {', '.join(unsupported)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    try:
        args.handler(args)
    except (DeliveryRefused, FileNotFoundError) as error:
        logger.error("The command '%s' failed: %s", args.command, error)
        return 1
    except Exception:
        logger.exception("The command '%s' failed.", args.command)
        return 1
    return 0


def _load(args: Namespace) -> None:
    """Load one CSV delivery: validate, merge, commit, publish, audit and reconcile."""
    warehouse = Warehouse.create(_get_session(), args.warehouse, args.adopt_from)
    load = load_file(
        warehouse,
        args.source,
        full_refresh=args.full_refresh,
        expected_rows=args.expected_rows,
    )
    logger.info("Run %s is complete.", load.run_ids[0])


def _watch(args: Namespace) -> None:
    """Watch a landing folder and load each delivery exactly once."""
    warehouse = Warehouse.create(_get_session(), args.warehouse, args.adopt_from)
    landing.start(warehouse, args.landing, args.interval).awaitTermination()


def _audit(args: Namespace) -> None:
    """Check the staging and fact tables against a CSV delivery and append the results to the audit history."""
    _output_result(
        audit_against_file(
            Warehouse.open(_get_session(), args.warehouse), args.source, args.run_id
        ),
        args,
    )


def _replace_grants(args: Namespace) -> None:
    """Overwrite the grants table that controls each user's access to claims by state."""
    warehouse = Warehouse.open(_get_session(), args.warehouse)
    warehouse.set_grants(
        StoredTable([args.source], STATE_GRANTS.ddl, "csv").read(
            warehouse.spark, enforceSchema=False
        )
    )


def _run(args: Namespace) -> None:
    """Run a report or job by name."""
    spark, source = _get_session(), args.source
    if args.delivery:
        source = open_tables(spark, source).replacing(
            RAW_CLAIMS, read_claim_file(spark, args.delivery)
        )
    _output_result(
        discover_functions()[args.name](spark, source, **_build_kwargs(args)), args
    )


def _sql(args: Namespace) -> None:
    """Run a SQL query against the warehouse's tables and published results."""
    warehouse = Warehouse.open(_get_session(), args.warehouse)
    register_views(warehouse)
    _output_result(warehouse.spark.sql(args.query), args)


def _list(_args: Namespace) -> None:
    """List the reports and jobs that can be run by name."""
    for name, function in discover_functions().items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")


def _list_unreferenced(args: Namespace) -> None:
    """Print the data folders that recent versions no longer reference. Nothing is deleted."""
    warehouse = Warehouse.open(_get_session(), args.warehouse)
    for folder in (warehouse.core, warehouse.reporting, warehouse.exports):
        for path in folder.unreferenced(args.keep_versions):
            print(path)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("claimloom")


def _build_kwargs(args: Namespace) -> dict[str, Any]:
    kwargs = {
        name: value
        for name in _FORWARDED_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    slicers = Slicers(*(getattr(args, slicer) for slicer in SLICERS))
    return (
        kwargs
        if slicers == NO_FILTERS and not args.open_slicers
        else {**kwargs, "slicers": slicers}
    )


def _find_unsupported_options(args: Namespace) -> list[str]:
    parameters = inspect.signature(discover_functions()[args.name]).parameters
    unsupported = [name for name in _build_kwargs(args) if name not in parameters]
    is_job = "output" in parameters
    return [*unsupported, "delivery"] if args.delivery and is_job else unsupported


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    formatted_df = format_dollar_columns(result_df, args.dollars)
    if args.save:
        formatted_df.write.save(args.save, args.format, **FORMAT_OPTIONS[args.format])
    else:
        formatted_df.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "claimloom", description="A motor-insurance claims warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    warehouse_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    adopt_options = ArgumentParser(add_help=False)
    adopt_options.add_argument(
        "--adopt-from",
        metavar="FOLDER",
        help="start a new warehouse from these Parquet tables",
    )
    source_options = ArgumentParser(add_help=False)
    source_options.add_argument(
        "--source", required=True, help="a CSV file, or a folder of CSV parts"
    )
    output_options = _build_output_parser()

    load_parser = add_command(
        "load", _load, warehouse_options, adopt_options, source_options
    )
    load_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild everything but the audit history",
    )
    load_parser.add_argument(
        "--expected-rows",
        type=int,
        help="warn if the file holds another number of rows",
    )

    watch_parser = add_command("watch", _watch, warehouse_options, adopt_options)
    watch_parser.add_argument(
        "--landing", required=True, help="the folder that deliveries arrive in"
    )
    watch_parser.add_argument(
        "--interval",
        help="keep watching, such as every '5 minutes'; otherwise catch up and stop",
    )

    add_command(
        "audit", _audit, warehouse_options, source_options, output_options
    ).add_argument("--run-id", help="default: a new one")
    grants_parser = add_command("grants", _replace_grants, warehouse_options)
    grants_parser.add_argument(
        "--source",
        required=True,
        help="a CSV file with the header user_name,incident_state",
    )
    _add_run_options(add_command("run", _run, output_options))
    add_command("sql", _sql, warehouse_options, output_options).add_argument("query")
    add_command("list", _list)
    add_command("unreferenced", _list_unreferenced, warehouse_options).add_argument(
        "--keep-versions", type=int, default=3
    )
    return parser


def _build_output_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="of the saved result",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="to print if nothing is saved",
    )
    parser.add_argument(
        "--dollars",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="give these as '$1,234.50'",
    )
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=discover_functions(),
        metavar="NAME",
        help="see the command 'list'",
    )
    parser.add_argument(
        "--source", required=True, help="a warehouse, or a folder of <table>.parquet"
    )
    parser.add_argument(
        "--delivery",
        metavar="CSV",
        help="let a report read this file in place of raw_claims",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="where a job writes; without it, a trial run"
    )
    parser.add_argument("--run-id", help="the run that quality results belong to")
    parser.add_argument(
        "--expected-rows", type=int, help="warn of files with another number of rows"
    )
    parser.add_argument(
        "--fail-fast",
        action="store_true",
        default=None,
        help="fail on repeated policy numbers",
    )
    parser.add_argument(
        "--holdout-start",
        type=int,
        metavar="YYYYMMDD",
        help="the first incident day held out",
    )
    parser.add_argument("--state", help="the one state that a role may read")
    parser.add_argument(
        "--user", help="show a dashboard page with only the states granted to this user"
    )
    for slicer in SLICERS:
        parser.add_argument(
            f"--{slicer.replace('_', '-')}",
            nargs="+",
            metavar="VALUE",
            help="a dashboard slicer",
        )
    parser.add_argument(
        "--open-slicers", action="store_true", help="clear a page's preset selection"
    )
