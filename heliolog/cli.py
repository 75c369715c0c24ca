"""Load instrument logs and meter replies, publish the tables, or run a ready-made job."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliolog.loads.files import account_for_lines, load_current_logs, load_drop_folders
from heliolog.loads.meter import load_responses
from heliolog.loads.plant_run import run_plant_pipeline
from heliolog.loads.publish import LOADED_TABLES, publish_tables
from heliolog.plans import (
    dishes,
    encoders,
    exports,
    files,
    fleet,
    loads,
    meters,
    models,
    streams,
    traffic,
)
from heliolog.schemas import METER_RESPONSES, SITES
from heliolog.session import build_session
from heliolog.sinks.compaction import compact
from heliolog.sinks.database import JDBC_URL, configured_database
from heliolog.sinks.reports import read_report
from heliolog.sources.sessions import DISH_FROM_SESSIONS
from heliolog.warehouse import Warehouse

_JOB_MODULES = (
    loads,
    files,
    exports,
    meters,
    traffic,
    encoders,
    dishes,
    fleet,
    models,
    streams,
)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in available_jobs().items():
            print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")
        return

    spark = SparkSession.getActiveSession() or build_session(dict(options.conf))
    result_df = options.action(Warehouse(spark, options.warehouse), options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _load(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.latest_only:
        return load_current_logs(warehouse, options.drop_folders)
    if options.sessions:
        backfill = load_drop_folders(
            warehouse, options.drop_folders, [DISH_FROM_SESSIONS]
        )
        return account_for_lines(backfill)
    return account_for_lines(load_drop_folders(warehouse, options.drop_folders))


def _load_meter(warehouse: Warehouse, _: Namespace) -> DataFrame:
    return load_responses(
        warehouse, warehouse.read(METER_RESPONSES), warehouse.read(SITES)
    )


def _plant_run(warehouse: Warehouse, options: Namespace) -> DataFrame:
    responses_df = warehouse.read(METER_RESPONSES)
    sites_df = warehouse.read(SITES)
    run_plant_pipeline(
        warehouse, options.drop_folders, responses_df, sites_df, options.report
    )
    return read_report(warehouse.spark, options.report, "site_days")


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    for spec in LOADED_TABLES:
        n_replaced = compact(warehouse.table(spec), since=options.since or date.min)
        print(f"{spec.name}: {n_replaced} files replaced")


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    publish_tables(warehouse, configured_database(warehouse.spark), since=options.since)


def _run(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return available_jobs()[options.job](warehouse.spark, warehouse.root)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="heliolog", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made jobs")

    load_cmd = commands.add_parser("load", help="load new logs")
    load_cmd.add_argument(
        "drop_folders", help="the folder that holds the site_id=<n> folders"
    )
    load_mode = load_cmd.add_mutually_exclusive_group()
    load_mode.add_argument(
        "--latest-only", action="store_true", help="one log per site and table"
    )
    load_mode.add_argument(
        "--sessions", action="store_true", help="positions from the session logs"
    )

    meter_cmd = commands.add_parser(
        "load-meter", help="load new readings from meter_responses"
    )

    publish_cmd = commands.add_parser(
        "publish", help=f"copy new rows to the database at {JDBC_URL}"
    )
    compact_cmd = commands.add_parser(
        "compact", help="merge the small files of the loaded tables"
    )
    for command in (publish_cmd, compact_cmd):
        command.add_argument(
            "--since", type=date.fromisoformat, help="leave out earlier dates"
        )

    plant_cmd = commands.add_parser(
        "plant-run", help="load everything new and update the report"
    )
    plant_cmd.add_argument(
        "drop_folders", help="the folder that holds the site_id=<n> folders"
    )
    plant_cmd.add_argument(
        "--report", required=True, help="the folder of the daily report"
    )

    run_cmd = commands.add_parser("run", help="run a ready-made job")
    run_cmd.add_argument("job", choices=list(available_jobs()), metavar="job")

    actions = {
        load_cmd: _load,
        meter_cmd: _load_meter,
        plant_cmd: _plant_run,
        publish_cmd: _publish,
        compact_cmd: _compact,
        run_cmd: _run,
    }
    for command, action in actions.items():
        command.set_defaults(action=action)
        command.add_argument("warehouse", help="the folder of tables")
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=lambda text: text.partition("=")[::2],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if command not in (publish_cmd, compact_cmd):
            command.add_argument(
                "--output", help="write the whole result to this new folder"
            )
    return parser
