"""Run the zone jobs, the shop jobs or any query from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from zonelake import settings
from zonelake.catalogue import all_queries
from zonelake.plans import all_zones, client_stage, raw_stage
from zonelake.plans.report import StageReport
from zonelake.session import build_session
from zonelake.settings import Zones
from zonelake.shop import dashboard, database
from zonelake.sources.jdbc import Database
from zonelake.streaming import zones as streaming

MAX_DISPLAY_ROWS = 50
OPTIONS = {
    "raw": {"help": "root folder of the raw zone"},
    "trusted": {"help": "root folder of the trusted zone"},
    "client": {"help": "root folder of the client zone"},
    "data": {"help": "folder with the tables, each as NAME.parquet"},
    "panels": {"help": "folder for the stored panels"},
    "name": {"help": "one of the names that the list command shows"},
    "connection": {"help": 'JSON file with the JDBC "url" and further JDBC options'},
    "keys": {
        "nargs": "+",
        "metavar": "KEY",
        "help": "trusted files that are new or came again",
    },
    "--raw-prefix": {"default": settings.RAW_PREFIX, "help": "folder of the raw keys"},
    "--trusted-prefix": {
        "default": settings.TRUSTED_PREFIX,
        "help": "folder of the trusted keys",
    },
    "--client-prefix": {
        "default": settings.CLIENT_PREFIX,
        "help": "folder of the extracts",
    },
    "--only": {"nargs": "+", "metavar": "KEY", "help": "look at just these files"},
    "--new": {
        "action": "store_true",
        "help": "read just the files that are new or have changed",
    },
    "--state": {"default": settings.HOME_STATE, "help": "the client's state"},
    "--cause": {
        "default": settings.MECHANICAL_CAUSE,
        "help": "text that selects an accident",
    },
    "--interval": {"default": "10 seconds", "help": "how often to look for new files"},
    "--until-done": {"action": "store_true", "help": "stop once no file is waiting"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="zonelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])

    client_options = ("--trusted-prefix", "--client-prefix", "--state", "--cause")
    zone_options = ("raw", "trusted", "client", "--raw-prefix", *client_options)
    trusted_options = ("raw", "trusted", "--raw-prefix", "--trusted-prefix")
    add_command(
        "raw-to-trusted",
        _raw_to_trusted,
        *trusted_options,
        "--only",
        "--new",
        "--output",
    )
    extract_options = ("trusted", "client", *client_options, "--output")
    add_command("trusted-to-client", _trusted_to_client, *extract_options, "--new")
    add_command("refine-notified", _refine_notified, *extract_options, "keys")
    add_command("sync-zones", _sync_zones, *zone_options, "--output")
    add_command("all-zones", _run_all_stages, *zone_options, "--output")
    add_command(
        "follow-zones", _stream_zones, *zone_options, "--interval", "--until-done"
    )
    add_command("import-shop", _import_shop, "connection", "data", "--output")
    add_command("refresh-dashboard", _refresh_dashboard, "data", "panels", "--output")
    add_command("query", _run_query, "name", "data", "--output")
    add_command("list", _list_queries)
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (AnalysisException, OSError, ValueError) as error:
        raise SystemExit(f"zonelake: {error}") from error


def _raw_to_trusted(args: argparse.Namespace) -> None:
    """Clean the raw files and write them to the trusted zone."""
    stage_args = (args.trusted_prefix, args.raw_prefix, args.only, args.new)
    _print_report(
        raw_stage.raw_to_trusted(build_session(), args.raw, args.trusted, *stage_args),
        args,
    )


def _trusted_to_client(args: argparse.Namespace) -> None:
    """Sync both client extracts with the trusted files."""
    stage_args = (
        args.client_prefix,
        args.trusted_prefix,
        args.state,
        args.cause,
        args.new,
    )
    report = client_stage.trusted_to_client(
        build_session(), args.trusted, args.client, *stage_args
    )
    _print_report(report, args)


def _refine_notified(args: argparse.Namespace) -> None:
    """Update the client extracts from the specified trusted files only."""
    zone_roots = (args.trusted, args.client)
    stage_args = (
        args.keys,
        args.client_prefix,
        args.trusted_prefix,
        args.state,
        args.cause,
    )
    changes = client_stage.refine_notified_files(
        build_session(), *zone_roots, *stage_args
    )
    _write_or_show(changes.orderBy("in_key"), args)


def _sync_zones(args: argparse.Namespace) -> None:
    """Run both stages incrementally on new, overwritten or emptied raw files."""
    _print_report(all_zones.sync_zones(build_session(), _zones_from_args(args)), args)


def _run_all_stages(args: argparse.Namespace) -> None:
    """Run both stages and write the holiday counts."""
    _write_or_show(
        all_zones.run_all_zones(build_session(), _zones_from_args(args)).orderBy(
            "file_name"
        ),
        args,
    )


def _stream_zones(args: argparse.Namespace) -> None:
    """Run both stages as streaming queries that process files as they arrive."""
    spark = build_session()
    if args.until_done:
        streaming.drain(streaming.follow_all_zones(spark, _zones_from_args(args)))
    else:
        streaming.follow_all_zones(
            spark, _zones_from_args(args), interval=args.interval
        )
        spark.streams.awaitAnyTermination()


def _import_shop(args: argparse.Namespace) -> None:
    """Import the shop's tables from its database into a data directory."""
    options = json.loads(Path(args.connection).read_text(encoding="utf-8"))
    source = Database(options.pop("url"), options)
    _write_or_show(database.import_shop(build_session(), source, args.data), args)


def _refresh_dashboard(args: argparse.Namespace) -> None:
    """Recompute and store the five shop panels."""
    stored_panels = dashboard.refresh_dashboard(build_session(), args.data, args.panels)
    _write_or_show(dashboard.build_overview(stored_panels), args)


def _run_query(args: argparse.Namespace) -> None:
    """Run one query against a data directory."""
    query = all_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"There is no query {args.name!r}; 'zonelake list' shows them all."
        )
    _write_or_show(query(build_session(), args.data), args)


def _list_queries(_args: argparse.Namespace) -> None:
    """List all queries with their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _zones_from_args(args: argparse.Namespace) -> Zones:
    return Zones(**{field.name: getattr(args, field.name) for field in fields(Zones)})


def _print_report(report: StageReport, args: argparse.Namespace) -> None:
    _write_or_show(report.processed.orderBy("in_key", "delivered_at"), args)
    for key, delivered_at in report.skipped.orderBy("object_key").toLocalIterator():
        print(f"Skipped {key} of {delivered_at}, as its kind is unknown.")


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
