"""Command-line interface. Run with ``python -m stationlake <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from stationlake.plans import full_refresh, incremental
from stationlake.plans.full_refresh import LoadResult, Provider
from stationlake.plans.zones import Zones
from stationlake.queries import discover_queries
from stationlake.schemas import CATALOG_SCHEMA
from stationlake.sources.paths import read_text
from stationlake.sources.warehouse import Warehouse
from stationlake.workspace import new_scratch_path

LOCATIONS = ("raw_stations", "raw_readings", "clean_stations", "clean_readings")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the warehouse has not passed validation."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationlake").setLevel(logging.INFO)
    return arguments.run(arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationlake", description="A weather-station warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    zones_parser, provider_parser, catalog_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    zones_parser.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    for zone in ("raw", "clean"):
        zones_parser.add_argument(
            f"--{zone}",
            help=f"the folder of the {zone} zone, for both stations and readings",
        )
        for dataset in ("stations", "readings"):
            zones_parser.add_argument(
                f"--{zone}-{dataset}",
                help=f"a folder of its own for the {zone} {dataset}",
            )
    provider_parser.add_argument(
        "--catalog-schema",
        help="a file with the DDL of a catalogue record, or the word infer",
    )
    provider_parser.add_argument(
        "--readings-url",
        required=True,
        help="the address of a station's file, with {id} in it",
    )
    catalog_parser.add_argument(
        "--database",
        help="offer the tables to SQL users in this database of the catalog",
    )

    refresh_parser = add_command(
        "refresh", _run_refresh, zones_parser, provider_parser, catalog_parser
    )
    refresh_parser.add_argument(
        "--catalog-url",
        required=True,
        action="append",
        help="a file of the catalogue; repeatable",
    )
    add_command("clean", _run_clean, zones_parser, provider_parser)
    add_command("load", _run_load, zones_parser, catalog_parser)
    daily_parser = add_command("daily", _run_daily, zones_parser, catalog_parser)
    daily_parser.add_argument(
        "--listing",
        required=True,
        help="CSV with a header: file_name, url and, if known, sha256",
    )
    add_command("files", _list_files, zones_parser)
    add_command("unused", _list_unused_folders, zones_parser)
    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="as shown by the command list",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--state",
        help="where a job that stores something keeps it; a stream resumes from there",
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    return parser


def _run_refresh(arguments: argparse.Namespace) -> int:
    """Land the catalogue, fetch and clean the stations' files, then reload and validate the warehouse."""
    provider = Provider(
        arguments.catalog_url, arguments.readings_url, _read_catalog_schema(arguments)
    )
    result = full_refresh.refresh_warehouse(
        _get_spark_session(), provider, _resolve_zones(arguments)
    )
    _report_cleaning(arguments)
    return _finish_load(result, arguments)


def _run_clean(arguments: argparse.Namespace) -> None:
    """Fetch the files for the stations in the landed catalogue and rebuild the clean zone."""
    full_refresh.build_clean_zone(
        _get_spark_session(),
        arguments.readings_url,
        _resolve_zones(arguments),
        _read_catalog_schema(arguments),
    )
    _report_cleaning(arguments)


def _run_load(arguments: argparse.Namespace) -> int:
    """Reload the warehouse from the clean zone and validate it."""
    return _finish_load(
        full_refresh.load_and_validate(_get_spark_session(), _resolve_zones(arguments)),
        arguments,
    )


def _run_daily(arguments: argparse.Namespace) -> int:
    """Fetch only new and changed files and merge their months into the warehouse."""
    listing_df = _get_spark_session().read.csv(
        arguments.listing, "file_name string, url string, sha256 string", header=True
    )
    incremental.refresh_changed_stations(listing_df, _resolve_zones(arguments)).drop(
        "n_after"
    ).show()
    return _register_tables(arguments)


def _list_files(arguments: argparse.Namespace, condition: str = "true") -> None:
    """List the files from the last cleaning run with their download status, verdict, row count and error."""
    ledger_df = (
        Warehouse(_get_spark_session(), arguments.warehouse).file_ledger().read()
    )
    for row in ledger_df.filter(condition).orderBy("file_name").toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    """List superseded folders in the clean zone and the warehouse that a retention policy can expire."""
    clean_zone = _resolve_zones(arguments).clean_zone(_get_spark_session())
    warehouse = Warehouse(_get_spark_session(), arguments.warehouse)
    # After a failed load, SQL users still read the previous one, so its folders are still in use.
    tables = warehouse.stored_tables() if warehouse.is_checked() else []
    for part in [
        *clean_zone.unused_parts(),
        *(part for table in tables for part in table.folder.unused_parts()),
    ]:
        print(part)


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries and what each returns."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a query over a folder of input tables."""
    query = discover_queries()[arguments.name]
    options = {}
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = arguments.state or new_scratch_path(
            _get_spark_session(), arguments.name
        )
        print(f"The query keeps its tables and reports in {options['output_dir']}")
    result_df = query(_get_spark_session(), arguments.data, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _report_cleaning(arguments: argparse.Namespace) -> None:
    _list_files(arguments, "download = 'failed' or verdict != 'accepted'")
    print(
        f"The current clean files are named in {_resolve_zones(arguments).clean_zone(_get_spark_session()).manifest}"
    )


def _finish_load(result: LoadResult, arguments: argparse.Namespace) -> int:
    result.report.show()
    return _register_tables(arguments)


def _register_tables(arguments: argparse.Namespace) -> int:
    """Register tables in the catalog if requested. Until a load passes validation, SQL users see the last good one."""
    warehouse = Warehouse(_get_spark_session(), arguments.warehouse)
    if not warehouse.is_checked():
        print(
            "The last load has not passed its checks, so nothing new is offered to SQL users."
        )
        return 1
    if arguments.database:
        warehouse.declare(arguments.database)
    return 0


def _read_catalog_schema(arguments: argparse.Namespace) -> str | None:
    if arguments.catalog_schema == "infer":
        return None
    return (
        read_text(_get_spark_session(), arguments.catalog_schema)
        if arguments.catalog_schema
        else CATALOG_SCHEMA
    )


def _resolve_zones(arguments: argparse.Namespace) -> Zones:
    overrides = {
        name: folder for name in LOCATIONS if (folder := getattr(arguments, name))
    }
    for zone, _, dataset in (
        name.partition("_") for name in LOCATIONS if name not in overrides
    ):
        if not getattr(arguments, zone):
            raise SystemExit(f"Either --{zone} or --{zone}-{dataset} is required.")
    return replace(
        Zones.of(arguments.raw, arguments.clean, arguments.warehouse), **overrides
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()
