"""Validate a mapping sheet against master data and generate its upload files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgergate.catalog import get_all_queries
from ledgergate.checks.scope import (
    scope_of_companies,
    scope_of_query,
    scope_of_variants,
)
from ledgergate.jobs.runs import run_firms, run_from_csv
from ledgergate.session import build_session
from ledgergate.sources.exports import IncompleteInput
from ledgergate.sources.tables import ParquetTables, Tables
from ledgergate.sources.versions import VersionedFolder

PREVIEW_ROWS = 50
COMPRESSIONS = ["none", "gzip"]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except IncompleteInput as error:
        raise SystemExit(f"nothing was written: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgergate", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument(
        "--input", required=True, help="folder with the ten <table>.csv exports"
    )
    run_parser.add_argument(
        "--firm", required=True, help="member firm whose posting rules apply"
    )
    scope_group = run_parser.add_mutually_exclusive_group(required=True)
    scope_group.add_argument(
        "--companies", nargs="+", help="company codes to expand over"
    )
    scope_group.add_argument(
        "--variants", nargs="+", help="country variants, for all their companies"
    )
    scope_group.add_argument(
        "--scope-query", help="SQL that selects codes from any input tables"
    )
    run_parser.add_argument(
        "--counts", action="store_true", help="add the count checks to the report"
    )
    run_parser.add_argument(
        "--report-format", choices=["parquet", "csv"], default="parquet"
    )

    firms_parser = add_command("firms", _cmd_firms)
    firms_parser.add_argument(
        "firms", nargs="+", type=_parse_firm_variants, metavar="FIRM=VARIANT[,...]"
    )

    for subparser in (run_parser, firms_parser):
        subparser.add_argument(
            "--output",
            required=True,
            type=_parse_directory,
            help="folder to deliver to",
        )
        subparser.add_argument(
            "--ignore-case", action="store_true", help="and trailing spaces"
        )
        subparser.add_argument(
            "--run-id", help="give the same id again to resume a stopped run"
        )
        subparser.add_argument(
            "--compression", choices=COMPRESSIONS, default="none", help="of CSV"
        )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--firm", help="member firm, for queries that apply posting rules"
    )
    query_parser.add_argument(
        "--output", help="folder for what the query stores, or else for its result"
    )
    query_parser.add_argument(
        "--compression", choices=COMPRESSIONS, help="of CSV, for large deliveries"
    )

    for subparser in (firms_parser, query_parser):
        subparser.add_argument(
            "--data", required=True, help="folder with the <table>.parquet tables"
        )

    add_command("list", _cmd_list)
    return parser


def _parse_directory(text: str) -> str:
    return text.rstrip("/")


def _parse_firm_variants(text: str) -> tuple[str, list[str]]:
    firm, _, variants = text.partition("=")
    if not firm or not variants:
        raise argparse.ArgumentTypeError(f"expected FIRM=VARIANT, got {text!r}")
    return firm, variants.split(",")


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Load CSV exports, validate the sheet, and write both reports and both upload files."""

    def resolve_scope(tables: Tables) -> DataFrame:
        if arguments.companies:
            return scope_of_companies(build_session(), *arguments.companies)
        if arguments.variants:
            return scope_of_variants(tables["company_codes"], *arguments.variants)
        return scope_of_query(tables, arguments.scope_query)

    delivery = run_from_csv(
        build_session(),
        arguments.input,
        arguments.output,
        arguments.firm,
        arguments.counts,
        resolve_scope,
        ignore_case=arguments.ignore_case,
        report_format=arguments.report_format,
        compression=arguments.compression,
        run_id=arguments.run_id,
    )
    for output, path in delivery.paths().items():
        print(f"{output.folder}: {path}")
    delivery.record_counts().orderBy("bukrs").show(PREVIEW_ROWS)


def _cmd_firms(arguments: argparse.Namespace) -> None:
    """Write the error report and both upload files for each of several member firms."""
    tables = ParquetTables(build_session(), arguments.data)
    scopes = {
        firm: scope_of_variants(tables["company_codes"], *variants)
        for firm, variants in arguments.firms
    }
    counts = run_firms(
        tables,
        scopes,
        arguments.output,
        ignore_case=arguments.ignore_case,
        compression=arguments.compression,
        run_id=arguments.run_id,
    )
    counts.orderBy("firm", "bukrs").show(PREVIEW_ROWS)


def _cmd_query(arguments: argparse.Namespace) -> None:
    """Run a built-in query and preview its result."""
    query = get_all_queries()[arguments.name]
    query_params = inspect.signature(query).parameters
    cli_options = {"firm": arguments.firm, "output_dir": arguments.output}
    cli_options["compression"] = arguments.compression
    query_kwargs = {
        name: value
        for name, value in cli_options.items()
        if value and name in query_params
    }
    spark = build_session()
    result = query(spark, arguments.data, **query_kwargs)
    if arguments.output and "output_dir" not in query_kwargs:
        with VersionedFolder(spark, arguments.output).publish() as version:
            result.write.parquet(version.path)
        print(f"result: {version.path}")
        result = spark.read.parquet(version.path)
    result.show(PREVIEW_ROWS, truncate=False)


def _cmd_list(arguments: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
