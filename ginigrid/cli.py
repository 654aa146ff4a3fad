"""Command-line interface. Every command takes its input and output directories as arguments."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ginigrid.catalog import JOBS, QUERIES, STREAMS
from ginigrid.errors import GinigridError, SetupError
from ginigrid.jobs import (
    county_tables,
    full_build,
    gdp_editions,
    gini_loads,
    ingest,
    landing,
    tract_deliveries,
)
from ginigrid.options import DEFAULT_OPTIONS, PanelOptions
from ginigrid.session import build_session
from ginigrid.sources.csv_tables import write_csv
from ginigrid.sources.delivered_files import SourceFiles
from ginigrid.sources.layouts import TextFormat
from ginigrid.sources.survey import VINTAGES
from ginigrid.sources.tables import read_table, get_table_versions
from ginigrid.sources.yearly_files import Manifest
from ginigrid.storage import StoragePath

_FOLDER_HELP = {
    "data": "folder of raw tables",
    "files": "folder of delivered files",
    "output": "folder to write tables into",
}
_MANIFEST_HELP = "JSON file of {table: {file name: year}}"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ginigrid").setLevel(logging.INFO)
    if options.run is None:
        sys.stdout.write(_listing())
        return 0
    try:
        options.run(build_session(options.master), options)
    except GinigridError as error:
        print(f"ginigrid: {error}", file=sys.stderr)
        return 1
    return 0


def _listing() -> str:
    lines = []
    for title, functions in (
        ("jobs", JOBS),
        ("streams", STREAMS),
        ("queries", QUERIES),
    ):
        lines.append(f"{title}:")
        lines += [
            f"  {name:<30}{func.__doc__.splitlines()[0]}"
            for name, func in functions.items()
        ]
    return "\n".join(lines) + "\n"


def _load_manifests(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Manifest]:
    if options.years is None:
        return {}
    try:
        raw_manifests = json.loads(StoragePath(spark, options.years).read_text())
        return {
            table: {file_name: int(year) for file_name, year in file_years.items()}
            for table, file_years in raw_manifests.items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise SetupError(f"{options.years} is not a {_MANIFEST_HELP}") from error


def _build_panel_options(options: argparse.Namespace) -> PanelOptions:
    return PanelOptions(
        options.screen,
        options.base_year,
        options.breaks,
        options.fix_severe_burden,
        options.edges,
        options.not_applicable,
    )


def _build_text_format(options: argparse.Namespace) -> TextFormat:
    return TextFormat(
        dict(options.charset),
        not options.single_lines,
        options.set_aside,
        options.fallback_charset,
    )


def _get_delivered_files(
    spark: SparkSession, options: argparse.Namespace
) -> SourceFiles:
    return SourceFiles(
        spark, options.files, options.pattern, text_format=_build_text_format(options)
    )


def _parse_breaks(text: str) -> list[float] | None:
    return None if text == "derived" else [float(part) for part in text.split(",")]


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """go from folders of delivered files to the panel, redoing only what changed"""
    build_args = (
        _load_manifests(spark, options),
        _build_panel_options(options),
        dict(options.source),
    )
    full_build.build_panel(
        spark, options.files, options.output, *build_args, _build_text_format(options)
    )


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """turn delivered CSV or Stata files into a raw table"""
    read_args = _load_manifests(spark, options).get(options.table), _build_text_format(
        options
    )
    landing.land(
        spark, options.table, options.files, options.pattern, options.data, *read_args
    )


def _versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """list the landings of a raw table, or go back to an earlier one"""
    versions = get_table_versions(spark, options.data, options.table)
    if options.restore is not None:
        versions.restore(options.restore)
    published = versions.published()
    statuses = dict.fromkeys(published, "replaced") | dict.fromkeys(
        published[-1:], "current"
    )
    for version in versions.stored():
        print(f"{version}  {statuses.get(version, 'unfinished')}")


def _merge_edition(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge one edition of the output files into the table of figures by industry"""
    gdp_editions.merge_edition(
        _get_delivered_files(spark, options), options.edition, options.output
    )


def _ingest_survey(spark: SparkSession, options: argparse.Namespace) -> None:
    """load survey extracts with differing columns into one table of numbered records"""
    ingest.ingest_survey_files(_get_delivered_files(spark, options), options.output)


def _store_households(spark: SparkSession, options: argparse.Namespace) -> None:
    """reduce the survey to households once, for all later queries and jobs"""
    ingest.store_households(spark, options.data)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """build the panel, running only the stages that are unfinished or out of date"""
    county_tables.rebuild(
        spark,
        options.data,
        options.output,
        force=options.force,
        options=_build_panel_options(options),
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """run one job, and show the first rows of its result"""
    JOBS[options.name](spark, options.data, options.output).show(options.rows)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """show the first rows of a query, or save all of them to a new folder"""
    if options.save is not None and StoragePath(spark, options.save).exists():
        raise SetupError(f"{options.save} already exists")
    result = QUERIES[options.name](spark, options.data)
    if options.save is None:
        result.show(options.rows)
    elif options.format == "csv":
        write_csv(result, options.save)
    else:
        result.write.parquet(options.save)


def _load_years(spark: SparkSession, options: argparse.Namespace) -> None:
    """add or replace some years of the stored Gini table"""
    gini_loads.load_years(
        spark,
        options.data,
        options.output,
        options.load_no,
        options.first_year,
        options.last_year,
    )


def _merge_tracts(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge a data folder's tract rows, as one delivery, into the table of current counts"""
    tract_bins = read_table(spark, options.data, "tract_bins")
    tract_deliveries.merge_delivery(tract_bins, options.output, options.delivery)


def _ingest_rents(spark: SparkSession, options: argparse.Namespace) -> None:
    """load a folder of yearly rent files into a table of rent areas"""
    manifest = _load_manifests(spark, options).get("rent_lines")
    ingest.ingest_rent_folder(
        spark, options.files, options.output, manifest, _build_text_format(options)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """keep a table current as files arrive in the raw tables"""
    STREAMS[options.name](
        spark, options.data, options.output, options.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ginigrid", description="Income inequality panels on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="name all jobs, streams and queries").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Callable[..., None], *dir_args: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for dir_arg in dir_args:
            sub.add_argument(f"--{dir_arg}", required=True, help=_FOLDER_HELP[dir_arg])
        return sub

    build = add_command("build", _build, "files", "output")
    build.add_argument(
        "--source",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FOLDER/PATTERN"),
        help="where a table's files lie, if not in the usual place",
    )

    land = add_command("land", _land, "files", "data")
    versions = add_command("versions", _versions, "data")
    for sub in (land, versions):
        sub.add_argument("table", choices=landing.READERS)
    versions.add_argument(
        "--restore", metavar="VERSION", help="make this one current again"
    )

    merge_edition = add_command("merge-edition", _merge_edition, "files", "output")
    merge_edition.add_argument(
        "--edition", type=int, required=True, help="higher ones replace lower"
    )
    ingest_survey = add_command("ingest-survey", _ingest_survey, "files", "output")
    for sub in (land, merge_edition, ingest_survey):
        sub.add_argument(
            "--pattern", default="*.csv", help="names to read (default: %(default)s)"
        )

    add_command("store-households", _store_households, "data")

    rebuild = add_command("rebuild", _rebuild, "data", "output")
    rebuild.add_argument(
        "--force", action="store_true", help="also redo stages that are current"
    )

    for sub in (build, rebuild):
        sub.add_argument(
            "--screen",
            nargs="*",
            choices=VINTAGES,
            default=DEFAULT_OPTIONS.screened,
            help="vintages that drop unknown and negative incomes (default: that of 2018)",
        )
        sub.add_argument(
            "--base-year",
            type=int,
            default=DEFAULT_OPTIONS.base_year,
            help="year whose counts the instrument holds fixed (default: %(default)s)",
        )
        sub.add_argument(
            "--breaks",
            type=_parse_breaks,
            default=DEFAULT_OPTIONS.breaks,
            help="the 15 band limits, with commas, or 'derived' to take them from the base year",
        )
        sub.add_argument(
            "--fix-severe-burden",
            action="store_true",
            help="count severely burdened owners without a mortgage, and none twice",
        )
        sub.add_argument(
            "--edges",
            nargs="+",
            type=int,
            default=DEFAULT_OPTIONS.edges,
            metavar="DOLLARS",
            help="the published bin edges to keep; bins are joined across the others",
        )
        sub.add_argument(
            "--not-applicable",
            type=int,
            default=DEFAULT_OPTIONS.not_applicable,
            metavar="CODE",
            help="the survey's code for an income that does not apply (default: %(default)s)",
        )

    job = add_command("job", _job, "data", "output")
    query = add_command("query", _query, "data")
    stream = add_command("stream", _stream, "data", "output")
    for sub, registry in ((job, JOBS), (query, QUERIES), (stream, STREAMS)):
        sub.add_argument(
            "name", choices=registry, metavar="name", help="see 'ginigrid list'"
        )
    for sub in (job, query):
        sub.add_argument(
            "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
        )
    query.add_argument("--save", help="folder to create for the result")
    query.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    stream.add_argument(
        "--every", help="keep running, with a batch at this interval: '10 minutes'"
    )

    load_years = add_command("load-years", _load_years, "data", "output")
    load_years.add_argument(
        "--load-no", type=int, required=True, help="number to mark the rows with"
    )
    load_years.add_argument("--first-year", type=int, required=True)
    load_years.add_argument("--last-year", type=int, help="by default all later years")

    merge_tracts = add_command("merge-tracts", _merge_tracts, "data", "output")
    merge_tracts.add_argument(
        "--delivery", required=True, help="name to quarantine rejected rows under"
    )

    ingest_rents = add_command("ingest-rents", _ingest_rents, "files", "output")
    for sub in (build, land, ingest_rents):
        sub.add_argument(
            "--years", help=f"{_MANIFEST_HELP}; by default years follow name order"
        )
    for sub in (build, land, ingest_rents, merge_edition, ingest_survey):
        _add_text_format_args(sub)
    return parser


def _add_text_format_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--charset",
        nargs=2,
        action="append",
        default=[],
        metavar=("PATTERN", "CHARSET"),
        help="the character set of the files so named; others are UTF-8",
    )
    parser.add_argument(
        "--fallback-charset",
        metavar="CHARSET",
        help="the character set of any file whose bytes are not valid in its declared one",
    )
    parser.add_argument(
        "--single-lines",
        action="store_true",
        help="every line is a record, whatever its quotes",
    )
    parser.add_argument(
        "--set-aside",
        action="store_true",
        help="leave out unreadable files instead of failing",
    )
