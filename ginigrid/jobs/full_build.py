"""Incremental end-to-end build, from directories of source files to the final panel."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from ginigrid.errors import SetupError
from ginigrid.jobs import landing
from ginigrid.jobs.county_tables import rebuild
from ginigrid.options import DEFAULT_OPTIONS, PanelOptions
from ginigrid.sources.delivered_files import SourceFiles
from ginigrid.sources.layouts import DEFAULT_TEXT_FORMAT, TextFormat
from ginigrid.sources.tables import get_table_versions
from ginigrid.sources.yearly_files import Manifest
from ginigrid.workspace import run_concurrently

log = logging.getLogger(__name__)

# Default glob pattern for each raw table's source files. Callers can override these.
DEFAULT_SOURCES = {
    "survey_persons": "microdata/*.csv",
    "survey_persons_2018": "microdata/*.dta",
    "county_bins_early": "income/*with_ann.csv",
    "county_bins_late": "income/*county.csv",
    "county_profiles": "profiles/*.csv",
    "rent_lines": "rents/*.csv",
    "gdp_lines": "output/*.csv",
    "rural_codes": "rural/*.csv",
}


@dataclass(frozen=True)
class BuildReport:
    """Summary of the raw tables landed and the stages run by a build.

    ``absent_files`` are listed in a manifest but missing from storage. ``unlisted_files`` match the
    yearly file pattern but have no assigned year, so they were skipped. They may be unrelated files
    or files for a new year.
    """

    landed: list[str]
    stages: list[str]
    absent_files: list[str]
    unlisted_files: list[str]


def build_panel(
    spark: SparkSession,
    files_dir: str,
    output_dir: str,
    years: Mapping[str, Manifest] | None = None,
    options: PanelOptions = DEFAULT_OPTIONS,
    sources: Mapping[str, str] | None = None,
    text_format: TextFormat = DEFAULT_TEXT_FORMAT,
) -> BuildReport:
    """Land the files under ``files_dir`` in ``<output_dir>/raw``, and write the four output tables.

    ``sources`` overrides ``DEFAULT_SOURCES`` with paths that are absolute or relative to
    ``files_dir``. ``years`` maps a table of yearly files to a manifest of file names and years.
    Files not in the manifest are reported but not read, and a missing file leaves only its own year
    empty. No raw table is replaced until all have been written and validated. A rerun lands only
    the sources that changed, and runs only the stages affected by them or by ``options``.
    """
    years, sources = years or {}, sources or {}
    invalid_tables = (years.keys() - landing.YEARLY_TABLES) | (
        sources.keys() - DEFAULT_SOURCES.keys()
    )
    if invalid_tables:
        raise SetupError(
            f"no years or source can be given for {', '.join(sorted(invalid_tables))}"
        )
    data_dir, files_by_table = f"{output_dir}/raw", {}
    for table, source in {**DEFAULT_SOURCES, **sources}.items():
        is_absolute = source.startswith("/") or "://" in source
        folder, _, pattern = (
            source if is_absolute else f"{files_dir}/{source}"
        ).rpartition("/")
        files_by_table[table] = SourceFiles(
            spark, folder, pattern, years.get(table), text_format
        )

    pending = {
        t: files
        for t, files in files_by_table.items()
        if not landing.is_landed(files, t, data_dir)
    }
    write_tasks = [
        partial(landing.write_version, files, t, data_dir)
        for t, files in pending.items()
    ]
    for table, version in zip(pending, run_concurrently(spark, *write_tasks)):
        get_table_versions(spark, data_dir, table).publish(version)
    log.info("landed %s", ", ".join(pending) or "nothing")
    return BuildReport(
        list(pending),
        rebuild(spark, data_dir, output_dir, options=options),
        [name for files in files_by_table.values() for name in files.absent],
        [name for files in files_by_table.values() for name in files.unlisted],
    )
