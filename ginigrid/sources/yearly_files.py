"""Assign years to source files that do not specify one."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.sources.tables import get_current_version_dir
from ginigrid.storage import StoragePath
from ginigrid.workspace import collect_bounded

log = logging.getLogger(__name__)

Manifest = Mapping[str, int]


@dataclass(frozen=True)
class YearlyFiles:
    """A source with one file per year, whose file names sort in chronological order."""

    description: str
    suffix: str
    first_year: int
    last_year: int

    def manifest(self, df: DataFrame) -> Manifest:
        """Infer the year of each matching ``file_name`` in ``df`` from its sort order.

        A missing or extra file shifts every later year, so an unexpected count logs a warning.
        """
        matching_df = df.select("file_name").filter(
            F.col("file_name").endswith(self.suffix)
        )
        file_rows = collect_bounded(matching_df.distinct(), self.description)
        expected_count = self.last_year - self.first_year + 1
        if len(file_rows) != expected_count:
            log.warning(
                "expected %d %s named *%s but found %d; years follow their names from %d",
                expected_count,
                self.description,
                self.suffix,
                len(file_rows),
                self.first_year,
            )
        file_names = sorted(row.file_name for row in file_rows)
        return {
            name: year for year, name in enumerate(file_names, start=self.first_year)
        }

    def tag(self, df: DataFrame, manifest: Manifest | None = None) -> DataFrame:
        """Filter to rows from this source's files and add a ``year`` column.

        Pass a ``manifest`` mapping file names to years if the names do not sort chronologically.
        """
        year_by_file = self.manifest(df) if manifest is None else manifest
        year_map = F.create_map(
            *[F.lit(item) for entry in year_by_file.items() for item in entry]
        )
        file_name = F.col("file_name")
        return df.filter(file_name.isin(list(year_by_file))).withColumn(
            "year", year_map.cast("map<string,int>")[file_name]
        )


def write_year_manifest(
    spark: SparkSession, version_dir: str, table_name: str, manifest: Manifest | None
) -> None:
    """Save a manifest with its raw table version so that all readers use the same mapping."""
    if manifest is not None:
        _get_manifest_path(spark, version_dir, table_name).write_text(
            json.dumps(dict(manifest))
        )


def read_year_manifest(
    spark: SparkSession, data_dir: str, table_name: str
) -> Manifest | None:
    """Read the manifest saved with a raw table's current version, if any."""
    manifest_path = _get_manifest_path(
        spark, get_current_version_dir(spark, data_dir, table_name), table_name
    )
    return json.loads(manifest_path.read_text() or "null")


def _get_manifest_path(
    spark: SparkSession, version_dir: str, table_name: str
) -> StoragePath:
    return StoragePath(spark, f"{version_dir}/{table_name}.years.json")
