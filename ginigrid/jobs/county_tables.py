"""The four pipeline stages that build the panel, and an incremental rebuild of the stale ones.

The Gini, covariate and rent stages are independent and each write a cleaned CSV table. The panel
stage reads those three tables. Each output is published atomically with a build marker recording
its inputs and options, and the previous output stays in place until then. A stage is stale when its
marker no longer matches the current inputs and options.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.analysis.bands import derive_breaks
from ginigrid.analysis.bridging import Publication
from ginigrid.analysis.housing import COVARIATES, county_covariates
from ginigrid.analysis.instrument import county_ginis
from ginigrid.analysis.observed import income_tally
from ginigrid.analysis.panel import (
    GINI_MEASURES,
    PANEL_COLUMNS,
    PANEL_KEY,
    assemble_panel,
)
from ginigrid.bin_schemes import DEFAULT_BIN_SCHEME, BinScheme
from ginigrid.errors import IncompleteOutputError
from ginigrid.functions.cells import zero_pad
from ginigrid.operators.dedupe import require_unique
from ginigrid.options import DEFAULT_OPTIONS, PanelOptions
from ginigrid.plans import inputs
from ginigrid.plans.shared import county_counts
from ginigrid.sources.csv_tables import read_csv, nullify_non_finite, write_csv
from ginigrid.sources.gdp import read_all_real_gdp
from ginigrid.sources.profiles import read_measures
from ginigrid.sources.survey import VINTAGES, read_households
from ginigrid.sources.tables import compute_tables_fingerprint
from ginigrid.versions import BuildMarker, resolve_readable_path
from ginigrid.workspace import materialize, run_concurrently, new_scratch_path

log = logging.getLogger(__name__)

# All other columns in the four tables are doubles.
_COLUMN_TYPES = {"year": "int", "fips": "string", "rucc_2013": "int"}


@dataclass(frozen=True)
class Stage:
    """A pipeline stage, defined by its output table, its inputs and its transformation.

    ``compute`` receives the session, the data directory and the tables of the upstream stages in
    ``needs``. The :class:`~ginigrid.options.PanelOptions` fields listed in ``uses`` are passed as
    keyword arguments.
    """

    name: str
    table: str
    columns: Sequence[str]
    raw_tables: Sequence[str]
    compute: Callable[..., DataFrame]
    needs: Sequence["Stage"] = ()
    uses: Sequence[str] = ()

    def path(self, output_dir: str) -> str:
        """Return the directory that holds the table's CSV files."""
        return f"{output_dir}/{self.table}"

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        options: PanelOptions = DEFAULT_OPTIONS,
    ) -> DataFrame:
        """Write or overwrite the table, and return it as read back from storage."""
        upstream_dfs = [upstream.read(spark, output_dir) for upstream in self.needs]
        fingerprint = self._inputs(spark, data_dir, output_dir, options)
        df = self.compute(spark, data_dir, *upstream_dfs, **self._chosen(options))
        output_df = nullify_non_finite(
            df.selectExpr(*self.columns)
        ).sortWithinPartitions(*PANEL_KEY)
        write_csv(output_df, self.path(output_dir), fingerprint)
        log.info("stage %s wrote %s", self.name, self.path(output_dir))
        return self.read(spark, output_dir)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the output table, re-padding FIPS codes in case an editor dropped leading zeros."""
        if not self.is_written(spark, output_dir):
            raise IncompleteOutputError(
                f"stage {self.name} has not finished in {output_dir}"
            )
        schema = ", ".join(
            f"{name} {_COLUMN_TYPES.get(name, 'double')}" for name in self.columns
        )
        df = read_csv(spark, self.path(output_dir), schema)
        return df.withColumn("fips", zero_pad(F.col("fips"), 5))

    def is_written(self, spark: SparkSession, output_dir: str) -> bool:
        """Check whether a complete output table exists, even if it is stale."""
        return (
            BuildMarker(
                spark, resolve_readable_path(spark, self.path(output_dir))
            ).inputs()
            is not None
        )

    def is_current(
        self, spark: SparkSession, data_dir: str, output_dir: str, options: PanelOptions
    ) -> bool:
        """Check whether the table is complete and was built from the current inputs and options."""
        stored_fingerprint = self._record(spark, output_dir).inputs()
        return bool(stored_fingerprint) and stored_fingerprint == self._inputs(
            spark, data_dir, output_dir, options
        )

    def _chosen(self, options: PanelOptions) -> dict[str, object]:
        return {name: getattr(options, name) for name in self.uses}

    def _record(self, spark: SparkSession, output_dir: str) -> BuildMarker:
        return BuildMarker(spark, self.path(output_dir))

    def _inputs(
        self, spark: SparkSession, data_dir: str, output_dir: str, options: PanelOptions
    ) -> str:
        option_lines = [
            f"{name} = {value}\n" for name, value in self._chosen(options).items()
        ]
        upstream_lines = [
            f"{upstream.table}: {upstream._record(spark, output_dir).note.signature()}\n"
            for upstream in self.needs
        ]
        return compute_tables_fingerprint(spark, data_dir, self.raw_tables) + "".join(
            upstream_lines + option_lines
        )


def _build_ginis(
    spark: SparkSession,
    data_dir: str,
    screened: Sequence[str],
    base_year: int,
    breaks: Sequence[float] | None,
    scheme: BinScheme,
) -> DataFrame:
    load_households = partial(
        read_households, spark, data_dir, None, screened, scheme.not_applicable
    )
    published_df, incomes_df = run_concurrently(
        spark,
        lambda: county_counts(spark, data_dir),
        lambda: income_tally(load_households(), "state"),
    )
    counties_df = (
        Publication(published_df, DEFAULT_BIN_SCHEME).restated(scheme).counties
    )
    derived_breaks = (
        derive_breaks(incomes_df, base_year, scheme) if breaks is None else None
    )
    return county_ginis(counties_df, incomes_df, base_year, derived_breaks, scheme)


def _build_covariates(
    spark: SparkSession, data_dir: str, fix_severe_burden: bool
) -> DataFrame:
    return county_covariates(read_measures(spark, data_dir), fix_severe_burden)


def _build_validated_panel(
    spark: SparkSession,
    data_dir: str,
    ginis: DataFrame,
    covariates: DataFrame,
    rents: DataFrame,
) -> DataFrame:
    gdp_df = read_all_real_gdp(spark, data_dir)
    rural_codes_df = inputs.rural_urban_codes(spark, data_dir)
    panel_df = materialize(
        assemble_panel(ginis, covariates, rents, gdp_df, rural_codes_df)
    )
    require_unique(panel_df, PANEL_KEY)
    return panel_df


GINI_STAGE = Stage(
    "gini",
    "county_gini",
    (*PANEL_KEY, *GINI_MEASURES),
    (*VINTAGES, "county_bins_early", "county_bins_late"),
    _build_ginis,
    uses=("screened", "base_year", "breaks", "scheme"),
)
COVARIATE_STAGE = Stage(
    "covariates",
    "county_covariates",
    (*PANEL_KEY, *COVARIATES),
    ("county_profiles",),
    _build_covariates,
    uses=("fix_severe_burden",),
)
RENT_STAGE = Stage(
    "rent",
    "county_rent",
    ("fips", "year", "med_rent_2br"),
    ("rent_files", "rent_lines"),
    inputs.county_rent,
)
PANEL_STAGE = Stage(
    "panel",
    "county_panel",
    PANEL_COLUMNS,
    ("gdp_lines", "rural_codes"),
    _build_validated_panel,
    needs=(GINI_STAGE, COVARIATE_STAGE, RENT_STAGE),
)
STAGES = (*PANEL_STAGE.needs, PANEL_STAGE)


def rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    stages: Sequence[Stage] = (PANEL_STAGE,),
    force: bool = False,
    options: PanelOptions = DEFAULT_OPTIONS,
) -> list[str]:
    """Update independent ``stages`` and their dependencies, and return the names of those that ran.

    Up-to-date stages are skipped unless ``force`` is set. Retrying after a failure therefore
    resumes where the previous run stopped, and changing ``options`` reruns only the affected
    stages.
    """

    def update_stage(stage: Stage) -> list[str]:
        rebuilt = rebuild(spark, data_dir, output_dir, stage.needs, force, options)
        if (
            not force
            and not rebuilt
            and stage.is_current(spark, data_dir, output_dir, options)
        ):
            log.info("stage %s is current", stage.name)
            return rebuilt
        stage.run(spark, data_dir, output_dir, options)
        return [*rebuilt, stage.name]

    results = run_concurrently(
        spark, *[partial(update_stage, stage) for stage in stages]
    )
    return [name for rebuilt in results for name in rebuilt]


def county_gini_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the observed and instrument Ginis for each county and year."""
    return GINI_STAGE.run(
        spark, data_dir, output_dir or new_scratch_path(spark, GINI_STAGE.name)
    )


def county_covariates_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the demographic and housing-cost-burden covariates for each county and year."""
    return COVARIATE_STAGE.run(
        spark, data_dir, output_dir or new_scratch_path(spark, COVARIATE_STAGE.name)
    )


def county_rent_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the two-bedroom rent for each county and year."""
    return RENT_STAGE.run(
        spark, data_dir, output_dir or new_scratch_path(spark, RENT_STAGE.name)
    )


def county_panel_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final panel from the three cleaned tables, first rebuilding any that are stale."""
    output_dir = output_dir or new_scratch_path(spark, PANEL_STAGE.name)
    rebuild(spark, data_dir, output_dir, PANEL_STAGE.needs)
    return PANEL_STAGE.run(spark, data_dir, output_dir)
