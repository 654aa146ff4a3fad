"""Build the county Gini table from multiple publications with different income bin schemes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ginigrid.analysis.bridging import Publication, compute_bridged_ginis
from ginigrid.analysis.observed import income_tally
from ginigrid.definitions import BASE_YEAR
from ginigrid.errors import SetupError
from ginigrid.sources.stored_tables import replace_table
from ginigrid.sources.survey import read_households
from ginigrid.workspace import new_scratch_path


def write_bridged_ginis(
    publications: Sequence[Publication],
    data_dir: str,
    output_dir: str | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Write the output of :func:`~ginigrid.analysis.bridging.compute_bridged_ginis`.

    Returns the stored table. The survey in ``data_dir`` is aggregated once for all bin schemes, so
    they must use the same sentinel value for a not-applicable income.
    """
    na_codes = {publication.scheme.not_applicable for publication in publications}
    if len(na_codes) != 1:
        raise SetupError(
            f"the publications need one not-applicable code, not {sorted(na_codes)}"
        )
    spark = publications[0].counties.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "bridged")
    incomes_df = income_tally(
        read_households(spark, data_dir, not_applicable=na_codes.pop()), "state"
    )
    ginis_df = compute_bridged_ginis(publications, incomes_df, base_year)
    return replace_table(ginis_df, f"{output_dir}/county_gini_bridged")
