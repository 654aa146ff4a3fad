"""Registry of the queries, jobs and streams that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from ginigrid.jobs import (
    county_tables,
    ingest,
    study_files,
    summaries,
    tract_deliveries,
)
from ginigrid.plans import (
    audits,
    counties,
    county_ginis,
    estimates,
    inputs,
    instruments,
    microdata,
    tracts,
)
from ginigrid.plans.steps import cleaning, combining, reading, summarising
from ginigrid.streaming import inbox


def _discover_functions(
    parameters: list[str], *modules: ModuleType
) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` that take exactly ``parameters``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == parameters
    }


QUERIES = _discover_functions(
    ["spark", "data_dir"],
    inputs,
    county_ginis,
    instruments,
    counties,
    microdata,
    tracts,
    audits,
    estimates,
    reading,
    cleaning,
    combining,
    summarising,
)
JOBS = _discover_functions(
    ["spark", "data_dir", "output_dir"],
    county_tables,
    study_files,
    ingest,
    tract_deliveries,
    summaries,
)
STREAMS = _discover_functions(["spark", "data_dir", "output_dir", "every"], inbox)
