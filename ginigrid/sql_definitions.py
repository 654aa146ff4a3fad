"""DuckDB SQL reference implementations that define the expected result of each query.

Each definition is a ``<name>.sql`` file next to the query's code. It uses the textbook formula,
such as the pairwise Gini, rather than the reformulation used in the Spark plan, so tests can
cross-check the two. A ``-- uses: a, b`` directive declares dependencies on other definitions. Raw
tables must be registered as views under their own names.
"""

from collections.abc import Sequence
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_definition_files(extra_dirs: Sequence[Path] = ()) -> dict[str, Path]:
    """Find the SQL definition files in this package and ``extra_dirs``, keyed by name."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }


def build_sql_definition(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build a self-contained SQL statement that includes every dependency as a CTE."""
    files = find_definition_files(extra_dirs)
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = [
            dep.strip()
            for line in sql_by_name[current].splitlines()
            if line.startswith(_USES_DIRECTIVE)
            for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
        ]
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
