"""Maintain cleaned households and their state bin medians from a stream of person rows.

All state lives in stored tables rather than executor memory. A *ledger* table tracks the lowest row
number seen for each household, including those that fail the income screen. Each micro-batch is
compared with the ledger, and only households with a new first row are propagated to the output.
The ledger is updated last, so a retried batch detects the same changes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ginigrid.analysis.observed import STATE_YEAR, compute_bin_medians, income_tally
from ginigrid.operators.dedupe import first_per_key
from ginigrid.sources import survey
from ginigrid.sources.stored_tables import KeyedTable
from ginigrid.sources.survey import (
    HOUSEHOLD_COLUMNS,
    HOUSEHOLD_FIELDS,
    HOUSEHOLD_KEY,
    Vintages,
)
from ginigrid.streaming.runner import start_foreach_batch_query
from ginigrid.workspace import materialize

_KEY_COLUMNS = ("source", *HOUSEHOLD_KEY)
_KEY_SCHEMA = "source string, sample_id bigint, serial bigint"
_INCOME_COLUMN_TYPES = {
    "year": "int",
    "statefip": "int",
    "source": "string",
    "sample_id": "bigint",
    "serial": "bigint",
    "state": "string",
    "hhincome": "bigint",
    "hhwt": "double",
}
_MEDIAN_SCHEMA = (
    "year int, state string, bin_id int, n_households bigint, median_inc double, "
    "w_median_inc double"
)


def start_households_stream(
    streams: Vintages, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the cleaned household table from one person stream per vintage."""
    persons_df = _union_person_streams(streams)
    table = _get_household_table(persons_df.sparkSession, output_dir)

    def apply_changes(changes_df: DataFrame) -> None:
        is_eligible = survey.passes_income_screen()
        deletes_df = (
            changes_df.filter("old IS NOT NULL").select("new.*").filter(~is_eligible)
        )
        table.replace(
            changes_df.select("new.*").filter(is_eligible), materialize(deletes_df)
        )

    return _start_change_stream(
        table, persons_df, HOUSEHOLD_COLUMNS, _KEY_SCHEMA, apply_changes, every
    )


def read_stored_households(spark: SparkSession, output_dir: str) -> DataFrame:
    """The cleaned households so far, which ``households/current`` holds as plain Parquet."""
    return _get_household_table(spark, output_dir).read()


def get_bin_median_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of exact median incomes per year, state and bin."""
    keys = (*STATE_YEAR, "bin_id")
    return KeyedTable(spark, f"{output_dir}/state_bin_medians", _MEDIAN_SCHEMA, keys)


def start_bin_medians_stream(
    streams: Vintages, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the table returned by :func:`get_bin_median_table`.

    Incomes are partitioned by year and state. Each batch reads and recomputes only the partitions
    in which an income was inserted, updated or deleted.
    """
    persons_df = _union_person_streams(streams)
    median_table = get_bin_median_table(persons_df.sparkSession, output_dir)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _INCOME_COLUMN_TYPES.items()
    )
    partition_by = ("year", "statefip")
    income_table = KeyedTable(
        median_table.spark,
        f"{median_table.folder}/incomes",
        schema,
        (*partition_by, *_KEY_COLUMNS),
        partition_by,
        "serial",
    )

    def apply_changes(changes_df: DataFrame) -> None:
        is_eligible = survey.passes_income_screen() & F.isnotnull("hhincome")
        upserts_df, deletes_df = _moves(
            changes_df, list(_INCOME_COLUMN_TYPES), is_eligible
        )
        deletes_df = materialize(deletes_df)
        stale_partitions_df = materialize(
            upserts_df.union(deletes_df).select(*partition_by, "state").distinct()
        )
        if stale_partitions_df.isEmpty():
            return
        income_table.replace(upserts_df, deletes_df)
        recomputed_df = compute_bin_medians(
            income_tally(income_table.read_partitions(stale_partitions_df), "state"),
            "state",
        )
        median_table.recover()
        unchanged_df = median_table.read().join(
            stale_partitions_df, STATE_YEAR, "left_anti"
        )
        median_table.write(
            unchanged_df.unionByName(recomputed_df.select(*unchanged_df.columns))
        )

    return _start_change_stream(
        median_table,
        persons_df,
        list(_INCOME_COLUMN_TYPES),
        schema,
        apply_changes,
        every,
    )


def _get_household_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    table_dir = f"{output_dir}/households"
    return KeyedTable(
        spark, table_dir, survey.HOUSEHOLD_SCHEMA, _KEY_COLUMNS, ["sample_id"], "serial"
    )


def _union_person_streams(streams: Vintages) -> DataFrame:
    """Union the household fields of all person streams, tagging each row with its ``source``."""
    fields = (*HOUSEHOLD_KEY, "row_no", *HOUSEHOLD_FIELDS)
    return survey.map_and_union_vintages(streams, lambda df: df.selectExpr(*fields))


def _start_change_stream(
    target_table: KeyedTable,
    persons_df: DataFrame,
    columns: Sequence[str],
    ledger_schema: str,
    apply_changes: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes households with a new first row to ``apply_changes``.

    The callback must be idempotent. The ``new`` struct holds ``columns``, while the ledger, and
    therefore ``old``, holds only the fields in ``ledger_schema``. Both also include ``row_no``.
    """
    ledger_dir = f"{target_table.folder}/ledger"
    schema = f"{ledger_schema}, row_no bigint"
    ledger = KeyedTable(
        target_table.spark, ledger_dir, schema, _KEY_COLUMNS, ["sample_id"], "serial"
    )

    def process_batch(batch_df: DataFrame) -> None:
        households_df = survey.clean_fields(
            first_per_key(batch_df, _KEY_COLUMNS, "row_no")
        )
        changes_df = ledger.compare(
            households_df.select(*columns, "row_no"), order=["~row_no"]
        )
        apply_changes(changes_df)
        ledger.replace(changes_df.select("new.*"))

    return start_foreach_batch_query(target_table, persons_df, process_batch, every)


def _moves(
    changes_df: DataFrame, columns: Sequence[str], counts: Column
) -> list[DataFrame]:
    """Return the rows to upsert and delete for households whose ``columns`` changed.

    ``counts`` is the eligibility predicate, applied separately to the new and old rows.
    """
    new, old = (
        F.struct(*[f"{side}.{name}" for name in columns]) for side in ("new", "old")
    )
    diff_df = changes_df.filter(new != old)
    return [
        diff_df.select(side).filter(counts).select(*columns)
        for side in ("new.*", "old.*")
    ]
