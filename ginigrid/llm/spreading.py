"""Join, cogroup and sampling helpers that keep task and sample sizes bounded under key skew."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ginigrid.limits import max_broadcast_rows, shuffle_partitions
from ginigrid.llm.columns import hash_fraction, unique_column_names
from ginigrid.workspace import materialize

# Salted groups are hash-partitioned. Using this many tasks per group keeps collisions rare.
_TASKS_PER_PARTITION = 8


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a ``lookup_df`` of any size with one row per ``key``, without broadcast.

    Rows with a hot key are spread across all tasks by a hash of ``salt_by``. Each lookup row is
    replicated only for the salts that occur with its key. ``df`` is read twice, so it should be
    materialized first.
    """
    (salt_col,) = unique_column_names(df, "salt")
    n_salts = shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    replicated_df = salted_df.select(key, salt_col).distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, salt_col], "left").drop(salt_col)


def meet_in_tasks(
    hosts: DataFrame,
    visitors: DataFrame,
    key: str,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    load: Column,
    max_load: int,
    min_load: int | None = None,
) -> DataFrame:
    """Cogroup ``hosts`` and ``visitors`` on an integer ``key`` with salting, and apply ``step``.

    ``hosts`` is the build side and must be bounded per key. ``visitors`` is the probe side and may
    have any number of rows per key. Probe rows are salted into groups with a total ``load`` of
    about ``max_load``, and the build rows are replicated to each group. Groups shrink, down to
    ``min_load``, if cores would otherwise be idle. Build rows with no matching probe rows are
    dropped. ``visitors`` is read twice and is salted by its first column, which must be unique
    within a key.
    """
    spark = visitors.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    key_loads_df = materialize(visitors.groupBy(key).agg(F.sum(load).alias("load")))
    n_keys, total_load = (
        value or 1 for value in key_loads_df.agg(F.count("*"), F.sum("load")).first()
    )
    target_load = min(max(total_load / n_cores, min_load or max_load), max_load)
    max_tasks = max(shuffle_partitions(spark), _TASKS_PER_PARTITION * n_cores)
    n_tasks = min(
        _TASKS_PER_PARTITION * (n_keys + math.ceil(total_load / target_load)), max_tasks
    )
    join_hint = "broadcast" if n_keys <= max_broadcast_rows(spark) else "merge"
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
        salt_counts_df = key_loads_df.select(
            F.col(key).alias(key), F.ceil(F.col("load") / target_load).alias("n_parts")
        )
        salted_df = (
            df.join(salt_counts_df.hint(join_hint), key)
            .withColumn("part", salt)
            .drop("n_parts")
        )
        return salted_df.repartition(n_tasks, key, "part").groupBy(key, "part")

    def process_cogroup(build_table: pa.Table, probe_table: pa.Table) -> pa.Table:
        has_both_sides = len(build_table) and len(probe_table)
        return (
            step(build_table, probe_table)
            if has_both_sides
            else arrow_schema.empty_table()
        )

    build_groups = group_by_salted_key(
        hosts, F.expr("explode(sequence(0L, n_parts - 1))")
    )
    probe_groups = group_by_salted_key(
        visitors, F.pmod(F.xxhash64(visitors.columns[0]), "n_parts")
    )
    return build_groups.cogroup(probe_groups).applyInArrow(process_cogroup, schema)


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting, independent of how ``df`` is partitioned."""
    sample_key = hash_fraction(seed, key)
    # Pre-filter so that each task does not have to emit its own `limit` candidates.
    candidates_df = df.where(sample_key * df.count() < 2 * limit)
    return candidates_df.orderBy(sample_key, *df.columns).limit(limit)
