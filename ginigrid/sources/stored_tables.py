"""Parquet tables that are either fully overwritten or updated incrementally with upserts."""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ginigrid.limits import max_rows_per_bucket
from ginigrid.storage import StoragePath, mark_managed_folder
from ginigrid.versions import replacing
from ginigrid.workspace import collect_bounded, materialize

MAX_PARTITION_DIRS = 1_000_000

_PENDING, _PUBLISHED = "pending", "published"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_FIRST_BUCKET_START = -(1 << 63)
_NUM_QUANTILES = 32
_SAMPLES_PER_FULL_BUCKET = 2_000
_FOLDERS_PER_GLOB = 500

# Maps each partition path to the lower bounds of its buckets.
BucketStarts = dict[str, set[int]]


def replace_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    built_from: str | None = None,
) -> DataFrame:
    """Create or overwrite a Parquet table and read it back. On failure, the table is unchanged."""
    with replacing(rows.sparkSession, path, built_from) as output_dir:
        rows.write.partitionBy(*partition_by).parquet(output_dir)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as plain Parquet in ``<folder>/current``.

    It is partitioned by the integer columns ``partitions``, then into buckets: ranges of the
    integer SQL expression ``position`` that are split as they grow. Both must be determined by the
    key. A change rewrites only the *leaf partition* (innermost directory) that contains its key.

    Overwriting Parquet is not atomic, so new data is first written to ``<folder>/staged``. If a job
    is interrupted while publishing it, the next write completes the copy. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partitions: Sequence[str] = ()
    position: str | None = None

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write.

        A write is committed once it is staged. Until it is published, the leaf partitions it
        replaces are read from staging, so readers see writes atomically and never have to write.
        """
        if self._state().read_text() != _PENDING:
            return self._read_places([""] if self._current().exists() else [])
        staged_df = self._staged()
        if not self._levels:
            return self._typed(staged_df)
        replaced_paths = _collect_partition_paths(staged_df, self._levels).union(
            self._emptied_places()
        )
        leaf_glob = "/".join(f"{column}=*" for column in self._levels)
        leaf_paths = {
            entry.name
            for entry in self._current().matches(leaf_glob, MAX_PARTITION_DIRS)
        }
        return self._read_places(sorted(leaf_paths - replaced_paths)).union(
            self._typed(staged_df)
        )

    def read_partitions(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to. For use by the writer."""
        return self._read_places(
            sorted(self._places(_collect_partition_paths(df, self.partitions)))
        )

    def upsert(self, updates_df: DataFrame, order: Sequence[str] = ()) -> None:
        """Apply :meth:`changes` to the table. Stale or unchanged rows do not trigger a write."""
        self.replace(self.changes(updates_df, order).select("new.*"))

    def changes(self, updates_df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Return the rows that would change the table, as materialized ``new`` and ``old`` structs.

        Among the existing and incoming rows for a key, the one that sorts last by the SQL
        expressions ``order`` is kept. Ties go to an incoming row.
        """
        typed_df = self._typed(updates_df)
        latest_row = F.max_by(
            F.struct(*typed_df.columns), _build_sort_key(order)
        ).alias("best")
        return self.compare(
            typed_df.groupBy(*self.keys).agg(latest_row).select("best.*"), order
        )

    def compare(self, updates_df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Compute :meth:`changes` for typed, deduplicated rows. ``new`` keeps any extra columns."""

        def pack_with_sort_key(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(
                _build_sort_key(order).alias(f"{name}_rank"), F.struct("*").alias(name)
            )

        updates_df = materialize(updates_df)
        incoming_counts, leaf_paths = self._locate(updates_df)
        matched_paths = sorted(incoming_counts.keys() & leaf_paths)
        new_df = pack_with_sort_key(updates_df, "new")
        existing_df = self._read_places(matched_paths)
        if not matched_paths:
            return new_df.select(
                "new", F.lit(None).cast(existing_df.schema).alias("old")
            )
        joined_df = new_df.join(
            pack_with_sort_key(existing_df, "old"), self._same_key("new", "old"), "left"
        )
        is_changed = F.struct(
            *[f"new.{name}" for name in existing_df.columns]
        ) != F.col("old")
        should_upsert = F.isnull("old") | (F.expr("new_rank >= old_rank") & is_changed)
        return materialize(joined_df.filter(should_upsert).select("new", "old"))

    def replace(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Delete the keys in ``removed``, then upsert ``rows``. Both should be materialized."""
        rows = self._typed(rows)
        changes_df = rows.withColumn("arrives", F.lit(1))
        if removed is not None:
            changes_df = changes_df.union(
                self._typed(removed).withColumn("arrives", F.lit(0))
            )
        incoming_counts, leaf_paths = self._locate(changes_df, "arrives")
        if not incoming_counts:
            return
        matched_paths = sorted(incoming_counts.keys() & leaf_paths)
        bucket_starts = _parse_bucket_starts(leaf_paths)

        def read_unchanged_rows(paths: Sequence[str]) -> DataFrame:
            pruned_changes_df = changes_df.filter(
                _build_partition_filter(paths, self.partitions)
            ).alias("gone")
            existing_df = self._read_places(paths).alias("stored")
            return existing_df.join(
                pruned_changes_df, self._same_key("stored", "gone"), "left_anti"
            )

        incoming_counts = self._make_room(
            rows, incoming_counts, matched_paths, bucket_starts
        )
        delete_only_paths = [
            path for path in matched_paths if path and not incoming_counts[path]
        ]
        remaining_counts = (
            self._sizes(read_unchanged_rows(delete_only_paths), bucket_starts)
            if delete_only_paths
            else {}
        )
        merged_df = (
            read_unchanged_rows(matched_paths).union(rows) if matched_paths else rows
        )
        emptied_paths = [
            path for path in delete_only_paths if path not in remaining_counts
        ]
        self.write(self._with_buckets(merged_df, bucket_starts), emptied_paths)

    def write(self, rows: DataFrame, emptied_paths: Sequence[str] = ()) -> None:
        """Overwrite the leaf partitions that ``rows`` belong to, or all of an unpartitioned table."""
        self.recover()
        for subdir in ("staged", "current"):
            mark_managed_folder(self.spark, f"{self.folder}/{subdir}")
        rows.write.mode("overwrite").parquet(f"{self.folder}/staged")
        self._emptied().write_text(json.dumps(emptied_paths))
        self._state().write_text(_PENDING)
        self._publish()

    def recover(self) -> None:
        """Complete an interrupted write, if there is one."""
        if self._state().read_text() == _PENDING:
            self._publish()

    @property
    def _levels(self) -> list[str]:
        return [*self.partitions, "bucket"] if self.position else list(self.partitions)

    def _same_key(self, left: str, right: str) -> list[Column]:
        """Build null-safe join conditions, most selective key first to speed up the join's sort."""
        join_keys = reversed(self.keys)
        return [
            F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))
            for key in join_keys
        ]

    def _locate(
        self, rows: DataFrame, weight_expr: str = "1"
    ) -> tuple[Counter[str], set[str]]:
        """Return the :meth:`_sizes` of ``rows`` and the existing leaf paths in their partitions."""
        partition_sizes = _compute_partition_sizes(rows, self.partitions, weight_expr)
        leaf_paths = self._places(set(partition_sizes))
        sizes = Counter(
            {
                self._place(path, _FIRST_BUCKET_START): n
                for path, n in partition_sizes.items()
            }
        )
        if not leaf_paths <= sizes.keys():
            sizes = self._sizes(rows, _parse_bucket_starts(leaf_paths), weight_expr)
        return sizes, leaf_paths

    def _places(self, partition_paths: set[str]) -> set[str]:
        """Recover any interrupted write, then list the leaf paths of the given partitions.

        No other partition is listed, so the cost of a small change is independent of table size.
        """
        self.recover()
        current_dir = self._current()
        if not self._levels:
            return partition_paths if current_dir.exists() else set()
        patterns = sorted(self._place(path, "*") for path in partition_paths)
        leaf_paths = set()
        for start in range(0, len(patterns), _FOLDERS_PER_GLOB):
            glob = "{" + ",".join(patterns[start : start + _FOLDERS_PER_GLOB]) + "}"
            leaf_paths |= {
                entry.name for entry in current_dir.matches(glob, MAX_PARTITION_DIRS)
            }
        return leaf_paths

    def _place(self, folder: str, bucket: int | str) -> str:
        return f"{folder}/bucket={bucket}".lstrip("/") if self.position else folder

    def _sizes(
        self, rows: DataFrame, bucket_starts: BucketStarts, weight_expr: str = "1"
    ) -> Counter[str]:
        """Return the row count, or the sum of ``weight_expr``, per leaf partition of ``rows``."""
        return _compute_partition_sizes(
            self._with_buckets(rows, bucket_starts), self._levels, weight_expr
        )

    def _with_buckets(self, rows: DataFrame, bucket_starts: BucketStarts) -> DataFrame:
        if self.position is None:
            return rows
        bounds = {
            path: sorted(starts)
            for path, starts in bucket_starts.items()
            if starts - {_FIRST_BUCKET_START}
        }
        if not bounds:
            return rows.withColumn("bucket", F.lit(_FIRST_BUCKET_START))
        names = [f"listed_{column}" for column in self.partitions]
        arrays = [
            pa.array(values, pa.int64())
            for values in zip(*map(_parse_partition_values, bounds))
        ]
        bounds_table = pa.table(
            [*arrays, pa.array(bounds.values())], [*names, "starts"]
        )
        join_conditions = [
            F.expr(f"{column} <=> listed_{column}") for column in self.partitions
        ]
        lookup_df = F.broadcast(self.spark.createDataFrame(bounds_table))
        joined_df = rows.join(
            lookup_df, join_conditions or F.lit(True), "left"
        ).withColumn("below", F.lit(0))
        # Binary search with one projection per step: Spark codegen supports those, but not lambdas.
        offset = F.col("below")
        for bit in reversed(range(max(map(len, bounds.values())).bit_length())):
            reaches_bound = F.get("starts", offset + (2**bit - 1)) <= F.expr(
                self.position
            )
            joined_df = joined_df.withColumn(
                "below", offset + F.when(reaches_bound, 2**bit).otherwise(0)
            )
        bucket = F.coalesce(F.get("starts", offset - 1), F.lit(_FIRST_BUCKET_START))
        return joined_df.select(*rows.columns, bucket.alias("bucket"))

    def _make_room(
        self,
        rows: DataFrame,
        incoming_counts: Counter[str],
        matched_paths: Sequence[str],
        bucket_starts: BucketStarts,
    ) -> Counter[str]:
        """Split oversized buckets, updating ``bucket_starts`` in place; return new incoming counts.

        An incoming row and the row it replaces are both counted, which avoids a join and at worst
        splits a bucket early. Sizes are exact; sampling is only used to choose split points.
        """
        if self.position is None:
            return incoming_counts
        max_rows = max_rows_per_bucket(self.spark)
        position = F.expr(self.position)
        probabilities = ", ".join(
            f"{step / _NUM_QUANTILES}D" for step in range(_NUM_QUANTILES)
        )
        quantiles_expr = F.percentile_approx(
            position, F.expr(f"array({probabilities})"), 10 * _NUM_QUANTILES
        )
        existing_df = self._read_places(matched_paths)
        sample_df = existing_df.union(rows).sample(
            min(_SAMPLES_PER_FULL_BUCKET / max_rows, 1.0), seed=0
        )
        while True:
            sizes = (
                incoming_counts + self._sizes(existing_df, bucket_starts)
                if matched_paths
                else incoming_counts
            )
            if all(size <= max_rows for size in sizes.values()):
                return incoming_counts
            by_bucket = self._with_buckets(sample_df, bucket_starts).groupBy(
                _build_partition_path(self._levels)
            )
            was_split = False
            for path, quantiles in collect_bounded(
                by_bucket.agg(quantiles_expr), "buckets", MAX_PARTITION_DIRS
            ):
                if quantiles and (size := sizes[path]) > max_rows:
                    # New buckets start about half full, which leaves them room to grow.
                    split_points = set(
                        quantiles[:: max(_NUM_QUANTILES * max_rows // (2 * size), 1)]
                    ) - {quantiles[0]}
                    bucket_starts[path.rpartition("/")[0]] |= split_points
                    was_split |= bool(split_points)
            if not was_split:
                return incoming_counts
            incoming_counts = self._sizes(rows, bucket_starts)

    def _publish(self) -> None:
        staged_df = self._staged()
        current_dir = f"{self.folder}/current"
        if self._levels:
            writer = staged_df.hint("rebalance", *self._levels).write.partitionBy(
                *self._levels
            )
        else:
            writer = staged_df.write
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            current_dir
        )
        for path in self._emptied_places():
            empty_df = staged_df.limit(0).drop(*self._levels)
            empty_df.write.mode("overwrite").parquet(f"{current_dir}/{path}")
        self._state().write_text(_PUBLISHED)

    def _staged(self) -> DataFrame:
        return self._load(f"{self.folder}/staged", [""])

    def _emptied_places(self) -> list[str]:
        return json.loads(self._emptied().read_text() or "[]")

    def _read_places(self, leaf_paths: Sequence[str]) -> DataFrame:
        if leaf_paths:
            return self._typed(self._load(f"{self.folder}/current", leaf_paths))
        null_struct = F.lit(None).cast(StructType.fromDDL(self.schema))
        return self.spark.range(0).select(null_struct.alias("row")).select("row.*")

    def _load(self, base_path: str, leaf_paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, bucket bigint" if self.position else self.schema
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{path}" for path in leaf_paths])

    def _typed(self, rows: DataFrame) -> DataFrame:
        columns = (column.split() for column in self.schema.split(","))
        return rows.selectExpr(
            *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns]
        )

    def _current(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/current")

    def _state(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/_STATE")

    def _emptied(self) -> StoragePath:
        """Return the file listing partitions the staged write empties; dynamic overwrite skips them."""
        return StoragePath(self.spark, f"{self.folder}/staged/_EMPTIED")


def _build_partition_path(partition_cols: Sequence[str]) -> Column:
    """Build the path that Spark writes a row to when partitioning by these integer columns."""
    segments = [
        f"concat('{column}=', nvl(string(bigint({column})), '{_NULL_PARTITION_VALUE}'))"
        for column in partition_cols
    ]
    return F.concat_ws("/", *map(F.expr, segments))


def _parse_partition_values(folder: str) -> list[int | None]:
    """Parse the partition values from a path built by :func:`_build_partition_path`."""
    raw_values = [segment.partition("=")[2] for segment in folder.split("/") if segment]
    return [
        None if value == _NULL_PARTITION_VALUE else int(value) for value in raw_values
    ]


def _build_partition_filter(
    leaf_paths: Sequence[str], partition_cols: Sequence[str]
) -> Column:
    """Build a predicate that matches every row in ``leaf_paths``, with few false positives."""
    predicate = F.lit(True)
    for column, values in zip(
        partition_cols, zip(*map(_parse_partition_values, leaf_paths))
    ):
        in_list = ", ".join(["null", *map(str, set(values) - {None})])
        predicate &= F.expr(f"{column} IS NULL OR {column} IN ({in_list})")
    return predicate


def _compute_partition_sizes(
    rows: DataFrame, partition_cols: Sequence[str], weight_expr: str = "1"
) -> Counter[str]:
    """Sum ``weight_expr`` per partition, aggregating first so that each path is built only once."""
    totals_df = rows.groupBy(*partition_cols).agg(
        F.expr(f"sum({weight_expr}) AS folder_size")
    )
    sizes_df = totals_df.filter("folder_size IS NOT NULL").select(
        _build_partition_path(partition_cols), "folder_size"
    )
    return Counter(dict(collect_bounded(sizes_df, "partitions", MAX_PARTITION_DIRS)))


def _collect_partition_paths(
    rows: DataFrame, partition_cols: Sequence[str]
) -> set[str]:
    return set(_compute_partition_sizes(rows, partition_cols))


def _build_sort_key(order: Sequence[str]) -> Column:
    return F.struct(*map(F.expr, order or ["0"]))


def _parse_bucket_starts(leaf_paths: set[str]) -> BucketStarts:
    """Parse bucket lower bounds from directory names, so no separate metadata is needed."""
    bucket_starts = defaultdict(set)
    for partition_path, _, name in (path.rpartition("/") for path in leaf_paths):
        if name.startswith("bucket="):
            bucket_starts[partition_path].add(int(name.removeprefix("bucket=")))
    return bucket_starts
