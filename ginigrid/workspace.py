"""Utilities for materializing intermediate results, concurrent execution and bounded collects.

All temporary data is written under ``spark.checkpoint.dir``, which every executor can access, so
intermediate results survive executor loss.
"""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from ginigrid.errors import SetupError, TooManyRowsError
from ginigrid.storage import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_COLLECTED_ROWS = 10_000

_contexts_with_library: WeakSet = WeakSet()
_ship_library_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise SetupError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ginigrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputing a reused DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so large results benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installing it.

    Skipped if the package was loaded from an archive, since ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if sc in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        StoragePath(spark, zip_path).write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _contexts_with_library.add(sc)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, before expensive per-row work.

    Highly compressed text can pack millions of rows into one split. Inputs that already have
    enough partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect metadata such as file names or years; raise rather than truncate at ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(f"expected at most {limit} {description}")
    return collected


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave the cluster idle.

    Waits for all steps to finish before raising the first failure, if any.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def materialize_concurrently(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and :func:`materialize` independent DataFrames concurrently."""
    return run_concurrently(
        spark, *[lambda build=build: materialize(build()) for build in builders]
    )
