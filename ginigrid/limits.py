"""Size thresholds at which operators switch to their large-scale execution plans.

Each is a Spark config property, so it can be tuned per cluster. They never affect results.
"""

from pyspark.sql import SparkSession

MAX_ROWS_PER_WINDOW = "spark.ginigrid.maxRowsPerWindow"
MAX_BROADCAST_ROWS = "spark.ginigrid.maxBroadcastRows"
MAX_ROWS_PER_BUCKET = "spark.ginigrid.maxRowsPerBucket"
MAX_WHOLE_FILE_BYTES = "spark.ginigrid.maxWholeFileBytes"


def max_rows_per_window(spark: SparkSession) -> int:
    """Return the maximum number of rows in a window partition that a single task may sort."""
    return int(spark.conf.get(MAX_ROWS_PER_WINDOW, "500000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming narrow rows of about 100 bytes."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_rows_per_bucket(spark: SparkSession) -> int:
    """Return the maximum number of rows that a single-row update to a stored table may rewrite."""
    return int(spark.conf.get(MAX_ROWS_PER_BUCKET, "1000000"))


def max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a splittable source file that is read whole by a single task."""
    return int(spark.conf.get(MAX_WHOLE_FILE_BYTES, "67108864"))
