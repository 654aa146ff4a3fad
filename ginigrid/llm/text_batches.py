"""Utilities for sending texts to tasks in small Arrow batches and accessing their byte buffers."""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ginigrid.session import clone_session

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` in a cloned session that limits Arrow batches to a few megabytes.

    Full texts would otherwise fill 64 MB batches, and executors and Python workers each hold several
    off-heap copies of a batch. The original session's configuration is unchanged.
    """
    session = clone_session(df.sparkSession, _SMALL_BATCH_CONF)
    view_name = f"rows_{uuid.uuid4().hex}"
    # Add a no-op filter, because dropping a view of `df` itself would also uncache it.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary values and their offsets, including the end."""
    large_binary = (
        texts if texts.type == pa.large_binary() else texts.cast(pa.large_binary())
    )
    _, offset_buffer, content = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
