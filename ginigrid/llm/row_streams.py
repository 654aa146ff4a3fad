"""Apply a generator to each partition's rows, for tasks that stream to or from files."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ginigrid.workspace import ship_library

_BATCH_ROWS = 2048
_BATCH_BYTES = 8 << 20


def map_rows(
    rows: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``step`` to each partition as an iterator of tuples, using small Arrow batches."""
    ship_library(rows.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in _batch_rows(step(_iter_rows(batches))):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return rows.mapInArrow(process_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            columns = batch.slice(start, _BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if len(batch) == _BATCH_ROWS or size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
