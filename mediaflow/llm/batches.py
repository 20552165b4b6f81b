"""Run numpy or plain Python code over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


ROWS = 2000  # rows turned into Python objects at once


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``, which bounds a worker's memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def map_batches(df: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of ``df``, partition by partition, without a shuffle.

    ``start`` is called once per task and returns the function, so models and caches are set up
    once. The function gets the batch's columns as Python lists, in order, and returns the output
    columns in the order of ``schema`` (lists, arrays or Arrow arrays).
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in slices(batches):
            columns = function(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)],
                schema=fields,
            )

    return df.mapInArrow(run, schema)


def grouped_rows(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows with equal first ``keys`` columns: those values, and the rest of each row.

    The batches must be sorted by these columns. Only one run is held in memory.
    """
    rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, run in groupby(rows, lambda row: row[:keys]):
        yield key, [row[keys:] for row in run]
