"""Row-by-row functions for ``mapInArrow``: rows stream through in order, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS, BATCH_CHARS = 1000, 1 << 24


def by_rows(function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> Callable:
    """``function`` from input to output rows as one from Arrow batches to Arrow batches."""
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in function(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            rows.append(row)
            chars += sum(len(value) for value in row if isinstance(value, (str, bytes)))
            if len(rows) == BATCH_ROWS or chars > BATCH_CHARS:
                yield _batch(rows, kinds)
                rows, chars = [], 0
        if rows:
            yield _batch(rows, kinds)

    return run


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.types)], schema=kinds)
