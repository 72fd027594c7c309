"""Ordered work in Python on whole series, many at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: So many rows are gathered before the series that are complete are worked on.
ROWS_AT_ONCE = 200_000


def map_series(df: DataFrame, keys: list, order: list, work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
               schema: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """What ``work`` makes of each series of ``df``: the rows that share ``keys`` (numbers, not null), by ``order``.

    ``work`` takes a table of complete series and the row at which each begins, followed by the number of rows. A task
    holds ``rows_at_once`` rows and one series at most, so ``keys`` should name a stretch of time and not a whole run.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= rows_at_once:
                table = pa.Table.from_batches(waiting).combine_chunks()
                starts = _starts(table, keys)
                if len(starts) > 1:
                    yield from work(table.slice(0, starts[-1]), starts)
                    table = table.slice(starts[-1])
                waiting, rows = table.to_batches(), table.num_rows
        if rows:
            table = pa.Table.from_batches(waiting).combine_chunks()
            yield from work(table, np.append(_starts(table, keys), rows))

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(of_batches, schema)


def _starts(table: pa.Table, keys: list) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def microseconds(column: pa.ChunkedArray) -> np.ndarray:
    """A timestamp column as microseconds since 1970."""
    return column.cast(pa.int64()).to_numpy()
