"""Passing document columns through Python workers in bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# A worker handles at most this many bytes of text at once (one longer text
# is a slice of its own), so memory follows the longest text, not the batch.
SLICE_BYTES = 8_000_000


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows holding about ``size`` bytes of ``text``."""
    start = held = 0
    for row, value in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
        if held and held + (value or 0) > size:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += value or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str,
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply a per-worker function to slices of ``df``, which has a ``text`` column.

    ``make`` runs once in each task and returns the function; that function
    takes a slice and returns the output columns by name.  Rows stay where
    Spark has placed them: nothing is shuffled.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in text_slices(batch, slice_bytes):
                columns = work(part)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                     for f, c in ((f, columns[f.name]) for f in target)], schema=target)

    return df.mapInArrow(run, schema)
