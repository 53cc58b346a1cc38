"""Columns computed in Arrow batches beside the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_SLICE_BYTES = 2_000_000


def append_columns(frame: DataFrame, source: str, schema: str, compute: Callable[[], Callable]) -> DataFrame:
    """Adds the columns of ``schema``, computed from the string column ``source``.

    ``compute`` runs once in each task and returns a function from a list of
    UTF-8 texts (``None`` for null) to one tuple of values for each text. Texts
    are handed over in slices of about 2 MB, so memory stays bounded. Columns
    of the frame that have a new column's name are replaced.
    """
    added = StructType.fromDDL(schema)
    kept = frame.drop(*added.names)
    at = kept.columns.index(source)
    full = StructType(kept.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = compute()
        types = None
        for batch in batches:
            if types is None:
                from pyspark.sql.pandas.types import to_arrow_type

                types = [to_arrow_type(field.dataType) for field in added.fields]
            for part in slices(batch, at):
                rows = values(part.column(at).cast(pa.binary()).to_pylist())
                columns = list(zip(*rows)) or [[] for _ in types]
                new = [pa.array(column, kind) for column, kind in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=full.names)

    return kept.mapInArrow(run, full)


def slices(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose column ``at`` holds about 2 MB."""
    start = size = 0
    for row, length in enumerate(pa.compute.binary_length(batch.column(at)).to_pylist()):
        size += length or 0
        if size >= _SLICE_BYTES:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
