"""Append columns that Python computes from whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from termsight.session import ship_package

SLICE_BYTES = 1 << 22


def append_columns(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
                   keep: Sequence[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns of ``schema`` (a DDL string), one array each from ``compute(batch)``.

    ``keep`` names the input columns to return (default: all).  An input column
    that shares its name with a computed one is replaced by it.  Rows keep
    their partition, so nothing is shuffled.  Batches of long texts are cut into
    slices of about ``slice_bytes``, which bounds what ``compute`` needs at once.
    """
    ship_package(df.sparkSession)
    added = T.StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    fields = [f for f in df.schema.fields if f.name in kept]
    fields.sort(key=lambda f: kept.index(f.name))
    out = T.StructType(fields + added.fields)

    def run(batches):
        for batch in batches:
            rows = max(1, len(batch) * slice_bytes // max(1, batch.nbytes))
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                arrays = [part.column(name) for name in kept] + list(compute(part))
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return df.mapInArrow(run, out)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's strings, with nulls as empty strings."""
    return [text or "" for text in batch.column(column).to_pylist()]
