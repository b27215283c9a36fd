"""Helpers for Arrow stages: bounded slices of texts, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowmatch.session import scratch_path

#: Bytes of text that a Python stage works on at once (one longer text is a slice of its own).
SLICE_BYTES = 2 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared checkpoint folder and read it back.

    This cuts the lineage in a way that survives lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's texts hold at most ``limit`` bytes, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            base = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Rows of raw little-endian values: consecutive runs of ``data``, ``lengths`` items each."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    offsets *= data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
                                 ).cast(pa.binary())


def values_of(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_column``: all rows' values in one array, and each row's offsets."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
