"""Helpers for data frames that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest table, in bytes, that is sent whole to every executor.
BROADCAST_BYTES = 8 << 20


def broadcast_if_small(df: DataFrame, text_column: str, row_bytes: int = 100) -> DataFrame:
    """Mark df for a broadcast join if its measured size is small; else it joins by a shuffle.

    df must be cheap to read again; text_column is its only column of variable length.
    """
    size = df.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches that are sorted by integer keys. Only one group is held besides a batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = (np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
